"""Text operators against plain versions of themselves, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskatlas.llm import (best_fit_packing, bm25_search, byte_bpe, lm_scoring, quality_classifier, repeated_passages,
                           simhash_dedup)
from riskatlas.llm.components import components
from riskatlas.llm.words import unpack, window_hashes

SCHEMA = "doc_id long, text string, block string, n_words int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed=1, n=60):
    """Documents that share passages, with nulls, blanks, copies, near copies and a very long text."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("Ab", "co", "dé", "xü") for b in ("la", "mi", "no.", "PU", "ra,")]
    say = lambda k: " ".join(draw.choice(vocabulary) for _ in range(k))
    passage = say(60)
    texts = [f"{say(draw.randrange(30))}\n{passage if draw.random() < 0.3 else ''}  {say(draw.randrange(90))}"
             for _ in range(n)]
    texts += [None, "", "   \n", "one", texts[3], texts[3], texts[5] + " more", say(20_000), "same " * 300]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, nothing):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    first = {}
    for i, text in rows:
        w = words(text)
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p:p + 50]), i)
    for i, text in rows:
        w = words(text)
        gone = {q for p in range(len(w) - 49) if first[tuple(w[p:p + 50])] < i for q in range(p, p + 50)}
        assert words(got[i].text) == [x for q, x in enumerate(w) if q not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].rest.block) == (len(w), len(gone), "clash")
        assert gone or got[i].text == (text or "")
    assert sum(r.n_removed for r in got.values()) > 500
    assert repeated_passages.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_walks_its_automaton(docs, rows, nothing, order):
    strength = 5.0
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") % 7 == 2, order=order,
                                                           strength=strength).collect()}
    grams = Counter()
    token = {i: ["<s>"] * (order - 1) + words(lower(t)) + ["</s>"] for i, t in rows}
    for i, t in token.items():
        if i % 7 != 2:
            for n in range(1, order + 1):
                for p in range(order - 1, len(t)):
                    if n == 1 or p - n + 1 >= order - 2:  # one start mark at most
                        grams[tuple(t[p - n + 1:p + 1])] += 1
    known = {g: c for g, c in grams.items() if len(g) == 1}
    total, once, twice = sum(known.values()), *(sum(c == k for c in known.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once else 0.5
    trained = sum(i % 7 != 2 for i in token)

    def step(context, word):
        """The weight of the arc for ``word``, or of the failure arcs to it."""
        if not context:
            c = known.get((word,), 0)
            return math.log10(max(c - discount, 1e-3) / total if c else max(discount * len(known), 1) / total / (len(known) + 1))
        seen = trained if context == ("<s>",) else grams[context]
        lower_order = step(context[1:], word)
        c = grams[(*context, word)]
        if c:
            return math.log10((c + strength * 10 ** lower_order) / (seen + strength))
        return math.log10(strength / (seen + strength)) + lower_order

    for i, t in token.items():
        if len(t) > 5000:
            continue
        score = 0
        for p in range(order - 1, len(t)):
            score += step(tuple(t[max(p - order + 1, order - 2):p]), t[p])
        body = t[order - 1:]
        base = sum(math.log10((known.get((x,), 0) + 1) / (total + len(known) + 1)) for x in body)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(body), total)
        assert got[i].n_known == sum((x,) in known for x in body)
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score)
    assert lm_scoring.score_documents(nothing).count() == 0


def test_invented_words_score_below_real_texts(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=80)) for _ in range(100)]
    texts.append(" ".join(f"invented{i}" for i in range(80)))  # made up for the test
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(some, F.col("doc_id") % 10 == 0).collect()}
    assert scores[100] < min(score for i, score in scores.items() if i < 100)


def test_byte_bpe_equals_the_library_and_round_trips(spark, rows, nothing):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    draw = random.Random(2)
    odd = ["".join(draw.choice(" a'sB1!\n\t\0é　\x1c\x85") for _ in range(draw.randrange(14))) for _ in range(2000)]
    texts = [*(t for _, t in rows), *odd, "b" + "\n" * 150_000 + " c", "z" * 50_000, " " * 2_000_000 + "a"]
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(some, path), path).collect()}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    for i, text in enumerate(texts):
        assert got[i].decoded == (text or "").encode()
        if i < len(texts) - 1:  # the library alone can't encode the last one
            assert np.frombuffer(got[i].ids, "<u4").tolist() == plain.encode_ordinary(text or "")
    assert byte_bpe.encode(nothing, path).count() == 0


def test_packing(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(best_fit_packing, "RANKED_TOGETHER", 10)  # so that even these rows are ranked in parts
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    got = best_fit_packing.pack_documents(docs, path, 512, with_ids=True).collect()
    places, cut = {}, {}
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length].tobytes()
        assert bytes(r.ids) == part and r.ids_crc32 == zlib.crc32(part)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        cut.setdefault(r.doc_id, []).append((r.piece, r.length))
    for i, parts in cut.items():
        parts.sort()
        assert [p for p, _ in parts] == [*range(len(parts))] and sum(n for _, n in parts) == len(ids[i])
        assert all(n == 512 for _, n in parts[1:])
    assert len(cut) == len(rows)
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert len(places) <= 1.03 * sum(map(len, ids.values())) / 512 + 1
    assert best_fit_packing.pack_documents(nothing, path).count() == 0


def test_simhash_components(docs, rows, nothing):
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = []
    for _, text in rows:
        w = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[p:p + 4]).encode(), 42) for p in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(rows))]
    assert [(got[i].fingerprint % 2 ** 64, got[i].component_id) for i, _ in rows] == list(zip(prints, label))
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_bk_forest_finds_all_within_the_radius():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2 ** 63, 20, np.uint64)
    values = np.unique(centres[draw.integers(0, 20, 600)] ^ (np.uint64(1) << draw.integers(0, 64, 600, np.uint64)))
    keys = draw.integers(0, 3, len(values))
    found = {(a, b) for x, y in simhash_dedup.BKForest(values, keys).within(np.arange(len(values)), 2)
             for a, b in zip(x.tolist(), y.tolist())}
    near = (np.bitwise_count(values[:, None] ^ values) <= 2) & (keys[:, None] == keys) & ~np.eye(len(values), dtype=bool)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near)))) and found


def test_components_of_random_links(spark):
    draw = random.Random(6)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(299, 1), (299, 2), (298, 2), (298, 3)]
    label = list(range(300))
    for _ in range(300):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in enumerate(label) if i != c}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 60: 50}


@pytest.mark.parametrize("shard_bytes, first", [(1 << 24, 8), (20_000, 1)])
def test_bm25_equals_scoring_every_document(docs, rows, nothing, monkeypatch, shard_bytes, first):
    monkeypatch.setattr(bm25_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(bm25_search, "FIRST_SHARDS", first)
    got = {}
    for r in bm25_search.top_documents(docs, docs.where("doc_id % 9 = 0"), k=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    bags = {i: Counter(words(lower(t))) for i, t in rows}
    found, mean = Counter(w for b in bags.values() for w in b), sum(b.total() for b in bags.values()) / len(bags)
    weight = {w: math.log1p((len(bags) - c + 0.5) / (c + 0.5)) for w, c in found.items()}
    for i in range(0, len(rows), 9):
        scores = []
        for j, b in bags.items():
            score = sum(n * weight[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * b.total() / mean))
                        for w, n in bags[i].items() if w in b)
            if score and i != j:
                scores.append((round(-score, 9), j))
        assert [(round(-s, 9), d) for _, d, s in sorted(got.get(i, []))] == sorted(scores)[:4]
    assert bm25_search.top_documents(nothing, nothing).count() == 0


def test_bm25_answers_queries_piece_by_piece():
    texts = pa.table({"doc_id": [1, 2, 3], "text": ["red fox", "red hen", "old hen"]})
    piece = bm25_search._queries(texts.append_column("least", pa.nulls(3, pa.float64()))).to_pylist()[0]
    schema = pa.schema([("kind", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string()), ("counts", pa.binary()),
                        *((name, pa.binary()) for name in piece)])
    read = []

    def batches():
        yield pa.RecordBatch.from_pylist([{"kind": bm25_search.TEXTS, **row} for row in texts.to_pylist()], schema)
        for number in range(5):
            read.append(number)
            yield pa.RecordBatch.from_pylist([{"kind": bm25_search.QUERIES, **piece}], schema)

    answers = bm25_search._search(1)(batches())
    for number in range(5):
        assert next(answers).to_pydict()["doc_id"] == [2, 1, 2]
        assert read == list(range(number + 1))  # later queries are not in memory yet


def test_quality_is_learnt_from_positives(spark, nothing):
    good = made_up(5, 300)[:300]
    # Made-up junk: shouting and signs.
    texts = [(i, t if i % 4 else " ".join(w.upper() + "!!" for w in words(t))) for i, t in good] + [(900, None)]
    some = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in good if i % 3], "doc_id long, quality int")
    got = quality_classifier.score_quality(some, labels, F.col("doc_id") % 5 != 0).collect()
    held_out = [(r.doc_id % 4 > 0, bool(r.predicted)) for r in got if r.doc_id % 5 == 0 and r.doc_id < 900]
    assert len(got) == 301 and sum(a == b for a, b in held_out) >= 0.9 * len(held_out)
    assert {r.score for r in quality_classifier.score_quality(some, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert quality_classifier.score_quality(nothing, labels, F.lit(True)).count() == 0


def test_pipeline_stages_with_repeated_and_missing_ids(spark):
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    copied, passage = prose(120), prose(60)
    # Made-up texts: copies under one id, under another and under none, and a passage shared in the same ways.
    texts = [(5, copied), (5, copied), (5, copied + " end"), (7, copied), (None, copied), (None, copied)]
    texts += [(None, prose(80))] * 3 + [(i, f"{prose(90)} {passage} {prose(90)}") for i in (9, 9, None, None)]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in texts], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.keep_distinct(spark, docs, "").localCheckpoint()
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {5: 1, 9: 2, None: 3}
    cut = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert Counter(r.doc_id for r in cut) == {5: 1, 9: 2, None: 3}
    assert [r.doc_id for r in cut if passage in r.text] == [9] and all(r.n_chars == len(r.text) for r in cut)


def test_quality_sample_is_bounded_whatever_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "FITTED_ROWS", 100)
    described = spark.range(5000).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("double")).alias("features"))
    sizes = {len(quality_classifier.sample(described.repartition(n))) for n in (1, 90)}
    assert len(sizes) == 1 and 50 < sizes.pop() < 200


def test_class_prior_needs_no_bad_labels():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(0, 1, (3000, 2)), draw.normal(5, 1, (600, 2))
    assert quality_classifier.class_prior(good[:1000], np.concatenate([good[1000:], bad])[draw.permutation(2600)]) == pytest.approx(2000 / 2600, abs=0.06)


def test_quality_stage_judges_each_row(spark, tmp_path):
    draw = random.Random(9)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)).capitalize() + "."
    bad = lambda: "$$$ ### " * 40 + "!!! 000 " * draw.randrange(5, 40)  # made-up junk
    rows = [(i, good() if i % 2 else bad()) for i in range(300)]
    odd = [(1001, good()), (1001, bad()), (None, good()), (None, bad())]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(map(repr, kept.collect())) == sorted(
        map(repr, docs.where("text NOT LIKE '$$$%'").collect()))


def test_periodic_strings_keep_their_windows_apart():
    width, (a, b) = 4, np.array([3 << 20, 5 << 30], np.uint64)
    # Block, document and words: both strings of five words have the same two windows, in different order.
    strings = [(0, 0, [b, a, b, a]), (0, 3, [a, b, a, b, a]), (1, 5, [b, a, b, a, b]), (1, 2, [a, b, a, b])]
    packed = lambda words: np.array(words, np.uint64).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    table = pa.table({"block": pa.array([s[0] for s in strings], pa.int32()),
                      "owners": [np.int64(s[1]).tobytes() for s in strings],
                      "lengths": [np.int64(len(s[2])).tobytes() for s in strings],
                      "words": [packed(s[2]) for s in strings]})
    first = dict(zip(window_hashes(np.array([a, b, a, b, a], np.uint64), width).tolist(), (2, 0)))
    for row in repeated_passages._search(width)(table).to_pylist():
        assert dict(zip(unpack(row["keys"]).tolist(), np.frombuffer(row["counts"], np.int64).tolist())) == first
