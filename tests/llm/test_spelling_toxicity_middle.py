"""Spelling variants, toxicity and fill-in-the-middle texts against plain versions, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.llm import fill_in_middle, spelling_variants, toxicity_classifier
from riskatlas.llm.fill_in_middle import Marks

# The extra columns have names that the operators use for their own.
SCHEMA = "doc_id long, text string, n string, word int, score string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1, "clash") for i, t in rows], SCHEMA).repartition(3)


# --- Fill in the middle ----------------------------------------------------------------------

def rearranged(doc, text, percent=90, suffix_first=20, seed=1):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, rank, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or rank % 100 >= percent:
        return len(units), "plain", None, None, text
    if order % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choice("abcXYZ  é漢\n<PS>") for _ in range(draw.randrange(80))))
            for i in range(150)]
    rows += [(200, None), (201, ""), (202, "has a <M> mark"), (203, "x"), (204, "é🙂" * 200_000), (205, "ab " * 150_000),
             (None, "no id at all"), (7, "an id used twice"), (7, "an id used twice")]
    found = fill_in_middle.restore(fill_in_middle.transform(frame(spark, rows))).collect()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found)
    assert got == Counter((doc, *rearranged(doc, text)) for doc, text in rows)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((doc, text or "") for doc, text in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_pair_of_cuts_is_undone(form):
    marks = Marks(b"<|prefix|>", b"<s>", b"<middle>")
    text = "añb c".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            output = fill_in_middle.rearrange(text, first, second, form, marks)
            assert fill_in_middle.rebuild(output, form, marks) == text


def test_a_block_larger_than_the_buffer_is_reversed(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "TURNED_AT_ONCE", 4)
    for size in range(30):
        data = np.arange(size + 4)
        fill_in_middle.reverse(data, 2, 2 + size)
        assert data.tolist() == [0, 1, *range(size + 1, 1, -1), size + 2, size + 3]


# --- Spelling variants -----------------------------------------------------------------------

def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, least_length, least_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    others = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(others[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(others[w]), form[w] and words[form[w]]))
    return out


@pytest.mark.parametrize("ratio", [1.5, 2])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, ratio):
    monkeypatch.setattr(spelling_variants, "COUNTED_TOGETHER", 50)
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(3, 8))) for _ in range(120)]
    # A chain of forms: each is near the next only, and each next one is more frequent.
    chain = " ".join(" ".join([w] * 3 ** i) for i, w in enumerate(("colxxyzz", "colxxyz", "colxyz", "colyz")))
    texts = [" ".join(draw.choices(words, weights=range(1, 121), k=60)).replace("a", draw.choice("aA")) for _ in range(40)]
    texts += [None, "", "!?", chain, chain, chain, "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999, "x" * 2999, "ÉCOLE École ÿ×÷ÿa"]
    found = spelling_variants.spelling_variants(frame(spark, enumerate(texts)), 4, 2, ratio)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == variants(texts, 4, 2, ratio)


def test_filters_sent_in_parts_find_the_same_words(spark, monkeypatch):
    words = [f"{a}{b}{c}" + "xy"[:k] for a in "abcd" for b in "efgh" for c in "ijkl" for k in range(3)]
    vocabulary = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    whole = Counter(map(tuple, spelling_variants.near_words(vocabulary).collect()))
    monkeypatch.setattr(spelling_variants, "STRETCHES_SENT", 1)
    assert len(list(spelling_variants.build_filters(vocabulary))) == 3
    assert Counter(map(tuple, spelling_variants.near_words(vocabulary).collect())) == whole
    assert set(whole) == {(a, 3, b, 3) for a in words for b in words if near(a, b)} and set(whole.values()) == {1}


# --- Toxicity --------------------------------------------------------------------------------

def insulting(n=600, seed=2):
    """Made-up chatter; a toxic text has made-up insults, two of them inflected forms of one stem."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(n):
        toxic = int(draw.random() < 0.25)
        said = draw.choices(words, k=draw.randrange(5, 60))
        for _ in range(3 * toxic):
            said.insert(draw.randrange(len(said)), draw.choice(["zorkhead", "zorkheaded", "blifton", "quazzer"]))
        rows.append((i, " ".join(said), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = insulting()
    odd = [(9001, None), (9002, ""), (9003, "!! 12"), (None, "no id"), (9004, "zorkhead quazzer blifton " * 50_000), (5, rows[5][1])]
    docs = frame(spark, [(i, t) for i, t, _ in rows] + odd)
    # Labels of held-out rows are turned round: they must not matter.
    labels = spark.createDataFrame([(i, y if i % 3 else 1 - y, "clash") for i, _, y in rows] + [(9003, None, ""), (None, 1, "")],
                                   "doc_id long, toxic int, text string")
    found = toxicity_classifier.score_toxicity(docs, labels, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r for r in found}
    held_out = [(got[i].predicted, y) for i, _, y in rows if i % 3 == 0]
    assert sum(p == y for p, y in held_out) >= 0.97 * len(held_out)
    assert got[9004].predicted == 1 and got[9001].predicted == 0
    assert got[9001].score == got[9002].score == got[9003].score


def test_weights_are_few_and_the_same_each_time():
    rows = [(toxicity_classifier.coordinates(t.encode()), y) for _, t, y in insulting(300)]
    weights = toxicity_classifier.fit(rows)
    assert (weights == toxicity_classifier.fit(rows)).all()
    assert 0 < np.count_nonzero(weights) < 0.05 * len(np.unique(np.concatenate([at for at, _ in rows])))


# --- Empty tables ----------------------------------------------------------------------------

def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert fill_in_middle.restore(fill_in_middle.transform(none)).count() == 0
    assert spelling_variants.spelling_variants(none).count() == 0
    assert toxicity_classifier.score_toxicity(none, labels, F.lit(True)).count() == 0
    some = frame(spark, [(1, "a text"), (2, None)])
    assert {r.score for r in toxicity_classifier.score_toxicity(some, labels, F.lit(True)).collect()} == {0.5}
