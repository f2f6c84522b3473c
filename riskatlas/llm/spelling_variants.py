"""Spelling variants of words, found by probing their edits against Bloom filters.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  All such edits of a word are hashed from the word's own hash, without
building them, and probed against blocked Bloom filters of the vocabulary, one
filter for each word length.  Only edits that a filter lets pass become strings
and are joined with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.words import STEP, STEP_INVERSE, mix, powers, texts
from riskatlas.session import checkpoint_root

# Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8.  Each of these characters is one byte in Latin-1.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
COUNTED_TOGETHER = 300_000  # distinct words in a task's memory
EDITED_TOGETHER = 1 << 20  # characters of the words whose edits are hashed at once
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))  # of each character, in hashes

BLOCK_BITS, BITS_A_WORD, PROBES = 512, 16, 6
STRETCH = 1 << 14  # blocks that one task builds: 1 MB
STRETCHES_SENT = 64  # at most, in one broadcast


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all whole texts: runs of letters, A-Z lower-cased; counted in each task before the exchange."""
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.binary()).cast(pa.string()),
                                "n": pa.array(list(counts.values()), pa.int64())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for some in (some for batch in batches for some in in_slices(batch, "text")):
            for given in texts(some.column(0)):
                counts.update(map(re.Match.group, RUN.finditer(given.lower())))
                if len(counts) > COUNTED_TOGETHER:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def characters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, characters as a matrix) of the words of each length, in parts of bounded size."""
    coded = [word.encode("latin-1") for word in words.to_pylist()]
    sizes = np.array([len(word) for word in coded], np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, 1 + len(rows) * size // EDITED_TOGETHER):
            if len(part):
                yield part, np.frombuffer(b"".join(coded[i] for i in part), np.uint8).reshape(-1, size)


def bits_of(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The block of each hash and the bits within it that the hash sets."""
    keys = mix(keys)
    block = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    fields = mix(keys * np.uint64(STEP))
    return block, [(fields >> np.uint64(9 * i) & np.uint64(511)).astype(np.int64) for i in range(PROBES)]


class Filters:
    """Blocked Bloom filters by word length, or some stretches of their blocks."""

    def __init__(self, blocks: dict[int, int], stretches: list[tuple[int, int, bytes]]):
        """``blocks`` has each length's number of blocks; stretches are (length, number, bits), in order."""
        self.blocks, self.first, self.bits = blocks, {}, {}
        for size in {size for size, _, _ in stretches}:
            own = [(number, bits) for of, number, bits in stretches if of == size]
            self.first[size] = own[0][0] * STRETCH
            self.bits[size] = np.frombuffer(b"".join(bits for _, bits in own), np.uint8)

    def passed(self, size: int, keys: np.ndarray) -> np.ndarray:
        """Places of the hashes that may be those of words of ``size`` characters."""
        if size not in self.bits or not len(keys):
            return np.zeros(0, np.int64)
        bits = self.bits[size]
        block, fields = bits_of(keys, self.blocks[size])
        block = (block - self.first[size]) * (BLOCK_BITS // 8)
        alive = np.flatnonzero((block >= 0) & (block < len(bits)))
        for field in fields:
            alive = alive[bits[block[alive] + (field[alive] >> 3)] >> (field[alive] & 7).astype(np.uint8) & 1 > 0]
        return alive


def hashed(letters: np.ndarray) -> np.ndarray:
    """One term for each character of each word; a word's hash is their sum."""
    return VALUES[letters] * powers(STEP, letters.shape[1])


def _build(blocks: dict[int, int]):
    def build(table: pa.Table) -> pa.Table:
        """The bits of one stretch of one length's blocks."""
        size, number = table["size"][0].as_py(), table["stretch"][0].as_py()
        begin = number * STRETCH
        bits = np.zeros(min(STRETCH, blocks[size] - begin) * BLOCK_BITS // 8, np.uint8)
        block, fields = bits_of(table["hash"].to_numpy().view(np.uint64), blocks[size])
        for field in fields:
            np.bitwise_or.at(bits, (block - begin) * (BLOCK_BITS // 8) + (field >> 3), np.uint8(1) << (field & 7).astype(np.uint8))
        return pa.table({"size": [size], "stretch": [number], "bits": pa.array([bits.tobytes()], pa.binary())},
                        schema=pa.schema([("size", pa.int32()), ("stretch", pa.int32()), ("bits", pa.binary())]))
    return build


def build_filters(vocabulary: DataFrame) -> Iterator[Filters]:
    """Filters of all words, in parts that each hold at most ``STRETCHES_SENT`` stretches."""
    sizes = {row[0]: row[1] for row in vocabulary.groupBy(F.length("word")).count().collect()}  # a row for each length
    blocks = {size: -(-n * BITS_A_WORD // BLOCK_BITS) for size, n in sizes.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in characters(batch.column(0)):
                keys = hashed(letters).sum(axis=1, dtype=np.uint64)
                size = letters.shape[1]
                yield pa.record_batch({"size": pa.array(np.full(len(rows), size, np.int32)),
                                       "stretch": pa.array((bits_of(keys, blocks[size])[0] // STRETCH).astype(np.int32)),
                                       "hash": pa.array(keys.view(np.int64))})

    built = vocabulary.select("word").mapInArrow(placed, "size int, stretch int, hash long").groupBy("size", "stretch").applyInArrow(
        _build(blocks), "size int, stretch int, bits binary").checkpoint()
    places = [(size, number) for size in sorted(blocks) for number in range(-(-blocks[size] // STRETCH))]
    for i in range(0, len(places), STRETCHES_SENT):
        (low, from_number), (high, to_number) = places[i], places[min(i + STRETCHES_SENT, len(places)) - 1]
        wanted = built.where((F.struct("size", "stretch") >= F.struct(F.lit(low), F.lit(from_number)))
                             & (F.struct("size", "stretch") <= F.struct(F.lit(high), F.lit(to_number))))
        yield Filters(blocks, sorted(tuple(row) for row in wanted.collect()))


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(row, place, character) of the edits that pass a filter; -1 stands for a deleted character.

    Of two near words one yields the other: the longer one by a deletion, or at
    equal length that with the smaller character by a replacement.
    """
    size = letters.shape[1]
    terms = hashed(letters)
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = before - terms + (whole - before) * np.uint64(STEP_INVERSE)
    new = np.ones(letters.shape, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]  # any character of a repeated one may go, with the same result
    rows, places = np.nonzero(new)
    passed = filters.passed(size - 1, shorter[rows, places])
    yield rows[passed], places[passed], -1
    weights = powers(STEP, size)
    for letter in alphabet.tolist():
        rows, places = np.nonzero(letters < letter)
        keys = whole[rows, 0] + (VALUES[letter] - VALUES[letters[rows, places]]) * weights[places]
        passed = filters.passed(size, keys)
        yield rows[passed], places[passed], letter


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for each two near words of ``vocabulary`` (word, n), both ways round."""
    # At most 90 different characters.
    alphabet = np.array(sorted(ord(row[0]) for row in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if row[0]), np.uint8)
    found = None
    for part in build_filters(vocabulary):
        filters = vocabulary.sparkSession.sparkContext.broadcast(part)  # at most STRETCHES_SENT MB

        def probed(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in characters(batch.column(0)):
                    for row, place, letter in edits(letters, alphabet, filters.value):
                        if len(row):
                            given = [letters[i].tobytes() for i in row]
                            new = b"" if letter < 0 else bytes([letter])
                            other = [(w[:i] + new + w[i + 1:]).decode("latin-1") for w, i in zip(given, place.tolist())]
                            yield pa.record_batch({"word": batch.column(0).take(pa.array(rows[row])),
                                                   "n": batch.column(1).take(pa.array(rows[row])), "other": pa.array(other, pa.string())})

        some = vocabulary.select("word", "n").mapInArrow(probed, "word string, n long, other string")
        found = some if found is None else found.union(some)
    if found is None:
        found = vocabulary.select("word", "n", F.col("word").alias("other")).limit(0)
    pairs = found.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select(
        "word", "n", "other", "other_n").checkpoint()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the word at the end of each chain, found by doubling steps."""
    at = forms.select("word", F.col("form").alias("root"))
    while True:
        following = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = at.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                       F.col("next").isNotNull().alias("moved")).checkpoint()
        if at.where("moved").isEmpty():
            return at.select("word", "root")
        at = at.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2,
                      text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    Words are runs of Latin letters with A-Z lower-cased, of ``least_length``
    characters that occur ``least_count`` times or more in all texts together
    (``n``).  ``n_near`` is the number of near words.  ``form`` is the most
    frequent of them (of equals the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null; ``root`` is reached by following
    forms to the last, and is the word itself without one.  Null and empty texts
    have no words, repeated rows count each, and an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to the word")
    checkpoint_root(docs.sparkSession)
    vocabulary = count_words(docs, text).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    best = near_words(vocabulary).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    best = best.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"),
                       F.when(usual, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = last_forms(best.where("form IS NOT NULL"))
    return vocabulary.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
