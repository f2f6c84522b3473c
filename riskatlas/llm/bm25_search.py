"""Exact top-k search by BM25 over sharded inverted indexes with block-max pruning.

Every shard indexes its documents under the corpus-wide document frequencies and
mean length, so scores from different shards compare exactly.  A term's postings
are cut into blocks of neighbouring documents, each with its largest score.  For
a query the blocks' maxima add up to an upper bound for every stretch of
documents; stretches whose bound can't reach the k-th best score so far are
never scored.

The shards are searched in rounds, each of three times as many shards as all
before it.  A query takes its k-th best score so far along, and a shard returns
only documents that reach it.  So a query's answers from all shards together
grow with the number of rounds, not of shards.

A task holds the index of one shard and reads the queries past it in pieces of
bounded size, so its memory does not depend on how many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.words import (PARTIAL_SCHEMA, corpus_counts, in_blocks, narrow, numbered_blocks, pack,
                                 partial_rows, spread, totals, unpack, widen)
from riskatlas.session import checkpoint_root

K1, B = 1.2, 0.75
SHARD_BYTES = 20 * 1024 * 1024
QUERY_BYTES = 1024 * 1024  # of the queries' text in one piece
STRETCH = 128  # documents whose postings share a block
SLICE_BYTES = 2 * 1024 * 1024  # of text split into words at a time
FIRST_STRETCHES = 4
FIRST_SHARDS = 8  # searched in the first round
TEXTS, TERMS, QUERIES = 0, 1, 2  # in the order in which a shard needs them
# Counted like terms: one for each document, and one for each word.
DOCUMENTS, LENGTH = np.uint64(0), np.uint64(1)
QUERY_SCHEMA = "keys binary, ids binary, sizes binary, least binary, terms binary, times binary"
FOUND_SCHEMA = "query_id long, doc_id long, score double"


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text and their counts, then the number of terms and of words of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, doc = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")  # splitting leaves empty words at the ends of texts
    words, doc = words.filter(real).dictionary_encode(), doc[real.to_numpy(zero_copy_only=False)]
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    many = max(len(hashes), 1)
    posting, count = np.unique(doc * many + words.indices.to_numpy(), return_counts=True)
    return (hashes[posting % many], count, np.bincount(posting // many, minlength=len(texts)),
            np.bincount(doc, minlength=len(texts)))


class _Bag:
    """The distinct terms of documents and how often each has them, in order of document."""

    def __init__(self, table: pa.Table):
        self.ids = table["doc_id"].fill_null(-1).to_numpy()
        parts = [_postings(some.column("text")) for batch in table.select(["text"]).to_batches()
                 for some in in_slices(batch, "text", SLICE_BYTES)] or [(np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3]
        terms, counts, sizes, lengths = (np.concatenate(column) for column in zip(*parts))
        self.vocabulary, self.term = np.unique(terms, return_inverse=True)
        self.count, self.sizes, self.lengths = counts.astype(np.uint32), sizes, lengths

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys with their counts in this shard: terms by documents, and the two totals."""
        found = np.bincount(self.term, minlength=len(self.vocabulary))
        return (np.append([DOCUMENTS, LENGTH], self.vocabulary),
                np.append([len(self.lengths), self.lengths.sum()], found))


def _count(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the terms of one shard."""
        if shard := [batch for batch in batches if batch.num_rows]:
            yield from partial_rows(shard[0]["block"][0].as_py(), TERMS, *_Bag(pa.Table.from_batches(shard)).frequencies(), parts).to_batches()
    return count


def _queries(table: pa.Table) -> pa.Table:
    """A piece of the queries as one row: its terms, and for each query its least score and which terms it has how often."""
    bag = _Bag(table)
    least = table["least"].fill_null(0.0).to_numpy()
    row = {"keys": pack(bag.vocabulary), "ids": bag.ids.astype(np.int64).tobytes(), "sizes": narrow(bag.sizes),
           "least": least.tobytes(), "terms": narrow(bag.term), "times": narrow(bag.count)}
    return pa.table({name: pa.array([value], pa.binary()) for name, value in row.items()})


class ShardIndex:
    """Postings of one shard by term, with the largest score of each block."""

    def __init__(self, bag: _Bag, frequency: np.ndarray, documents: int, words: int):
        doc = np.repeat(np.arange(len(bag.ids)), bag.sizes)
        longer = 1 - B + B * bag.lengths / max(words / max(documents, 1), 1e-9)
        weight = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
        score = weight[bag.term] * bag.count * (K1 + 1) / (bag.count + K1 * longer[doc])
        order = np.argsort(bag.term, kind="stable")
        self.ids, self.vocabulary = bag.ids, bag.vocabulary
        self.doc, self.score, term = doc[order].astype(np.int32), score[order], bag.term[order]
        stretch = self.doc // STRETCH
        self.begin = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(stretch) != 0)))[:len(term)]
        self.size = np.diff(np.append(self.begin, len(term)))
        self.most = np.maximum.reduceat(self.score, self.begin) if len(term) else self.score
        self.stretch = stretch[self.begin]
        self.stretches = len(bag.ids) // STRETCH + 1
        self.first = np.searchsorted(term[self.begin], np.arange(len(self.vocabulary) + 1))

    def search(self, query_id: int, terms: np.ndarray, times: np.ndarray, k: int,
               least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``least`` or more, without the query itself, ties by smaller id, and their scores."""
        many = self.first[terms + 1] - self.first[terms]
        block, times = spread(self.first[terms], many), np.repeat(times, many)
        at = self.stretch[block]
        bound = np.bincount(at, self.most[block] * times, self.stretches) * (1 + 1e-9)
        todo = np.argsort(-bound)
        score, threshold = np.zeros(len(self.ids)), least
        wanted = np.zeros(self.stretches, bool)
        for some in (todo[:FIRST_STRETCHES], todo[FIRST_STRETCHES:]):
            wanted[:] = False
            wanted[some[(bound[some] >= threshold) & (bound[some] > 0)]] = True
            use = wanted[at]
            posting = spread(self.begin[block[use]], self.size[block[use]])
            score += np.bincount(self.doc[posting], self.score[posting] * np.repeat(times[use], self.size[block[use]]),
                                 len(score))
            score[self.ids == query_id] = 0
            if len(score) >= k:
                threshold = max(threshold, np.partition(score, -k)[-k])
        hit = np.flatnonzero((score >= threshold) & (score > 0))
        best = hit[np.lexsort((self.ids[hit], -score[hit]))][:k]
        return self.ids[best], score[best]


def _index(shard: pa.Table) -> ShardIndex:
    """The index of a shard's texts under the corpus-wide totals that came with them."""
    texts = pc.sum(pc.equal(shard["kind"], TEXTS)).as_py() or 0
    bag = _Bag(shard.slice(0, texts))
    keys, local = bag.frequencies()
    frequency = totals(keys, local, shard.slice(texts), TERMS).astype(float)
    return ShardIndex(bag, frequency[2:], int(frequency[0]), int(frequency[1]))


def _answers(index: ShardIndex, piece: dict[str, bytes], k: int) -> pa.RecordBatch:
    """The best documents of one shard for one piece of the queries."""
    asked, ids, least = unpack(piece["keys"]), np.frombuffer(piece["ids"], np.int64), np.frombuffer(piece["least"], np.float64)
    term, times = widen(piece["terms"]), widen(piece["times"])
    ends = np.cumsum(widen(piece["sizes"]), dtype=np.int64)
    place = np.minimum(np.searchsorted(index.vocabulary, asked), max(len(index.vocabulary) - 1, 0))
    known = index.vocabulary[place] == asked if len(index.vocabulary) else np.zeros(len(asked), bool)
    found = []
    for query_id, i, j, score in zip(ids.tolist(), [0, *ends.tolist()], ends.tolist(), least.tolist()):
        here = known[term[i:j]]
        found.append(index.search(query_id, place[term[i:j][here]], times[i:j][here], k, score))
    docs, scores = (np.concatenate(column) for column in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(d) for d, _ in found]), pa.int64()),
                                       pa.array(docs, pa.int64()), pa.array(scores, pa.float64())],
                                      ["query_id", "doc_id", "score"])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index one shard, whose rows come in the order of their kinds, and answer the queries as they come."""
        shard, index = [], None
        for batch in batches:
            begin = pc.sum(pc.less(batch["kind"], QUERIES)).as_py() or 0
            if begin:
                shard.append(batch.slice(0, begin))
            if begin < batch.num_rows and index is None:
                index = _index(pa.Table.from_batches(shard, batch.schema))
                shard.clear()
            for row in range(begin, batch.num_rows):
                yield _answers(index, batch.slice(row, 1).to_pylist()[0], k)
    return search


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents that match each query's whole text best.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    word's weight grows with its repetitions in the query.  A document with the
    query's own id is not an answer.  Ties go to the smaller id.  Queries that
    share no word with any document, empty and null ones among them, get no
    rows; rows without an id take no part; repeated documents are found each.
    """
    frame, shards = numbered_blocks(docs.where(F.col(key).isNotNull()), key, text, SHARD_BYTES)
    checkpoint_root(docs.sparkSession)
    counted = frame.repartitionById(shards, "block").mapInArrow(_count(shards), PARTIAL_SCHEMA)
    side = corpus_counts(counted).where(F.col("kind") == TERMS).checkpoint()
    texts = frame.select("block", F.lit(TEXTS).alias("kind"), "doc_id", "text")
    asked, _ = in_blocks(queries.where(F.col(key).isNotNull()).dropDuplicates([key]), key, text, QUERY_BYTES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    best = docs.sparkSession.createDataFrame([], f"{FOUND_SCHEMA}, rank int")
    begin, end = 0, min(FIRST_SHARDS, shards)
    while begin < shards:
        least = best.where(F.col("rank") == k).select(F.col("query_id").alias("doc_id"), F.col("score").alias("least"))
        packed = asked.join(least, "doc_id", "left").groupBy("block").applyInArrow(_queries, QUERY_SCHEMA)
        every = F.explode(F.sequence(F.lit(begin), F.lit(end - 1))).alias("block")
        now = F.col("block").between(begin, end - 1)
        sent = (texts.where(now).unionByName(side.where(now), allowMissingColumns=True)
                .unionByName(packed.select(every, F.lit(QUERIES).alias("kind"), "*"), allowMissingColumns=True))
        one_each = sent.repartitionById(end - begin, F.col("block") - begin).sortWithinPartitions("kind")
        found = one_each.mapInArrow(_search(k), FOUND_SCHEMA)
        best = best.drop("rank").union(found).withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
        begin, end = end, min(4 * end, shards)
    return best.select("query_id", "rank", "doc_id", "score")
