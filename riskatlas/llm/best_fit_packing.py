"""Pack documents into token sequences of fixed length, best fit first.

Documents and gaps are both sorted by size, and the longest documents are
placed first, all of one length in one step: each takes the smallest gap that
holds it (its successor among the gaps), documents of equal length being told
apart by their rank; then the gaps are updated and the next length follows.
What such a step needs to know is how many documents and gaps there are of each
size, at most one number per token of a sequence, so the steps run on these
counts.  The ranks, and each document's place by its rank, are found by Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import encoder, in_slices, read_ranks
from riskatlas.session import checkpoint_root

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 0
RANKED_TOGETHER = 50_000


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the rest."""
    first = (total - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, key: str = "doc_id", text: str = "text",
           with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, end it with id 0 and cut what is longer than ``capacity``.

    ``with_ids`` adds the piece's ids, packed as in :mod:`riskatlas.llm.byte_bpe`.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_file))
    end = np.array([END_ID], "<u4").tobytes()

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode
        for batch in (some for batch in batches for some in in_slices(batch, "text")):
            out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": [], "ids": []}
            for doc, body in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = body + end
                for n, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    for name, value in zip(out, (doc, n, start, length, zlib.crc32(part), part)):
                        out[name].append(value)
            if not with_ids:
                del out["ids"]
            yield pa.record_batch({k: pa.array(v, {"piece": pa.int32(), "ids": pa.binary()}.get(k, pa.int64()))
                                   for k, v in out.items()})

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut_texts, PIECES_SCHEMA + ", ids binary" * with_ids)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first, into the smallest gaps that hold them.

    Returns rows (length, first rank, first sequence, offset): from that rank
    on, pieces of this length go to consecutive sequences, one each.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, how many)
    sizes: list[int] = []  # those with runs, in order
    placed, sequences = [], 0

    def free(size: int, first: int, many: int) -> None:
        if size:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                free(capacity, sequences, new)
                sequences += new
                continue
            gap = sizes[at]
            first, many = gaps[gap].pop()
            take = min(left, many)
            if take < many:
                gaps[gap].append((first + take, many - take))
            elif not gaps[gap]:
                del gaps[gap], sizes[at]
            placed.append((length, rank, first, capacity - gap))
            free(gap - length, first, take)
            rank, left = rank + take, left - take
    return np.array(placed, np.int64).reshape(-1, 4)


def with_rank(items: DataFrame, by: str, *order: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0, without gathering a frequent value in one task."""
    parts = 1 + items.count() // RANKED_TOGETHER
    dealt = items.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(by, "_part").count().select(
        by, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(by, "_part").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(offsets, [by, "_part"])
            .withColumn("rank", F.col("_before") + F.col("_inside") - 1).drop("_part", "_before", "_inside"))


def pack(cut_pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length (1 to ``capacity``).

    Every sequence is filled from offset 0 without gaps.  Which of several pieces
    of one length takes which place follows from their order by document.
    """
    checkpoint_root(cut_pieces.sparkSession)
    cut_pieces = cut_pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in cut_pieces.groupBy("length").count().collect()}  # capacity rows at most
    placed = plan(counts, capacity)
    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    reach = max(counts.values(), default=0) + 1
    begins = placed[:, 0] * reach + placed[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("length").to_numpy() * reach + batch.column("rank").to_numpy()
            row = np.searchsorted(begins, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(placed[row, 2] + at - begins[row]), pa.array(placed[row, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_rank(cut_pieces, "length", "doc_id", "piece").select(*cut_pieces.columns, F.col("rank").cast("long"))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in cut_pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Null and empty texts are one end token; repeated rows are packed each; an
    empty table gives no rows; columns besides ``key`` and ``text`` are not read.
    """
    return pack(pieces(docs, vocabulary_file, capacity, key, text, with_ids), capacity)
