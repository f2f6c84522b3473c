"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected onto random directions, and each direction keeps its
projections in a sorted array.  A query opens a window around its own
projection in each array; the windows widen step by step (virtual rehashing),
and a vector that lies in enough of them is verified by its exact cosine.  The
search ends when enough verified vectors are nearer than the radius that the
windows stand for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 48
COLLISIONS = 25  # of the directions; near vectors reach about 33
WIDENING = 1.2
VECTORS_TOGETHER, QUERIES_TOGETHER = 20_000, 2_000
FOUND_SCHEMA = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        draw = np.random.default_rng(vectors.shape[1])
        self.directions = draw.normal(size=(vectors.shape[1], DIRECTIONS))
        projected = (self.vectors / self.norms[:, None] @ self.directions).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors found with the largest cosine, ties by smaller id, and their cosines."""
        n, norm = len(self.ids), np.sqrt((query ** 2).sum())
        centre = query / norm @ self.directions
        low = high = np.array([np.searchsorted(a, c) for a, c in zip(self.sorted, centre)])
        hits, cosine = np.zeros(n, np.int64), np.full(n, -np.inf)
        hits[self.ids == query_id] = -DIRECTIONS - 1
        radius = 0.2
        while True:
            wider = [(np.searchsorted(a, c - radius), np.searchsorted(a, c + radius, side="right"))
                     for a, c in zip(self.sorted, centre)]
            new_low, new_high = np.array(wider).T
            hits += np.bincount(np.concatenate([part for o, a, b, c, d in zip(self.order, new_low, low, high, new_high)
                                                for part in (o[a:b], o[c:d])]), minlength=n)
            low, high = new_low, new_high
            fresh = np.flatnonzero((hits >= COLLISIONS) & (cosine == -np.inf))
            cosine[fresh] = (self.vectors[fresh] * query).sum(axis=1) / (self.norms[fresh] * norm)
            near = np.count_nonzero(cosine >= 1 - radius ** 2 / 2)
            if near >= k or (high - low).min() == n:
                break
            radius *= WIDENING
        best = np.lexsort((self.ids, -cosine))[:k]
        best = best[cosine[best] > -np.inf]
        return self.ids[best], cosine[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            index = CollisionIndex(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]))
            for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries["vector"])):
                out += [(query_id, *found) for found in zip(*index.nearest(query_id, query, k))]
        query, vec, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return search


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query``, its ``k`` nearest other vectors found.

    Nearness is the cosine in double precision, ties going to the smaller id;
    a query gets fewer rows only if there are fewer other vectors.  Vectors that are
    null, empty, all zero or hold null or non-finite components, and rows
    without an id, take no part; vectors of different lengths are not compared;
    of rows that share an id the smallest vector counts; an empty table gives
    no rows.  Blocks of queries meet blocks of vectors, each of bounded size.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = (vectors.withColumn("_is_query", F.coalesce(is_query, F.lit(False)))
            .select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), "_is_query")
            .where("vec_id IS NOT NULL").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("_is_query").alias("is_query"))
            .withColumn("size", F.size("vector")))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, rounds = 1 + n // VECTORS_TOGETHER, 1 + asked // QUERIES_TOGETHER
    dealt = lambda many, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(many))
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)).cast("array<long>"))
    index = rows.select("vec_id", "vector", "size", dealt(blocks, "vector").alias("part"), every(rounds).alias("round"))
    queries = rows.where("is_query").select("vec_id", "vector", "size", every(blocks).alias("part"),
                                            dealt(rounds, "query").alias("round"))
    found = index.groupBy("size", "part", "round").cogroup(queries.groupBy("size", "part", "round")).applyInArrow(
        _search(k), FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
