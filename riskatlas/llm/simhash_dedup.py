"""Near-duplicates by SimHash fingerprints, linked through BK-trees.

A document's fingerprint has the bits that most hashes of its word shingles
set.  Two of 64 bits that differ in at most ``distance`` places agree wholly in
one of ``distance + 1`` bit bands, so distinct fingerprints are dealt to shards
by their bands' values.  There each value has a BK-tree, whose children are
keyed by their Hamming distance to the parent; a search follows only the edges
within the radius.  Every shard reports a spanning forest of its links, never
all pairs, and the components are joined up over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.components import components
from riskatlas.llm.words import mix, spread, texts
from riskatlas.session import checkpoint_root

SEED = 42
SEARCHED_TOGETHER = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: each bit is set if over half of its shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    begins = np.append(0, ends[:-1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(begins, (ends[size - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def digest(text: str) -> F.Column:
    """Tells texts apart; null counts as empty."""
    return F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text",
                 with_digest: bool = False) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text; empty and null texts have 0.

    ``with_digest`` adds the text's :func:`digest`.
    """
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for batch in batches for some in in_slices(batch, "text")):
            prints = np.array([fingerprint(t, shingle) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", *batch.schema.names[2:]])

    more = [digest(text).alias("digest")] if with_digest else []
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").alias("text"), *more).mapInArrow(
        computed, "doc_id long, fingerprint long" + ", digest string" * with_digest)


class BKForest:
    """BK-trees over distinct values, one tree for each key, grown and searched level by level."""

    def __init__(self, values: np.ndarray, keys: np.ndarray):
        self.values = values
        _, root_of = np.unique(keys, return_inverse=True)
        self.roots = np.full(root_of.max(initial=-1) + 1, -1, np.int64)
        self.roots[root_of[::-1]] = np.arange(len(values))[::-1]
        self.root = self.roots[root_of]
        edges = []  # parent * 65 + distance, child
        rest = np.flatnonzero(self.root != np.arange(len(values)))
        at = self.root[rest]
        while len(rest):
            edge = at * 65 + np.bitwise_count(values[rest] ^ values[at])
            keyed, first, same = np.unique(edge, return_index=True, return_inverse=True)
            child = rest[first]
            edges.append((keyed, child))
            stay = child[same] != rest
            rest, at = rest[stay], child[same][stay]
        parents = np.concatenate([e for e, _ in edges]) if edges else np.zeros(0, np.int64)
        order = np.argsort(parents)
        self.edges = parents[order]
        self.children = np.concatenate([c for _, c in edges])[order] if edges else parents

    def within(self, who: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (value, other value of its tree) at most ``radius`` apart, for the values numbered ``who``."""
        node = self.root[who]
        while len(who):
            apart = np.bitwise_count(self.values[who] ^ self.values[node]).astype(np.int64)
            near = (apart <= radius) & (who != node)
            yield who[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            who, node = np.repeat(who, many), self.children[spread(low, many)]


def join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make ``label`` the smallest number of each component, with links between ``a`` and ``b`` added."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _links(distance: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")  # links lead to the smallest of a group, which saves rounds later
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        forest = BKForest(prints, table["band"].to_numpy())
        label = np.arange(len(prints))
        for i in range(0, len(prints), 5000):
            for a, b in forest.within(np.arange(i, min(i + 5000, len(prints))), distance):
                join_up(label, a, b)
        doc = table["doc_id"].to_numpy()
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array(doc[linked]), "b": pa.array(doc[label[linked]])})
    return links


def linked(nodes: DataFrame, distance: int) -> DataFrame:
    """(node, component) of the nodes (doc_id, fingerprint) linked to one with a smaller doc_id."""
    shards = 1 + nodes.count() * (distance + 1) // SEARCHED_TOGETHER
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    bands = F.array(*[F.shiftrightunsigned("fingerprint", i).bitwiseAND(F.lit((1 << (j - i)) - 1)) * (distance + 1) + n
                      for n, (i, j) in enumerate(zip(edges, edges[1:]))])
    dealt = nodes.select("doc_id", "fingerprint", F.explode(bands).alias("band")).withColumn(
        "shard", F.pmod(F.xxhash64("band"), F.lit(shards)))
    return components(dealt.groupBy("shard").applyInArrow(_links(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer words than a shingle is one shingle.  Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Texts without words have fingerprint 0 and are linked like any
    other; rows without an id are linked, but never name a component; repeated
    rows are kept; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle, key, text).checkpoint()
    # One node for each distinct fingerprint: its smallest document.
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    smallest = linked(nodes, distance).withColumnsRenamed({"node": "doc_id"})
    named = nodes.join(smallest, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, distance: int = 4, shingle: int = 4, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Rows without an id come last; among equal ids the text's digest decides, and
    of rows that share id and text any one stays.  Links are those of
    :func:`near_duplicates`, between fingerprints, so ids may repeat or be null.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle, key, text, with_digest=True)
    found = found.groupBy("doc_id", "digest").agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n")).checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")).alias("least")
    nodes = found.groupBy("fingerprint").agg(least).checkpoint()
    smallest = linked(nodes.select(F.col("fingerprint").alias("doc_id"), "fingerprint"), distance)
    first = (nodes.join(smallest.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("least").alias("least"))
             .select(F.col("least.doc_id").alias("first_id"), F.col("least.digest").alias("first_digest")))
    marked = found.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
    # Rows to drop, and those to make one.
    marked = marked.select(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest"),
                           F.col("first_digest").isNull().alias("copy"), "n").where("copy OR n > 1").checkpoint()
    rows = docs.withColumn("_digest", digest(text))
    same = F.col(key).cast("long").eqNullSafe(F.col("of_id")) & (F.col("_digest") == F.col("of_digest"))
    kept = rows.join(marked, same, "left_anti")
    repeated = marked.where("NOT copy")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates([key, "_digest"]))
    return kept.select(docs.columns)
