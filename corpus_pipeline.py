"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again as the next one's documents.  All but the last return the
documents they keep, with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm import best_fit_packing, quality_classifier, repeated_passages, simhash_dedup
from riskatlas.llm.queries import fold, read, vocabulary
from riskatlas.session import checkpoint_root, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, each by its own text."""
    return quality_classifier.good_documents(docs, read(spark, folder, "labels"), fold("doc_id", 5) != 0)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep one row, that with the smallest id."""
    return simhash_dedup.distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text.

    Where several rows share an id or have none, all rows are numbered in order of
    id and text, so that each is earlier or later than any other.
    """
    key, doc_id = "doc_id", F.col("doc_id")
    columns = docs.columns
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        checkpoint_root(spark)
        key, doc_id = "_place", F.col("rest.doc_id")
        docs = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(
            key, F.monotonically_increasing_id()).checkpoint()
    found = repeated_passages.remove_repeats(docs, key)
    kept = {"doc_id": doc_id, "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(kept.get(c, F.col("rest")[c]).alias(c) for c in columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training: every piece of a document with its ids and its place."""
    return best_fit_packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
