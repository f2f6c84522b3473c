"""The operators over the delivered tables: functions of (spark, folder) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm import (best_fit_packing, bm25_search, byte_bpe, collision_search, fill_in_middle,
                           html_extraction, lm_scoring, quality_classifier, repeated_passages, simhash_dedup,
                           toxicity_classifier)
from riskatlas.session import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(key: str, folds: int) -> F.Column:
    """A row's fold: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; one fold of seven is held out of the model."""
    docs = read(spark, folder, "documents")
    return lm_scoring.score_documents(docs, held_out=fold("doc_id", 7) == 2)


def squeezed(text: F.Column) -> F.Column:
    """The words of a text joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has, from all documents."""
    found = repeated_passages.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(squeezed("text").cast("binary"), 256).alias("kept_sha256"))


def hexadecimal(fingerprint: str) -> F.Column:
    """A signed 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near-duplicates they form."""
    found = simhash_dedup.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", hexadecimal("fingerprint"))


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as byte-level BPE ids, decode them again, and digest both."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return best_fit_packing.pack_documents(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents; one fold of five is held out of the fit."""
    held_out = fold("doc_id", 5) == 0
    found = quality_classifier.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all vectors."""
    return collision_search.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return html_extraction.extract(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches for the whole text of every hundredth document, among all documents."""
    docs = read(spark, folder, "documents")
    return bm25_search.top_documents(docs, docs.where(F.col("doc_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; one fold of five is held out of the fit."""
    held_out = fold("doc_id", 5) == 0
    found = toxicity_classifier.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, restore them from that, and digest both."""
    found = fill_in_middle.restore(fill_in_middle.transform(read(spark, folder, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
