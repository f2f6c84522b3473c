"""What the streams have processed so far, from their checkpoints.

A file stream notes every file it has taken up in its checkpoint, and every batch it
has finished.  Both notes outlive a stop and a restart, so a report made from
them counts each file once, however often the stream was started.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.plans.attribution import keep_last_year_codes
from riskatlas.session import path_exists
from riskatlas.sources import dump
from riskatlas.sources.tables import SCHEMAS
from riskatlas.streaming.attribution_streams import StreamRun, landing_path

# The field, counted from 1, that holds the year in the tuples of each dump table.
YEAR_FIELDS = {"fact_disease": 7, "fact_disease_risk": 8, "population": 4, "lm_tobaco": 4,
               **{table: 3 for table in rules.RATE_TABLES}}
FILE_SCHEMA = "path string, batchId long"


def finished_batches(spark: SparkSession, run: StreamRun) -> int:
    """The number of batches that the stream has finished; old notes are cleared away, so the last one tells."""
    if not path_exists(spark, f"{run.checkpoint}/commits"):
        return 0
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    last = spark.read.text(f"{run.checkpoint}/commits").select(F.max(name.try_cast("long"))).first()[0]
    return 0 if last is None else last + 1


def _one_form(path: Column) -> Column:
    """Local paths are written with one slash or three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def processed_files(spark: SparkSession, run: StreamRun) -> DataFrame:
    """(file) of all files in finished batches."""
    batches = finished_batches(spark, run)
    found = spark.createDataFrame([], "file string")
    if not batches:
        return found
    # One line for each source tells how far the last finished batch got in its list of files.
    lines = spark.read.text(f"{run.checkpoint}/offsets/{batches - 1}", wholetext=True).first()[0].strip().split("\n")[2:]
    for source, line in enumerate(lines):
        if line != "-":
            upto = F.get_json_object(F.lit(line), "$.logOffset").cast("long")
            noted = F.from_json("value", FILE_SCHEMA)
            files = spark.read.text(f"{run.checkpoint}/sources/{source}").where("value LIKE '{%'").select(noted.alias("noted"))
            found = found.union(files.where(F.col("noted.batchId") <= upto).select(_one_form(F.col("noted.path"))))
    return found.distinct()


def processed_rows(spark: SparkSession, landing_dir: str, table: str, run: StreamRun) -> DataFrame:
    """The rows of one landed table that the stream has read; the list of files goes to the rows, as a file may hold most of them."""
    rows = spark.read.schema(SCHEMAS[table]).parquet(landing_path(spark, landing_dir, table))
    return rows.withColumn("file", _one_form(F.col("_metadata.file_path"))).join(
        F.broadcast(processed_files(spark, run)), "file", "left_semi").drop("file")


def _newest_dump_year(statements: DataFrame) -> DataFrame:
    field = F.element_at(F.create_map(*[F.lit(x) for item in YEAR_FIELDS.items() for x in item]), F.col("table_name"))
    tuples = dump.ingest_dump_tables(statements).where(~F.col("short") & F.col("table_name").isin(list(YEAR_FIELDS)))
    text = F.get("fields", field - 1)
    return tuples.select(F.max(F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))).alias("newest_year"))


def stream_lag_report(spark: SparkSession, landing_dir: str, year_codes: DataFrame, runs: Mapping[str, StreamRun]) -> DataFrame:
    """Per streaming job: batches finished, rows read before any filter, and the newest year among them.

    ``runs`` maps ``registry_attribution_stream``, ``coded_attribution_stream`` and
    ``dump_ingest_stream``, or some of them, to where they keep their checkpoints.
    """
    def of(job: str) -> tuple[DataFrame, DataFrame]:
        """Rows read, and the newest year as one row."""
        if job == "registry_attribution_stream":
            rows = processed_rows(spark, landing_dir, "registry_deaths", runs[job])
            found = rows.select("year_id").distinct().join(keep_last_year_codes(year_codes), "year_id")
            return rows, found.select(F.max("year").alias("newest_year"))
        if job == "coded_attribution_stream":
            causes, risks = (processed_rows(spark, landing_dir, table, runs[job]).select("year") for table in ("cause_deaths", "risk_deaths"))
            return causes.union(risks), causes.union(risks).select(F.max("year").alias("newest_year"))
        if job == "dump_ingest_stream":
            rows = processed_rows(spark, landing_dir, "dump_text", runs[job])
            return rows, _newest_dump_year(rows)
        raise ValueError(f"unknown streaming job {job}")

    report = spark.createDataFrame([], "job string, batches long, rows_read long, newest_year int")
    for job, run in runs.items():
        rows, newest = of(job)
        counted = rows.agg(F.count("*").alias("rows_read")).join(newest, F.lit(True), "left")  # one row each
        report = report.union(counted.select(F.lit(job), F.lit(finished_batches(spark, run)).cast("long"), "rows_read", "newest_year"))
    return report
