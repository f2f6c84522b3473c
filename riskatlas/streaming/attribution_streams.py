"""Structured Streaming versions of the registry, coded and dump jobs.

Each stream keeps its progress and state in a checkpoint folder, so a stop
and restart resumes from the last committed micro-batch: nothing is counted
twice and nothing is lost.  Sinks are written per micro-batch with
``foreachBatch`` into a folder named after the batch id, overwriting it, so
a batch that is replayed after a failure rewrites the same output instead of
appending a second copy.

The stateful streams aggregate to cells bounded by the code domains (one row
per pair, cause, sex, band and year), so the complete state is small and is
re-derived into the final records on every batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.operators import filters
from riskatlas.plans import attribution as A
from riskatlas.session import is_folder, scratch_path, table_path
from riskatlas.sources import dump
from riskatlas.sources.tables import SCHEMAS


@dataclass
class StreamRun:
    """Where a stream keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = scratch_path(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/output")


def landing_path(spark: SparkSession, landing_dir: str, table: str, file_pattern: str | None = None) -> str:
    """Where the Parquet files of one table land: its own folder, or all files of its name."""
    folder = table_path(landing_dir, table)
    if file_pattern is None and is_folder(spark, folder):
        return folder  # by its own path, so that partition columns are found
    return f"{landing_dir.rstrip('/')}/{file_pattern or f'{table}*.parquet'}"


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they land in ``landing_dir``.

    ``file_pattern`` selects the table's files or folders (default
    ``<table>*.parquet``), so several tables can share one landing folder and
    a table may be one file, many, or a folder as Spark writes it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path(spark, landing_dir, table, file_pattern))


def _write_epoch(df: DataFrame, output: str, batch_id: int) -> None:
    # One small file per epoch: the cell results are bounded by the code domains.
    # Only the results move to one task; the partitions of the state are aggregated where they are.
    df.repartition(1).write.mode("overwrite").parquet(f"{output}/epoch={batch_id:012d}")


def latest_epoch(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The result of the newest completed epoch (empty before the first batch)."""
    try:
        epochs = spark.read.parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    last = epochs.agg(F.max("epoch").alias("epoch"))
    return epochs.join(F.broadcast(last), "epoch", "left_semi").select(*schema.fieldNames())


def _start(stream_writer, run: StreamRun, every: str | None):
    """Start a stream: drain what has landed and stop, or keep running every ``every``.

    With ``every`` (for example ``"1 minute"``) the running query is returned
    for the caller to manage; otherwise this waits until the landing folder
    has no unprocessed file and returns None.
    """
    writer = stream_writer.option("checkpointLocation", run.checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


CANONICAL_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("sex_code", T.StringType()), T.StructField("age_group_code", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("total_deaths", T.DoubleType()),
    T.StructField("attributable_deaths", T.DoubleType()),
])


# --- Source C: registry rows as a stream ----------------------------------------------------

def registry_attribution_stream(spark: SparkSession, landing_dir: str, year_codes: DataFrame,
                                run: StreamRun, max_files_per_trigger: int | None = None,
                                diseases: Mapping[int, tuple[str, float]] = rules.REGISTRY_DISEASES,
                                every: str | None = None):
    """Keep source C attribution current while registry files arrive.

    The stream sums death counts per year code, gender and disease (the
    running state); each batch turns the complete state into canonical
    records with the static year code table and writes them as one epoch.
    Drains the landing folder and stops, or with ``every`` keeps running.
    """
    rows = read_landing(spark, landing_dir, "registry_deaths", max_files_per_trigger)
    rolled = A.region_rollup(rows, (1, 2), list(diseases))
    year_map = A.keep_last_year_codes(year_codes)

    def finish(batch: DataFrame, batch_id: int) -> None:
        joined = filters.year_window(A.year_lookup_join(batch, year_map), rules.DEFAULT_YEARS)
        out = (joined
               .withColumn("pair", codes.lookup("disease_id", {d: p for d, (p, _) in diseases.items()}))
               .withColumn("sex_code", codes.lookup("gender_id", {1: "M", 2: "F"}))
               .withColumn("total_deaths", F.col("deaths"))
               .withColumn("attributable_deaths", F.col("deaths") * codes.lookup(
                   "disease_id", {d: f for d, (_, f) in diseases.items()})))
        _write_epoch(A.to_canonical(out, rules.COUNTRY_SWE, rules.AGE_ALL), run.output, batch_id)

    return _start(rolled.writeStream.outputMode("complete").foreachBatch(finish), run, every)


# --- Source A: totals and attributable rows as two streams ------------------------------------

def coded_cell_parts(cause_rows: DataFrame, risk_rows: DataFrame) -> DataFrame:
    """Both coded streams as one streaming aggregate of cause cells (see the batch job)."""
    return A.coded_cell_parts(cause_rows, risk_rows)


def coded_records_from_cells(cells: DataFrame) -> DataFrame:
    """Canonical source A records from the cell state: cells with attributable rows only."""
    return A.coded_records_from_cells(cells)


def coded_attribution_stream(spark: SparkSession, landing_dir: str, run: StreamRun,
                             max_files_per_trigger: int | None = None, every: str | None = None):
    """Source A attribution over coded totals and attributable rows arriving as streams."""
    cause_rows = read_landing(spark, landing_dir, "cause_deaths", max_files_per_trigger)
    risk_rows = read_landing(spark, landing_dir, "risk_deaths", max_files_per_trigger)
    cells = coded_cell_parts(cause_rows, risk_rows)

    def finish(batch: DataFrame, batch_id: int) -> None:
        _write_epoch(coded_records_from_cells(batch), run.output, batch_id)

    return _start(cells.writeStream.outputMode("complete").foreachBatch(finish), run, every)


# --- Dump statements as a stream --------------------------------------------------------------

TUPLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("dump_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())), T.StructField("short", T.BooleanType()),
])


def dump_ingest_stream(spark: SparkSession, landing_dir: str, run: StreamRun,
                       max_files_per_trigger: int | None = None, every: str | None = None):
    """Parse dump statements as they land, appending tuples per table.

    Full-width tuples go to ``output/tuples`` and short ones to
    ``output/quarantine``, both partitioned by table and written per batch
    id, so a replayed batch overwrites its own output.
    """
    statements = read_landing(spark, landing_dir, "dump_text", max_files_per_trigger)
    tuples = dump.ingest_dump_tables(statements)

    def append(batch: DataFrame, batch_id: int) -> None:
        epoch = f"epoch={batch_id:012d}"
        (batch.filter(~F.col("short")).write.mode("overwrite").partitionBy("table_name")
         .parquet(f"{run.output}/tuples/{epoch}"))
        (batch.filter(F.col("short")).write.mode("overwrite").partitionBy("table_name")
         .parquet(f"{run.output}/quarantine/{epoch}"))

    return _start(tuples.writeStream.foreachBatch(append), run, every)


def ingested_tuples(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every tuple the dump stream has written, kept and quarantined, one row each."""
    parts = []
    for kind in ("tuples", "quarantine"):
        try:
            parts.append(spark.read.option("basePath", f"{run.output}/{kind}")
                         .parquet(f"{run.output}/{kind}/epoch=*"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    if not parts:
        return spark.createDataFrame([], TUPLE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*TUPLE_SCHEMA.fieldNames())
