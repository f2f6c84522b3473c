"""Readers for the labelled estimate extracts (CSV files or their staged table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules

LABELLED_COLUMNS = ("measure_name", "metric_name", "sex_name", "age_name", "cause_name",
                    "rei_name", "year", "val")
GLOB_COLUMNS = ("source_file", "location_name", "measure_name", "sex_name", "age_name",
                "cause_name", "rei_id", "year", "val")

CSV_SCHEMA = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("sex_name", T.StringType()),
    T.StructField("age_name", T.StringType()),
    T.StructField("cause_name", T.StringType()),
    T.StructField("rei_name", T.StringType()),
    T.StructField("rei_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("val", T.DoubleType()),
])

FILES = {"totals": rules.LABELLED_TOTALS_FILE, "attributable": rules.LABELLED_ATTRIBUTABLE_FILE}


def labelled_scan(labelled: DataFrame, which: str = "totals") -> DataFrame:
    """Rows of one extract by column name with declared types, repeated rows kept.

    A missing extract fails naming it instead of returning nothing; the
    check reads at most one row.
    """
    name = FILES.get(which, which)
    rows = labelled.filter(F.col("source_file") == name)
    if not rows.limit(1).collect():
        raise FileNotFoundError(f"labelled extract not found: {name}")
    return rows.select(*[F.col(c) for c in LABELLED_COLUMNS])


def labelled_glob_scan(labelled: DataFrame) -> DataFrame:
    """Rows of every extract that has a risk column, risk id preferred to risk name.

    An extract whose ``rei_id`` is NULL on every row has no risk column and
    is skipped.  The per-file flag is one row per extract and goes to the rows,
    which stay where they were read: there are few extracts, each with many rows.
    """
    with_risk = (labelled.groupBy("source_file")
                 .agg(F.max(F.col("rei_id").isNotNull()).alias("has_risk"))
                 .filter("has_risk").select("source_file"))
    return labelled.join(F.broadcast(with_risk), "source_file", "left_semi").select(*GLOB_COLUMNS)


# Totals have no risk columns, and older extracts of one metric do not name it.
RISK_COLUMNS = ("rei_id", "rei_name")


def _read_layout(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], optional: Sequence[str]) -> DataFrame:
    """Extracts whose headers are all ``columns``, in one scan."""
    raw = spark.read.option("header", True).option("escape", '"').schema(
        T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(list(paths))
    cols = []
    for field in CSV_SCHEMA.fields:
        name = field.name
        if name == "rei_id" and name not in columns and "risk_id" in columns:
            name = "risk_id"              # older extracts call the risk id risk_id
        if name in columns:
            cols.append(F.col(name).cast(field.dataType).alias(field.name))
        elif field.name not in optional:
            raise ValueError(f"labelled extract {paths[0]} has no column {field.name}")
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    path = F.col("_metadata.file_path")
    named = F.regexp_extract(path, r"([^/]+\.csv)(?:/[^/]*)?$", 1)  # an extract may be a folder of parts
    return raw.select(F.when(named != "", named).otherwise(F.element_at(F.split(path, "/"), -1)).alias("source_file"), *cols)


def header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names of one extract."""
    return tuple(spark.read.option("header", True).option("escape", '"').csv(path).columns)


def read_labelled_csv(spark: SparkSession, paths: str | Sequence[str],
                      optional: Sequence[str] = RISK_COLUMNS) -> DataFrame:
    """Read labelled CSV extracts by header name with declared types.

    Each row keeps the name of the file it came from.  Columns are matched
    by header, so extracts may order them differently, and those with the same
    header are read in one scan; a missing ``optional`` column reads as NULL and
    any other fails, naming it.  A missing path fails with Spark's error naming it.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in [paths] if isinstance(paths, str) else paths:
        layouts.setdefault(header(spark, path), []).append(path)
    out = None
    for columns, alike in layouts.items():
        df = _read_layout(spark, alike, columns, optional)
        out = df if out is None else out.unionByName(df)
    return out


def read_labelled_glob(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read many extracts, skipping files whose header has no risk column.

    A file qualifies when its header has ``rei_id`` or, failing that,
    ``risk_id`` (read as ``rei_id``).  Only headers are inspected per file;
    the rows are read in one scan per header layout.
    """
    keep = [path for path in paths if {"rei_id", "risk_id"} & set(header(spark, path))]
    if not keep:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("source_file", T.StringType())] + CSV_SCHEMA.fields)).select(*GLOB_COLUMNS)
    return read_labelled_csv(spark, keep, (*RISK_COLUMNS, "metric_name")).select(*GLOB_COLUMNS)
