"""Lay the delivered tables out for large inputs.

Every source job filters on a year window, and the rows outside the window
("late rows") are read only to be dropped.  Rewriting each table partitioned
by its year column turns those window filters into partition pruning: the
scan lists and opens only the years it needs.  The jobs need no change,
because a table folder partitioned by ``year`` reads with the same declared
schema.  Tables without a year column are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskatlas.session import run_jobs, table_path
from riskatlas.sources.tables import SCHEMAS, read_table

PARTITION_COLUMN = "year"


def partition_by_year(spark: SparkSession, source_dir: str, out_dir: str,
                      tables=tuple(SCHEMAS), spread: int = 64) -> list[str]:
    """Write every table of ``source_dir`` to ``out_dir``, year-partitioned where it has one.

    A year holds a large share of a table, so rows are shuffled by
    ``(year, salt)`` with a deterministic hash salt of ``spread`` values:
    each year is written by up to ``spread`` tasks instead of one, and a
    retried task sees the same rows.  Within a task the rows are sorted by
    year and the table's first code columns, so each task writes one file
    per year and Parquet statistics also prune row groups on code filters.
    Returns the names of the tables written.
    """
    writes = []
    for name in tables:
        df = read_table(spark, source_dir, name)
        target = table_path(out_dir, name)
        if PARTITION_COLUMN in df.columns:
            codes = [c for c in df.columns if c.endswith("_id") or c in ("table_name", "source_file")][:2]
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
            ordered = (df.repartition(F.col(PARTITION_COLUMN), salt)
                       .sortWithinPartitions(PARTITION_COLUMN, *codes))
            writes.append(lambda d=ordered, t=target: d.write.mode("errorifexists")
                          .partitionBy(PARTITION_COLUMN).parquet(t))
        else:
            writes.append(lambda d=df, t=target: d.write.mode("errorifexists").parquet(t))
    run_jobs(writes)
    return list(tables)
