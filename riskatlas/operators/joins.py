"""Equi-joins of the attribution job.

The two left joins of the coded and labelled sources look alike but differ
in which side drives and at which grain they run, so they stay separate.
Sides that are bounded by the code domains (population per sex and year,
dimension tables) are broadcast explicitly; everything else is left to
adaptive execution, which broadcasts a side only after measuring it at
runtime and otherwise falls back to a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attributable_left_join(attr_cells: DataFrame, total_cells: DataFrame,
                           keys: Sequence[str]) -> DataFrame:
    """Attributable cells drive; each gets the matching total, or 0 when none.

    Total cells without an attributable cell do not appear.
    """
    joined = attr_cells.join(total_cells, list(keys), "left")
    return joined.withColumn("total_deaths", F.coalesce(F.col("total_deaths"), F.lit(0.0)))


def total_left_join(total_cells: DataFrame, attr_cells: DataFrame,
                    keys: Sequence[str]) -> DataFrame:
    """Total cells drive; each gets the matching attributable sum, or 0 when none.

    Attributable cells without a total cell vanish.
    """
    joined = total_cells.join(attr_cells, list(keys), "left")
    return joined.withColumn("attributable_deaths",
                             F.coalesce(F.col("attributable_deaths"), F.lit(0.0)))


def bounded_broadcast_join(df: DataFrame, small: DataFrame, keys: Sequence[str],
                           how: str = "left") -> DataFrame:
    """Join against a side whose size is bounded by fixed code domains.

    Use only where the small side has a proven bound (for example one row
    per sex and year of a fixed window, or a seeded dimension).
    """
    return df.join(F.broadcast(small), list(keys), how)
