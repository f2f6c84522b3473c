"""Grouped sums and keep-last resolution.

All aggregates here are decomposable (sum, count, max of a struct), so Spark
runs them as a partial aggregate before the shuffle and a final one after.
A hot key therefore never ships its raw rows to one task: each map task
sends at most one partial row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """Per key, the row that comes last in ``order`` wins, NULL values included.

    Implemented as ``max(struct(order..., values...))``: a struct compares
    field by field, so the greatest order wins and its values ride along.
    This is a plain aggregate with a partial step, so repeated keys are
    collapsed map-side before the shuffle.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
    out = df.groupBy(*keys).agg(winner.alias("_winner"))
    return out.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in (*order, *values)])


def keep_last_value(df: DataFrame, keys: Sequence[str], order: str, value: str,
                    alias: str | None = None) -> DataFrame:
    """Per key, the non-NULL ``value`` of the row greatest in ``order``.

    ``max_by`` over fixed-width columns runs as a hash aggregate with a
    partial step.  The caller must make ``value`` non-NULL first (for
    example with ``coalesce``), because ``max_by`` cannot tell a NULL value
    from a missing one.
    """
    return df.groupBy(*keys).agg(F.max(order).alias(order),
                                 F.max_by(F.col(value), F.col(order)).alias(alias or value))

