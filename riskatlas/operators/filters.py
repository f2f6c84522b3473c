"""Row filters and routing.

Each filter is a plain ``DataFrame -> DataFrame`` function.  Predicates are
written as simple comparisons and ``IN`` lists on source columns so that
Catalyst pushes them into the Parquet scan (they show up as PushedFilters).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import rules


def measure_filter(df: DataFrame, measure: str = rules.CODED_MEASURE_DEATHS,
                   metric: str = rules.CODED_METRIC_NUMBER,
                   measure_col: str = "measure_id", metric_col: str = "metric_id") -> DataFrame:
    """Keep death counts: measure and metric equal the given codes as exact text."""
    return df.filter((F.col(measure_col) == measure) & (F.col(metric_col) == metric))


def year_window(df: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS,
                col: str = "year") -> DataFrame:
    """Keep rows whose year lies in the inclusive window."""
    lo, hi = years
    return df.filter(F.col(col).between(lo, hi))


def exclude_aggregate_members(df: DataFrame, col: str, keep: Iterable) -> DataFrame:
    """Keep only the listed members (e.g. male and female), dropping totals."""
    return df.filter(F.col(col).isin(list(keep)))


def positive_filter(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose measure is not positive; NULL is dropped too."""
    return df.filter(F.col(col) > 0)


def drop_unmapped(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the mapped code columns is NULL."""
    return df.dropna(subset=list(cols))


def location_filter(df: DataFrame, text: str = rules.LEGACY_LOCATION,
                    col: str = "location_name") -> DataFrame:
    """Case-insensitive substring match on the location; NULL never matches."""
    return df.filter(F.lower(F.col(col)).contains(text.lower()))


def coded_pair(risk: Column, cause: Column,
               pairs: Mapping[str, tuple[str, tuple[str, ...]]] = rules.CODED_PAIRS) -> Column:
    """The pair a (risk, cause) code combination belongs to, or NULL."""
    expr = None
    for pair, (risk_id, causes) in pairs.items():
        cond = (risk == risk_id) & cause.isin(list(causes))
        expr = F.when(cond, F.lit(pair)) if expr is None else expr.when(cond, F.lit(pair))
    return expr


def route_coded_pairs(df: DataFrame,
                      pairs: Mapping[str, tuple[str, tuple[str, ...]]] = rules.CODED_PAIRS,
                      risk_col: str = "risk_id", cause_col: str = "cause_id") -> DataFrame:
    """Keep coded rows whose (risk, cause) is a listed pair, tagging the pair.

    The coarse ``IN`` lists are pushed to the scan; the exact pairing is
    decided by an expression, so no join is needed.
    """
    risks = sorted({risk for risk, _ in pairs.values()})
    causes = sorted({c for _, cs in pairs.values() for c in cs})
    return (df.filter(F.col(risk_col).isin(risks) & F.col(cause_col).isin(causes))
            .withColumn("pair", coded_pair(F.col(risk_col), F.col(cause_col), pairs))
            .filter(F.col("pair").isNotNull()))


def coded_causes(pairs: Mapping[str, tuple[str, tuple[str, ...]]] = rules.CODED_PAIRS) -> list[str]:
    """All cause codes that take part in some pair."""
    return sorted({c for _, cs in pairs.values() for c in cs})
