"""Reports over a published release.

Every report aggregates the facts *before* any join that could fan out, then
attaches dimension attributes with broadcast joins (the dimensions are the
seeded tables, a few rows each).  Sums run on decimal(15,2) measures, so
they are exact whatever the partitioning; rounding is halves away from zero.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules
from riskatlas.plans.warehouse import Release, Warehouse
from riskatlas.session import run_jobs

DEC_SUM = T.DecimalType(25, 2)
DEC_WHOLE = T.DecimalType(25, 0)


def _whole(c) -> F.Column:
    return F.round(c, 0).cast(DEC_WHOLE)


def _asc(*cols: str) -> list[F.Column]:
    """Ascending sort keys with NULLs last (descending sorts put them first)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def star_join(release: Release, facts: DataFrame | None = None) -> DataFrame:
    """Every fact of every pair with its country, sex, band and year attributes."""
    dims = release.dims()
    facts = release.facts() if facts is None else facts
    return (facts
            .join(F.broadcast(dims["dim_country"]), "country_id")
            .join(F.broadcast(dims["dim_sex"]), "sex_id")
            .join(F.broadcast(dims["dim_age_group"]), "age_group_id")
            .join(F.broadcast(dims["dim_year"]), "year_id"))


def star_facts(release: Release) -> DataFrame:
    """The star join projected to the report columns."""
    return star_join(release).select(
        "pair", "country_code", "country_name", "sex_code", "sex_name", "age_group_code",
        "year", "total_deaths", "attributable_deaths")


def _pair_sums(facts: DataFrame, keys: Sequence[str], pairs: Sequence[str],
               measures: Mapping[str, str]) -> DataFrame:
    """One row per key with, for each pair, the sum of each measure and a row count.

    This is the long-table form of the four per-fact aggregates joined
    side by side: one aggregate, no join between facts, so nothing fans out.
    """
    aggs = []
    for pair in pairs:
        is_pair = F.col("pair") == pair
        for name, measure in measures.items():
            aggs.append(F.sum(F.when(is_pair, F.col(measure))).alias(f"{name}_{pair}"))
        aggs.append(F.sum(is_pair.cast("long")).alias(f"rows_{pair}"))
    return facts.groupBy(*keys).agg(*aggs)


def country_year_summary(release: Release, pairs: Sequence[str] = rules.PAIRS,
                         short: Mapping[str, str] = rules.PAIR_SHORT_NAMES) -> DataFrame:
    """Per country and year, summed total and attributable deaths of every pair.

    Only country-years of the dimensions with at least one fact appear, so
    the facts themselves are the scaffold; a pair without rows shows 0.
    """
    dims = release.dims()
    sums = _pair_sums(release.facts(pairs), ["country_id", "year_id"], pairs,
                      {"total": "total_deaths", "attr": "attributable_deaths"})
    joined = (sums.join(F.broadcast(dims["dim_country"]), "country_id")
              .join(F.broadcast(dims["dim_year"]), "year_id"))
    cols = [F.col("country_name"), F.col("year")]
    for pair in pairs:
        for kind in ("total", "attr"):
            cols.append(_whole(F.coalesce(F.col(f"{kind}_{pair}"), F.lit(0).cast(DEC_SUM)))
                        .alias(f"{kind}_{short[pair]}"))
    return joined.select(*cols).orderBy(*_asc("country_name", "year"))


def verification_matrix(release: Release, countries: Sequence[str] = ("CHE", "DEU", "SWE", "USA"),
                        years: tuple[int, int] = rules.DEFAULT_YEARS,
                        pairs: Sequence[str] = rules.PAIRS,
                        names: Mapping[str, str] = rules.PAIR_MATRIX_NAMES) -> DataFrame:
    """Per country and year in the window, the four pair totals side by side."""
    facts = star_join(release).filter(F.col("country_code").isin(list(countries))
                                      & F.col("year").between(*years))
    sums = _pair_sums(facts, ["country_name", "year"], pairs, {"total": "total_deaths"})
    any_rows = F.greatest(*[F.col(f"rows_{p}") for p in pairs]) > 0
    return (sums.filter(any_rows)
            .select("country_name", "year",
                    *[_whole(F.coalesce(F.col(f"total_{p}"), F.lit(0).cast(DEC_SUM))).alias(names[p])
                      for p in pairs])
            .orderBy(*_asc("country_name", "year")))


def country_trend(release: Release, pair: str = "smoking_lung_cancer",
                  country: str = "USA") -> DataFrame:
    """Yearly total deaths of one pair in one country, rounded to whole deaths."""
    facts = star_join(release).filter((F.col("pair") == pair) & (F.col("country_code") == country))
    return (facts.groupBy("year").agg(_whole(F.sum("total_deaths")).alias("deaths"))
            .orderBy(*_asc("year")))


def cell_detail(release: Release, pair: str = "smoking_lung_cancer", year: int = 2017,
                sex: str = "F") -> DataFrame:
    """Stored facts of one pair for one year and sex, across countries and bands."""
    facts = star_join(release).filter((F.col("pair") == pair) & (F.col("year") == year)
                                      & (F.col("sex_code") == sex))
    return facts.select("country_code", "age_group_code", "total_deaths", "attributable_deaths")


def trend_by_country(release: Release, pair: str = "smoking_lung_cancer") -> DataFrame:
    """Yearly total deaths of one pair for every country."""
    facts = star_join(release).filter(F.col("pair") == pair)
    return (facts.groupBy("country_name", "year")
            .agg(_whole(F.sum("total_deaths")).alias("deaths"))
            .orderBy(*_asc("country_name", "year")))


def risk_comparison(release: Release, country: str = "USA",
                    years: tuple[int, int] = (2014, 2023), pairs: Sequence[str] = rules.PAIRS,
                    names: Mapping[str, str] = rules.PAIR_MATRIX_NAMES) -> DataFrame:
    """Every year of the window for one country, each pair summed on its own.

    Pairs are aggregated before they meet, so a fact counts once whatever
    the other pairs hold; a pair without facts in a year is NULL.
    """
    dims = release.dims()
    facts = star_join(release).filter(F.col("country_code") == country)
    sums = _pair_sums(facts, ["year"], pairs, {"total": "total_deaths"})
    scaffold = dims["dim_year"].filter(F.col("year").between(*years)).select("year")
    return (scaffold.join(sums, "year", "left")
            .select("year", *[F.col(f"total_{p}").cast(DEC_SUM).alias(names[p]) for p in pairs])
            .orderBy(*_asc("year")))


def sex_breakdown(release: Release, pair: str = "smoking_lung_cancer") -> DataFrame:
    """Per country and sex (males and females only), total and attributable deaths."""
    facts = star_join(release).filter((F.col("pair") == pair) & F.col("sex_code").isin("M", "F"))
    return (facts.groupBy("country_name", "sex_name")
            .agg(F.sum("total_deaths").cast(DEC_SUM).alias("total_deaths"),
                 F.sum("attributable_deaths").cast(DEC_SUM).alias("attributable_deaths"))
            .orderBy(F.col("country_name").asc_nulls_last(), F.col("total_deaths").desc_nulls_first()))


def population_table(release: Release,
                     populations: Mapping[str, int] = rules.FIXED_POPULATION) -> DataFrame:
    """The fixed population figures as a small inline relation."""
    return release.spark.createDataFrame(list(populations.items()),
                                         "country_code string, population long")


def per_capita(release: Release, pair: str = "smoking_lung_cancer", year: int = 2017,
               populations: Mapping[str, int] = rules.FIXED_POPULATION) -> DataFrame:
    """Deaths of one pair per million inhabitants by country for one year."""
    facts = star_join(release).filter((F.col("pair") == pair) & (F.col("year") == year))
    sums = facts.groupBy("country_code", "country_name").agg(F.sum("total_deaths").alias("s"))
    pop = population_table(release, populations)
    joined = sums.join(F.broadcast(pop), "country_code")
    per_million = F.col("s") * F.lit(1000000) / F.col("population").cast(T.DecimalType(20, 0))
    return (joined.select("country_name", _whole(F.col("s")).alias("deaths"),
                          F.round(per_million, 0).cast(T.DecimalType(38, 0)).alias("deaths_per_million"))
            .orderBy(F.col("deaths_per_million").desc_nulls_first()))


def _share(total: F.Column, attr: F.Column) -> F.Column:
    pct = F.lit(100) * attr / F.when(total != 0, total)
    return F.when(attr.isNotNull() & (total != 0), F.round(pct, 1)).cast(T.DecimalType(38, 1))


def attributable_share(release: Release, pair: str = "smoking_lung_cancer",
                       year: int = 2017) -> DataFrame:
    """Per country for one year: both sums and the attributable percentage."""
    facts = star_join(release).filter((F.col("pair") == pair) & (F.col("year") == year))
    sums = facts.groupBy("country_name", "year").agg(
        F.sum("total_deaths").cast(DEC_SUM).alias("total_deaths"),
        F.sum("attributable_deaths").cast(DEC_SUM).alias("attributable_deaths"))
    return (sums.withColumn("attributable_percentage",
                            _share(F.col("total_deaths"), F.col("attributable_deaths")))
            .orderBy(*_asc("country_name")))


def attributable_share_matrix(release: Release) -> DataFrame:
    """Attributable share for every pair, country and year at once."""
    sums = star_join(release).groupBy("pair", "country_name", "year").agg(
        F.sum("total_deaths").cast(DEC_SUM).alias("total_deaths"),
        F.sum("attributable_deaths").cast(DEC_SUM).alias("attributable_deaths"))
    return (sums.withColumn("attributable_percentage",
                            _share(F.col("total_deaths"), F.col("attributable_deaths")))
            .orderBy(*_asc("pair", "country_name", "year")))


def load_audit(release: Release, pairs: Sequence[str] = rules.PAIRS) -> DataFrame:
    """Row counts of the four fact tables plus a TOTAL row; empty tables show 0."""
    spark = release.spark
    counts = release.facts(pairs).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(i, p, f"fact_{p}") for i, p in enumerate(pairs)],
                                  "ord int, pair string, table_name string")
    per_table = (names.join(counts, "pair", "left")
                 .select("ord", "table_name", F.coalesce("n", F.lit(0).cast("long")).alias("total_records")))
    total = per_table.agg(F.lit(len(pairs)).alias("ord"), F.lit("TOTAL").alias("table_name"),
                          F.sum("total_records").cast("long").alias("total_records"))
    return per_table.unionByName(total).orderBy(*_asc("ord")).select("table_name", "total_records")


def attributable_above_total(release: Release) -> DataFrame:
    """Loaded facts whose attributable deaths exceed their total deaths."""
    return (star_facts(release).filter(F.col("attributable_deaths") > F.col("total_deaths"))
            .select("pair", "country_code", "sex_code", "age_group_code", "year",
                    "total_deaths", "attributable_deaths"))


def year_coverage(release: Release, pairs: Sequence[str] = rules.PAIRS,
                  years: tuple[int, int] = rules.DEFAULT_YEARS,
                  countries: Sequence[str] = tuple(c for c, _ in rules.DIM_COUNTRY)) -> DataFrame:
    """Per pair and country, which years of the window have facts and which are missing.

    The pair-by-country grid is a literal relation of the configured
    members (16 rows), so pairs without any fact still get their row.
    """
    spark = release.spark
    facts = star_join(release).filter(F.col("year").between(*years))
    present = facts.groupBy("pair", "country_code").agg(
        F.array_sort(F.collect_set("year")).alias("years"))
    grid = spark.createDataFrame([(p, c) for p in pairs for c in countries],
                                 "pair string, country_code string")
    lo, hi = years
    joined = grid.join(present, ["pair", "country_code"], "left").withColumn(
        "years", F.coalesce("years", F.array().cast("array<int>")))
    return joined.select(
        "pair", "country_code",
        F.size("years").cast("int").alias("years_present"),
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.array_sort(F.array_except(F.sequence(F.lit(lo), F.lit(hi)), F.col("years")))
        .alias("missing_years"))


def deaths_linear_trend(release: Release) -> DataFrame:
    """Ordinary least-squares line of yearly total deaths on year, per pair and country."""
    yearly = (star_join(release).groupBy("pair", "country_code", "year")
              .agg(F.sum("total_deaths").cast("double").alias("deaths")))
    fit = yearly.groupBy("pair", "country_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.expr("regr_slope(deaths, year)").alias("slope"),
        F.expr("regr_intercept(deaths, year)").alias("intercept"))
    return (fit.filter(F.col("n_years") >= 2)
            .withColumn("fitted_2024", F.col("intercept") + F.col("slope") * F.lit(2024.0)))


def warehouse_views(release: Release, pairs: Sequence[str] = rules.PAIRS) -> DataFrame:
    """Register the eight warehouse tables by name and report their row counts."""
    spark = release.spark
    names = release.register_views(pairs)
    counts = None
    for name in names:
        df = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = df if counts is None else counts.unionByName(df)
    return counts


def pair_ranking(release: Release, k: int | None = None,
                 populations: Mapping[str, int] = rules.FIXED_POPULATION) -> DataFrame:
    """Countries ranked by attributable deaths per million, for every pair and year.

    Equal figures share a rank, and ranks above ``k`` are left out.  A window
    holds the countries of one pair and year, four at most.
    """
    sums = star_join(release).groupBy("pair", "year", "country_code", "country_name").agg(
        F.sum("attributable_deaths").cast(DEC_SUM).alias("attributable_deaths"))
    joined = sums.join(F.broadcast(population_table(release, populations)), "country_code")
    per_million = F.col("attributable_deaths") * F.lit(1000000) / F.col("population").cast(T.DecimalType(20, 0))
    ranked = joined.withColumn("per_million", per_million).withColumn(
        "rank", F.rank().over(Window.partitionBy("pair", "year").orderBy(F.col("per_million").desc_nulls_last())))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return (ranked.select("pair", "year", "rank", "country_name", "attributable_deaths",
                          F.round("per_million", 0).cast(T.DecimalType(38, 0)).alias("deaths_per_million"))
            .orderBy(*_asc("pair", "year", "rank", "country_name")))


# Each named report with its columns of total deaths.
REPORTS = {
    "country_year_summary": (country_year_summary, [f"total_{name}" for name in rules.PAIR_SHORT_NAMES.values()]),
    "verification_matrix": (verification_matrix, list(rules.PAIR_MATRIX_NAMES.values())),
    "country_trend": (country_trend, ["deaths"]),
    "cell_detail": (cell_detail, ["total_deaths"]),
    "trend_by_country": (trend_by_country, ["deaths"]),
    "risk_comparison": (risk_comparison, list(rules.PAIR_MATRIX_NAMES.values())),
    "sex_breakdown": (sex_breakdown, ["total_deaths"]),
    "per_capita": (per_capita, ["deaths"]),
    "attributable_share": (attributable_share, ["total_deaths"]),
    "load_audit": (load_audit, []),
}


def run_reports(spark: SparkSession, location: str, out_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Run reports over the warehouse at ``location`` alone, and keep each one's rows in ``out_dir/<report>``.

    Returns a line for each report: its rows, and the sum of its columns of total
    deaths (null for a report without such columns).  Fails, naming the location,
    where no load has been published.
    """
    names = list(REPORTS) if names is None else list(names)
    unknown = sorted(set(names) - set(REPORTS))
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    release = Warehouse(spark, location).current()
    if release is None:
        raise FileNotFoundError(f"no complete warehouse in {location}")
    # Reports have a row for each country and year at most, so one file keeps their order.
    found = {name: REPORTS[name][0](release) for name in names}
    run_jobs([lambda name=name, rows=rows: rows.coalesce(1).write.parquet(f"{out_dir}/{name}") for name, rows in found.items()])
    lines = spark.createDataFrame([], "report string, row_count long, total_deaths decimal(38,2)")
    for name, rows in found.items():
        totals = [F.coalesce(F.sum(F.col(c).cast(T.DecimalType(25, 2))), F.lit(0)) for c in REPORTS[name][1]]
        total = functools.reduce(operator.add, totals) if totals else F.lit(None)
        lines = lines.unionByName(spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count"), total.cast(T.DecimalType(38, 2)).alias("total_deaths")))
    return lines
