"""Audits of loaded facts: where they come from, what they count twice, and how they compare with other figures."""

from __future__ import annotations

from collections.abc import Sequence
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.functions.codes import round_half_away
from riskatlas.operators import filters
from riskatlas.operators.aggregates import keep_last_value
from riskatlas.plans import attribution as A
from riskatlas.plans.reports import star_facts
from riskatlas.plans.warehouse import Release, resolve_keys

FACT = ("pair", "country_code", "sex_code", "age_group_code", "year")
CELL = ("sex_code", "age_group_code", "year")


# --- Lineage -----------------------------------------------------------------------------------

def _counted(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows and the sum of their values per key, NULL as 0: one aggregate, made partly before the exchange."""
    return rows.groupBy(*keys).agg(F.count("*").alias("rows_used"),
                                   F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("value_sum"))


def _traced(counted: DataFrame, country: str, source: str) -> DataFrame:
    """Counts of one source, added up to facts."""
    if "age_group_code" not in counted.columns:
        counted = counted.withColumn("age_group_code", F.lit(rules.AGE_ALL))
    return counted.withColumns({"country_code": F.lit(country), "source": F.lit(source)}).groupBy(*FACT, "source").agg(
        F.sum("rows_used").alias("rows_used"), F.sum("value_sum").alias("value_sum"))


def coded_lineage(cause_deaths: DataFrame, risk_deaths: DataFrame) -> DataFrame:
    """Attributable rows of each fact, and the total rows of those causes that have any in its cell."""
    attributable = _counted(filters.route_coded_pairs(A.harmonise_coded(risk_deaths)), ("pair", "cause_id", *CELL), "value")
    totals = _counted(A.harmonise_coded(cause_deaths).where(F.col("cause_id").isin(filters.coded_causes(rules.CODED_PAIRS))),
                      ("cause_id", *CELL), "value")
    matched = attributable.select("pair", "cause_id", *CELL).join(totals, ["cause_id", *CELL])
    return _traced(attributable, rules.COUNTRY_USA, "risk_deaths").unionByName(
        _traced(matched, rules.COUNTRY_USA, "cause_deaths"))


def rates_lineage(death_rates: DataFrame, population: DataFrame) -> DataFrame:
    """The winning rate of each fact, and the population rows of its sex and year."""
    tables = {table: pair for table, (pair, _) in rules.RATE_TABLES.items()}
    winners = A.keep_last_rates(death_rates, tables=list(tables)).select(
        codes.lookup("table_name", tables).alias("pair"), "sex_code", "year",
        F.lit(1).cast("long").alias("rows_used"), F.col("rate").alias("value_sum"))
    people = _counted(A.harmonise_sex_text(population), ("sex_code", "year"), "value")
    matched = winners.select("pair", "sex_code", "year").join(people, ["sex_code", "year"])
    return _traced(winners, rules.COUNTRY_DEU, "death_rates").unionByName(
        _traced(matched, rules.COUNTRY_DEU, "population_counts"))


def registry_lineage(registry: DataFrame, year_codes: DataFrame) -> DataFrame:
    """The registry rows of each fact, over all regions."""
    diseases = {disease: pair for disease, (pair, _) in rules.REGISTRY_DISEASES.items()}
    rows = A.registry_kept(registry).where(F.col("disease_id").isin(list(diseases)))
    counted = A.year_lookup_join(_counted(rows, ("year_id", "gender_id", "disease_id"), "death_cases"),
                                 A.keep_last_year_codes(year_codes))
    return _traced(filters.year_window(counted, rules.DEFAULT_YEARS).withColumns({
        "pair": codes.lookup("disease_id", diseases), "sex_code": codes.lookup("gender_id", {1: "M", 2: "F"})}),
        rules.COUNTRY_SWE, "registry_deaths")


def labelled_lineage(labelled: DataFrame) -> DataFrame:
    """The rows of both extracts behind each fact."""
    totals, attributable = (_traced(_counted(A.labelled_pair_rows(labelled, which), A.CELL_KEYS, "val"), rules.COUNTRY_CHE, name)
                            for which, name in ((False, rules.LABELLED_TOTALS_FILE), (True, rules.LABELLED_ATTRIBUTABLE_FILE)))
    return totals.unionByName(attributable)


def fact_lineage(release: Release, sources) -> DataFrame:
    """Per loaded fact and source with a row behind it: how many source rows it rests on, and their sum.

    The rows are those that the country's attribution takes, repeated rows each.
    Counts and sums are made per cell, as the facts are, so only cells are joined.
    """
    traced = A.union_sources(coded_lineage(sources.cause_deaths, sources.risk_deaths),
                             rates_lineage(sources.death_rates, sources.population_counts),
                             registry_lineage(sources.registry_deaths, sources.year_codes),
                             labelled_lineage(sources.labelled_estimates))
    return traced.join(star_facts(release).select(*FACT), list(FACT), "left_semi").select(
        *FACT, "source", "rows_used", "value_sum")


# --- Double counting ---------------------------------------------------------------------------

def _first_lines(df: DataFrame) -> DataFrame:
    """Of rows that differ in nothing but ``line_no``, the first."""
    return df.groupBy(*[c for c in df.columns if c != "line_no"]).agg(F.min("line_no").alias("line_no"))


def counted_once(sources, location: str) -> SimpleNamespace:
    """The source tables without repeated rows and without groups that others contain."""
    population, labelled = sources.population_counts, sources.labelled_estimates
    of_one_sex = F.col("sex_id").isin(*rules.ONCE_SEX_IDS)
    overlapping = F.coalesce(F.col("age_group").isin(*rules.OVERLAPPING_POPULATION_AGES), F.lit(False))
    return SimpleNamespace(
        cause_deaths=sources.cause_deaths.where(of_one_sex).distinct(),
        risk_deaths=sources.risk_deaths.where(of_one_sex).distinct(),
        death_rates=_first_lines(sources.death_rates),
        population_counts=_first_lines(population.where((F.col("country") == rules.ONCE_POPULATION_COUNTRY) & ~overlapping)),
        registry_deaths=sources.registry_deaths.distinct(),
        year_codes=sources.year_codes.distinct(),
        labelled_estimates=labelled.where(
            (F.col("location_name") == location) & ~F.col("cause_name").isin(*rules.CONTAINED_CAUSES)
            & F.col("age_name").isin(*rules.ONCE_AGES)).distinct())


def double_count_audit(release: Release, sources, location: str) -> DataFrame:
    """Per pair, country and year: deaths as loaded, and as loaded from :func:`counted_once` by the same rules."""
    keys = ["pair", "country_code", "year"]

    def summed(facts: DataFrame, suffix: str) -> DataFrame:
        return facts.groupBy(*keys).agg(*[F.sum(f"{m}_deaths").cast("decimal(25,2)").alias(f"{m}_{suffix}")
                                          for m in ("total", "attributable")])

    dims = release.dims()
    records = resolve_keys(A.all_sources(counted_once(sources, location)), dims)
    once = (records.join(F.broadcast(dims["dim_country"]), "country_id").join(F.broadcast(dims["dim_year"]), "year_id")
            .select(*keys, *[round_half_away(f"{m}_deaths").alias(f"{m}_deaths") for m in ("total", "attributable")]))
    none = F.lit(0).cast("decimal(25,2)")
    return summed(star_facts(release), "deaths").join(summed(once, "once"), keys, "left").select(
        *keys, "total_deaths", F.coalesce("total_once", none).alias("total_once"),
        "attributable_deaths", F.coalesce("attributable_once", none).alias("attributable_once"))


# --- Comparisons -------------------------------------------------------------------------------

def borrowed_fractions(release: Release, fixed: Sequence[str] = (rules.COUNTRY_DEU, rules.COUNTRY_SWE)) -> DataFrame:
    """Facts of the ``fixed``-fraction countries with the fraction that all others show for the same pair, sex and year.

    The others' facts for all ages are left out, as their age bands hold them already.
    """
    facts = star_facts(release)
    keys = ["pair", "sex_code", "year"]
    is_fixed = F.col("country_code").isin(*fixed)
    shown = facts.where(~is_fixed & (F.col("age_group_code") != rules.AGE_ALL)).groupBy(*keys).agg(
        F.sum("total_deaths").cast("double").alias("total"), F.sum("attributable_deaths").cast("double").alias("attributable"))
    fraction = F.when(F.col("total") != 0, F.col("attributable") / F.col("total"))
    return facts.where(is_fixed).join(shown.select(*keys, fraction.alias("borrowed_fraction")), keys, "left").select(
        "pair", "country_code", "sex_code", "year", "total_deaths", "attributable_deaths", "borrowed_fraction",
        (F.col("total_deaths").cast("double") * F.col("borrowed_fraction")).alias("borrowed_deaths"))


def official_figures_check(release: Release, ranges: Sequence[tuple] = rules.OFFICIAL_RANGES) -> DataFrame:
    """One row per official range: the loaded attributable deaths and whether they lie below, within or above it."""
    listed = release.spark.createDataFrame(list(ranges), "country_code string, pair string, year int, low long, high long")
    keys = ["country_code", "pair", "year"]
    sums = star_facts(release).groupBy(*keys).agg(F.sum("attributable_deaths").cast("decimal(25,2)").alias("attributable_deaths"))
    deaths = F.col("attributable_deaths")
    verdict = (F.when(deaths.isNull(), "missing").when(deaths < F.col("low"), "below")
               .when(deaths > F.col("high"), "above").otherwise("within"))
    return listed.join(sums, keys, "left").select(*keys, "low", "high", "attributable_deaths", verdict.alias("verdict"))


def risk_disease_correlation(exposure: DataFrame, death_rates: DataFrame) -> DataFrame:
    """Pearson's coefficient of exposure and death rate over countries and years, per pair and sex.

    Exposure is the mean over all ages, the rate the last one in file order.  It is
    null with fewer than three points or where either figure never varies.
    """
    keys = ["pair", "country", "sex_code", "year"]
    pair_of = {table: pair for table, (pair, _) in rules.RATE_TABLES.items() if pair in rules.EXPOSURE_PAIRS.values()}
    exposed = (A.harmonise_sex_text(exposure.where("value IS NOT NULL"))
               .withColumn("pair", codes.lookup("table_name", rules.EXPOSURE_PAIRS)).where("pair IS NOT NULL")
               .groupBy(*keys).agg(F.avg("value").alias("exposure")))
    rates = (A.harmonise_sex_text(death_rates.where("rate IS NOT NULL"))
             .withColumn("pair", codes.lookup("table_name", pair_of)).where("pair IS NOT NULL"))
    points = exposed.join(keep_last_value(rates, keys, "line_no", "rate"), keys)
    varies = (F.min("exposure") < F.max("exposure")) & (F.min("rate") < F.max("rate"))
    return points.groupBy("pair", "sex_code").agg(
        F.count("*").alias("points"), F.when((F.count("*") >= 3) & varies, F.corr("exposure", "rate")).alias("correlation"))
