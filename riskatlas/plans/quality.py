"""Source diagnostics: duplicates, conflicting rates, profiles and sketches.

Each diagnostic is one aggregate per table.  Distinct counts use
``count(DISTINCT struct(...))`` so that rows with NULL fields still count
as values, and sketches (HyperLogLog++, quantile summaries) merge partial
results, so a hot key never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.operators import filters
from riskatlas.plans import attribution as A
from riskatlas.plans.attribution import (harmonise_sex_text, keep_last_rates,
                                        keep_last_year_codes, population_total, registry_kept)


def duplicate_ids(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """Ids that occur more than once, with the number of copies."""
    return (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(id_col).alias("id"), "copies"))


def duplicate_source_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows delivered more than once, by table and row id."""
    out = None
    for name, df in tables.items():
        part = duplicate_ids(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def conflicting_rates(rates: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Rate cells written more than once with different values, and the winning rate.

    Rates are zero-filled first, so ``max_by`` (a hash aggregate) sees no NULL.
    """
    rows = harmonise_sex_text(rates, years).withColumn("rate", codes.measure_or_zero("rate"))
    cells = rows.groupBy("table_name", "sex_code", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.max_by("rate", "line_no").alias("winning_rate"))
    return cells.filter((F.col("rows") >= 2) & (F.col("min_rate") < F.col("max_rate")))


def population_rate_check(rates: DataFrame, population: DataFrame,
                          tables: Mapping[str, tuple[str, float]] = rules.RATE_TABLES,
                          years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Last rate per pair, sex and year beside the population used to convert it."""
    last = keep_last_rates(rates, years, list(tables))
    pop = population_total(population, years)
    joined = last.join(F.broadcast(pop), ["sex_code", "year"], "left")
    return joined.select(
        codes.lookup("table_name", {t: p for t, (p, _) in tables.items()}).alias("pair"),
        "sex_code", "year", "rate", "population",
        F.coalesce(F.col("population") > 0, F.lit(False)).alias("has_population"))


def exposure_totals(exposure: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Exposure prevalence summed per table, sex and year over all ages and countries."""
    rows = harmonise_sex_text(exposure, years)
    return rows.groupBy("table_name", "sex_code", "year").agg(
        F.sum(codes.measure_or_zero("value")).alias("total"))


def factor_totals(factors: DataFrame, genders: Sequence[int] = (1, 2)) -> DataFrame:
    """Positive risk factor percentages summed per year code, gender and factor."""
    rows = factors.filter(F.col("gender_id").isin(list(genders)) & (F.col("value_pct") > 0))
    return rows.groupBy("year_id", "gender_id", "faktor_id").agg(
        F.sum("value_pct").alias("total_pct"))


# Measures and year columns of each profiled table; None means no year column.
PROFILE_COLUMNS = {
    "cause_deaths": ("value", "year"),
    "risk_deaths": ("value", "year"),
    "death_rates": ("rate", "year"),
    "population_counts": ("value", "year"),
    "exposure_values": ("value", "year"),
    "registry_deaths": ("death_cases", None),
    "factor_shares": ("value_pct", None),
    "labelled_estimates": ("val", "year"),
}


def profile_table(df: DataFrame, table_name: str, measure: str, year: str | None,
                  years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Rows, NULL and negative measures, out-of-window years and repeated rows of one table."""
    # Rows with one id are copies of each other, so the ids alone tell the repeated rows.
    row = ["id"] if "id" in df.columns else [c for c in df.columns if c != "line_no"]
    distinct = F.count_distinct(F.struct(*row))
    lo, hi = years
    if year is None:
        outside = F.lit(None).cast("long")
    else:
        outside = F.count_if((F.col(year).isNull() | ~F.col(year).between(lo, hi)))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(measure).isNull()).alias("null_measure"),
        F.count_if(F.col(measure) < 0).alias("negative_measure"),
        outside.alias("outside_window"),
        (F.count(F.lit(1)) - distinct).alias("repeated"))


def source_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One profile row per source table."""
    out = None
    for name, df in tables.items():
        measure, year = PROFILE_COLUMNS[name]
        part = profile_table(df, name, measure, year)
        out = part if out is None else out.unionByName(part)
    return out


def approx_cells_per_cause(risk_deaths: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (risk, sex, age, year) cells per cause, and exact row counts.

    HyperLogLog++ sketches are merged across tasks; a struct key counts NULL
    fields as values.  ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    cell = F.struct("risk_id", "sex_id", "age_id", "year")
    return risk_deaths.groupBy("cause_id").agg(
        F.approx_count_distinct(cell, rsd).alias("cells"),
        F.count(F.lit(1)).alias("rows"))


def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL rates per rate table.

    The quantile summaries have rank error of at most ``1/accuracy`` of the
    count, far inside 1%.
    """
    q = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    return (rates.groupBy("table_name")
            .agg(F.count("rate").alias("n"), q.alias("q"))
            .select("table_name", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


# --- Cross-source insights ---------------------------------------------------------------

def cause_contribution(cause_join: DataFrame) -> DataFrame:
    """Each cause's share of its pair's matched totals and attributable deaths per year.

    Input is the per-cause join of the coded source.  The window runs over
    cells already summed per pair, cause and year, a bounded set.
    """
    per_cause = cause_join.groupBy("pair", "cause_id", "year").agg(
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("attributable_deaths").alias("attributable_deaths"))
    w = Window.partitionBy("pair", "year")
    pair_total = F.sum("total_deaths").over(w)
    pair_attr = F.sum("attributable_deaths").over(w)
    return per_cause.select(
        "pair", "cause_id", "year", "total_deaths", "attributable_deaths",
        (F.col("total_deaths") / F.when(pair_total != 0, pair_total)).alias("total_share"),
        (F.col("attributable_deaths") / F.when(pair_attr != 0, pair_attr)).alias("attributable_share"))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """How many canonical records the load rejects, per pair and reason."""
    return rejects.groupBy("pair", "reason").agg(F.count(F.lit(1)).alias("rows"))


def source_consistency(from_tables: DataFrame, from_dumps: DataFrame) -> DataFrame:
    """Canonical records from the delivered tables beside those parsed from the raw dumps.

    A full outer join on the record key: a cell only one path produces
    shows NULL on the other side.  Both inputs are aggregated cells.
    """
    keys = ["pair", "country_code", "sex_code", "age_group_code", "year"]
    t = from_tables.select(*keys, F.col("total_deaths").alias("table_total"),
                           F.col("attributable_deaths").alias("table_attributable"))
    d = from_dumps.select(*keys, F.col("total_deaths").alias("dump_total"),
                          F.col("attributable_deaths").alias("dump_attributable"))
    joined = t.join(d, keys, "full")
    return joined.withColumn("total_difference",
                             F.coalesce("dump_total", F.lit(0.0)) - F.coalesce("table_total", F.lit(0.0)))


def exposure_vs_attribution(exposure: DataFrame, attributed: DataFrame,
                            pairs: Mapping[str, str] = rules.EXPOSURE_PAIRS) -> DataFrame:
    """Source B exposure prevalence beside the attributable deaths of the same pair.

    ``attributed`` is the rates attribution (one row per pair, sex and
    year); pairs without an exposure table show NULL exposure.
    """
    totals = exposure_totals(exposure).filter(F.col("table_name").isin(list(pairs)))
    totals = totals.select(codes.lookup("table_name", pairs).alias("pair"), "sex_code", "year",
                           F.col("total").alias("exposure_total"))
    return (attributed.join(totals, ["pair", "sex_code", "year"], "left")
            .select("pair", "sex_code", "year", "exposure_total", "total_deaths",
                    "attributable_deaths"))


def registry_region_profile(registry: DataFrame, year_codes: DataFrame,
                            diseases: Mapping[int, tuple[str, float]] = rules.REGISTRY_DISEASES,
                            years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Per region, gender and disease of the registry: deaths and share of the national sum.

    The same rows as the source C attribution (male and female, positive
    counts, listed diseases, known years in the window), kept per region.
    The share's window runs over one (year, gender, disease) group of
    regions at a time, a bounded set after the aggregate.
    """
    rows = registry_kept(registry).filter(F.col("disease_id").isin(list(diseases)))
    per_region = rows.groupBy("year_id", "gender_id", "disease_id", "region_id").agg(
        F.sum("death_cases").alias("deaths"))
    joined = per_region.join(keep_last_year_codes(year_codes), "year_id")
    joined = joined.filter(F.col("year").between(*years))
    national = F.sum("deaths").over(Window.partitionBy("year", "gender_id", "disease_id"))
    return joined.select("year", "gender_id", "disease_id", "region_id", "deaths",
                         (F.col("deaths") / national).alias("share"))


def implied_fraction_trend(star: DataFrame) -> DataFrame:
    """Per pair, country and year: both sums, attributable / total, and its change.

    A source with a fixed fraction shows a flat line; estimated sources move.
    ``star`` is the star join of the loaded facts; the year-over-year window
    runs per pair and country over at most the dimension's years.
    """
    yearly = star.groupBy("pair", "country_code", "year").agg(
        F.sum("total_deaths").cast("double").alias("total_deaths"),
        F.sum("attributable_deaths").cast("double").alias("attributable_deaths"))
    fraction = F.col("attributable_deaths") / F.when(F.col("total_deaths") != 0, F.col("total_deaths"))
    w = Window.partitionBy("pair", "country_code").orderBy("year")
    return (yearly.withColumn("fraction", fraction)
            .withColumn("change", F.when(F.lag("year").over(w) == F.col("year") - 1,
                                         F.col("fraction") - F.lag("fraction").over(w))))


def age_band_share(star: DataFrame, all_band: str = rules.AGE_ALL) -> DataFrame:
    """Each age band's share of a cell's total and attributable deaths.

    Cells are pair, country, sex and year; the all-ages band is left out so
    that shares are not counted twice.  The window runs over at most the
    four bands of one cell.
    """
    banded = (star.filter(F.col("age_group_code") != all_band)
              .groupBy("pair", "country_code", "sex_code", "year", "age_group_code")
              .agg(F.sum("total_deaths").cast("decimal(25,2)").alias("total_deaths"),
                   F.sum("attributable_deaths").cast("decimal(25,2)").alias("attributable_deaths")))
    cell = Window.partitionBy("pair", "country_code", "sex_code", "year")
    cell_total = F.sum("total_deaths").over(cell).cast("double")
    cell_attr = F.sum("attributable_deaths").over(cell).cast("double")
    return banded.select(
        "pair", "country_code", "sex_code", "year", "age_group_code", "total_deaths",
        "attributable_deaths",
        (F.col("total_deaths").cast("double") / F.when(cell_total != 0, cell_total)).alias("total_share"),
        (F.col("attributable_deaths").cast("double") / F.when(cell_attr != 0, cell_attr))
        .alias("attributable_share"))


def fraction_outliers(star: DataFrame) -> DataFrame:
    """Per pair and year, each country's attributable fraction against the countries' median.

    ``deviation`` is the country's fraction minus the median of the pair's
    country fractions that year; the countries farthest from it are the
    sources to review.
    """
    yearly = star.groupBy("pair", "year", "country_code").agg(
        F.sum("total_deaths").cast("double").alias("t"),
        F.sum("attributable_deaths").cast("double").alias("a"))
    fractions = yearly.select("pair", "year", "country_code",
                              (F.col("a") / F.when(F.col("t") != 0, F.col("t"))).alias("fraction"))
    medians = fractions.groupBy("pair", "year").agg(F.median("fraction").alias("median_fraction"))
    return (fractions.join(medians, ["pair", "year"])
            .withColumn("deviation", F.col("fraction") - F.col("median_fraction")))


# Tables with a year column, their measure and the window their job uses.
LATE_ROW_TABLES = {
    "cause_deaths": ("value", rules.CODED_YEARS),
    "risk_deaths": ("value", rules.CODED_YEARS),
    "death_rates": ("rate", rules.DEFAULT_YEARS),
    "population_counts": ("value", rules.DEFAULT_YEARS),
    "exposure_values": ("value", rules.DEFAULT_YEARS),
    "labelled_estimates": ("val", rules.DEFAULT_YEARS),
}


def late_row_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows outside each table's load window, per table and year, with their measure sum.

    Sizes what the windows leave out; NULL measures count 0 in the sum.
    """
    out = None
    for name, df in tables.items():
        measure, (lo, hi) = LATE_ROW_TABLES[name]
        part = (df.filter(~F.col("year").between(lo, hi))
                .groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum(codes.measure_or_zero(measure)).alias("measure_total"))
                .select(F.lit(name).alias("table_name"), "year", "rows", "measure_total"))
        out = part if out is None else out.unionByName(part)
    return out


def sex_gap_trend(star: DataFrame) -> DataFrame:
    """Male and female attributable deaths per pair, country and year, with gap and ratio.

    Only cells with both sexes appear; the ratio is NULL when the female sum is 0.
    """
    yearly = star.filter(F.col("sex_code").isin("M", "F")).groupBy("pair", "country_code", "year").agg(
        F.sum(F.when(F.col("sex_code") == "M", F.col("attributable_deaths"))).cast("decimal(25,2)")
        .alias("male_attributable"),
        F.sum(F.when(F.col("sex_code") == "F", F.col("attributable_deaths"))).cast("decimal(25,2)")
        .alias("female_attributable"))
    both = yearly.filter(F.col("male_attributable").isNotNull() & F.col("female_attributable").isNotNull())
    return both.select(
        "pair", "country_code", "year", "male_attributable", "female_attributable",
        (F.col("male_attributable") - F.col("female_attributable")).cast("decimal(26,2)").alias("gap"),
        (F.col("male_attributable").cast("double")
         / F.when(F.col("female_attributable") != 0, F.col("female_attributable").cast("double")))
        .alias("ratio"))


# Dump table -> (delivered table, rows of it that the dump table corresponds to).
DUMP_TABLE_COUNTERPARTS = {
    "fact_disease": ("cause_deaths", None),
    "fact_disease_risk": ("risk_deaths", None),
    "population": ("population_counts", None),
    **{t: ("death_rates", t) for t in rules.RATE_TABLES},
    "lm_tobaco": ("exposure_values", "lm_tobaco"),
    "disease_data": ("registry_deaths", None),
    "faktor_data": ("factor_shares", None),
    "rok": ("year_codes", None),
}


def _rows_by_year(rows: DataFrame, year_codes: DataFrame, count: str) -> DataFrame:
    """Rows per year; a table with year codes is counted by code first, then each code gets its year."""
    if "year" in rows.columns:
        return rows.groupBy("year").agg(F.count(F.lit(1)).alias(count))
    by_code = rows.groupBy(F.expr("try_cast(year_id as int)").alias("year_id")).agg(F.count(F.lit(1)).alias(count))
    return by_code.join(year_codes, "year_id", "left").groupBy("year").agg(F.sum(count).alias(count))


def dump_vs_table_rows(dump_tables: Mapping[str, DataFrame],
                       delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Per dump table and year, full-width tuples in the dumps beside rows in the delivered table.

    ``dump_tables`` are the typed tables of an ingest, ``delivered`` the
    delivered tables by name.  A year only one side has shows NULL on the
    other, so losses and additions of the delivery are visible per year.  Rows
    without a known year are counted under a NULL year.
    """
    year_codes = A.keep_last_year_codes(delivered["year_codes"])
    out = None
    for name, (table, table_name) in DUMP_TABLE_COUNTERPARTS.items():
        rows = delivered[table]
        if table_name is not None:
            rows = rows.filter(F.col("table_name") == table_name)
        both = _rows_by_year(dump_tables[name], year_codes, "dump_rows").unionByName(
            _rows_by_year(rows, year_codes, "table_rows"), allowMissingColumns=True)
        part = (both.groupBy("year").agg(F.sum("dump_rows").alias("dump_rows"), F.sum("table_rows").alias("table_rows"))
                .select(F.lit(name).alias("dump_table"), F.lit(table).alias("table_name"), "year",
                        "dump_rows", "table_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def _expected_codes() -> dict[tuple[str, str], list[str]]:
    """Per (pair, country): the codes that feed the pair in that country's source."""
    out: dict[tuple[str, str], list[str]] = {}
    for pair, (_, causes) in rules.CODED_PAIRS.items():
        out[(pair, rules.COUNTRY_USA)] = sorted(causes)
    for table, (pair, _) in rules.RATE_TABLES.items():
        out.setdefault((pair, rules.COUNTRY_DEU), []).append(table)
    for disease, (pair, _) in rules.REGISTRY_DISEASES.items():
        out.setdefault((pair, rules.COUNTRY_SWE), []).append(str(disease))
    for pair, (_, causes) in rules.LABELLED_PAIRS.items():
        out[(pair, rules.COUNTRY_CHE)] = sorted(causes)
    return out


def cause_coverage(sources) -> DataFrame:
    """Which of each pair's causes (or disease codes, or rate tables) appear per source and year.

    A code is present in a year when at least one row that the source's
    attribution would use carries it (the driving side: attributable rows
    for the coded source, totals for the labelled one).  The year grid is a
    literal relation of the configured pairs, countries and window years, so
    years where nothing arrived still show every code as missing.
    """
    spark = sources.spark
    coded = (filters.route_coded_pairs(A.harmonise_coded(sources.risk_deaths))
             .select("pair", F.lit(rules.COUNTRY_USA).alias("country_code"), "year",
                     F.col("cause_id").alias("code")))
    rates = (A.kept_rates(sources.death_rates, tables=list(rules.RATE_TABLES))
             .select(codes.lookup("table_name", {t: p for t, (p, _) in rules.RATE_TABLES.items()})
                     .alias("pair"), F.lit(rules.COUNTRY_DEU).alias("country_code"), "year",
                     F.col("table_name").alias("code")))
    registry = (A.registry_kept(sources.registry_deaths)
                .filter(F.col("disease_id").isin(list(rules.REGISTRY_DISEASES)))
                .join(A.keep_last_year_codes(sources.year_codes), "year_id")
                .select(codes.lookup("disease_id", {d: p for d, (p, _) in rules.REGISTRY_DISEASES.items()})
                        .alias("pair"), F.lit(rules.COUNTRY_SWE).alias("country_code"), "year",
                        F.col("disease_id").cast("string").alias("code")))
    by_cause = {c: p for p, (_, cs) in rules.LABELLED_PAIRS.items() for c in cs}
    labelled = (A.labelled_rows(sources.labelled_estimates, rules.LABELLED_TOTALS_FILE)
                .filter(F.col("cause_name").isin(list(by_cause)))
                .select(codes.lookup("cause_name", by_cause).alias("pair"),
                        F.lit(rules.COUNTRY_CHE).alias("country_code"), "year",
                        F.col("cause_name").alias("code")))
    present = (coded.unionByName(rates).unionByName(registry).unionByName(labelled)
               .groupBy("pair", "country_code", "year")
               .agg(F.array_sort(F.collect_set("code")).alias("present_codes")))
    grid_rows = []
    for (pair, country), expected in _expected_codes().items():
        lo, hi = rules.CODED_YEARS if country == rules.COUNTRY_USA else rules.DEFAULT_YEARS
        grid_rows += [(pair, country, year, sorted(expected)) for year in range(lo, hi + 1)]
    grid = spark.createDataFrame(grid_rows, "pair string, country_code string, year int, "
                                            "expected_codes array<string>")
    joined = grid.join(present, ["pair", "country_code", "year"], "left").withColumn(
        "present_codes", F.coalesce("present_codes", F.array().cast("array<string>")))
    return joined.select("pair", "country_code", "year", "expected_codes", "present_codes",
                         F.array_sort(F.array_except("expected_codes", "present_codes"))
                         .alias("missing_codes"))


def fraction_sensitivity(star: DataFrame, step: float = 0.05) -> DataFrame:
    """Attributable deaths per pair, country and year if the attributable fraction moved by ``step``.

    The fraction is the one the facts imply (attributable / total, fixed for
    some sources, estimated for others); ``low`` and ``high`` apply it minus
    and plus ``step``, kept within 0 and 1, to the same total.  Shows how
    much the reports rest on the fractions.
    """
    yearly = star.groupBy("pair", "country_code", "year").agg(
        F.sum("total_deaths").cast("double").alias("total_deaths"),
        F.sum("attributable_deaths").cast("double").alias("attributable_deaths"))
    fraction = F.col("attributable_deaths") / F.when(F.col("total_deaths") != 0, F.col("total_deaths"))
    within = lambda x: F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
    low, high = within(fraction - step), within(fraction + step)
    return yearly.select("pair", "country_code", "year", "total_deaths", "attributable_deaths",
                         fraction.alias("fraction"),
                         (F.col("total_deaths") * low).alias("attributable_low"),
                         (F.col("total_deaths") * high).alias("attributable_high"))


def population_coverage(population: DataFrame, national: str = rules.COUNTRY_DEU,
                        years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """What the summed population of source B is made of, per sex and year.

    The rate conversion sums every kept row, national and regional codes,
    age ranges and totals alike; this splits the rows and the population by
    those kinds so double counting in the denominator is visible.
    """
    rows = harmonise_sex_text(population, years)
    value = codes.measure_or_zero("value")
    is_national = F.col("country") == national
    age = F.upper(codes.strip(F.col("age_group")))
    is_total = age == "TOTAL"
    is_range = codes.age_from_range_text("age_group").isNotNull()
    return rows.groupBy("sex_code", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(is_national.cast("long")).alias("national_rows"),
        F.sum((~is_national).cast("long")).alias("regional_rows"),
        F.sum(F.coalesce(is_total, F.lit(False)).cast("long")).alias("total_age_rows"),
        F.sum(is_range.cast("long")).alias("range_age_rows"),
        F.sum(value).alias("population"),
        F.sum(F.when(is_national, value).otherwise(F.lit(0.0))).alias("national_population"))
