"""The four source attributions, each ending in canonical pair records.

Canonical record: ``pair, country_code, sex_code, age_group_code, year,
total_deaths, attributable_deaths`` (doubles; rounding happens once, at load).

Plan shape, the same for every source: a Parquet scan with the window, code
and routing predicates pushed into it, a harmonising projection (pure column
expressions), and a partial + final hash aggregate down to one row per cell.
The cell grain is bounded by the code domains (pairs x sexes x bands x
years), so every join after the aggregation is between small tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.operators import filters
from riskatlas.operators.aggregates import keep_last, keep_last_value
from riskatlas.operators.joins import (attributable_left_join, bounded_broadcast_join,
                                       total_left_join)

CANONICAL_COLUMNS = ("pair", "country_code", "sex_code", "age_group_code", "year",
                     "total_deaths", "attributable_deaths")
CELL_KEYS = ("pair", "sex_code", "age_group_code", "year")


def to_canonical(df: DataFrame, country: str, age_group: str | None = None) -> DataFrame:
    """Add the constant country (and band, for sources without ages)."""
    if age_group is not None:
        df = df.withColumn("age_group_code", F.lit(age_group))
    return df.select(
        F.col("pair"), F.lit(country).alias("country_code"), F.col("sex_code"),
        F.col("age_group_code"), F.col("year").cast("int").alias("year"),
        F.col("total_deaths").cast("double").alias("total_deaths"),
        F.col("attributable_deaths").cast("double").alias("attributable_deaths"))


# --- Source A: coded totals and attributable deaths -------------------------------

def harmonise_coded(df: DataFrame, years: tuple[int, int] = rules.CODED_YEARS,
                    sex_map: Mapping[str, str] = rules.CODED_SEX,
                    age_map: Mapping[str, str] = rules.CODED_AGE) -> DataFrame:
    """Death counts in the window with mapped sex and age band; NULL value is 0.

    Rows whose sex or age code does not map are dropped.  All predicates are
    exact text comparisons on source columns and reach the Parquet scan.
    """
    kept = filters.measure_filter(df)
    kept = filters.year_window(kept, years)
    kept = kept.filter(F.col("sex_id").isin(list(sex_map)) & F.col("age_id").isin(list(age_map)))
    return (kept
            .withColumn("sex_code", codes.sex_from_code("sex_id", sex_map))
            .withColumn("age_group_code", codes.age_from_code("age_id", age_map))
            .withColumn("value", codes.measure_or_zero("value")))


def coded_total_cells(cause_deaths: DataFrame, causes: list[str] | None = None,
                      years: tuple[int, int] = rules.CODED_YEARS) -> DataFrame:
    """Total deaths per cause, sex, band and year (repeated rows count each time).

    ``causes`` restricts the scan to causes some pair uses; cells of other
    causes could never be matched by the attributable side.
    """
    rows = harmonise_coded(cause_deaths, years)
    if causes is not None:
        rows = rows.filter(F.col("cause_id").isin(causes))
    return (rows.groupBy("cause_id", "sex_code", "age_group_code", "year")
            .agg(F.sum("value").alias("total_deaths")))


def coded_attributable_cells(risk_deaths: DataFrame,
                             pairs: Mapping = rules.CODED_PAIRS,
                             years: tuple[int, int] = rules.CODED_YEARS) -> DataFrame:
    """Attributable deaths of routed rows per pair, cause, sex, band and year."""
    rows = filters.route_coded_pairs(harmonise_coded(risk_deaths, years), pairs)
    return (rows.groupBy("pair", "cause_id", "sex_code", "age_group_code", "year")
            .agg(F.sum("value").alias("attributable_deaths")))


def coded_cause_join(cause_deaths: DataFrame, risk_deaths: DataFrame,
                     pairs: Mapping = rules.CODED_PAIRS,
                     years: tuple[int, int] = rules.CODED_YEARS) -> DataFrame:
    """Each attributable cause cell with the total of the same cause, sex, band, year."""
    attr = coded_attributable_cells(risk_deaths, pairs, years)
    totals = coded_total_cells(cause_deaths, filters.coded_causes(pairs), years)
    joined = attributable_left_join(attr, totals, ["cause_id", "sex_code", "age_group_code", "year"])
    return joined.select("pair", "cause_id", "sex_code", "age_group_code", "year",
                         "total_deaths", "attributable_deaths")


def cause_rollup(joined: DataFrame) -> DataFrame:
    """Sum both measures over each pair's causes."""
    return (joined.groupBy(*CELL_KEYS)
            .agg(F.sum("total_deaths").alias("total_deaths"),
                 F.sum("attributable_deaths").alias("attributable_deaths")))


def _pairs_of_cause(pairs: Mapping) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for pair, (_, causes) in pairs.items():
        for cause in causes:
            out.setdefault(cause, []).append(pair)
    return out


def coded_cell_parts(cause_deaths: DataFrame, risk_deaths: DataFrame,
                     pairs: Mapping = rules.CODED_PAIRS,
                     years: tuple[int, int] = rules.CODED_YEARS) -> DataFrame:
    """Totals and attributable rows of the coded source as one aggregate of cause cells.

    Total rows are routed to every pair that uses their cause, attributable
    rows to their (risk, cause) pair; one aggregate over the union then
    holds, per pair and cause cell, the total, the attributable sum and the
    number of attributable rows.  This is the attributable-driven join of
    the two cell sets done as a single shuffle, and it also works on
    streams, where totals may arrive after their attributable rows.
    """
    by_cause = _pairs_of_cause(pairs)
    cause_pairs = F.create_map(*[x for cause, ps in by_cause.items()
                                 for x in (F.lit(cause), F.array(*[F.lit(p) for p in ps]))])
    totals = (harmonise_coded(cause_deaths, years).filter(F.col("cause_id").isin(list(by_cause)))
              .select(F.explode(F.element_at(cause_pairs, F.col("cause_id"))).alias("pair"),
                      "cause_id", "sex_code", "age_group_code", "year",
                      F.col("value").alias("total_part"), F.lit(0.0).alias("attr_part"),
                      F.lit(0).cast("long").alias("attr_rows")))
    attrs = (filters.route_coded_pairs(harmonise_coded(risk_deaths, years), pairs)
             .select("pair", "cause_id", "sex_code", "age_group_code", "year",
                     F.lit(0.0).alias("total_part"), F.col("value").alias("attr_part"),
                     F.lit(1).cast("long").alias("attr_rows")))
    return (totals.unionByName(attrs)
            .groupBy("pair", "cause_id", "sex_code", "age_group_code", "year")
            .agg(F.sum("total_part").alias("total_deaths"),
                 F.sum("attr_part").alias("attributable_deaths"),
                 F.sum("attr_rows").alias("attr_rows")))


def coded_records_from_cells(cells: DataFrame, country: str = rules.COUNTRY_USA) -> DataFrame:
    """Canonical records from cause cells: cells with attributable rows, summed over causes."""
    return to_canonical(cause_rollup(cells.filter(F.col("attr_rows") > 0)), country)


def attribution_coded(cause_deaths: DataFrame, risk_deaths: DataFrame,
                      pairs: Mapping = rules.CODED_PAIRS,
                      years: tuple[int, int] = rules.CODED_YEARS,
                      country: str = rules.COUNTRY_USA) -> DataFrame:
    """Source A: coded totals and attributable deaths as canonical pair records.

    Totals attach per cause *before* causes are summed, with the
    attributable side driving: a cause without attributable rows adds
    nothing to the total, and a missing total counts 0.
    """
    return coded_records_from_cells(coded_cell_parts(cause_deaths, risk_deaths, pairs, years),
                                    country)


# --- Source B: rates per 100,000 and population ------------------------------------

def harmonise_sex_text(df: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS,
                       keep: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """Sex code from free text; keep the listed codes and the year window."""
    return (filters.year_window(df, years)
            .withColumn("sex_code", codes.sex_from_text("sex"))
            .filter(F.col("sex_code").isin(list(keep))))


def population_total(population: DataFrame,
                     years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Population per sex and year over all ages and all country or region codes."""
    rows = harmonise_sex_text(population, years)
    return (rows.groupBy("sex_code", "year")
            .agg(F.sum(codes.measure_or_zero("value")).alias("population")))


def kept_rates(rates: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS,
               tables: list[str] | None = None) -> DataFrame:
    """Rate rows with M/F sex in the window; NULL rate is 0."""
    if tables is not None:
        rates = rates.filter(F.col("table_name").isin(tables))
    return (harmonise_sex_text(rates, years)
            .withColumn("rate", codes.measure_or_zero("rate")))


def keep_last_rates(rates: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS,
                    tables: list[str] | None = None,
                    order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Per table, sex and year the rate written last in the file wins.

    ``order`` names the file-order columns, e.g. ``("line_no", "pos")`` for
    tuples of a multi-row statement.
    """
    rows = harmonise_sex_text(rates, years)
    if tables is not None:
        rows = rows.filter(F.col("table_name").isin(tables))
    # A NULL rate counts as 0 even when it wins, so zero-fill before resolving.
    rows = rows.withColumn("rate", codes.measure_or_zero("rate"))
    keys = ["table_name", "sex_code", "year"]
    if len(order) == 1:
        return keep_last_value(rows, keys, order[0], "rate")
    return keep_last(rows, keys, list(order), ["rate"])


def population_join(rate_rows: DataFrame, population: DataFrame) -> DataFrame:
    """Attach the population of the same sex and year; rates without one keep NULL.

    The population side has at most one row per kept sex and year of the
    window, so broadcasting it is bounded whatever the input size.
    """
    return bounded_broadcast_join(rate_rows, population, ["sex_code", "year"], "left")


def rate_to_count(rate_rows: DataFrame, population: DataFrame,
                  per: float = rules.RATE_PER) -> DataFrame:
    """Deaths = rate / per * population when population > 0, else 0."""
    joined = population_join(rate_rows, population)
    return joined.withColumn(
        "deaths",
        F.when(F.col("population") > 0, F.col("rate") / F.lit(per) * F.col("population"))
        .otherwise(F.lit(0.0)))


def attribution_from_rates(death_rates: DataFrame, population: DataFrame,
                           tables: Mapping[str, tuple[str, float]] = rules.RATE_TABLES,
                           years: tuple[int, int] = rules.DEFAULT_YEARS,
                           country: str = rules.COUNTRY_DEU,
                           order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Source B: last rate per table, sex and year times population, then a fixed fraction."""
    last = keep_last_rates(death_rates, years, list(tables), order)
    counted = rate_to_count(last, population_total(population, years))
    pair = codes.lookup("table_name", {t: p for t, (p, _) in tables.items()})
    fraction = codes.lookup("table_name", {t: f for t, (_, f) in tables.items()})
    out = (counted.withColumn("pair", pair)
           .withColumn("total_deaths", F.col("deaths"))
           .withColumn("attributable_deaths", F.col("deaths") * fraction))
    return to_canonical(out, country, rules.AGE_ALL)


# --- Source C: registry counts --------------------------------------------------------

def registry_kept(registry: DataFrame, genders: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Male and female registry rows with a positive death count."""
    return filters.positive_filter(
        filters.exclude_aggregate_members(registry, "gender_id", genders), "death_cases")


def region_rollup(registry: DataFrame, genders: tuple[int, ...] = (1, 2),
                  diseases: list | None = None) -> DataFrame:
    """Registry deaths summed over regions per year code, gender and disease."""
    rows = registry_kept(registry, genders)
    if diseases is not None:
        rows = rows.filter(F.col("disease_id").isin(diseases))
    return (rows.groupBy("year_id", "gender_id", "disease_id")
            .agg(F.sum("death_cases").alias("deaths")))


def keep_last_year_codes(year_codes: DataFrame,
                         order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One year per year code, the later line winning."""
    return keep_last(year_codes, ["year_id"], list(order), ["year"]).select("year_id", "year")


def year_lookup_join(rolled: DataFrame, year_map: DataFrame) -> DataFrame:
    """Replace year codes by years after summing; unknown codes drop.

    The year map has one row per year code.  Adaptive execution measures it
    at runtime and broadcasts it when small, else sort-merges.
    """
    return rolled.join(year_map, "year_id", "inner")


def attribution_from_registry(registry: DataFrame, year_codes: DataFrame,
                              diseases: Mapping[int, tuple[str, float]] = rules.REGISTRY_DISEASES,
                              years: tuple[int, int] = rules.DEFAULT_YEARS,
                              genders: Mapping | None = None,
                              country: str = rules.COUNTRY_SWE,
                              order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Source C: registry deaths over regions, years resolved, then a fixed fraction.

    Codes may be numbers (the registry table) or text (dump tuples); the
    mappings just need keys of the same kind.
    """
    genders = genders or {1: "M", 2: "F"}
    rolled = region_rollup(registry, tuple(genders), list(diseases))
    year_map = keep_last_year_codes(year_codes, order)
    joined = filters.year_window(year_lookup_join(rolled, year_map), years)
    out = (joined
           .withColumn("pair", codes.lookup("disease_id", {d: p for d, (p, _) in diseases.items()}))
           .withColumn("sex_code", codes.lookup("gender_id", genders))
           .withColumn("total_deaths", F.col("deaths"))
           .withColumn("attributable_deaths", F.col("deaths") * codes.lookup(
               "disease_id", {d: f for d, (_, f) in diseases.items()})))
    return to_canonical(out, country, rules.AGE_ALL)


# --- Source D: labelled extracts -------------------------------------------------------

def _labelled_pair_by_cause(pairs: Mapping) -> dict[str, str]:
    return {cause: pair for pair, (_, causes) in pairs.items() for cause in causes}


def labelled_rows(labelled: DataFrame, source_file: str,
                  years: tuple[int, int] = rules.DEFAULT_YEARS,
                  sex_map: Mapping[str, str] = rules.LABELLED_SEX) -> DataFrame:
    """Death counts of one extract with exact sex labels and a mapped age band."""
    rows = labelled.filter(
        (F.col("source_file") == source_file)
        & (F.col("measure_name") == rules.LABELLED_MEASURE)
        & (F.col("metric_name") == rules.LABELLED_METRIC)
        & F.col("year").between(*years)
        & F.col("sex_name").isin(list(sex_map)))
    return (rows.withColumn("sex_code", codes.lookup("sex_name", sex_map))
            .withColumn("age_group_code", codes.age_from_label("age_name"))
            .filter(F.col("age_group_code").isNotNull()))


def labelled_pair_rows(labelled: DataFrame, attributable: bool,
                       pairs: Mapping = rules.LABELLED_PAIRS,
                       years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """The rows of one extract that count for a pair, tagged with it."""
    source = rules.LABELLED_ATTRIBUTABLE_FILE if attributable else rules.LABELLED_TOTALS_FILE
    rows = labelled_rows(labelled, source, years)
    causes = sorted(_labelled_pair_by_cause(pairs))
    rows = rows.filter(F.col("cause_name").isin(causes))
    if attributable:
        risks = sorted({risk for risk, _ in pairs.values()})
        rows = rows.filter(F.col("rei_name").isin(risks))
        pair = None
        for name, (risk, pair_causes) in pairs.items():
            cond = (F.col("rei_name") == risk) & F.col("cause_name").isin(list(pair_causes))
            pair = F.when(cond, F.lit(name)) if pair is None else pair.when(cond, F.lit(name))
    else:
        pair = codes.lookup("cause_name", _labelled_pair_by_cause(pairs))
    return rows.withColumn("pair", pair).filter(F.col("pair").isNotNull())


def labelled_cells(labelled: DataFrame, attributable: bool,
                   pairs: Mapping = rules.LABELLED_PAIRS,
                   years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Labelled deaths per pair, sex, band and year; NULLs skipped, all-NULL is 0."""
    return (labelled_pair_rows(labelled, attributable, pairs, years).groupBy(*CELL_KEYS)
            .agg(F.coalesce(F.sum("val"), F.lit(0.0))
                 .alias("attributable_deaths" if attributable else "total_deaths")))


def labelled_total_join(labelled: DataFrame, pairs: Mapping = rules.LABELLED_PAIRS,
                        years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Total cells with the attributable sum of the same cell, after causes are summed.

    Two cell aggregates and a left join with the totals driving; see
    :func:`labelled_cells_one_pass` for the single-aggregate form the
    attribution uses.
    """
    totals = labelled_cells(labelled, False, pairs, years)
    attr = labelled_cells(labelled, True, pairs, years)
    return total_left_join(totals, attr, list(CELL_KEYS)).select(
        *CELL_KEYS, "total_deaths", "attributable_deaths")


def labelled_cells_one_pass(labelled: DataFrame, pairs: Mapping = rules.LABELLED_PAIRS,
                            years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Both extracts in one scan and one aggregate, totals driving.

    Each row is routed by its own extract's rule (cause for totals, risk
    and cause for attributable rows); cells without a total row are
    dropped, which is the left join with the totals driving.
    """
    is_total = F.col("source_file") == rules.LABELLED_TOTALS_FILE
    is_attr = F.col("source_file") == rules.LABELLED_ATTRIBUTABLE_FILE
    rows = labelled.filter(is_total | is_attr)
    rows = rows.filter(
        (F.col("measure_name") == rules.LABELLED_MEASURE)
        & (F.col("metric_name") == rules.LABELLED_METRIC)
        & F.col("year").between(*years)
        & F.col("sex_name").isin(list(rules.LABELLED_SEX))
        & F.col("cause_name").isin(sorted(_labelled_pair_by_cause(pairs))))
    attr_pair = None
    for name, (risk, pair_causes) in pairs.items():
        cond = (F.col("rei_name") == risk) & F.col("cause_name").isin(list(pair_causes))
        attr_pair = F.when(cond, F.lit(name)) if attr_pair is None else attr_pair.when(cond, F.lit(name))
    pair = F.when(is_total, codes.lookup("cause_name", _labelled_pair_by_cause(pairs))).otherwise(attr_pair)
    rows = (rows.withColumn("pair", pair)
            .withColumn("sex_code", codes.lookup("sex_name", rules.LABELLED_SEX))
            .withColumn("age_group_code", codes.age_from_label("age_name"))
            .filter(F.col("pair").isNotNull() & F.col("age_group_code").isNotNull()))
    cells = rows.groupBy(*CELL_KEYS).agg(
        F.sum(F.when(is_total, F.col("val"))).alias("t"),
        F.count(F.when(is_total, F.lit(1))).alias("t_rows"),
        F.sum(F.when(~is_total, F.col("val"))).alias("a"))
    return cells.filter(F.col("t_rows") > 0).select(
        *CELL_KEYS, F.coalesce("t", F.lit(0.0)).alias("total_deaths"),
        F.coalesce("a", F.lit(0.0)).alias("attributable_deaths"))


def attribution_labelled(labelled: DataFrame, pairs: Mapping = rules.LABELLED_PAIRS,
                         years: tuple[int, int] = rules.DEFAULT_YEARS,
                         country: str = rules.COUNTRY_CHE) -> DataFrame:
    """Source D: labelled totals drive, attributable sums attach; location is ignored."""
    return to_canonical(labelled_cells_one_pass(labelled, pairs, years), country)


def attribution_only_labelled(labelled: DataFrame, location: str = rules.LEGACY_LOCATION,
                              risk_ids: Mapping[int, str] = rules.LEGACY_RISK_IDS,
                              years: tuple[int, int] = rules.LEGACY_YEARS,
                              sex_map: Mapping[str, str] = rules.LEGACY_SEX,
                              country: str = rules.COUNTRY_CHE) -> DataFrame:
    """Older labelled path: attributable deaths by risk id for one location.

    No metric filter and every row is age band ALL; total equals attributable.
    """
    rows = filters.location_filter(
        labelled.filter((F.col("source_file") == rules.LABELLED_ATTRIBUTABLE_FILE)
                        & (F.col("measure_name") == rules.LABELLED_MEASURE)
                        & F.col("year").between(*years)
                        & F.col("sex_name").isin(list(sex_map))
                        & F.col("rei_id").isin(list(risk_ids))),
        location)
    rows = (rows.withColumn("pair", codes.lookup("rei_id", risk_ids))
            .withColumn("sex_code", codes.lookup("sex_name", sex_map)))
    summed = rows.groupBy("pair", "sex_code", "year").agg(
        F.coalesce(F.sum("val"), F.lit(0.0)).alias("attributable_deaths"))
    return to_canonical(summed.withColumn("total_deaths", F.col("attributable_deaths")),
                        country, rules.AGE_ALL)


# --- All sources --------------------------------------------------------------------

def union_sources(*canonical: DataFrame) -> DataFrame:
    """Concatenate canonical records, keeping every row."""
    out = canonical[0]
    for df in canonical[1:]:
        out = out.unionByName(df)
    return out


def one_source(sources, country: str) -> DataFrame:
    """The canonical records of one country; the tables of the others are not read."""
    if country == rules.COUNTRY_USA:
        return attribution_coded(sources.cause_deaths, sources.risk_deaths)
    if country == rules.COUNTRY_DEU:
        return attribution_from_rates(sources.death_rates, sources.population_counts)
    if country == rules.COUNTRY_SWE:
        return attribution_from_registry(sources.registry_deaths, sources.year_codes)
    if country == rules.COUNTRY_CHE:
        return attribution_labelled(sources.labelled_estimates)
    raise ValueError(f"no source for country {country!r}; known are {', '.join(COUNTRIES)}")


COUNTRIES = (rules.COUNTRY_USA, rules.COUNTRY_DEU, rules.COUNTRY_SWE, rules.COUNTRY_CHE)


def all_sources(sources) -> DataFrame:
    """The canonical records of the four delivered sources (a ``SourceTables``)."""
    return union_sources(*(one_source(sources, country) for country in COUNTRIES))
