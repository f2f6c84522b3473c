"""Named jobs over a folder of delivered source tables.

Every function takes ``(spark, source_dir, **params)`` and returns a lazy
DataFrame; nothing is collected to the driver.  Jobs that report on the
warehouse first make sure this session has loaded one from ``source_dir``
(see :func:`riskatlas.plans.etl.current_release`) and then read the
published release.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.operators import filters
from riskatlas.plans import attribution as A
from riskatlas.plans import audits, etl, from_dump, quality, reports
from riskatlas.plans import warehouse as W
from riskatlas.session import absolute, checkpoint_root, scratch_path, source_fingerprint
from riskatlas.sources import dump, labelled
from riskatlas.sources.tables import SourceTables
from riskatlas.streaming import attribution_streams as streams
from riskatlas.streaming import progress


# Jobs keyed by row id keep one row per id with distinct() over the projected
# columns: repeated ids are copies of one row, so this is one row per id, and a
# keys-only aggregate runs as a hash aggregate whose partial step collapses the
# copies map-side (dropDuplicates would need a sort-based first() per column).

def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _release(spark: SparkSession, source_dir: str) -> W.Release:
    return etl.current_release(spark, source_dir)


# --- Code maps and filters ----------------------------------------------------------------

def sex_from_code(spark, source_dir):
    """Coded sex to M/F/B per distinct row id."""
    df = _src(spark, source_dir).cause_deaths
    return df.select("id", "sex_id", codes.sex_from_code("sex_id").alias("sex_code")).distinct()


def sex_from_text(spark, source_dir):
    """Free sex text to M/F/B per population row."""
    df = _src(spark, source_dir).population_counts
    return df.select("line_no", "sex", codes.sex_from_text("sex").alias("sex_code"))


def age_from_code(spark, source_dir):
    """Detailed coded ages to bands per distinct row id."""
    df = _src(spark, source_dir).cause_deaths
    return df.select("id", "age_id", codes.age_from_code("age_id").alias("age_group_code")).distinct()


def age_from_label(spark, source_dir):
    """Labelled ages to bands or ALL, per distinct label."""
    df = _src(spark, source_dir).labelled_estimates.select("age_name").distinct()
    return df.select("age_name", codes.age_from_label("age_name").alias("age_group_code"))


def age_from_range_text(spark, source_dir):
    """Free age text banded by the start of a leading number range, per distinct text."""
    df = _src(spark, source_dir).population_counts.select("age_group").distinct()
    return df.select("age_group", codes.age_from_range_text("age_group").alias("age_group_code"))


def age_from_id_range(spark, source_dir):
    """Numeric age ids banded by fixed id ranges, per distinct non-NULL id."""
    df = _src(spark, source_dir).cause_deaths.select("age_id").filter(F.col("age_id").isNotNull())
    return df.distinct().select("age_id", codes.age_from_id_range("age_id").alias("age_group_code"))


def drop_unmapped(spark, source_dir):
    """Coded rows whose sex and age both map, per distinct row id."""
    df = _src(spark, source_dir).cause_deaths.select(
        "id", codes.sex_from_code("sex_id").alias("sex_code"),
        codes.age_from_code("age_id").alias("age_group_code"))
    return filters.drop_unmapped(df, ["sex_code", "age_group_code"]).distinct()


def measure_filter(spark, source_dir):
    """Coded attributable rows that are death counts, per distinct row id."""
    df = filters.measure_filter(_src(spark, source_dir).risk_deaths)
    return df.select("id", "cause_id", "risk_id", "year", "value").distinct()


def year_window(spark, source_dir, lo: int = 2014, hi: int = 2023):
    """Coded rows inside an inclusive year window, per distinct row id."""
    df = filters.year_window(_src(spark, source_dir).cause_deaths, (lo, hi))
    return df.select("id", "year").distinct()


def exclude_aggregate_members(spark, source_dir):
    """Registry rows of males and females only, per distinct row id."""
    df = filters.exclude_aggregate_members(_src(spark, source_dir).registry_deaths, "gender_id", [1, 2])
    return df.select("id", "gender_id", "disease_id", "death_cases").distinct()


def positive_filter(spark, source_dir):
    """Registry rows with a positive death count, per distinct row id."""
    df = filters.positive_filter(_src(spark, source_dir).registry_deaths, "death_cases")
    return df.select("id", "death_cases").distinct()


def route_pairs(spark, source_dir):
    """Coded attributable rows whose risk and cause form a pair, tagged with it."""
    df = filters.route_coded_pairs(_src(spark, source_dir).risk_deaths)
    return df.select("id", "pair", "risk_id", "cause_id").distinct()


def location_filter(spark, source_dir, text: str = rules.LEGACY_LOCATION):
    """Labelled rows whose location contains ``text``, ignoring case."""
    df = filters.location_filter(_src(spark, source_dir).labelled_estimates, text)
    return df.select("location_name", "cause_name", "year", "val")


def apply_fraction(spark, source_dir):
    """Registry totals with their attributable fraction, per distinct row id."""
    diseases = rules.REGISTRY_DISEASES
    df = _src(spark, source_dir).registry_deaths.filter(
        F.col("disease_id").isin(list(diseases)) & F.col("death_cases").isNotNull())
    fraction = codes.lookup("disease_id", {d: f for d, (_, f) in diseases.items()})
    return df.select(
        "id", codes.lookup("disease_id", {d: p for d, (p, _) in diseases.items()}).alias("pair"),
        F.col("death_cases").alias("total_deaths"),
        (F.col("death_cases") * fraction).alias("attributable_deaths")).distinct()


# --- Aggregates and joins of the sources ----------------------------------------------------

def reband_sum(spark, source_dir):
    """Coded total deaths summed into age bands per cause, sex and year."""
    cells = A.coded_total_cells(_src(spark, source_dir).cause_deaths)
    return cells.withColumnRenamed("total_deaths", "deaths")


def attributable_left_join(spark, source_dir):
    """Attributable cause cells with the total of the same cause cell."""
    s = _src(spark, source_dir)
    return A.coded_cause_join(s.cause_deaths, s.risk_deaths)


def cause_rollup(spark, source_dir):
    """Matched totals and attributable deaths summed over each pair's causes."""
    s = _src(spark, source_dir)
    return A.cause_rollup(A.coded_cause_join(s.cause_deaths, s.risk_deaths))


def population_total(spark, source_dir):
    """Population per sex and year over all ages and regions."""
    return A.population_total(_src(spark, source_dir).population_counts)


def keep_last_rates(spark, source_dir):
    """The last-written rate per table, sex and year."""
    return A.keep_last_rates(_src(spark, source_dir).death_rates).select(
        "table_name", "sex_code", "year", "line_no", "rate")


def rate_to_count(spark, source_dir):
    """Every kept rate row converted to deaths with the population of its sex and year."""
    s = _src(spark, source_dir)
    counted = A.rate_to_count(A.kept_rates(s.death_rates), A.population_total(s.population_counts))
    return counted.select("line_no", "table_name", "sex_code", "year", "deaths")


def population_join(spark, source_dir):
    """Every kept rate row with the population of its sex and year (NULL when none)."""
    s = _src(spark, source_dir)
    joined = A.population_join(A.kept_rates(s.death_rates), A.population_total(s.population_counts))
    return joined.select("line_no", "table_name", "sex_code", "year", "rate", "population")


def region_rollup(spark, source_dir):
    """Registry deaths summed over regions per year code, gender and disease."""
    return A.region_rollup(_src(spark, source_dir).registry_deaths)


def keep_last_year_codes(spark, source_dir):
    """One year per year code, the later line winning."""
    return A.keep_last_year_codes(_src(spark, source_dir).year_codes)


def year_lookup_join(spark, source_dir):
    """Summed registry groups with their year; unknown year codes drop."""
    s = _src(spark, source_dir)
    joined = A.year_lookup_join(A.region_rollup(s.registry_deaths),
                                A.keep_last_year_codes(s.year_codes))
    return joined.select("year", "gender_id", "disease_id", "deaths")


def total_left_join(spark, source_dir):
    """Labelled total cells with the attributable sum of the same cell."""
    return A.labelled_total_join(_src(spark, source_dir).labelled_estimates)


def exposure_totals(spark, source_dir):
    """Exposure prevalence summed per table, sex and year."""
    return quality.exposure_totals(_src(spark, source_dir).exposure_values)


def factor_totals(spark, source_dir):
    """Positive risk factor percentages summed per year code, gender and factor."""
    return quality.factor_totals(_src(spark, source_dir).factor_shares)


# --- Source attributions ----------------------------------------------------------------------

def attribution_coded(spark, source_dir):
    """Source A canonical records."""
    s = _src(spark, source_dir)
    return A.attribution_coded(s.cause_deaths, s.risk_deaths)


def attribution_from_rates(spark, source_dir):
    """Source B canonical records."""
    s = _src(spark, source_dir)
    return A.attribution_from_rates(s.death_rates, s.population_counts)


def attribution_from_registry(spark, source_dir):
    """Source C canonical records."""
    s = _src(spark, source_dir)
    return A.attribution_from_registry(s.registry_deaths, s.year_codes)


def attribution_labelled(spark, source_dir):
    """Source D canonical records."""
    return A.attribution_labelled(_src(spark, source_dir).labelled_estimates)


def attribution_only_labelled(spark, source_dir, location: str = rules.LEGACY_LOCATION):
    """Older source D records: one location, total equal to attributable."""
    return A.attribution_only_labelled(_src(spark, source_dir).labelled_estimates, location)


def union_sources(spark, source_dir):
    """All four sources' canonical records, every row kept."""
    return etl.canonical_records(spark, source_dir)


def distinct_years(spark, source_dir):
    """Distinct years among the first ten source A records in grain order."""
    first = attribution_coded(spark, source_dir).orderBy(
        "pair", "sex_code", "age_group_code", "year").limit(10)
    return first.select("year").distinct()


# --- Dumps --------------------------------------------------------------------------------------

def lenient_text_scan(spark, source_dir):
    """Dump statements with undecodable characters removed."""
    return dump.lenient_text_scan(_src(spark, source_dir).dump_text)


def dump_scan(spark, source_dir, table: str = "fact_disease"):
    """The statements inserting into one table."""
    return dump.dump_scan(_src(spark, source_dir).dump_text, table)


def dump_rows(spark, source_dir, table: str = "disease_data"):
    """One row per VALUES tuple of one table, fields as text."""
    return dump.dump_rows(_src(spark, source_dir).dump_text, table)


def arity_filter(spark, source_dir, table: str = "fact_disease_risk", min_width: int | None = None):
    """One table's tuples with at least the table's minimum number of fields."""
    width = min_width if min_width is not None else rules.DUMP_TABLE_WIDTHS[table]
    return dump.arity_filter(dump.dump_rows(_src(spark, source_dir).dump_text, table), width)


def null_to_zero(spark, source_dir):
    """The registry death count (field 7) of every full tuple as a double, NULLs as 0."""
    rows = dump.arity_filter(dump.dump_rows(_src(spark, source_dir).dump_text, "disease_data"), 7)
    return rows.select("line_no", "pos", codes.null_to_zero(F.col("fields")[6]).alias("value"))


_INGESTED: dict[tuple[int, str], str] = {}


def _ingest(spark, source_dir: str) -> str:
    """The folder of the parsed dumps that ``source_dir`` holds now, parsing them if there is none.

    A finished ingest leaves a note under its sources' fingerprint, so later
    sessions use it too until a source file or the parsing code changes.
    """
    made_of = source_fingerprint(spark, source_dir, ["dump_text"], [dump, codes])
    sources = f"{hashlib.sha1(absolute(source_dir).encode()).hexdigest()[:16]}-{made_of}"
    key = (id(spark.sparkContext), sources)
    if key not in _INGESTED:
        note = f"{checkpoint_root(spark)}/dump-ingests/{sources}"
        try:
            _INGESTED[key] = spark.read.schema("folder string").parquet(note).first().folder
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            out_dir = scratch_path(spark, "dump-ingest")
            dump.write_tuples(dump.ingest_dump_tables(_src(spark, source_dir).dump_text), out_dir)
            spark.range(1).select(F.lit(out_dir).alias("folder")).write.mode("ignore").parquet(note)
            _INGESTED[key] = out_dir
    return _INGESTED[key]


def ingest_dump_tables(spark, source_dir, out_dir: str | None = None):
    """Parse the dumps once into typed per-table outputs, a quarantine and counts.

    The outputs go to ``out_dir`` (the shared ingest folder by default);
    the result is every tuple, short ones flagged, read back from what was
    written.
    """
    if out_dir is not None:
        dump.write_dump_tables(dump.ingest_dump_tables(_src(spark, source_dir).dump_text), out_dir)
    else:
        out_dir = _ingest(spark, source_dir)
        dump.write_typed_tables(spark, out_dir)
    return dump.read_ingested_tuples(spark, out_dir)


def coded_attribution_from_dump(spark, source_dir):
    """Source A canonical records from the raw dump statements (short tuples skipped, counted)."""
    return from_dump.coded_attribution_from_ingest(spark, _ingest(spark, source_dir))


def rates_attribution_from_dump(spark, source_dir):
    """Source B canonical records from the raw dump statements (short tuples skipped, counted)."""
    return from_dump.rates_attribution_from_ingest(spark, _ingest(spark, source_dir))


def registry_attribution_from_dump(spark, source_dir):
    """Source C canonical records from the raw dump statements (short tuples skipped, counted)."""
    return from_dump.registry_attribution_from_ingest(spark, _ingest(spark, source_dir))


def build_warehouse_from_dumps(spark, source_dir, root: str | None = None):
    """The full delivery (three dumps and the labelled extracts) loaded as a release."""
    s = _src(spark, source_dir)
    root = root or etl.default_warehouse_root(spark, source_dir) + "-dumps"
    canonical = from_dump.all_sources_from_ingest(spark, _ingest(spark, source_dir),
                                                  s.labelled_estimates)
    release = W.build_warehouse(spark, canonical, root)
    return release.facts().select("pair", "fact_id", *W.GRAIN_IDS, "total_deaths",
                                  "attributable_deaths")


# --- Labelled extracts --------------------------------------------------------------------------

def labelled_scan(spark, source_dir, which: str = "totals"):
    """One labelled extract by column name; a missing extract fails naming it."""
    return labelled.labelled_scan(_src(spark, source_dir).labelled_estimates, which)


def labelled_glob_scan(spark, source_dir):
    """All labelled extracts that carry a risk column."""
    return labelled.labelled_glob_scan(_src(spark, source_dir).labelled_estimates)


# --- Warehouse load -------------------------------------------------------------------------------

def _fact_columns(release: W.Release) -> DataFrame:
    return release.facts().select("pair", "fact_id", *W.GRAIN_IDS, "total_deaths",
                                  "attributable_deaths")


def build_warehouse(spark, source_dir):
    """Load the four sources into a new published release; the loaded facts."""
    return _fact_columns(etl.refresh(spark, source_dir))


def rerun_after_failure(spark, source_dir):
    """Run the load again; a stopped earlier run is superseded, never mixed in."""
    return _fact_columns(etl.rerun_after_failure(spark, source_dir))


def etl_run(spark, source_dir):
    """Refresh the warehouse, then the country-year summary (load audit shown)."""
    return etl.etl_run(spark, source_dir)


def resolve_keys(spark, source_dir):
    """Canonical records with their four dimension ids, fully resolved rows only."""
    return W.resolve_keys(etl.canonical_records(spark, source_dir), W.dimensions(spark))


def load_rejects(spark, source_dir):
    """Canonical records whose codes are not in the dimensions, with the reason."""
    return W.load_rejects(etl.canonical_records(spark, source_dir), W.dimensions(spark))


def reject_sample(spark, source_dir):
    """The first three rejects for the load log."""
    return W.reject_sample(load_rejects(spark, source_dir))


def unique_violations(spark, source_dir):
    """Fact grains that more than one canonical record would load into."""
    return W.unique_violations(resolve_keys(spark, source_dir))


def decimal_measures(spark, source_dir):
    """Canonical records with both measures as decimal(15,2)."""
    return W.decimal_measures(etl.canonical_records(spark, source_dir))


def surrogate_ids(spark, source_dir):
    """The fact ids of the loaded facts, with their grain ids."""
    return _release(spark, source_dir).facts().select("pair", *W.GRAIN_IDS, "fact_id")


def constraint_violations(spark, source_dir):
    """Facts breaking a declared constraint, per pair and check."""
    release = _release(spark, source_dir)
    return W.constraint_violations(release.facts(), release.dims())


def stage_counts(spark, source_dir):
    """Rows per load stage and pair, recorded by the load."""
    return _release(spark, source_dir).stage_counts()


def fact_sink(spark, source_dir, pair: str = "smoking_lung_cancer"):
    """Write one pair's loaded facts to a fresh fact table; the rows written."""
    release = _release(spark, source_dir)
    fact = release.fact_table(pair)
    name = f"fact_{pair}"
    rows = W.fact_sink(fact, f"{scratch_path(spark, 'fact-sink')}/{name}")
    return spark.createDataFrame([(name, rows)], "table_name string, rows_written long")


def warehouse_views(spark, source_dir):
    """Register the eight warehouse tables by name; their row counts."""
    return reports.warehouse_views(_release(spark, source_dir))


# --- Reports ---------------------------------------------------------------------------------------

def star_join(spark, source_dir):
    """Every loaded fact with its dimension attributes."""
    return reports.star_facts(_release(spark, source_dir))


def country_year_summary(spark, source_dir):
    """Per country and year, total and attributable deaths of all four pairs."""
    return reports.country_year_summary(_release(spark, source_dir))


def verification_matrix(spark, source_dir):
    """Per country and year, the four pair totals side by side."""
    return reports.verification_matrix(_release(spark, source_dir))


def country_trend(spark, source_dir, pair: str = "smoking_lung_cancer", country: str = "USA"):
    """Yearly total deaths of one pair in one country."""
    return reports.country_trend(_release(spark, source_dir), pair, country)


def cell_detail(spark, source_dir, pair: str = "smoking_lung_cancer", year: int = 2017,
                sex: str = "F"):
    """Stored facts of one pair for one year and sex."""
    return reports.cell_detail(_release(spark, source_dir), pair, year, sex)


def trend_by_country(spark, source_dir, pair: str = "smoking_lung_cancer"):
    """Yearly total deaths of one pair for every country."""
    return reports.trend_by_country(_release(spark, source_dir), pair)


def risk_comparison(spark, source_dir, country: str = "USA", lo: int = 2014, hi: int = 2023):
    """One country's yearly totals of the four pairs over a window."""
    return reports.risk_comparison(_release(spark, source_dir), country, (lo, hi))


def sex_breakdown(spark, source_dir, pair: str = "smoking_lung_cancer"):
    """Per country and sex, total and attributable deaths of one pair."""
    return reports.sex_breakdown(_release(spark, source_dir), pair)


def per_capita(spark, source_dir, pair: str = "smoking_lung_cancer", year: int = 2017):
    """Deaths of one pair per million inhabitants for one year."""
    return reports.per_capita(_release(spark, source_dir), pair, year)


def attributable_share(spark, source_dir, pair: str = "smoking_lung_cancer", year: int = 2017):
    """Per country, both sums of one pair and year and the attributable percentage."""
    return reports.attributable_share(_release(spark, source_dir), pair, year)


def attributable_share_matrix(spark, source_dir):
    """Attributable share for every pair, country and year."""
    return reports.attributable_share_matrix(_release(spark, source_dir))


def load_audit(spark, source_dir):
    """Row counts of the four fact tables plus their total."""
    return reports.load_audit(_release(spark, source_dir))


def attributable_above_total(spark, source_dir):
    """Loaded facts whose attributable deaths exceed their total."""
    return reports.attributable_above_total(_release(spark, source_dir))


def year_coverage(spark, source_dir):
    """Years with and without facts per pair and country."""
    return reports.year_coverage(_release(spark, source_dir))


def deaths_linear_trend(spark, source_dir):
    """Least-squares trend of yearly total deaths per pair and country."""
    return reports.deaths_linear_trend(_release(spark, source_dir))


# --- Diagnostics -------------------------------------------------------------------------------------

def duplicate_source_rows(spark, source_dir):
    """Row ids delivered more than once in the coded and registry tables."""
    s = _src(spark, source_dir)
    return quality.duplicate_source_rows({"cause_deaths": s.cause_deaths,
                                          "risk_deaths": s.risk_deaths,
                                          "registry_deaths": s.registry_deaths})


def conflicting_rates(spark, source_dir):
    """Rate cells written more than once with different values."""
    return quality.conflicting_rates(_src(spark, source_dir).death_rates)


def population_rate_check(spark, source_dir):
    """Last rates beside the population that converts them, per pair, sex and year."""
    s = _src(spark, source_dir)
    return quality.population_rate_check(s.death_rates, s.population_counts)


def source_quality_profile(spark, source_dir):
    """Rows, NULL and negative measures, out-of-window years and repeats per table."""
    s = _src(spark, source_dir)
    return quality.source_quality_profile({name: s.table(name) for name in quality.PROFILE_COLUMNS})


def approx_cells_per_cause(spark, source_dir):
    """Approximate distinct cells per cause of the coded attributable data."""
    return quality.approx_cells_per_cause(_src(spark, source_dir).risk_deaths)


def approx_rate_quantiles(spark, source_dir):
    """Approximate median and 90th percentile of rates per rate table."""
    return quality.approx_rate_quantiles(_src(spark, source_dir).death_rates)


# --- Streams ---------------------------------------------------------------------------------------

def registry_attribution_stream(spark, source_dir, max_files_per_trigger: int | None = None):
    """Source C attribution with registry files streamed from ``source_dir``."""
    run = streams.StreamRun.fresh(spark, "registry-stream")
    streams.registry_attribution_stream(spark, source_dir, _src(spark, source_dir).year_codes,
                                        run, max_files_per_trigger)
    return streams.latest_epoch(spark, run.output, streams.CANONICAL_SCHEMA)


def coded_attribution_stream(spark, source_dir, max_files_per_trigger: int | None = None):
    """Source A attribution with both coded tables streamed from ``source_dir``."""
    run = streams.StreamRun.fresh(spark, "coded-stream")
    streams.coded_attribution_stream(spark, source_dir, run, max_files_per_trigger)
    return streams.latest_epoch(spark, run.output, streams.CANONICAL_SCHEMA)


def dump_ingest_stream(spark, source_dir, max_files_per_trigger: int | None = None):
    """Dump statements streamed from ``source_dir`` into per-table tuple outputs."""
    run = streams.StreamRun.fresh(spark, "dump-stream")
    streams.dump_ingest_stream(spark, source_dir, run, max_files_per_trigger)
    return streams.ingested_tuples(spark, run)


def stream_lag_report(spark, source_dir, max_files_per_trigger: int | None = None):
    """Run the three streams until all has arrived, and report what each has processed."""
    year_codes = _src(spark, source_dir).year_codes
    runs = {name: streams.StreamRun.fresh(spark, name) for name in (
        "registry_attribution_stream", "coded_attribution_stream", "dump_ingest_stream")}
    registry, coded, dumps = runs.values()
    streams.registry_attribution_stream(spark, source_dir, year_codes, registry, max_files_per_trigger)
    streams.coded_attribution_stream(spark, source_dir, coded, max_files_per_trigger)
    streams.dump_ingest_stream(spark, source_dir, dumps, max_files_per_trigger)
    return progress.stream_lag_report(spark, source_dir, year_codes, runs)


# --- Added insights ---------------------------------------------------------------------------------

def cause_contribution(spark, source_dir):
    """Each coded cause's share of its pair's totals and attributable deaths per year."""
    s = _src(spark, source_dir)
    return quality.cause_contribution(A.coded_cause_join(s.cause_deaths, s.risk_deaths))


def rejects_by_reason(spark, source_dir):
    """Rejected canonical records counted per pair and reason."""
    return quality.rejects_by_reason(load_rejects(spark, source_dir))


def source_consistency(spark, source_dir):
    """Coded, rate and registry records from the tables beside those from the raw dumps."""
    s = _src(spark, source_dir)
    tables = A.union_sources(A.attribution_coded(s.cause_deaths, s.risk_deaths),
                             A.attribution_from_rates(s.death_rates, s.population_counts),
                             A.attribution_from_registry(s.registry_deaths, s.year_codes))
    ingest_dir = _ingest(spark, source_dir)
    dumps = A.union_sources(from_dump.coded_attribution_from_ingest(spark, ingest_dir),
                            from_dump.rates_attribution_from_ingest(spark, ingest_dir),
                            from_dump.registry_attribution_from_ingest(spark, ingest_dir))
    return quality.source_consistency(tables, dumps)


def exposure_vs_attribution(spark, source_dir):
    """Source B exposure prevalence beside the attributable deaths of its pair."""
    s = _src(spark, source_dir)
    attributed = A.attribution_from_rates(s.death_rates, s.population_counts)
    return quality.exposure_vs_attribution(s.exposure_values, attributed)


def registry_region_profile(spark, source_dir):
    """Registry deaths per region with their share of the national sum."""
    s = _src(spark, source_dir)
    return quality.registry_region_profile(s.registry_deaths, s.year_codes)


def implied_fraction_trend(spark, source_dir):
    """Yearly attributable fraction per pair and country and its change."""
    return quality.implied_fraction_trend(reports.star_facts(_release(spark, source_dir)))


def age_band_share(spark, source_dir):
    """Each age band's share of total and attributable deaths per pair, country, sex and year."""
    return quality.age_band_share(reports.star_facts(_release(spark, source_dir)))


def fraction_outliers(spark, source_dir):
    """Countries' attributable fractions per pair and year against their median."""
    return quality.fraction_outliers(reports.star_facts(_release(spark, source_dir)))


def late_row_audit(spark, source_dir):
    """Rows each load window leaves out, per table and year."""
    s = _src(spark, source_dir)
    return quality.late_row_audit({name: s.table(name) for name in quality.LATE_ROW_TABLES})


def sex_gap_trend(spark, source_dir):
    """Male and female attributable deaths side by side per pair, country and year."""
    return quality.sex_gap_trend(reports.star_facts(_release(spark, source_dir)))


def dump_vs_table_rows(spark, source_dir):
    """Dump tuples against delivered rows per dump table and year."""
    s = _src(spark, source_dir)
    ingest_dir = _ingest(spark, source_dir)
    dumped = {name: dump.read_dump_table(spark, ingest_dir, name)
              for name in quality.DUMP_TABLE_COUNTERPARTS}
    delivered = {name: s.table(name) for name in
                 {table for table, _ in quality.DUMP_TABLE_COUNTERPARTS.values()}}
    return quality.dump_vs_table_rows(dumped, delivered)


def release_diff(spark, source_dir):
    """What the latest refresh changed in the facts, against the release before it."""
    release = _release(spark, source_dir)
    return W.release_diff(release, W.Warehouse(spark, release.root).previous(release))


def cause_coverage(spark, source_dir):
    """Which causes, disease codes or rate tables feed each pair per source and year."""
    return quality.cause_coverage(_src(spark, source_dir))


def refresh_history(spark, source_dir):
    """Every published release of this source folder's warehouse, oldest first, with its counts."""
    release = _release(spark, source_dir)
    return W.Warehouse(spark, release.root).history()


def fraction_sensitivity(spark, source_dir, step: float = 0.05):
    """Attributable deaths per pair, country and year with the fraction moved by +/- ``step``."""
    return quality.fraction_sensitivity(reports.star_facts(_release(spark, source_dir)), step)


def population_coverage(spark, source_dir):
    """The make-up of source B's summed population per sex and year."""
    return quality.population_coverage(_src(spark, source_dir).population_counts)


# --- Audits of loaded facts -------------------------------------------------------------------------

def fact_lineage(spark, source_dir):
    """Every loaded fact with the number and sum of the source rows behind it, per source."""
    return audits.fact_lineage(_release(spark, source_dir), _src(spark, source_dir))


def double_count_audit(spark, source_dir, location: str = "Switzerland"):
    """Reported deaths beside those from sources freed of repeats and overlapping groups."""
    return audits.double_count_audit(_release(spark, source_dir), _src(spark, source_dir), location)


def borrowed_fractions(spark, source_dir):
    """Attributable deaths of the fixed-fraction countries with the fractions that the others show."""
    return audits.borrowed_fractions(_release(spark, source_dir))


def official_figures_check(spark, source_dir, ranges=rules.OFFICIAL_RANGES):
    """Loaded attributable deaths against official ranges (country_code, pair, year, low, high)."""
    return audits.official_figures_check(_release(spark, source_dir), ranges)


def risk_disease_correlation(spark, source_dir):
    """How closely exposure to a risk and the death rate of its disease go together, per pair and sex."""
    s = _src(spark, source_dir)
    return audits.risk_disease_correlation(s.exposure_values, s.death_rates)


def pair_ranking(spark, source_dir, k: int | None = None):
    """Countries ranked by attributable deaths per million for every pair and year, the first ``k`` ranks."""
    return reports.pair_ranking(_release(spark, source_dir), k)


def reports_from_warehouse(spark, source_dir, names=None, out_dir: str | None = None):
    """Run the named reports over the warehouse of ``source_dir`` and keep their rows; a line for each report.

    The rows go to a folder per report in ``out_dir``, a fresh one by default.
    """
    out_dir = out_dir or scratch_path(spark, "reports")
    return reports.run_reports(spark, _release(spark, source_dir).root, out_dir, names)
