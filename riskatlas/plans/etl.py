"""The load job: four source attributions into a published warehouse release."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.functions import codes
from riskatlas.operators import aggregates, filters, joins
from riskatlas.plans import attribution, reports, warehouse
from riskatlas.plans.warehouse import LoadError, Release, Warehouse, build_warehouse
from riskatlas.session import absolute, checkpoint_root, source_fingerprint
from riskatlas.sources.tables import SourceTables

log = logging.getLogger("riskatlas")

_LOADED: dict[tuple[int, str, str], Release] = {}


# What a load reads, and the modules that decide what it makes of it.
LOADED_TABLES = ("cause_deaths", "risk_deaths", "death_rates", "population_counts", "registry_deaths", "year_codes",
                 "labelled_estimates")
LOAD_CODE = (rules, codes, aggregates, filters, joins, attribution, warehouse)


def default_warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder for one source folder, under the shared checkpoint root."""
    digest = hashlib.sha1(absolute(source_dir).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/warehouse/{digest}"


def canonical_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union of the four source attributions over the tables in ``source_dir``."""
    return attribution.all_sources(SourceTables(spark, source_dir))


def refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> Release:
    """Run the full load and publish a new release; raises ``LoadError`` on refusal."""
    root = root or default_warehouse_root(spark, source_dir)
    source = source_fingerprint(spark, source_dir, LOADED_TABLES, LOAD_CODE)
    release = build_warehouse(spark, canonical_records(spark, source_dir), root, source=source)
    _LOADED[(id(spark.sparkContext), root, source)] = release
    return release


def current_release(spark: SparkSession, source_dir: str, root: str | None = None) -> Release:
    """The newest release made from the files that ``source_dir`` holds now, loading them if there is none.

    A release published by an earlier session is reused as long as neither a source
    file nor the rules and code of the load have changed.  ``source_dir`` may also be a warehouse folder, whose
    current release is then taken as it is.
    """
    loaded = Warehouse(spark, source_dir).current()
    if loaded is not None:
        return loaded
    root = root or default_warehouse_root(spark, source_dir)
    key = (id(spark.sparkContext), root, source_fingerprint(spark, source_dir, LOADED_TABLES, LOAD_CODE))
    if key not in _LOADED:
        _LOADED[key] = Warehouse(spark, root).made_from(key[2]) or refresh(spark, source_dir, root)
    return _LOADED[key]


def show_reports(release: Release) -> None:
    """Print the country-year summary and the load audit; both are bounded by the dimensions."""
    for report in (reports.country_year_summary(release), reports.load_audit(release)):
        report.show(report.count(), truncate=False)


def etl_run(spark: SparkSession, source_dir: str, root: str | None = None,
            show_audit: bool = True) -> DataFrame:
    """Refresh the warehouse, then report the country-year summary and the load audit.

    When the load is refused, no report runs and the error propagates (the
    previous release stays current and readable).
    """
    try:
        release = refresh(spark, source_dir, root)
    except LoadError:
        log.error("warehouse load refused; reports skipped, previous facts stay current")
        raise
    if show_audit:
        show_reports(release)
    return reports.country_year_summary(release)


def refresh_country(spark: SparkSession, source_dir: str, root: str, country: str = rules.COUNTRY_SWE) -> Release:
    """Reload one country into the warehouse at ``root`` and publish its new facts with the others' as they are.

    Only the country's own source tables are read.  Facts of the other countries
    keep their ids and measures, even if their sources have changed since; facts
    that the country no longer gives are gone.  A load that is refused leaves the
    earlier release current, and a second run changes nothing more.
    """
    records = attribution.one_source(SourceTables(spark, source_dir), country)
    current = Warehouse(spark, root).current()
    if current is None:
        raise FileNotFoundError(f"no complete warehouse in {root}")
    own = current.read("dim_country").where(F.col("country_code") == country).select("country_id")
    carried = current.facts().join(F.broadcast(own), "country_id", "left_anti")
    return build_warehouse(spark, records, root, carried=carried)


def rerun_after_failure(spark: SparkSession, source_dir: str,
                        root: str | None = None) -> Release:
    """Run the load again after a stopped run.

    A stopped run never published its manifest, so its partial release is
    invisible to readers and is simply superseded: the rerun stages a new
    release and publishes it in one step.
    """
    return refresh(spark, source_dir, root)


__all__ = ["Warehouse", "LoadError", "refresh", "current_release", "etl_run", "show_reports", "refresh_country",
           "rerun_after_failure", "canonical_records", "default_warehouse_root"]
