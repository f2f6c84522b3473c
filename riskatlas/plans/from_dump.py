"""Source attributions straight from the raw dump statements.

The statements are parsed once into positional tuples, short tuples are set
aside, and each table is bound by position to the same shape as the
delivered tables, so the attribution code is shared with the table path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas import rules
from riskatlas.plans import attribution
from riskatlas.sources import dump

FILE_ORDER = ("line_no", "pos")


def coded_attribution_from_dump(tuples: DataFrame) -> DataFrame:
    """Source A from ``fact_disease`` and ``fact_disease_risk`` tuples."""
    cause = dump.bind_columns(tuples, "fact_disease", dump.FACT_DISEASE_FIELDS)
    risk = dump.bind_columns(tuples, "fact_disease_risk", dump.FACT_DISEASE_RISK_FIELDS)
    return attribution.attribution_coded(cause, risk)


def rates_attribution_from_dump(tuples: DataFrame) -> DataFrame:
    """Source B from ``population`` and the four rate tables; file order is line, then tuple."""
    population = dump.bind_columns(tuples, "population", dump.POPULATION_FIELDS)
    rates = dump.bind_rate_tables(tuples)
    return attribution.attribution_from_rates(rates, population, order=FILE_ORDER)


def registry_attribution_from_dump(tuples: DataFrame) -> DataFrame:
    """Source C from ``disease_data`` and ``rok`` tuples, ids compared as text."""
    registry = dump.bind_columns(tuples, "disease_data", dump.DISEASE_DATA_FIELDS)
    year_codes = dump.bind_columns(tuples, "rok", dump.ROK_FIELDS)
    diseases = {str(d): v for d, v in rules.REGISTRY_DISEASES.items()}
    return attribution.attribution_from_registry(
        registry, year_codes, diseases=diseases, genders={"1": "M", "2": "F"}, order=FILE_ORDER)


def all_sources_from_dumps(statements: DataFrame, labelled: DataFrame) -> DataFrame:
    """The full delivery: three dumps plus the labelled extracts, as canonical records.

    The statements are parsed by each of the three dump attributions; for a
    large delivery, write ``ingest_dump_tables`` once and use
    :func:`all_sources_from_tuples` instead.
    """
    return all_sources_from_tuples(dump.ingest_dump_tables(statements), labelled)


def all_sources_from_tuples(tuples: DataFrame, labelled: DataFrame) -> DataFrame:
    """Canonical records of all four sources from already parsed dump tuples."""
    return attribution.union_sources(
        coded_attribution_from_dump(tuples),
        rates_attribution_from_dump(tuples),
        registry_attribution_from_dump(tuples),
        attribution.attribution_labelled(labelled),
    )


def _reader(spark: SparkSession, ingest_dir: str):
    def read(table: str) -> DataFrame:
        return dump.read_dump_table(spark, ingest_dir, table)
    return read


def coded_attribution_from_ingest(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """Source A from the typed ``fact_disease`` and ``fact_disease_risk`` tables of an ingest."""
    read = _reader(spark, ingest_dir)
    return attribution.attribution_coded(read("fact_disease"), read("fact_disease_risk"))


def rates_attribution_from_ingest(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """Source B from the typed population and rate tables of an ingest."""
    read = _reader(spark, ingest_dir)
    return attribution.attribution_from_rates(dump.read_rate_tables(spark, ingest_dir),
                                              read("population"), order=FILE_ORDER)


def registry_attribution_from_ingest(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """Source C from the typed ``disease_data`` and ``rok`` tables of an ingest."""
    read = _reader(spark, ingest_dir)
    diseases = {str(d): v for d, v in rules.REGISTRY_DISEASES.items()}
    return attribution.attribution_from_registry(read("disease_data"), read("rok"), diseases=diseases,
                                                 genders={"1": "M", "2": "F"}, order=FILE_ORDER)


def all_sources_from_ingest(spark: SparkSession, ingest_dir: str, labelled: DataFrame) -> DataFrame:
    """Canonical records of all four sources from the typed tables of a dump ingest.

    ``ingest_dir`` is the output of :func:`riskatlas.sources.dump.write_dump_tables`.
    """
    return attribution.union_sources(
        coded_attribution_from_ingest(spark, ingest_dir),
        rates_attribution_from_ingest(spark, ingest_dir),
        registry_attribution_from_ingest(spark, ingest_dir),
        attribution.attribution_labelled(labelled),
    )
