"""Readers for the delivered source tables.

Every source table is read with a declared schema, so a drifting file fails at
once instead of silently changing types, and Catalyst can push the job's
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskatlas.session import apply_job_conf, table_path

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAUSE_DEATHS = _schema(
    ("id", _L), ("measure_id", _S), ("sex_id", _S), ("age_id", _S), ("cause_id", _S),
    ("metric_id", _S), ("year", _I), ("value", _D), ("upper", _D), ("lower", _D), ("unit", _S),
)
RISK_DEATHS = _schema(
    ("id", _L), ("measure_id", _S), ("sex_id", _S), ("age_id", _S), ("cause_id", _S),
    ("risk_id", _S), ("metric_id", _S), ("year", _I), ("value", _D), ("upper", _D),
    ("lower", _D), ("unit", _S),
)
POPULATION_COUNTS = _schema(
    ("line_no", _L), ("country", _S), ("sex", _S), ("age_group", _S), ("year", _I), ("value", _D),
)
DEATH_RATES = _schema(
    ("line_no", _L), ("table_name", _S), ("country", _S), ("sex", _S), ("year", _I), ("rate", _D),
)
EXPOSURE_VALUES = _schema(
    ("line_no", _L), ("table_name", _S), ("country", _S), ("sex", _S), ("age_group", _S),
    ("year", _I), ("value", _D),
)
REGISTRY_DEATHS = _schema(
    ("id", _L), ("year_id", _I), ("disease_id", _I), ("region_id", _I), ("gender_id", _I),
    ("total_cases", _D), ("death_cases", _D),
)
FACTOR_SHARES = _schema(
    ("country_region", _S), ("year_id", _I), ("gender_id", _I), ("faktor_id", _I),
    ("hfa_code", _S), ("name", _S), ("value_pct", _D),
)
YEAR_CODES = _schema(("line_no", _L), ("year_id", _I), ("year", _I))
LABELLED_ESTIMATES = _schema(
    ("source_file", _S), ("location_name", _S), ("measure_name", _S), ("metric_name", _S),
    ("sex_name", _S), ("age_name", _S), ("cause_name", _S), ("rei_name", _S), ("rei_id", _L),
    ("year", _I), ("val", _D),
)
DUMP_TEXT = _schema(("line_no", _L), ("dump_name", _S), ("text", _S))

SCHEMAS = {
    "cause_deaths": CAUSE_DEATHS,
    "risk_deaths": RISK_DEATHS,
    "population_counts": POPULATION_COUNTS,
    "death_rates": DEATH_RATES,
    "exposure_values": EXPOSURE_VALUES,
    "registry_deaths": REGISTRY_DEATHS,
    "factor_shares": FACTOR_SHARES,
    "year_codes": YEAR_CODES,
    "labelled_estimates": LABELLED_ESTIMATES,
    "dump_text": DUMP_TEXT,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class SourceTables:
    """Lazy accessors for the delivered tables in one folder.

    Each attribute is a fresh, unevaluated scan; nothing is read until an
    action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        # The jobs rely on ANSI casts (bad years and overflow fail) and on
        # adaptive execution; make sure the session has them on.
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def cause_deaths(self) -> DataFrame:
        return self.table("cause_deaths")

    @property
    def risk_deaths(self) -> DataFrame:
        return self.table("risk_deaths")

    @property
    def population_counts(self) -> DataFrame:
        return self.table("population_counts")

    @property
    def death_rates(self) -> DataFrame:
        return self.table("death_rates")

    @property
    def exposure_values(self) -> DataFrame:
        return self.table("exposure_values")

    @property
    def registry_deaths(self) -> DataFrame:
        return self.table("registry_deaths")

    @property
    def factor_shares(self) -> DataFrame:
        return self.table("factor_shares")

    @property
    def year_codes(self) -> DataFrame:
        return self.table("year_codes")

    @property
    def labelled_estimates(self) -> DataFrame:
        return self.table("labelled_estimates")

    @property
    def dump_text(self) -> DataFrame:
        return self.table("dump_text")
