"""Star-schema load: resolve keys, validate, number and publish the facts.

Layout of a warehouse folder ``root``::

    root/releases/<run_id>/_stage            resolved canonical rows (lineage cut)
    root/releases/<run_id>/dim_country ...   the four dimensions
    root/releases/<run_id>/fact_<pair>       one table per pair, own total column
    root/releases/<run_id>/facts_by_pair     all facts, partitioned by pair, for reports
    root/releases/<run_id>/rejects           records that did not resolve
    root/releases/<run_id>/stage_counts      rows per load stage and pair
    root/published/run_id=<run_id>/          one-row manifest, written last

A release becomes visible only when its manifest commits; Spark's job commit
moves the manifest out of ``_temporary`` in one step, and readers pick the
greatest published ``run_id``.  A run that stops at any point therefore
leaves the previous release fully readable, and a rerun simply writes a new
release.  Nothing is ever overwritten in place.

Sizes: the only large input is the union of the source attributions, which
is already aggregated to cells.  After key resolution the grain
``(pair, country_id, sex_id, age_group_id, year_id)`` must be unique, so a
valid load holds at most pairs x countries x sexes x bands x years fact rows
(4 x 4 x 3 x 5 x 11 = 2,640 with the seeded dimensions).  That bound is what
makes the per-pair numbering window and the broadcast dimension joins safe.
"""

from __future__ import annotations

import datetime as _dt
import functools
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules
from riskatlas.functions.codes import round_half_away
from riskatlas.session import apply_job_conf, remove_own_folder, run_jobs

GRAIN_IDS = ("country_id", "sex_id", "age_group_id", "year_id")
FACT_KEY = ("pair", *GRAIN_IDS)
CHECK_NAMES = ("missing_key", "unknown_country", "unknown_sex", "unknown_age_group",
               "unknown_year")
STAGES = ("extracted_USA", "extracted_DEU", "extracted_SWE", "extracted_CHE", "rejected",
          "inserted")
DIMENSION_NAMES = ("dim_country", "dim_sex", "dim_age_group", "dim_year")

log = logging.getLogger("riskatlas.load")


def fact_schema(pair: str) -> T.StructType:
    """Schema of ``fact_<pair>``: grain ids, the pair's total column, attributable."""
    return T.StructType(
        [T.StructField("fact_id", T.LongType())]
        + [T.StructField(c, T.IntegerType()) for c in GRAIN_IDS]
        + [T.StructField(rules.PAIR_TOTAL_COLUMNS[pair], T.DecimalType(15, 2)),
           T.StructField("attributable_deaths", T.DecimalType(15, 2))])


class LoadError(RuntimeError):
    """The load was refused; nothing was published."""


# --- Dimensions ------------------------------------------------------------------------

def dim_country(spark: SparkSession, members=rules.DIM_COUNTRY) -> DataFrame:
    rows = [(i, code, name) for i, (code, name) in enumerate(members, start=1)]
    return spark.createDataFrame(rows, "country_id int, country_code string, country_name string")


def dim_sex(spark: SparkSession, members=rules.DIM_SEX) -> DataFrame:
    rows = [(i, code, name) for i, (code, name) in enumerate(members, start=1)]
    return spark.createDataFrame(rows, "sex_id int, sex_code string, sex_name string")


def dim_age_group(spark: SparkSession, members=rules.DIM_AGE_GROUP) -> DataFrame:
    rows = [(i, *m) for i, m in enumerate(members, start=1)]
    return spark.createDataFrame(
        rows, "age_group_id int, age_group_code string, age_group_name string, "
              "age_from int, age_to int")


def dim_year(spark: SparkSession, years=rules.DIM_YEARS) -> DataFrame:
    rows = [(i, y) for i, y in enumerate(years, start=1)]
    return spark.createDataFrame(rows, "year_id int, year int")


def dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The four seeded dimensions, ids in listed order from 1."""
    return {"dim_country": dim_country(spark), "dim_sex": dim_sex(spark),
            "dim_age_group": dim_age_group(spark), "dim_year": dim_year(spark)}


# --- Key resolution and validation ---------------------------------------------------------

def resolve_with_reason(canonical: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Canonical records with their four dimension ids and a reject reason.

    ``reason`` is NULL for a fully resolved row, else the first failing code
    in the order country, sex, age_group, year.  The dimensions are seeded
    tables of a handful of rows, so they are broadcast.
    """
    country = dims["dim_country"].select("country_code", "country_id")
    sex = dims["dim_sex"].select("sex_code", "sex_id")
    age = dims["dim_age_group"].select("age_group_code", "age_group_id")
    year = dims["dim_year"].select("year", "year_id")
    out = (canonical
           .join(F.broadcast(country), "country_code", "left")
           .join(F.broadcast(sex), "sex_code", "left")
           .join(F.broadcast(age), "age_group_code", "left")
           .join(F.broadcast(year), "year", "left"))
    reason = (F.when(F.col("country_id").isNull(), F.lit("country"))
              .when(F.col("sex_id").isNull(), F.lit("sex"))
              .when(F.col("age_group_id").isNull(), F.lit("age_group"))
              .when(F.col("year_id").isNull(), F.lit("year")))
    return out.withColumn("reason", reason)


def resolve_keys(canonical: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fully resolved records: the four ids and both measures, unrounded."""
    return (resolve_with_reason(canonical, dims).filter(F.col("reason").isNull())
            .select("pair", *GRAIN_IDS, "total_deaths", "attributable_deaths"))


def load_rejects(canonical: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Records that cannot load, with the first failing code as ``reason``."""
    return (resolve_with_reason(canonical, dims).filter(F.col("reason").isNotNull())
            .select("pair", "country_code", "sex_code", "age_group_code", "year",
                    "total_deaths", "attributable_deaths", "reason"))


def reject_sample(rejects: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rejects in a fixed order, for the load log."""
    return rejects.orderBy("pair", "country_code", "sex_code", "age_group_code", "year",
                           "total_deaths", "attributable_deaths").limit(n)


def unique_violations(resolved: DataFrame) -> DataFrame:
    """Grains held by more than one resolved record; any row aborts the load."""
    return (resolved.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def decimal_measures(canonical: DataFrame) -> DataFrame:
    """Both measures as decimal(15,2), halves away from zero; overflow fails."""
    return canonical.select(
        "pair", "country_code", "sex_code", "age_group_code", "year",
        round_half_away("total_deaths").alias("total_deaths"),
        round_half_away("attributable_deaths").alias("attributable_deaths"))


def surrogate_ids(facts: DataFrame) -> DataFrame:
    """Number each pair's facts 1..n.

    One window partition per pair; a valid load holds at most a few thousand
    facts per pair (the grain is unique over the dimensions), so this never
    concentrates a large input in one task.
    """
    w = Window.partitionBy("pair").orderBy(*GRAIN_IDS)
    return facts.withColumn("fact_id", F.row_number().over(w).cast("long"))


def constraint_violations(facts: DataFrame, dims: dict[str, DataFrame],
                          pairs: Sequence[str] = rules.PAIRS) -> DataFrame:
    """Facts breaking a declared constraint, one row per pair and check."""
    spark = facts.sparkSession
    flagged = (facts
               .join(F.broadcast(dims["dim_country"].select("country_id").withColumn("_c", F.lit(1))),
                     "country_id", "left")
               .join(F.broadcast(dims["dim_sex"].select("sex_id").withColumn("_s", F.lit(1))),
                     "sex_id", "left")
               .join(F.broadcast(dims["dim_age_group"].select("age_group_id").withColumn("_a", F.lit(1))),
                     "age_group_id", "left")
               .join(F.broadcast(dims["dim_year"].select("year_id").withColumn("_y", F.lit(1))),
                     "year_id", "left"))
    any_null = functools.reduce(lambda a, b: a | b,
                                [F.col(c).isNull() for c in GRAIN_IDS]).cast("int")
    counts = flagged.groupBy("pair").agg(
        F.sum(any_null).alias("missing_key"),
        F.sum((F.col("country_id").isNotNull() & F.col("_c").isNull()).cast("int")).alias("unknown_country"),
        F.sum((F.col("sex_id").isNotNull() & F.col("_s").isNull()).cast("int")).alias("unknown_sex"),
        F.sum((F.col("age_group_id").isNotNull() & F.col("_a").isNull()).cast("int")).alias("unknown_age_group"),
        F.sum((F.col("year_id").isNotNull() & F.col("_y").isNull()).cast("int")).alias("unknown_year"))
    stack = "stack({n}, {args}) as (check_name, violations)".format(
        n=len(CHECK_NAMES), args=", ".join(f"'{c}', {c}" for c in CHECK_NAMES))
    long = counts.selectExpr("pair", stack)
    scaffold = spark.createDataFrame([(p, c) for p in pairs for c in CHECK_NAMES],
                                     "pair string, check_name string")
    return (scaffold.join(long, ["pair", "check_name"], "left")
            .select("pair", "check_name",
                    F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long"))
                    .alias("violations")))


def stage_counts(staged: DataFrame, inserted: DataFrame,
                 pairs: Sequence[str] = rules.PAIRS) -> DataFrame:
    """Rows per load stage and pair, 0 where a stage has none."""
    spark = staged.sparkSession
    extracted = (staged.groupBy("country_code", "pair").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.concat(F.lit("extracted_"), F.col("country_code")).alias("stage"),
                         "pair", "rows"))
    rejected = (staged.filter(F.col("reason").isNotNull()).groupBy("pair")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rejected").alias("stage"),
                                                              "pair", "rows"))
    ins = (inserted.groupBy("pair").agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit("inserted").alias("stage"), "pair", "rows"))
    scaffold = spark.createDataFrame([(s, p) for s in STAGES for p in pairs],
                                     "stage string, pair string")
    return (scaffold.join(extracted.unionByName(rejected).unionByName(ins), ["stage", "pair"], "left")
            .select("stage", "pair", F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")))


# --- Release management --------------------------------------------------------------------

def _new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


FACTS_BY_PAIR_SCHEMA = T.StructType(
    [T.StructField("fact_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in GRAIN_IDS]
    + [T.StructField("total_deaths", T.DecimalType(15, 2)),
       T.StructField("attributable_deaths", T.DecimalType(15, 2)),
       T.StructField("pair", T.StringType())])


@dataclass
class Release:
    """One published (or staged) set of dimensions and facts.

    Table handles are kept per release, so reports that run one after the
    other reuse the same file listings instead of listing the folders again.
    """

    spark: SparkSession
    root: str
    run_id: str
    _tables: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def path(self) -> str:
        return f"{self.root}/releases/{self.run_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.table_path(name))
        return self._tables[name]

    def dims(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in DIMENSION_NAMES}

    def fact_table(self, pair: str) -> DataFrame:
        """One pair's fact table; a pair that loaded no rows reads as empty."""
        try:
            return self.read(f"fact_{pair}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], fact_schema(pair))

    def facts(self, pairs: Sequence[str] = rules.PAIRS) -> DataFrame:
        """All facts as one long table with ``pair`` and ``total_deaths``.

        This reads the release's copy of the facts partitioned by pair, so a
        filter on ``pair`` prunes whole partitions; its rows are exactly those
        of the four ``fact_<pair>`` tables.
        """
        if "facts_by_pair" not in self._tables:
            self._tables["facts_by_pair"] = (self.spark.read.schema(FACTS_BY_PAIR_SCHEMA)
                                             .parquet(self.table_path("facts_by_pair")))
        df = self._tables["facts_by_pair"]
        if tuple(pairs) != tuple(rules.PAIRS):
            df = df.filter(F.col("pair").isin(list(pairs)))
        return df.select("pair", "fact_id", *GRAIN_IDS, "total_deaths", "attributable_deaths")

    def rejects(self) -> DataFrame:
        return self.read("rejects")

    def stage_counts(self) -> DataFrame:
        return self.read("stage_counts")

    def register_views(self, pairs: Sequence[str] = rules.PAIRS) -> list[str]:
        """Expose the eight warehouse tables under their names for ``spark.sql``."""
        for name in DIMENSION_NAMES:
            self.read(name).createOrReplaceTempView(name)
        for pair in pairs:
            self.fact_table(pair).createOrReplaceTempView(f"fact_{pair}")
        return list(DIMENSION_NAMES) + [f"fact_{p}" for p in pairs]


# Manifest columns; run_id is the partition folder, read as text.  Manifests
# written before pair_rows existed read it as NULL.
MANIFEST_SCHEMA = "published_at string, fact_rows long, pair_rows map<string,bigint>, source string, run_id string"


class Warehouse:
    """A folder of releases with one published pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/published"

    def _manifests(self) -> DataFrame | None:
        """Published manifests (run_id read as text), or None before the first load."""
        try:
            return (self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def current_run_id(self) -> str | None:
        """The greatest published run id (one aggregate over the manifests)."""
        manifests = self._manifests()
        if manifests is None:
            return None
        return manifests.agg(F.max("run_id").alias("run_id")).first().run_id

    def current(self) -> Release | None:
        """The newest published release, or None before the first load."""
        run_id = self.current_run_id()
        return Release(self.spark, self.root, run_id) if run_id else None

    def previous(self, release: Release) -> Release | None:
        """The newest release published before ``release``, or None."""
        manifests = self._manifests()
        if manifests is None:
            return None
        run_id = (manifests.filter(F.col("run_id") < release.run_id)
                  .agg(F.max("run_id").alias("run_id")).first().run_id)
        return Release(self.spark, self.root, run_id) if run_id else None

    def history(self) -> DataFrame:
        """One row per published release: run id, publish time, fact rows in all and per pair."""
        manifests = self._manifests()
        if manifests is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA).select(
                "run_id", "published_at", "fact_rows", "pair_rows")
        return manifests.select("run_id", "published_at", "fact_rows", "pair_rows").orderBy("run_id")

    def made_from(self, source: str) -> Release | None:
        """The newest published release whose sources had this fingerprint, or None."""
        manifests = self._manifests()
        if manifests is None:
            return None
        run_id = manifests.filter(F.col("source") == source).agg(F.max("run_id")).first()[0]
        return Release(self.spark, self.root, run_id) if run_id else None

    def publish(self, release: Release, summary: dict[str, int], source: str | None = None) -> None:
        """Make ``release`` current in one step by committing its manifest."""
        schema = T.StructType([T.StructField("published_at", T.StringType()),
                               T.StructField("fact_rows", T.LongType()),
                               T.StructField("pair_rows", T.MapType(T.StringType(), T.LongType())),
                               T.StructField("source", T.StringType())])
        pair_rows = {k: int(v) for k, v in summary.items() if k != "fact_rows"}
        row = (_dt.datetime.now(_dt.timezone.utc).isoformat(), int(summary.get("fact_rows", 0)),
               pair_rows, source)
        (self.spark.createDataFrame([row], schema).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.manifest_path}/run_id={release.run_id}"))


def stage_release(warehouse: Warehouse, canonical: DataFrame, run_id: str | None = None) -> Release:
    """Resolve keys and round measures, writing the result once (lineage cut).

    This is the only job that touches the large inputs.  Decimal overflow
    fails it under ANSI rules, before anything else is written.
    """
    release = Release(warehouse.spark, warehouse.root, run_id or _new_run_id())
    dims = dimensions(warehouse.spark)
    resolved = resolve_with_reason(canonical, dims)
    accepted = F.col("reason").isNull()
    staged = resolved.select(
        "pair", "country_code", "sex_code", "age_group_code", "year",
        "total_deaths", "attributable_deaths", *GRAIN_IDS, "reason",
        F.when(accepted, round_half_away("total_deaths")).alias("total_dec"),
        F.when(accepted, round_half_away("attributable_deaths")).alias("attr_dec"))
    staged.write.mode("errorifexists").parquet(release.table_path("_stage"))
    return release


def validate_release(release: Release) -> DataFrame:
    """Check the staged rows; raise ``LoadError`` on a duplicate grain or a missing key.

    One aggregate over the accepted rows finds both: grains held more than
    once, and grains with a NULL id (none are expected, since a missing id
    is a reject reason, but the constraint is checked before publishing).
    """
    staged = release.read("_stage")
    accepted = staged.filter(F.col("reason").isNull())
    any_missing = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GRAIN_IDS])
    bad = (accepted.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("copies"))
           .filter((F.col("copies") > 1) | any_missing).limit(5).collect())
    missing = [r.asDict() for r in bad if any(r[c] is None for c in GRAIN_IDS)]
    if missing:
        raise LoadError(f"fact row with a missing key, load refused: {missing}")
    if bad:
        raise LoadError(f"duplicate fact grain, load refused: {[r.asDict() for r in bad]}")
    return accepted


def write_release(release: Release, accepted: DataFrame, pairs: Sequence[str] = rules.PAIRS,
                  carried: DataFrame | None = None) -> dict[str, int]:
    """Write dimensions, per-pair fact tables, rejects and stage counts.

    ``carried`` are facts of an earlier release to publish with the accepted ones.
    The numbered facts are written once (partitioned by pair); every other
    output is a small independent job, so they are submitted together.
    """
    spark = release.spark
    facts = accepted.select("pair", *GRAIN_IDS, F.col("total_dec").alias("total_deaths"),
                            F.col("attr_dec").alias("attributable_deaths"))
    if carried is not None:
        facts = facts.unionByName(carried.select(facts.columns))
    facts = surrogate_ids(facts)
    facts_path = release.table_path("facts_by_pair")
    facts.write.mode("errorifexists").partitionBy("pair").parquet(facts_path)
    numbered = spark.read.schema(FACTS_BY_PAIR_SCHEMA).parquet(facts_path)
    counts = {r.pair: r["count"] for r in numbered.groupBy("pair").count().collect()}
    staged = release.read("_stage")
    writes = []
    for name, df in dimensions(spark).items():
        writes.append(lambda df=df, name=name: df.coalesce(1).write.mode("errorifexists")
                      .parquet(release.table_path(name)))
    for pair in pairs:
        if counts.get(pair):
            fact = (numbered.filter(F.col("pair") == pair)
                    .select("fact_id", *GRAIN_IDS,
                            F.col("total_deaths").alias(rules.PAIR_TOTAL_COLUMNS[pair]),
                            "attributable_deaths"))
            writes.append(lambda fact=fact, pair=pair: fact.coalesce(1).write.mode("errorifexists")
                          .parquet(release.table_path(f"fact_{pair}")))
    rejects = (staged.filter(F.col("reason").isNotNull())
               .select("pair", "country_code", "sex_code", "age_group_code", "year",
                       "total_deaths", "attributable_deaths", "reason"))
    writes.append(lambda: rejects.write.mode("errorifexists").parquet(release.table_path("rejects")))
    stage = stage_counts(staged, numbered, pairs)
    writes.append(lambda: stage.coalesce(1).write.mode("errorifexists")
                  .parquet(release.table_path("stage_counts")))
    run_jobs(writes)
    for row in release.read("stage_counts").collect():   # 24 rows: stages x pairs
        log.info("load %s: %s %s = %d", release.run_id, row.stage, row.pair, row.rows)
    summary = {pair: int(counts.get(pair, 0)) for pair in pairs}
    summary["fact_rows"] = sum(summary.values())
    return summary


def fact_sink(fact: DataFrame, path: str | None = None, jdbc_url: str | None = None,
              jdbc_table: str | None = None, jdbc_properties: dict | None = None) -> int:
    """Write one pair's fact table and return its row count.

    The table goes to Parquet at ``path`` and/or, when ``jdbc_url`` is given,
    is appended to ``jdbc_table`` over JDBC (the database's driver must be on
    the classpath).  An empty pair writes nothing and returns 0; readers see
    an empty table with the declared schema.  The input is the numbered fact
    set, already written once, so counting it first does not recompute the load.
    """
    rows = fact.count()
    if rows and path:
        fact.coalesce(1).write.mode("errorifexists").parquet(path)
    if rows and jdbc_url:
        fact.write.mode("append").jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})
    return rows


def build_warehouse(spark: SparkSession, canonical: DataFrame, root: str,
                    pairs: Sequence[str] = rules.PAIRS, source: str | None = None,
                    carried: DataFrame | None = None) -> Release:
    """Load canonical records into a new release and publish it in one step.

    Raises ``LoadError`` (publishing nothing) on a duplicate grain; ANSI
    errors (decimal overflow, bad casts) also fail before publishing.  A load
    that fails removes what it has written.  ``source`` is kept with the
    release, to tell later whether the sources have changed.  ``carried`` are
    facts of an earlier release, of other countries than the records, that the
    new release holds unchanged.
    """
    apply_job_conf(spark)
    warehouse = Warehouse(spark, root)
    release = Release(spark, warehouse.root, _new_run_id())
    try:
        stage_release(warehouse, canonical, release.run_id)
        accepted = validate_release(release)
        summary = write_release(release, accepted, pairs, carried)
    except Exception:
        remove_own_folder(spark, release.path)
        raise
    warehouse.publish(release, summary, source)
    return release


def release_diff(current: Release, previous: Release | None) -> DataFrame:
    """What a refresh changed: facts of two releases side by side on the grain.

    ``change`` is ``added``, ``removed``, ``changed`` or ``same``.  Without a
    previous release every fact is ``added``.  Facts are bounded by the
    dimensions, so the full outer join is small.
    """
    new = current.facts().select(*FACT_KEY, F.col("total_deaths").alias("new_total"),
                                 F.col("attributable_deaths").alias("new_attributable"))
    if previous is None:
        old = current.spark.createDataFrame([], T.StructType(
            [T.StructField("pair", T.StringType())]
            + [T.StructField(c, T.IntegerType()) for c in GRAIN_IDS]
            + [T.StructField("old_total", T.DecimalType(15, 2)),
               T.StructField("old_attributable", T.DecimalType(15, 2))]))
    else:
        old = previous.facts().select(*FACT_KEY, F.col("total_deaths").alias("old_total"),
                                      F.col("attributable_deaths").alias("old_attributable"))
    joined = new.join(old, list(FACT_KEY), "full")
    change = (F.when(F.col("old_total").isNull() & F.col("old_attributable").isNull()
                     & F.col("new_total").isNotNull(), F.lit("added"))
              .when(F.col("new_total").isNull() & F.col("new_attributable").isNull(), F.lit("removed"))
              .when(F.col("old_total").eqNullSafe(F.col("new_total"))
                    & F.col("old_attributable").eqNullSafe(F.col("new_attributable")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.select(*FACT_KEY, "old_total", "new_total", "old_attributable", "new_attributable",
                         change.alias("change"))
