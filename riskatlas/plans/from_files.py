"""Load a delivery as it arrives: a folder of ``.sql`` dumps and labelled CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.plans.etl import default_warehouse_root
from riskatlas.plans.from_dump import all_sources_from_ingest
from riskatlas.plans.warehouse import Release, build_warehouse
from riskatlas.session import apply_job_conf, is_folder, path_exists, remove_own_folder, scratch_path
from riskatlas.sources import dump, labelled


def read_delivered_dumps(spark: SparkSession, folder: str, line_sep: str = ";\n") -> DataFrame:
    """The tuples of the delivered dumps, each table from the dump of its own country only."""
    wanted = None
    for name, tables in rules.DUMP_FILES.items():
        if not path_exists(spark, f"{folder}/{name}"):
            raise FileNotFoundError(f"{name} is missing in {folder}")
        own = (F.col("dump_name") == name) & F.col("table_name").isin([t.lower() for t in tables])
        wanted = own if wanted is None else wanted | own
    statements = dump.read_dump_files(spark, [f"{folder}/{name}" for name in rules.DUMP_FILES], line_sep)
    return dump.ingest_dump_tables(statements).where(wanted)


def canonical_from_files(spark: SparkSession, folder: str, ingest_dir: str, line_sep: str = ";\n") -> DataFrame:
    """Canonical records of all four sources from the files in ``folder``, whose dumps are parsed into ``ingest_dir``.

    A missing extract, extract column, dump or dump table fails, naming it.  Only
    the totals may lack the risk columns.
    """
    totals, attributable = (f"{folder}/{labelled.FILES[which]}" for which in ("totals", "attributable"))
    extracts = labelled.read_labelled_csv(spark, totals).unionByName(
        labelled.read_labelled_csv(spark, attributable, optional=()))
    dump.write_tuples(read_delivered_dumps(spark, folder, line_sep), ingest_dir)
    found = {row.table_name for row in spark.read.parquet(f"{ingest_dir}/counts").where("kept > 0").collect()}
    missing = [table for tables in rules.DUMP_FILES.values() for table in tables if table.lower() not in found]
    if missing:
        raise FileNotFoundError(f"no dump in {folder} has rows for {', '.join(missing)}")
    return all_sources_from_ingest(spark, ingest_dir, extracts)


def refresh_from_files(spark: SparkSession, folder: str, root: str | None = None, line_sep: str = ";\n") -> Release:
    """Load the files in ``folder`` and publish a new release; use ``;\\r\\n`` for dumps with CRLF lines.

    A load that fails leaves the earlier release current.  The parsed dumps are
    removed when the load has ended, however it ended.
    """
    apply_job_conf(spark)
    ingest_dir = scratch_path(spark, "dump-ingest")
    try:
        return build_warehouse(spark, canonical_from_files(spark, folder, ingest_dir, line_sep),
                               root or default_warehouse_root(spark, folder))
    finally:
        if is_folder(spark, ingest_dir):
            remove_own_folder(spark, ingest_dir)
