"""Spark session settings and the shared scratch folder.

The job keeps every measure in doubles until load and relies on ANSI mode so
that bad casts and decimal overflow fail the job instead of turning into NULL.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import tempfile
import uuid
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs depend on: ANSI casts (bad text and decimal overflow fail
# instead of becoming NULL) and adaptive execution (runtime-sized broadcasts,
# partition coalescing and skew splitting).
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Defaults for sessions this library builds; anything else is left to the cluster.
JOB_CONF = {
    **REQUIRED_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


# Sizing for very large inputs (hundreds of TB over a thousand executors).
# Scans split files into 256 MB tasks; shuffles start wide and adaptive
# execution coalesces them to ~256 MB partitions after measuring, so the
# small post-aggregation shuffles of this job collapse to a few tasks while
# the full-table shuffles (row-id dedupe, distinct counts) stay spill-free.
# Skewed partitions over 512 MB and 5x the median are split at runtime, and a
# join side is broadcast only when measured below 64 MB.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "riskatlas",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  large_input: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the job depends on.

    ``large_input`` adds :data:`LARGE_INPUT_CONF`, the sizing for cluster runs
    over very large tables; explicit ``shuffle_partitions`` and
    ``extra_conf`` still win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if large_input:
        conf.update(LARGE_INPUT_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Switch on the runtime SQL settings the jobs depend on, if a session lacks them."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It comes from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting (a test or a laptop run) gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="riskatlas-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def absolute(path: str) -> str:
    """A local path made absolute; a URI such as ``s3a://bucket/folder`` unchanged."""
    return path.rstrip("/") if "://" in path or path.startswith("file:") else os.path.abspath(path)


def source_fingerprint(spark: SparkSession, folder: str, tables: Sequence[str], code: Sequence[ModuleType]) -> str:
    """Changes whenever a file of one of ``tables`` is added, removed or replaced, or the code or its settings change.

    Names, lengths and modification times are hashed by Spark; no file is opened.
    ``code`` are the modules that decide the result, with the values of their constants.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(folder, t) for t in tables])
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    made_by = hashlib.sha1()
    for module in code:
        constants = {k: v for k, v in sorted(vars(module).items()) if k.isupper()}
        made_by.update(f"{inspect.getsource(module)}{constants!r}".encode())
    return f"{row[0]}-{(row[1] or 0) & (1 << 64) - 1:016x}-{made_by.hexdigest()[:16]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever file system it is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system it is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, on whatever file system it is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def table_path(folder: str, name: str) -> str:
    """Path of one source table (a Parquet file or folder) inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def run_jobs(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions (zero-argument callables) concurrently.

    Each action is its own Spark job; submitting them from several driver
    threads lets the scheduler run their tasks side by side instead of one
    small job after another.  The first failure is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
