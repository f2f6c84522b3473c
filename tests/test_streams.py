"""Streams: arrivals in several batches and a restart give the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskatlas.plans import attribution as A
from riskatlas.sources import dump
from riskatlas.sources.tables import SourceTables
from riskatlas.streaming import attribution_streams as S

from conftest import assert_same_rows, data_dir


def land(table: str, folder: str, landing, parts: int, start: int = 0, stop: int | None = None):
    """Copy a table into ``landing`` as ``parts`` files; write files ``start..stop``."""
    data = pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet"))
    n = data.num_rows
    step = -(-n // parts)
    for i in range(parts)[start:stop]:
        pq.write_table(data.slice(i * step, step), str(landing / f"{table}-{i:03d}.parquet"))


def test_registry_stream_restart_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = S.StreamRun(str(tmp_path / "ck"), str(tmp_path / "out"))
    src = SourceTables(spark, data_dir("odd"))
    land("registry_deaths", "odd", landing, 4, 0, 2)
    S.registry_attribution_stream(spark, str(landing), src.year_codes, run, max_files_per_trigger=1)
    land("registry_deaths", "odd", landing, 4, 2, None)
    S.registry_attribution_stream(spark, str(landing), src.year_codes, run, max_files_per_trigger=1)
    got = S.latest_epoch(spark, run.output, S.CANONICAL_SCHEMA).collect()
    expected = A.attribution_from_registry(src.registry_deaths, src.year_codes).collect()
    assert_same_rows(got, expected)


def test_coded_stream_late_totals_equal_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = S.StreamRun(str(tmp_path / "ck"), str(tmp_path / "out"))
    land("risk_deaths", "odd", landing, 3)          # attributable rows first
    S.coded_attribution_stream(spark, str(landing), run, max_files_per_trigger=2)
    land("cause_deaths", "odd", landing, 3)         # totals arrive after a stop
    S.coded_attribution_stream(spark, str(landing), run, max_files_per_trigger=2)
    got = S.latest_epoch(spark, run.output, S.CANONICAL_SCHEMA).collect()
    src = SourceTables(spark, data_dir("odd"))
    expected = A.attribution_coded(src.cause_deaths, src.risk_deaths).collect()
    assert_same_rows(got, expected)


def test_dump_stream_neither_loses_nor_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = S.StreamRun(str(tmp_path / "ck"), str(tmp_path / "out"))
    land("dump_text", "sf0.01", landing, 5, 0, 3)
    S.dump_ingest_stream(spark, str(landing), run, max_files_per_trigger=1)
    S.dump_ingest_stream(spark, str(landing), run, max_files_per_trigger=1)   # nothing new
    land("dump_text", "sf0.01", landing, 5, 3, None)
    S.dump_ingest_stream(spark, str(landing), run, max_files_per_trigger=1)
    got = S.ingested_tuples(spark, run).collect()
    expected = dump.ingest_dump_tables(SourceTables(spark, data_dir("sf0.01")).dump_text).collect()
    assert_same_rows(got, expected)


def test_registry_stream_runs_continuously(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = S.StreamRun(str(tmp_path / "ck"), str(tmp_path / "out"))
    src = SourceTables(spark, data_dir("odd"))
    land("registry_deaths", "odd", landing, 2)
    query = S.registry_attribution_stream(spark, str(landing), src.year_codes, run, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = S.latest_epoch(spark, run.output, S.CANONICAL_SCHEMA).collect()
    expected = A.attribution_from_registry(src.registry_deaths, src.year_codes).collect()
    assert_same_rows(got, expected)


def test_an_epoch_is_one_file_made_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 40, 1, 8).select(F.spark_partition_id().alias("task"))
    S._write_epoch(rows, str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).select("task").distinct().count() == 8
    assert len(list(tmp_path.glob("epoch=*/*.parquet"))) == 1
