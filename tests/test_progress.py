"""The streams' progress, read from their checkpoints, over restarts."""

from __future__ import annotations

import re

from riskatlas import jobs
from riskatlas.sources.tables import SourceTables
from riskatlas.streaming import attribution_streams as streams
from riskatlas.streaming import progress

from conftest import data_dir, plan_text


def test_report_counts_every_row_once(spark):
    source = data_dir("odd")
    tables = SourceTables(spark, source)
    got = {r.job: (r.rows_read, r.newest_year) for r in jobs.stream_lag_report(spark, source).collect()}
    years = {r.year_id: r.year for r in tables.year_codes.orderBy("line_no").collect()}
    registry = [years.get(r.year_id) for r in tables.registry_deaths.collect()]
    coded = [r.year for t in (tables.cause_deaths, tables.risk_deaths) for r in t.select("year").collect()]
    found = []
    for r in jobs.ingest_dump_tables(spark, source).collect():
        if not r.short and r.table_name in progress.YEAR_FIELDS:
            found.append(r.fields[progress.YEAR_FIELDS[r.table_name] - 1])
    assert got == {
        "registry_attribution_stream": (len(registry), max(y for y in registry if y)),
        "coded_attribution_stream": (len(coded), max(y for y in coded if y)),
        "dump_ingest_stream": (tables.dump_text.count(), max(int(y) for y in found if y and re.fullmatch("[0-9]+", y)))}


def test_a_restart_adds_only_what_is_new(spark, tmp_path):
    rows = spark.createDataFrame([(i, 1 + i % 3, 12, 0, 1, 1.0, 1.0) for i in range(30)], "id long, year_id int, disease_id int, "
                                 "region_id int, gender_id int, total_cases double, death_cases double")
    codes = spark.createDataFrame([(1, 1, 2011), (2, 2, 2012), (3, 3, 2013)], "line_no long, year_id int, year int")
    run = streams.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    landing, name = str(tmp_path / "landing"), "registry_attribution_stream"

    def report():
        return [tuple(r) for r in progress.stream_lag_report(spark, landing, codes, {name: run}).collect()]

    rows.where("year_id < 3").repartition(2).write.parquet(f"{landing}/registry_deaths.parquet")
    assert report() == [(name, 0, 0, None)]
    for _ in range(2):
        streams.registry_attribution_stream(spark, landing, codes, run, max_files_per_trigger=1)
        assert report() == [(name, 2, 20, 2012)]
    rows.where("year_id = 3").coalesce(1).write.mode("append").parquet(f"{landing}/registry_deaths.parquet")
    assert report() == [(name, 2, 20, 2012)]  # landed, but not processed yet
    streams.registry_attribution_stream(spark, landing, codes, run, max_files_per_trigger=1)
    assert report() == [(name, 3, 30, 2013)]


def test_processed_rows_stay_where_they_were_read(spark, tmp_path):
    # By file, all rows of a large file would meet in one task.
    rows = spark.createDataFrame([(i, 1, 12, 0, 1, 1.0, 1.0) for i in range(30)], "id long, year_id int, disease_id int, "
                                 "region_id int, gender_id int, total_cases double, death_cases double")
    codes = spark.createDataFrame([(1, 1, 2011)], "line_no long, year_id int, year int")
    run, landing = streams.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "output")), str(tmp_path / "landing")
    rows.write.parquet(f"{landing}/registry_deaths.parquet")
    streams.registry_attribution_stream(spark, landing, codes, run)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = progress.processed_rows(spark, landing, "registry_deaths", run)
        plan = plan_text(found)
        assert found.count() == 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
