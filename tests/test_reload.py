"""Loads and ingests follow their source files; streams read tables in any layout; odd inputs load."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from riskatlas import jobs
from riskatlas.plans import attribution as A
from riskatlas.plans import etl, quality
from riskatlas.plans import warehouse as W
from riskatlas.session import absolute, build_session
from riskatlas.sources import dump, labelled
from riskatlas.sources.layout import partition_by_year
from riskatlas.sources.tables import SCHEMAS, SourceTables
from riskatlas.streaming import attribution_streams as S

from conftest import assert_same_rows, data_dir

CANONICAL = ("pair string, country_code string, sex_code string, age_group_code string, year int, "
             "total_deaths double, attributable_deaths double")


@pytest.fixture()
def sources(tmp_path):
    """A folder with its own copy of the smallest tables."""
    folder = tmp_path / "sources"
    folder.mkdir()
    for name in SCHEMAS:
        pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")), folder / f"{name}.parquet")
    return folder


def halve(folder, name):
    """Replace a table by its first half."""
    table = pq.read_table(folder / f"{name}.parquet")
    pq.write_table(table.slice(0, table.num_rows // 2), folder / f"{name}.parquet")


def test_release_is_reused_until_a_source_changes(spark, sources):
    first = etl.current_release(spark, str(sources))
    etl._LOADED.clear()  # as in a new process
    assert etl.current_release(spark, str(sources)).run_id == first.run_id
    halve(sources, "registry_deaths")
    assert etl.current_release(spark, str(sources)).run_id > first.run_id


def test_reports_run_on_a_warehouse_folder(spark, sources, tmp_path):
    root = str(tmp_path / "warehouse")
    etl.refresh(spark, str(sources), root)
    assert_same_rows(jobs.country_year_summary(spark, root).collect(),
                     jobs.country_year_summary(spark, str(sources)).collect())


def test_ingest_is_reused_until_a_dump_changes(spark, sources):
    whole = jobs.ingest_dump_tables(spark, str(sources)).count()
    folder = jobs._ingest(spark, str(sources))
    jobs._INGESTED.clear()  # as in a new process
    assert jobs._ingest(spark, str(sources)) == folder
    halve(sources, "dump_text")
    assert jobs.ingest_dump_tables(spark, str(sources)).count() < whole


@pytest.mark.parametrize("by_year", [False, True])
def test_streams_read_folder_tables(spark, tmp_path, by_year):
    source, landing = SourceTables(spark, data_dir("odd")), str(tmp_path / "landing")
    if by_year:
        partition_by_year(spark, data_dir("odd"), landing)
    else:
        for name in ("cause_deaths", "risk_deaths"):
            getattr(source, name).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    run = S.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    S.coded_attribution_stream(spark, landing, run)
    assert_same_rows(S.latest_epoch(spark, run.output, S.CANONICAL_SCHEMA).collect(),
                     A.attribution_coded(source.cause_deaths, source.risk_deaths).collect())


def test_empty_and_rejected_loads_publish(spark, tmp_path):
    empty = W.build_warehouse(spark, spark.createDataFrame([], CANONICAL), str(tmp_path / "a"))
    assert empty.facts().count() == 0
    # A made-up country that no dimension has.
    unknown = spark.createDataFrame([("smoking_lung_cancer", "XXX", "M", "ALL", 2017, 1.0, 1.0)], CANONICAL)
    rejected = W.build_warehouse(spark, unknown, str(tmp_path / "b"))
    assert rejected.facts().count() == 0 and rejected.read("rejects").count() == 1


def test_failed_load_leaves_nothing(spark, tmp_path):
    twice = spark.createDataFrame([("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0)] * 2, CANONICAL)
    with pytest.raises(W.LoadError):
        W.build_warehouse(spark, twice, str(tmp_path / "wh"))
    assert os.listdir(tmp_path / "wh" / "releases") == []


def test_paths_with_a_scheme_stay():
    assert absolute("s3a://bucket/folder/") == "s3a://bucket/folder"
    assert absolute("folder") == os.path.join(os.getcwd(), "folder")


def test_session_takes_static_settings():
    build_session(extra_conf={"spark.sql.warehouse.dir": "/tmp/unused"})


def test_dump_white_space_and_comments(spark):
    text = "/* made up */ -- for the test\nINSERT INTO rok VALUES (1, NULL\n), (\t2\t,\n2012 );"
    rows = spark.createDataFrame([(1, "sweden.sql", text)], "line_no long, dump_name string, text string")
    assert [r.fields for r in dump.dump_rows(rows, "rok").orderBy("pos").collect()] == [["1", None], ["2", "2012"]]


def test_dump_files_never_share_a_line_number(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.sql").write_text("".join(f"INSERT INTO rok VALUES ({i}, 2011);\n" for i in range(50)))
    rows = dump.read_dump_files(spark, [str(tmp_path / "a.sql"), str(tmp_path / "b.sql")]).orderBy("line_no").collect()
    assert len({r.line_no for r in rows}) == 100
    assert [r.dump_name for r in rows] == ["a.sql"] * 50 + ["b.sql"] * 50
    assert [int(r.text.split("(")[1].split(",")[0]) for r in rows] == [*range(50), *range(50)]


def test_csv_without_its_measure_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text("location_name,year\nX,2017\n")
    with pytest.raises(ValueError, match="has no column"):
        labelled.read_labelled_csv(spark, str(tmp_path / "x.csv"))


STAR = "pair string, country_code string, year int, total_deaths double, attributable_deaths double"


def test_fraction_jobs(spark):
    star = spark.createDataFrame([("p", "USA", 2014, 10.0, 5.0), ("p", "USA", 2015, 10.0, 6.0),
                                  ("p", "USA", 2017, 10.0, 12.5)], STAR)
    change = {r.year: r.change for r in quality.implied_fraction_trend(star).collect()}
    assert change[2014] is None and change[2017] is None and change[2015] == pytest.approx(0.1)
    moved = {r.year: (r.attributable_low, r.attributable_high) for r in quality.fraction_sensitivity(star).collect()}
    assert moved[2014] == pytest.approx((4.5, 5.5)) and moved[2017] == (10.0, 10.0)


def test_profile_of_an_empty_table(spark):
    (row,) = quality.profile_table(spark.createDataFrame([], SCHEMAS["cause_deaths"]), "cause_deaths", "value",
                                   "year").collect()
    assert tuple(row) == ("cause_deaths", 0, 0, 0, 0, 0)
