"""Labelled extracts: CSV round trips, missing files and the risk-column rule."""

from __future__ import annotations

import pytest

from riskatlas.sources import labelled
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir, plan_text

HEADER = ["location_name", "measure_name", "metric_name", "sex_name", "age_name", "cause_name",
          "rei_name", "rei_id", "year", "val"]


def _csv_value(v):
    if v is None:
        return ""
    text = str(v)
    return '"' + text.replace('"', '""') + '"' if ("," in text or '"' in text) else text


def write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(_csv_value(v) for v in r) + "\n")


def test_csv_round_trip_matches_the_table(spark, tmp_path):
    src = SourceTables(spark, data_dir("odd")).labelled_estimates
    for name in ("total_deaths.csv", "attributable_deaths.csv"):
        rows = src.filter(src.source_file == name).select(*HEADER).collect()
        write_csv(tmp_path / name, HEADER, [tuple(r) for r in rows])
    back = labelled.read_labelled_csv(spark, [str(tmp_path / "total_deaths.csv"),
                                              str(tmp_path / "attributable_deaths.csv")])
    cols = ["source_file", *HEADER]
    # Empty text and NULL are the same thing in CSV, so compare with empty labels as NULL.
    def norm(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(norm(back.select(*cols).collect()), norm(src.select(*cols).collect()))


def test_missing_extract_fails_naming_it(spark, tmp_path):
    rows = SourceTables(spark, data_dir("odd")).labelled_estimates
    with pytest.raises(FileNotFoundError, match="nope.csv"):
        labelled.labelled_scan(rows, "nope.csv")
    with pytest.raises(Exception, match="missing.csv"):
        labelled.read_labelled_csv(spark, str(tmp_path / "missing.csv")).count()


def test_glob_skips_files_without_risk_and_reads_risk_id(spark, tmp_path):
    # Made-up extracts: one without a risk column, one using the older risk_id header.
    write_csv(tmp_path / "a.csv", ["location_name", "measure_name", "sex_name", "age_name", "cause_name",
                                   "year", "val"], [("X", "Deaths", "Male", "All ages", "C", 2017, 1.0)])
    write_csv(tmp_path / "b.csv", ["location_name", "measure_name", "sex_name", "age_name", "cause_name",
                                   "risk_id", "year", "val"], [("Y", "Deaths", "Male", "All ages", "C", 99, 2017, 2.0)])
    out = labelled.read_labelled_glob(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()
    assert [(r.source_file, r.rei_id, r.val) for r in out] == [("b.csv", 99, 2.0)]


def test_table_glob_skips_extracts_without_risk(spark):
    rows = SourceTables(spark, data_dir("odd")).labelled_estimates
    local = rows.select("source_file", "rei_id").collect()
    with_risk = {r.source_file for r in local if r.rei_id is not None}
    out = labelled.labelled_glob_scan(rows)
    assert {r.source_file for r in out.select("source_file").distinct().collect()} == with_risk
    assert out.count() == sum(1 for r in local if r.source_file in with_risk)
    only_totals = rows.filter(rows.source_file == "total_deaths.csv").withColumn("rei_id", rows.rei_id * None)
    assert labelled.labelled_glob_scan(only_totals).count() == 0


def test_table_glob_leaves_rows_where_they_were_read(spark):
    # By extract, most rows would meet in one task.
    rows = spark.createDataFrame([("a.csv", "X", "Deaths", "Male", "All ages", "C", None, 2017, 1.0),
                                  ("b.csv", "Y", "Deaths", "Male", "All ages", "C", 99, 2017, 2.0),
                                  ("b.csv", "Y", "Deaths", "Male", "All ages", "C", None, 2018, 3.0)],
                                 "source_file string, location_name string, measure_name string, sex_name string, "
                                 "age_name string, cause_name string, rei_id long, year int, val double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = labelled.labelled_glob_scan(rows)
        plan = plan_text(found)
        assert sorted(r.val for r in found.collect()) == [2.0, 3.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
