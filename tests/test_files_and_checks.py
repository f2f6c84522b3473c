"""Loads straight from delivered files, and checks of the load on made-up bad rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskatlas import jobs
from riskatlas.plans import from_files, quality, reports
from riskatlas.plans import warehouse as W
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir
from test_labelled import HEADER, write_csv

CANONICAL = ("pair string, country_code string, sex_code string, age_group_code string, year int, "
             "total_deaths double, attributable_deaths double")
LUNG = "smoking_lung_cancer"


@pytest.fixture()
def delivery(spark, tmp_path):
    """The dump statements and labelled rows of the small tables, written as the files they come from."""
    tables = SourceTables(spark, data_dir("sf0.01"))
    folder = tmp_path / "delivery"
    folder.mkdir()
    for row in tables.dump_text.orderBy("line_no").collect():
        with open(folder / row.dump_name, "a", encoding="utf-8") as f:
            f.write(row.text.rstrip().rstrip(";") + ";\n")
    extracts = tables.labelled_estimates.collect()
    for name in ("total_deaths.csv", "attributable_deaths.csv"):
        write_csv(folder / name, HEADER, [[r[c] for c in HEADER] for r in extracts if r.source_file == name])
    return folder


def test_files_load_like_their_tables(spark, delivery, tmp_path):
    release = from_files.refresh_from_files(spark, str(delivery), str(tmp_path / "warehouse"))
    expected = jobs.build_warehouse_from_dumps(spark, data_dir("sf0.01"))
    assert expected.count() > 0
    assert_same_rows(release.facts().select(expected.columns).collect(), expected.collect())


def test_missing_files_fail_by_name(spark, delivery, tmp_path):
    for path in delivery.glob("*.sql"):
        lines = path.read_text(encoding="utf-8").replace("disease_data", "other_data")
        path.write_text(lines, encoding="utf-8")
    with pytest.raises(FileNotFoundError, match="disease_data"):
        from_files.refresh_from_files(spark, str(delivery), str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="total_deaths.csv"):
        from_files.refresh_from_files(spark, str(tmp_path), str(tmp_path / "warehouse"))


def test_load_checks_find_bad_rows(spark):
    dims = W.dimensions(spark)
    good = (LUNG, "DEU", "M", "ALL", 2017, 5.0, 1.0)
    bad = [(LUNG, "XXX", "M", "ALL", 2017, 1.0, 1.0), (LUNG, "DEU", "?", "ALL", 2017, 2.0, 1.0),
           (LUNG, "DEU", "M", "9-9", 2017, 3.0, 1.0), (LUNG, "DEU", "M", "ALL", 1900, 4.0, 1.0),
           (LUNG, None, None, None, None, 6.0, 1.0)]  # made up: codes that no dimension has
    records = spark.createDataFrame([good, good, *bad], CANONICAL)
    resolved = W.resolve_keys(records, dims)
    assert [r.copies for r in W.unique_violations(resolved).collect()] == [2]
    rejects = W.load_rejects(records, dims)
    assert sorted(r.reason for r in rejects.collect()) == ["age_group", "country", "country", "sex", "year"]
    assert [r.total_deaths for r in W.reject_sample(rejects).collect()] == [6.0, 2.0, 3.0]
    facts = resolved.limit(1).withColumn("year_id", F.lit(999)).withColumn("sex_id", F.lit(None).cast("int"))
    found = {r.check_name: r.violations for r in W.constraint_violations(facts, dims).collect() if r.violations}
    assert found == {"missing_key": 1, "unknown_year": 1}


def test_reports_by_hand(spark, tmp_path):
    rows = [(LUNG, "DEU", "M", "ALL", 2016, 10.0, 4.0), (LUNG, "DEU", "M", "ALL", 2017, 20.0, 30.0),
            (LUNG, "DEU", "F", "ALL", 2017, 40.0, 10.0)]
    release = W.build_warehouse(spark, spark.createDataFrame(rows, CANONICAL), str(tmp_path / "warehouse"))
    assert len(reports.attributable_above_total(release).collect()) == 1
    gap = {r.year: (float(r.gap), r.ratio) for r in quality.sex_gap_trend(reports.star_facts(release)).collect()}
    assert gap == {2017: (20.0, 3.0)}
    by_sex = reports.sex_breakdown(release, LUNG).collect()
    assert [(float(r.total_deaths), float(r.attributable_deaths)) for r in by_sex] == [(40.0, 10.0), (30.0, 34.0)]
    rate = reports.per_capita(release, LUNG, 2017, {"DEU": 2_000_000}).first()
    assert (int(rate.deaths), int(rate.deaths_per_million)) == (60, 30)
