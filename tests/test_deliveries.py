"""Delivered dump files whose statements are hard to find, and reloads that build on an earlier warehouse."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskatlas import rules
from riskatlas.plans import etl, from_files, reports
from riskatlas.plans import warehouse as W
from riskatlas.sources import dump
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir

CANONICAL = ("pair string, country_code string, sex_code string, age_group_code string, year int, "
             "total_deaths double, attributable_deaths double")
LUNG, LIVER = "smoking_lung_cancer", "alcohol_cirrhosis"


def rows_of(spark, path, table):
    return [r.fields for r in dump.dump_rows(dump.read_dump_files(spark, str(path)), table).orderBy("line_no", "pos").collect()]


def test_statement_ends_are_found_outside_quotes_only(spark, tmp_path):
    # Made-up dump: ends of statements inside quotes and comments, and two statements on one line.
    (tmp_path / "a.sql").write_text(
        "-- it's a comment;\n"
        "INSERT INTO rok VALUES (1, 'one;\ntwo;\n;\nthree');\n"
        "INSERT INTO rok VALUES (2, 'plain'); INSERT INTO population VALUES ('x', ';', 'INSERT INTO rok VALUES (9, 9);\n');\n"
        "/* don't; */ INSERT INTO rok VALUES (3, 'it''s;\n'), (4, 'a \\';\n b'), (5, '');\n"
        "\n  ;\nINSERT INTO rok VALUES (6, '--;\n'), (7, 'end')", encoding="utf-8")
    assert rows_of(spark, tmp_path / "a.sql", "rok") == [
        ["1", "one;\ntwo;\n;\nthree"], ["2", "plain"], ["3", "it's;\n"], ["4", "a ';\n b"], ["5", ""], ["6", "--;\n"], ["7", "end"]]
    assert rows_of(spark, tmp_path / "a.sql", "population") == [["x", ";", "INSERT INTO rok VALUES (9, 9);\n"]]


def test_quotes_are_followed_over_file_splits(spark, tmp_path, monkeypatch):
    draw = random.Random(4)
    said = [["".join(draw.choice(["a", ";\n", ";", "''", "\\'", ",", "(", "--", "\n", "é"]) for _ in range(draw.randrange(12)))
             for _ in range(draw.randrange(1, 4))] for _ in range(400)]
    (tmp_path / "a.sql").mkdir()  # one dump in parts
    for part in range(2):
        lines = [f"INSERT INTO rok VALUES {', '.join(f'({i}, {chr(39)}{t}{chr(39)})' for t in said[i])};\n"
                 for i in range(200 * part, 200 * part + 200)]
        (tmp_path / "a.sql" / f"part-{part}").write_text("".join(lines), encoding="utf-8")
    expected = [[str(i), t.replace("''", "'").replace("\\'", "'")] for i, texts in enumerate(said) for t in texts]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        assert rows_of(spark, tmp_path / "a.sql", "rok") == expected
        monkeypatch.setattr(dump, "MOST_SENT", 0)
        assert rows_of(spark, tmp_path / "a.sql", "rok") == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_unclosed_quote_fails_naming_the_dump(spark, tmp_path):
    (tmp_path / "cut.sql").write_text("INSERT INTO rok VALUES (1, 'never closed;\n);\n")
    with pytest.raises(Exception, match="never ends in cut.sql"):
        dump.read_dump_files(spark, str(tmp_path / "cut.sql")).collect()


def test_a_missing_dump_or_risk_column_fails_by_name(spark, tmp_path):
    header = "location_name,measure_name,metric_name,sex_name,age_name,cause_name,year,val"
    for name in ("total_deaths.csv", "attributable_deaths.csv"):
        (tmp_path / name).write_text(header + "\n")
    with pytest.raises(ValueError, match="attributable_deaths.csv has no column rei_name"):
        from_files.refresh_from_files(spark, str(tmp_path), str(tmp_path / "wh"))
    (tmp_path / "attributable_deaths.csv").write_text(header + ",rei_name,rei_id\n")
    with pytest.raises(FileNotFoundError, match="usa.sql"):
        from_files.refresh_from_files(spark, str(tmp_path), str(tmp_path / "wh"))


def test_a_failed_typed_table_is_written_again(spark, tmp_path):
    bad = spark.createDataFrame([(1, "sweden.sql", "INSERT INTO rok VALUES (1, 'no year');")], "line_no long, dump_name string, text string")
    out = str(tmp_path / "ingest")
    dump.write_tuples(dump.ingest_dump_tables(bad), out)
    for _ in range(2):  # the second call must not take what the first one left for a finished table
        with pytest.raises(Exception, match="no year"):
            dump.write_typed_tables(spark, out)
    assert (tmp_path / "ingest" / "population" / "_SUCCESS").exists() and not (tmp_path / "ingest" / "rok").exists()


def facts(release):
    return release.facts().select("pair", "fact_id", *W.GRAIN_IDS, "total_deaths", "attributable_deaths")


@pytest.mark.parametrize("country", ["SWE", "USA"])
def test_one_country_is_reloaded(spark, tmp_path, country):
    source, root = data_dir("sf0.001"), str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError, match="wh"):
        etl.refresh_country(spark, source, root, country)
    # Made up: the country has one fact that its source does not give, and another one has changed since.
    other = "DEU"
    records = etl.canonical_records(spark, source).where(F.col("country_code") != country)
    stale = spark.createDataFrame([(LUNG, country, "B", "0-14", 2013, 5.0, 1.0)], CANONICAL)
    changed = records.withColumn("total_deaths", F.when(F.col("country_code") == other, F.col("total_deaths") + 1000).otherwise(F.col("total_deaths")))
    earlier = W.build_warehouse(spark, changed.unionByName(stale), root)
    expected = W.build_warehouse(spark, changed.unionByName(
        etl.canonical_records(spark, source).where(F.col("country_code") == country)), str(tmp_path / "whole"))
    for _ in range(2):
        new = etl.refresh_country(spark, source, root, country)
        assert_same_rows(facts(new).collect(), facts(expected).collect())
        assert W.Warehouse(spark, root).current().run_id == new.run_id != earlier.run_id
    extracted = new.stage_counts().where("stage LIKE 'extracted%' AND rows > 0").select("stage").distinct().collect()
    assert [r.stage for r in extracted] == [f"extracted_{country}"]


def test_a_refused_country_leaves_the_warehouse(spark, tmp_path, monkeypatch):
    source, root = data_dir("sf0.001"), str(tmp_path / "wh")
    before = W.build_warehouse(spark, spark.createDataFrame([(LUNG, "USA", "M", "0-14", 2014, 5.0, 1.0)], CANONICAL), root)
    with pytest.raises(ValueError, match="XXX"):
        etl.refresh_country(spark, source, root, "XXX")
    twice = lambda sources, country: spark.createDataFrame([(LUNG, country, "M", "ALL", 2014, 5.0, 1.0)] * 2, CANONICAL)
    monkeypatch.setattr(etl.attribution, "one_source", twice)
    with pytest.raises(W.LoadError):
        etl.refresh_country(spark, source, root, "SWE")
    assert W.Warehouse(spark, root).current().run_id == before.run_id


def test_a_release_is_reused_until_rules_or_its_own_tables_change(spark, tmp_path, monkeypatch):
    source = tmp_path / "sources"
    source.mkdir()
    for name in etl.LOADED_TABLES:
        getattr(SourceTables(spark, data_dir("sf0.001")), name).write.parquet(str(source / f"{name}.parquet"))
    root = str(tmp_path / "wh")
    first = etl.current_release(spark, str(source), root)
    (source / "documents.parquet").write_text("no source of a load")
    assert etl.current_release(spark, str(source), root).run_id == first.run_id
    monkeypatch.setattr(rules, "RATE_PER", 50000.0)
    assert etl.current_release(spark, str(source), root).run_id != first.run_id


def test_reports_are_kept_and_need_no_sources(spark, tmp_path):
    root, out = str(tmp_path / "wh"), str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="wh"):
        reports.run_reports(spark, root, out)
    records = [(LUNG, "USA", "F", "70+", 2017, 10.25, 4.0), (LUNG, "DEU", "M", "ALL", 2017, 20.5, 30.0), (LIVER, "USA", "M", "70+", 2016, 1.0, 0.5)]
    W.build_warehouse(spark, spark.createDataFrame(records, CANONICAL), root)
    lines = {r.report: (r.row_count, r.total_deaths and float(r.total_deaths)) for r in reports.run_reports(spark, root, out).collect()}
    assert lines == {
        "country_year_summary": (3, 32.0), "verification_matrix": (3, 32.0), "country_trend": (1, 10.0), "cell_detail": (1, 10.25),
        "trend_by_country": (2, 31.0), "risk_comparison": (10, 11.25), "sex_breakdown": (2, 30.75), "per_capita": (2, 31.0),
        "attributable_share": (2, 30.75), "load_audit": (5, None)}
    assert spark.read.parquet(f"{out}/sex_breakdown").count() == 2
    with pytest.raises(ValueError, match="nonsense"):
        reports.run_reports(spark, root, str(tmp_path / "other"), ["nonsense"])
    empty = W.build_warehouse(spark, spark.createDataFrame([], CANONICAL), str(tmp_path / "empty"))
    lines = reports.run_reports(spark, empty.root, str(tmp_path / "none"), ["cell_detail", "country_trend"]).collect()
    assert [(r.row_count, float(r.total_deaths)) for r in lines] == [(0, 0.0)] * 2


def test_ranks_are_shared_and_cut(spark, tmp_path):
    # Made up: equal figures per million for two countries.
    records = [(LUNG, "USA", "M", "70+", 2017, 1.0, 326.0), (LUNG, "DEU", "M", "ALL", 2017, 1.0, 83.0), (LUNG, "SWE", "M", "ALL", 2017, 1.0, 5.0)]
    release = W.build_warehouse(spark, spark.createDataFrame(records, CANONICAL), str(tmp_path / "wh"))
    assert [(r["rank"], r.country_name, int(r.deaths_per_million)) for r in reports.pair_ranking(release).collect()] == [
        (1, "Germany", 1), (1, "United States", 1), (3, "Sweden", 0)]
    assert reports.pair_ranking(release, k=2).count() == 2
