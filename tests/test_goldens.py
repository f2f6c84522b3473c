"""Hand-computed cases for each source attribution, the load and the reports.

All rows here are made up for the tests; years are 2017 unless stated.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskatlas.plans import attribution as A
from riskatlas.plans import reports
from riskatlas.plans import warehouse as W
from riskatlas.sources.tables import SCHEMAS


def frame(spark, table, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def coded(id_, sex, age, cause, value, year=2017, measure="1", metric="1", risk=None):
    row = {"id": id_, "measure_id": measure, "sex_id": sex, "age_id": age, "cause_id": cause,
           "metric_id": metric, "year": year, "value": value}
    if risk is not None:
        row["risk_id"] = risk
    return row


def records(df):
    return {(r.pair, r.country_code, r.sex_code, r.age_group_code, r.year):
            (round(r.total_deaths, 6), round(r.attributable_deaths, 6)) for r in df.collect()}


def loaded(df):
    out = W.decimal_measures(df).collect()
    return {(r.pair, r.country_code, r.sex_code, r.age_group_code): (r.total_deaths, r.attributable_deaths)
            for r in out}


def test_coded_join_runs_per_cause_before_summing(spark):
    totals = frame(spark, "cause_deaths", [coded(1, "1", "8", "493", 100.0), coded(2, "1", "9", "493", 50.0),
                                          coded(3, "1", "8", "498", 70.0)])
    risks = frame(spark, "risk_deaths", [coded(1, "1", "8", "493", 30.0, risk="108"),
                                        coded(2, "1", "9", "493", None, risk="108")])
    out = loaded(A.attribution_coded(totals, risks))
    assert out == {("bmi_cardiovascular", "USA", "M", "15-49"): (Decimal("150.00"), Decimal("30.00"))}


def test_coded_missing_total_counts_zero_and_rounds_half_up(spark):
    totals = frame(spark, "cause_deaths", [coded(9, "1", "8", "426", 5.0)])
    risks = frame(spark, "risk_deaths", [coded(1, "2", "25", "426", 12.345, risk="99")])
    out = loaded(A.attribution_coded(totals, risks))
    assert out == {("smoking_lung_cancer", "USA", "F", "50-69"): (Decimal("0.00"), Decimal("12.35"))}


def test_coded_filters_drop_rows(spark):
    totals = frame(spark, "cause_deaths", [coded(1, "1", "8", "426", 5.0)])
    risks = frame(spark, "risk_deaths", [
        coded(1, "1", "8", "426", 1.0, risk="99", year=2013),
        coded(2, "1", "22", "426", 1.0, risk="99"),
        coded(3, "1", "8", "426", 1.0, risk="99", metric="3"),
        coded(4, "1", "8", "493", 1.0, risk="99"),
        coded(5, " 1", "8", "426", 1.0, risk="99"),   # padded code compares as text
        coded(6, "1", "08", "426", 1.0, risk="99"),
    ])
    assert A.attribution_coded(totals, risks).count() == 0


def test_coded_keeps_both_sexes(spark):
    totals = frame(spark, "cause_deaths", [coded(1, "3", "25", "521", 10.0)])
    risks = frame(spark, "risk_deaths", [coded(1, "3", "25", "521", 4.0, risk="102")])
    out = loaded(A.attribution_coded(totals, risks))
    assert out == {("alcohol_cirrhosis", "USA", "B", "50-69"): (Decimal("10.00"), Decimal("4.00"))}


def test_coded_repeated_rows_count_each_time(spark):
    totals = frame(spark, "cause_deaths", [coded(1, "1", "25", "426", 10.0)] * 2)
    risks = frame(spark, "risk_deaths", [coded(1, "1", "25", "426", 4.0, risk="99")] * 3)
    assert records(A.attribution_coded(totals, risks)) == {
        ("smoking_lung_cancer", "USA", "M", "50-69", 2017): (20.0, 12.0)}


def rate(line, table, sex, value, year=2017):
    return {"line_no": line, "table_name": table, "country": "DEU", "sex": sex, "year": year, "rate": value}


def pop(line, sex, value, year=2017, age="Total"):
    return {"line_no": line, "country": "DEU", "sex": sex, "age_group": age, "year": year, "value": value}


def test_rates_last_rate_wins_and_population_sums(spark):
    rates = frame(spark, "death_rates", [rate(1, "dm_lung_cancer_sdr", "Male", 99.0),
                                        rate(5, "dm_lung_cancer_sdr", " Males", 25.5)])
    population = frame(spark, "population_counts", [pop(1, "Male", 40e6), pop(2, "male", 43e6),
                                                   pop(3, "Both sexes", 1e9), pop(4, None, 1e9)])
    out = loaded(A.attribution_from_rates(rates, population))
    assert out == {("smoking_lung_cancer", "DEU", "M", "ALL"): (Decimal("21165.00"), Decimal("16932.00"))}


def test_rates_without_population_give_zero(spark):
    rates = frame(spark, "death_rates", [rate(1, "dm_lung_cancer_sdr", "FEMALE ", 10.0)])
    population = frame(spark, "population_counts", [pop(1, "Male", 40e6)])
    out = loaded(A.attribution_from_rates(rates, population))
    assert out == {("smoking_lung_cancer", "DEU", "F", "ALL"): (Decimal("0.00"), Decimal("0.00"))}


def test_rates_null_winner_counts_zero(spark):
    rates = frame(spark, "death_rates", [rate(1, "dm_liver_disiasee_sdr", "Male", 50.0),
                                        rate(2, "dm_liver_disiasee_sdr", "Male", None)])
    population = frame(spark, "population_counts", [pop(1, "Male", 1e6)])
    assert records(A.attribution_from_rates(rates, population)) == {
        ("alcohol_cirrhosis", "DEU", "M", "ALL", 2017): (0.0, 0.0)}


def reg(id_, disease, gender, deaths, year_id=7, region=0):
    return {"id": id_, "year_id": year_id, "disease_id": disease, "region_id": region,
            "gender_id": gender, "total_cases": None, "death_cases": deaths}


def year_codes(spark, pairs):
    return frame(spark, "year_codes", [{"line_no": i, "year_id": y, "year": v}
                                       for i, (y, v) in enumerate(pairs, start=1)])


def test_registry_sums_regions_and_applies_fraction(spark):
    registry = frame(spark, "registry_deaths", [reg(1, 12, 2, 2000.0, region=1), reg(2, 12, 2, 1742.0, region=2),
                                               reg(3, 12, 2, -5.0), reg(4, 12, 2, None), reg(5, 12, 3, 9000.0)])
    out = A.attribution_from_registry(registry, year_codes(spark, [(7, 2017)]))
    assert loaded(out) == {("smoking_lung_cancer", "SWE", "F", "ALL"): (Decimal("3742.00"), Decimal("2806.50"))}


def test_registry_drops_zero_cells_and_unknown_years(spark):
    registry = frame(spark, "registry_deaths", [reg(1, 12, 1, 0.0), reg(2, 41, 1, 10.0, year_id=14)])
    out = A.attribution_from_registry(registry, year_codes(spark, [(7, 2017)]))
    assert out.count() == 0


def test_registry_later_year_code_wins(spark):
    registry = frame(spark, "registry_deaths", [reg(1, 57, 1, 10.0, year_id=5)])
    codes = year_codes(spark, [(5, 2015), (5, 2016)])
    assert records(A.attribution_from_registry(registry, codes)) == {
        ("alcohol_cirrhosis", "SWE", "M", "ALL", 2016): (10.0, 5.5)}


def lab(source, sex, age, cause, val, rei=None, year=2017, measure="Deaths", metric="Number"):
    return {"source_file": source, "location_name": "Switzerland", "measure_name": measure,
            "metric_name": metric, "sex_name": sex, "age_name": age, "cause_name": cause,
            "rei_name": rei, "rei_id": None, "year": year, "val": val}


def test_labelled_overlapping_causes_sum(spark):
    rows = frame(spark, "labelled_estimates", [
        lab("total_deaths.csv", "Male", "70+ years", "Cardiovascular diseases", 1000.0),
        lab("total_deaths.csv", "Male", "70+ years", "Ischemic heart disease", 400.0),
        lab("attributable_deaths.csv", "Male", "70+ years", "Ischemic heart disease", 60.0,
            rei="High body-mass index"),
    ])
    assert loaded(A.attribution_labelled(rows)) == {
        ("bmi_cardiovascular", "CHE", "M", "70+"): (Decimal("1400.00"), Decimal("60.00"))}


def test_labelled_totals_drive(spark):
    rows = frame(spark, "labelled_estimates", [
        lab("total_deaths.csv", "Female", "15-49 years", "Tracheal, bronchus, and lung cancer", 8.0),
        lab("attributable_deaths.csv", "Female", "All ages", "Tracheal, bronchus, and lung cancer", 3.0,
            rei="Smoking"),
        lab("total_deaths.csv", "Female", " 15-49 years", "Tracheal, bronchus, and lung cancer", 99.0),
        lab("total_deaths.csv", "female", "15-49 years", "Tracheal, bronchus, and lung cancer", 99.0),
    ])
    assert loaded(A.attribution_labelled(rows)) == {
        ("smoking_lung_cancer", "CHE", "F", "15-49"): (Decimal("8.00"), Decimal("0.00"))}


def canonical(spark, rows):
    return spark.createDataFrame(rows, "pair string, country_code string, sex_code string, "
                                       "age_group_code string, year int, total_deaths double, "
                                       "attributable_deaths double")


def test_rejects_are_counted_and_the_load_succeeds(spark, tmp_path):
    rows = canonical(spark, [("smoking_lung_cancer", "NOR", "M", "ALL", 2017, 1.0, 1.0),
                             ("smoking_lung_cancer", "DEU", "M", "ALL", 2012, 1.0, 1.0),
                             ("smoking_lung_cancer", "DEU", "M", "ALL", 2017, 1.0, 1.0)])
    release = W.build_warehouse(spark, rows, str(tmp_path / "wh"))
    assert {r.reason for r in release.rejects().collect()} == {"country", "year"}
    assert release.facts().count() == 1
    counts = {(r.stage, r.pair): r.rows for r in release.stage_counts().collect()}
    assert counts[("extracted_DEU", "smoking_lung_cancer")] == 2
    assert counts[("rejected", "smoking_lung_cancer")] == 2
    assert counts[("inserted", "smoking_lung_cancer")] == 1


def test_duplicate_grain_refuses_the_load_and_keeps_old_facts(spark, tmp_path):
    root = str(tmp_path / "wh")
    good = canonical(spark, [("bmi_cardiovascular", "SWE", "F", "ALL", 2017, 5.0, 1.0)])
    first = W.build_warehouse(spark, good, root)
    registry = frame(spark, "registry_deaths", [reg(1, 12, 1, 10.0, year_id=5), reg(2, 12, 1, 20.0, year_id=9)])
    codes = year_codes(spark, [(5, 2017), (9, 2017)])
    bad = A.attribution_from_registry(registry, codes)
    with pytest.raises(W.LoadError):
        W.build_warehouse(spark, bad, root)
    current = W.Warehouse(spark, root).current()
    assert current.run_id == first.run_id
    assert current.facts().count() == 1


def test_overflowing_measure_fails_before_publishing(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = W.build_warehouse(spark, canonical(spark, [("alcohol_cirrhosis", "USA", "M", "ALL", 2017, 1.0, 1.0)]), root)
    huge = canonical(spark, [("alcohol_cirrhosis", "USA", "M", "ALL", 2017, 1e13, 1.0)])
    with pytest.raises(Exception):
        W.build_warehouse(spark, huge, root)
    assert W.Warehouse(spark, root).current().run_id == first.run_id


def test_reports_aggregate_each_pair_before_joining(spark, tmp_path):
    rows = []
    for pair in ("smoking_lung_cancer", "bmi_cardiovascular", "pollution_respiratory", "alcohol_cirrhosis"):
        rows += [(pair, "USA", "M", "ALL", 2017, 10.0, 1.0), (pair, "USA", "F", "ALL", 2017, 10.0, 1.0)]
    release = W.build_warehouse(spark, canonical(spark, rows), str(tmp_path / "wh"))
    cmp = {r.year: r for r in reports.risk_comparison(release, "USA", (2014, 2023)).collect()}
    assert len(cmp) == 10
    assert cmp[2017].smoking_lc == Decimal("20.00") and cmp[2017].alcohol_cirr == Decimal("20.00")
    assert cmp[2016].smoking_lc is None


def test_zero_total_gives_null_share(spark, tmp_path):
    rows = canonical(spark, [("smoking_lung_cancer", "DEU", "F", "ALL", 2017, 0.0, 0.0)])
    release = W.build_warehouse(spark, rows, str(tmp_path / "wh"))
    (row,) = reports.attributable_share(release).collect()
    assert row.attributable_percentage is None and row.total_deaths == Decimal("0.00")


def test_load_audit_shows_empty_tables(spark, tmp_path):
    rows = canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0),
                             ("smoking_lung_cancer", "USA", "F", "ALL", 2017, 1.0, 1.0),
                             ("bmi_cardiovascular", "USA", "F", "ALL", 2017, 1.0, 1.0)])
    release = W.build_warehouse(spark, rows, str(tmp_path / "wh"))
    audit = [(r.table_name, r.total_records) for r in reports.load_audit(release).collect()]
    assert audit == [("fact_smoking_lung_cancer", 2), ("fact_bmi_cardiovascular", 1),
                     ("fact_pollution_respiratory", 0), ("fact_alcohol_cirrhosis", 0), ("TOTAL", 3)]
    views = {r.table_name: r.row_count for r in reports.warehouse_views(release).collect()}
    assert views["fact_alcohol_cirrhosis"] == 0 and views["dim_year"] == 11
    assert spark.sql("SELECT SUM(lung_cancer_deaths) AS s FROM fact_smoking_lung_cancer").first().s == Decimal("2.00")


def test_summary_rounds_half_away_and_zero_fills(spark, tmp_path):
    rows = canonical(spark, [("smoking_lung_cancer", "SWE", "F", "ALL", 2017, 3742.0, 2806.5)])
    release = W.build_warehouse(spark, rows, str(tmp_path / "wh"))
    (row,) = reports.country_year_summary(release).collect()
    assert (row.country_name, row.year, row.total_lc, row.attr_lc, row.total_cvd) == (
        "Sweden", 2017, Decimal("3742"), Decimal("2807"), Decimal("0"))


def test_fact_ids_restart_per_pair_and_refresh(spark, tmp_path):
    root = str(tmp_path / "wh")
    rows = canonical(spark, [("smoking_lung_cancer", "USA", s, "ALL", y, 1.0, 1.0)
                             for s in ("M", "F") for y in (2015, 2016)] +
                     [("bmi_cardiovascular", "CHE", "M", "ALL", 2016, 1.0, 1.0)])
    for _ in range(2):
        release = W.build_warehouse(spark, rows, root)
        ids = release.facts().groupBy("pair").agg(F.sort_array(F.collect_list("fact_id")).alias("ids"))
        assert {r.pair: r.ids for r in ids.collect()} == {"smoking_lung_cancer": [1, 2, 3, 4],
                                                          "bmi_cardiovascular": [1]}


def test_stopped_load_stays_invisible_and_rerun_publishes(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = W.build_warehouse(spark, canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0)]), root)
    warehouse = W.Warehouse(spark, root)
    # A run that stops after staging and validating, before writing facts or publishing.
    stopped = W.stage_release(warehouse, canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2018, 9.0, 9.0)]))
    W.validate_release(stopped)
    assert warehouse.current().run_id == first.run_id
    assert [r.year_id for r in warehouse.current().facts().collect()] == [5]
    rerun = W.build_warehouse(spark, canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2019, 2.0, 1.0)]), root)
    assert warehouse.current().run_id == rerun.run_id != stopped.run_id
    assert [r.year_id for r in warehouse.current().facts().collect()] == [7]


def test_failure_while_writing_release_tables_keeps_old_release(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    first = W.build_warehouse(spark, canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0)]), root)

    def failing_stage_counts(staged, inserted, pairs):
        # A made-up fault: this table's job fails at runtime (ANSI division by zero).
        return staged.sparkSession.range(1).select((F.lit(1) / F.lit(0)).alias("rows"))

    monkeypatch.setattr(W, "stage_counts", failing_stage_counts)
    with pytest.raises(Exception):
        W.build_warehouse(spark, canonical(spark, [("smoking_lung_cancer", "USA", "F", "ALL", 2018, 5.0, 1.0)]), root)
    current = W.Warehouse(spark, root).current()
    assert current.run_id == first.run_id
    assert [(r.sex_id, r.year_id) for r in current.facts().collect()] == [(1, 5)]


def test_release_diff_shows_what_a_refresh_changed(spark, tmp_path):
    root = str(tmp_path / "wh")
    W.build_warehouse(spark, canonical(spark, [
        ("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0),
        ("smoking_lung_cancer", "USA", "F", "ALL", 2017, 2.0, 1.0),
        ("smoking_lung_cancer", "USA", "B", "ALL", 2017, 3.0, 1.0)]), root)
    second = W.build_warehouse(spark, canonical(spark, [
        ("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0),
        ("smoking_lung_cancer", "USA", "F", "ALL", 2017, 2.5, 1.0),
        ("smoking_lung_cancer", "USA", "M", "ALL", 2018, 4.0, 1.0)]), root)
    wh = W.Warehouse(spark, root)
    diff = {(r.sex_id, r.year_id): r.change for r in W.release_diff(second, wh.previous(second)).collect()}
    assert diff == {(1, 5): "same", (2, 5): "changed", (3, 5): "removed", (1, 6): "added"}
    first_only = W.release_diff(wh.previous(second), None).collect()
    assert {r.change for r in first_only} == {"added"}


def test_refresh_history_lists_releases_with_pair_counts(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh = W.Warehouse(spark, root)
    assert wh.history().count() == 0
    first = W.build_warehouse(spark, canonical(spark, [("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0)]), root)
    second = W.build_warehouse(spark, canonical(spark, [
        ("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0),
        ("alcohol_cirrhosis", "USA", "M", "ALL", 2017, 1.0, 1.0)]), root)
    rows = wh.history().collect()
    assert [r.run_id for r in rows] == [first.run_id, second.run_id]
    assert [r.fact_rows for r in rows] == [1, 2]
    assert rows[1].pair_rows["alcohol_cirrhosis"] == 1 and rows[0].pair_rows["alcohol_cirrhosis"] == 0
