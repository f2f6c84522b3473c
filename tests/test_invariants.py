"""Laws that hold for any input: counts balance, refreshes repeat, reports agree."""

from __future__ import annotations

from riskatlas.plans import etl, reports
from riskatlas.plans import warehouse as W
from riskatlas.session import scratch_path

from conftest import assert_same_rows, data_dir


def test_counts_balance_and_refresh_repeats(spark):
    for folder in ("sf0.01", "odd"):
        root = scratch_path(spark, "invariants")
        first = etl.refresh(spark, data_dir(folder), root)
        counts = {}
        for r in first.stage_counts().collect():
            counts.setdefault(r.pair, {})[r.stage] = r.rows
        for pair, c in counts.items():
            extracted = sum(v for k, v in c.items() if k.startswith("extracted_"))
            assert extracted == c["rejected"] + c["inserted"], pair
        second = etl.refresh(spark, data_dir(folder), root)
        assert W.Warehouse(spark, root).current().run_id == second.run_id
        cols = ["pair", *W.GRAIN_IDS, "total_deaths", "attributable_deaths"]
        assert_same_rows(second.facts().select(*cols).collect(), first.facts().select(*cols).collect())
        summary = {(r.country_name, r.year): r for r in reports.country_year_summary(second).collect()}
        matrix = {(r.country_name, r.year): r for r in reports.verification_matrix(second).collect()}
        assert summary.keys() == matrix.keys()
        for key, r in summary.items():
            m = matrix[key]
            assert (r.total_lc, r.total_cvd, r.total_resp, r.total_cirr) == (
                m.smoking_lc, m.bmi_cvd, m.pollution_resp, m.alcohol_cirr)
        audit = {r.table_name: r.total_records for r in reports.load_audit(second).collect()}
        assert audit["TOTAL"] == second.facts().count() == sum(
            c["inserted"] for c in counts.values())
