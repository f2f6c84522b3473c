"""Every job with expected-result SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from riskatlas import jobs
from riskatlas.oracles import ORACLE_SQL

from conftest import assert_same_rows, data_dir, duckdb_rows

ORDERED = {"country_year_summary", "etl_run", "verification_matrix", "country_trend",
           "trend_by_country", "risk_comparison", "attributable_share", "load_audit"}


# Sums of doubles that come in another order can round a tie the other way: a cent for each such fact.
TO_THE_CENT = {"double_count_audit"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, folder):
    src = data_dir(folder)
    got = getattr(jobs, name)(spark, src).collect()
    expected = duckdb_rows(src, ORACLE_SQL[name])
    if name in TO_THE_CENT:
        got, expected = ({r[:3]: [float(x) for x in r[3:]] for r in map(tuple, rows)} for rows in (got, expected))
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k], abs=0.021) for k in got)
        return
    assert_same_rows(got, expected, ordered=name in ORDERED and folder == "sf0.01")
