"""Year-partitioned source layout: same results, pruned scans."""

from __future__ import annotations

from riskatlas.plans import attribution as A
from riskatlas.sources.layout import partition_by_year
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir, plan_text


def test_year_partitioned_layout_gives_same_records_and_prunes(spark, tmp_path):
    out = str(tmp_path / "laid_out")
    partition_by_year(spark, data_dir("odd"), out)
    flat, parted = SourceTables(spark, data_dir("odd")), SourceTables(spark, out)
    assert_same_rows(A.all_sources(parted).collect(), A.all_sources(flat).collect())
    plan = plan_text(A.attribution_coded(parted.cause_deaths, parted.risk_deaths))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
