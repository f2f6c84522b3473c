"""Plan shape: pushed filters, no Python in the hot path, bounded broadcasts."""

from __future__ import annotations

from riskatlas.plans import attribution as A
from riskatlas.plans import warehouse as W
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir, plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_coded_scan_gets_the_filters(spark):
    src = SourceTables(spark, data_dir("sf0.01"))
    df = A.attribution_coded(src.cause_deaths, src.risk_deaths)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(measure_id), IsNotNull(metric_id)" in plan
    assert "In(risk_id, [102,108,85,99])" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<measure_id:string,sex_id:string,age_id:string,cause_id:string,metric_id:string,year:int,value:double>" in plan


def test_all_sources_run_without_python_or_cross_joins(spark):
    src = SourceTables(spark, data_dir("sf0.01"))
    canonical = A.all_sources(src)
    resolved = W.resolve_with_reason(canonical, W.dimensions(spark))
    plan = plan_text(resolved)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def test_results_do_not_depend_on_partitioning(spark):
    src = SourceTables(spark, data_dir("odd"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = A.all_sources(src).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = A.all_sources(src).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_single_aggregate_forms_equal_the_joins(spark):
    """The one-shuffle attributions give exactly what the two-aggregate joins give."""
    for folder in ("odd", "sf0.01"):
        src = SourceTables(spark, data_dir(folder))
        joined = A.to_canonical(A.cause_rollup(A.coded_cause_join(src.cause_deaths, src.risk_deaths)), "USA")
        assert_same_rows(A.attribution_coded(src.cause_deaths, src.risk_deaths).collect(), joined.collect())
        labelled = src.labelled_estimates
        assert_same_rows(A.labelled_cells_one_pass(labelled).collect(),
                         A.labelled_total_join(labelled).collect())


def test_raw_rows_are_pre_aggregated_before_shuffling(spark):
    """Every exchange over source rows sits above a partial aggregate (hot keys collapse map-side)."""
    src = SourceTables(spark, data_dir("sf0.01"))
    for df in (A.attribution_coded(src.cause_deaths, src.risk_deaths),
               A.attribution_from_rates(src.death_rates, src.population_counts),
               A.attribution_from_registry(src.registry_deaths, src.year_codes),
               A.attribution_labelled(src.labelled_estimates)):
        text = plan_text(df)
        tree = text.split("\n\n\n")[0].splitlines()
        for i, line in enumerate(tree):
            if "Exchange" in line and "BroadcastExchange" not in line:
                below = tree[i + 1].strip()
                assert "Aggregate" in below, f"exchange over raw rows:\n{text[:2000]}"
        assert "partial_" in text
