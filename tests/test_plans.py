"""Physical plans: no Python in the hot path, one scan of raw quotes, pruned and pushed-down reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricewave import queries
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY = [
    "valid_quotes", "clean_quotes", "jevons_mean", "duplicate_quotes", "late_quotes", "ingest_audit",
    "raw_file_count", "inject_faults_exact", "inject_faults_hashed", "product_categories",
    "sku_category_changes", "forward_fill", "yoy_pairs", "yoy_pairs_any_category", "fisher_components",
    "category_yoy", "overall_yoy", "index_formulas", "undefined_index_rows", "panel_yoy", "category_move_gap",
    "sku_yoy", "jevons_yoy", "fisher_mom", "index_result_listed_categories", "filled_yoy_index", "jump_alerts",
    "max_jump", "yoy_daily_change", "project_prices", "projected_index", "resample_daily", "resample_weekly",
    "resample_monthly", "chart_series", "index_series_gaps", "sku_price_jumps", "daily_jump_share",
    "category_contributions", "category_contributions_monthly",
]


def _final_plan(df) -> str:
    """The adaptive plan as it ran (its initial plan, printed after it, is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_index_reads_raw_quotes_once_without_sorting(spark):
    plan = _final_plan(queries.index_result_listed_categories(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "SortMergeJoin" not in plan
    assert "ReusedExchange" in plan


def test_quote_scan_prunes_columns_and_pushes_filters(spark):
    df = queries.clean_quotes(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: "):].split("]")[0]
    for f in ("IsNotNull(price)", "GreaterThan(price,0.0)", "IsNotNull(change_date)"):
        assert f in pushed, pushed
    read_schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "name" not in read_schema and "source_file" not in read_schema


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = queries.clean_quotes(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan and "partial_sum" in plan


def test_window_read_prunes_month_partitions(spark, warehouse):
    from pricewave import plans
    from pricewave.sources.readers import read_fact_for_dates, read_quotes, table_path

    plans.ingest_quotes(read_quotes(spark, table_path(data_dir("sf0.001"), "quotes")), warehouse)
    df = read_fact_for_dates(spark, warehouse.fact, "2029-02-01", "2029-02-28")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [month" in plan
    months = {r["m"] for r in df.select(F.date_format("date", "yyyyMM").alias("m")).distinct().collect()}
    assert months <= {"202802", "202902"}
    assert df.inputFiles() and df.where(~F.month("date").isin(2)).count() == 0


def test_pair_listing_computes_the_panel_once(spark):
    plan = _final_plan(queries.yoy_pairs(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_both_matchings_read_and_shuffle_the_panel_once(spark):
    plan = _final_plan(queries.category_move_gap(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "ReusedExchange" not in plan


@pytest.mark.parametrize("name", ["category_contributions", "category_contributions_monthly"])
def test_contributions_match_the_panel_once(spark, name):
    plan = _final_plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "ReusedExchange" not in plan


def test_revisions_group_the_quotes_once(spark):
    plan = _final_plan(queries.index_revisions(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


def test_quotes_are_dealt_before_they_are_grouped(spark):
    plan = _final_plan(queries.clean_quotes(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("partial_avg") < plan.index("Exchange hashpartitioning")
