"""Regression tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from adtally.catalog import discover_queries
from tests.support import get_data_dir, get_query_plan, settings


def get_plan_by_name(spark, name: str) -> str:
    return get_query_plan(discover_queries()[name](spark, get_data_dir("sf0.001")))


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_incremental", 0),
        ("enrich_events", 0),
        ("campaign_summary", 1),
        ("publisher_summary", 1),
        ("quality_band_funnel", 1),
        ("bid_response", 1),
        ("approx_arrival_lag", 1),
        ("campaign_daily_trend", 2),
        ("hour_weekday_heatmap", 2),
        ("kpi_overview", 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs_or_joins(
    spark, name, shuffles
):
    plan = get_plan_by_name(spark, name)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


def test_summary_uses_column_pruning_and_partial_aggregation(spark):
    plan = get_plan_by_name(spark, "daily_stats")
    assert "ReadSchema: struct<clicks:int,apply_count:int,day_of_week:int>" in plan
    assert "partial_sum" in plan


def test_top_campaigns_applies_partial_window_group_limit_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_plan_by_name(spark, "top_campaigns_per_industry"),
    )


@pytest.mark.parametrize(
    "name", ["join_jobs", "join_publishers", "dimension_drift_audit", "idle_jobs"]
)
def test_dimensions_are_not_broadcast_above_size_threshold(spark, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_plan_by_name(spark, name)
