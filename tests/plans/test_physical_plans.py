"""Regression tests for physical plan properties that determine performance at scale."""

import re

import pytest

from clicktide.plans.catalog import jobs
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, tables):
    return lambda name: get_physical_plan(jobs()[name](spark, tables))


@pytest.mark.parametrize(
    "name",
    [
        "hot_products",
        "login_alert_visits",
        "login_fails_adjacent",
        "new_returning_visitors_approx",
        "payment_full_join",
        "payment_interval_join",
        "payment_reconciliation",
        "running_stats",
        "sorted_value_history",
        "user_sessions",
        "watermark_progress",
    ],
)
def test_plan_has_no_python_udfs_single_partition_or_cross_joins(plan, name):
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("select_user_visits")
    assert "EqualTo(username" in plan_text and "arrival_ts" not in plan_text


def test_rank_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("hot_products"))


def test_skewed_totals_use_partial_aggregation_and_one_shuffle(plan):
    plan_text = plan("skewed_key_totals")
    assert "partial_sum" in plan_text and plan_text.count("Exchange") == 1


def test_python_aggregate_and_count_share_one_shuffle(plan):
    assert plan("sensor_medians_sql").count("Exchange") == 1
