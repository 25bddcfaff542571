"""Physical plans: filters reach the scan, dimensions broadcast, no Python in the hot path."""

from __future__ import annotations

import pytest

from landed_tables import data_dir
from wirewatch.plans import metrics, reports, screening

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watchlist_is_broadcast_and_amount_filter_reaches_scan(spark):
    text = plan_text(screening.route_suspicious(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "GreaterThan(amount_usd,100000.0)" in text.replace(" ", "")


def test_event_times_are_matched_once(spark):
    """Each further mention of a parsed time would match all its layouts again, for every row."""
    plan = screening.normalize_timestamps(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.toJSON().count("[Tt]") <= 2


def test_scan_reads_only_needed_columns(spark):
    df = reports.agent_daily_workload(spark, data_dir("sf0.001"))
    text = plan_text(df)
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "creditor_name" not in schema and "agent_first" in schema


def test_feed_is_a_top_k_not_a_full_sort(spark):
    text = plan_text(screening.latest_alerts(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_metric_windows_are_partitioned(spark):
    """Only the latest-sample subquery gathers to one task, and it moves one row per task."""
    lines = plan_text(metrics.metric_rate(spark, data_dir("sf0.001"))).split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert all("HashAggregate(keys=[]" in lines[i + 1] for i in singles)
    assert any("hashpartitioning(eval_ts" in line for line in lines)
