"""Physical plans: no Python in the hot path, pruned scans, the log shuffled once."""

import re

import pytest

from fleetflow import jobs

REPORTS = ["location_volume", "daily_trend", "store_summary", "user_activity", "dwell_times", "reward_eligibility",
           "daily_stock_history", "threshold_alerts", "trolley_snapshot_drift", "scan_payload_parse",
           "quarantine_summary", "check_foreign_keys", "double_scan_detection", "restock_summary"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udfs(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.hourly_pattern(spark, small_dir))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("latitude" not in line and "user_id" not in line for line in read)


def test_day_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.overview_kpis(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in text


# Windows over small aggregated results only: the late-arrival shares (at most six rows) and the
# top-k leaderboard rank (k rows).
SMALL_WINDOWS = {"late_arrival_profile", "top_users"}
LOG_JOBS = ["dwell_times", "unmatched_dropoffs", "daily_stock_history", "trolley_state_refresh", "store_summary",
            "user_activity", "double_scan_detection", "trolley_condition_status", "reward_reconciliation",
            "redistribution_plan", "daily_trend", "location_volume"]


def window_partitioning(df):
    """For every window operator in the physical plan: whether it has partition keys."""
    found, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        kind = node.getClass().getSimpleName()
        if kind == "WindowExec":
            found.append(not node.partitionSpec().isEmpty())
        if kind == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())
            continue
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return found


@pytest.mark.parametrize("name", LOG_JOBS)
def test_windows_over_the_log_are_partitioned(spark, small_dir, name):
    assert all(window_partitioning(getattr(jobs, name)(spark, small_dir)))


@pytest.mark.parametrize("name", sorted(SMALL_WINDOWS))
def test_the_check_sees_small_global_windows(spark, small_dir, name):
    assert not all(window_partitioning(getattr(jobs, name)(spark, small_dir)))


@pytest.mark.parametrize("name", ["store_summary", "store_daily_trend", "dwell_times", "daily_stock_history"])
def test_the_log_is_shuffled_by_event_at_most_once_and_never_broadcast(spark, small_dir, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # leaves only joins that ask for a broadcast
    try:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"hashpartitioning\(event_id#\d+L?, \d+\), REPARTITION", text)) <= 1
    assert "BroadcastHashJoin" not in text


def test_the_forecast_reads_only_its_weeks(spark, small_dir):
    text = plan_text(jobs.restock_demand_forecast(spark, small_dir))
    assert "GreaterThanOrEqual(event_ts,2026-05-05" in text


@pytest.mark.parametrize("name", ["admit_anonymous", "admit_authenticated", "quarantine_summary"])
def test_lookups_do_not_parse_payloads_again(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "from_json" not in text and "scan_intake" not in text
