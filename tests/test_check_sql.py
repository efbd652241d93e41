"""Each report against its check SQL, run by DuckDB over the same tables."""

import os

import pytest

from fleetflow import jobs
from fleetflow.operators import quality
from fleetflow.plans import activity, audit, dashboard, dwell, erasure, fleet, forecast, ingest, movement, needs, places, rewards, stock
from fleetflow.sources import intake
from tests.conftest import DATA_DIR
from tests.support import duck, same_rows

CHECK_SQL = {
    "location_volume": activity.LOCATION_VOLUME_SQL, "zone_ratio": activity.ZONE_RATIO_SQL,
    "store_summary": activity.STORE_SUMMARY_SQL, "store_daily_trend": activity.STORE_DAILY_TREND_SQL,
    "net_flow_by_location_day": activity.NET_FLOW_BY_LOCATION_DAY_SQL,
    "hour_weekday_matrix": activity.HOUR_WEEKDAY_MATRIX_SQL, "daily_trend": activity.DAILY_TREND_SQL,
    "hourly_pattern": activity.HOURLY_PATTERN_SQL, "late_arrival_profile": activity.LATE_ARRIVAL_PROFILE_SQL,
    "trolley_activity": activity.TROLLEY_ACTIVITY_SQL, "trolley_reach": activity.TROLLEY_REACH_SQL,
    "user_activity": activity.USER_ACTIVITY_SQL, "top_users": activity.TOP_USERS_SQL,
    "total_pickups": activity.TOTAL_PICKUPS_SQL, "total_dropoffs": activity.TOTAL_DROPOFFS_SQL,
    "pickup_ratio": activity.PICKUP_RATIO_SQL, "overview_kpis": activity.OVERVIEW_KPIS_SQL,
    "scan_heatmap": activity.SCAN_HEATMAP_SQL,
    "active_stock_counts": stock.ACTIVE_STOCK_COUNTS_SQL, "stock_levels": stock.STOCK_LEVELS_SQL,
    "threshold_alerts": stock.THRESHOLD_ALERTS_SQL, "understocked_count": stock.UNDERSTOCKED_COUNT_SQL,
    "stalest_trolleys": stock.STALEST_TROLLEYS_SQL, "idle_trolleys": stock.IDLE_TROLLEYS_SQL,
    "trolley_state_refresh": stock.TROLLEY_STATE_REFRESH_SQL,
    "trolley_snapshot_drift": stock.TROLLEY_SNAPSHOT_DRIFT_SQL,
    "daily_stock_history": stock.DAILY_STOCK_HISTORY_SQL,
    "trolley_loss_watch": stock.TROLLEY_LOSS_WATCH_SQL,
    "dwell_times": dwell.DWELL_TIMES_SQL, "unmatched_dropoffs": dwell.UNMATCHED_DROPOFFS_SQL,
    "dwell_summary_by_zone": dwell.DWELL_SUMMARY_BY_ZONE_SQL,
    "pickup_dropoff_flows": dwell.PICKUP_DROPOFF_FLOWS_SQL,
    "location_turnover": dwell.LOCATION_TURNOVER_SQL,
    "trolley_dwell_by_user": dwell.TROLLEY_DWELL_BY_USER_SQL,
    "award_rewards": rewards.AWARD_REWARDS_SQL, "reward_eligibility": rewards.REWARD_ELIGIBILITY_SQL,
    "reward_backfill": rewards.REWARD_BACKFILL_SQL, "reward_balances": rewards.REWARD_BALANCES_SQL,
    "reward_reconciliation": rewards.REWARD_RECONCILIATION_SQL,
    "restock_summary": ingest.RESTOCK_SUMMARY_SQL, "assign_ids": ingest.ASSIGN_IDS_SQL,
    "coordinate_update": ingest.COORDINATE_UPDATE_SQL, "events_v2_upgrade": ingest.EVENTS_V2_UPGRADE_SQL,
    "event_log_compaction": ingest.EVENT_LOG_COMPACTION_SQL,
    "double_scan_detection": audit.DOUBLE_SCAN_DETECTION_SQL, "gps_distance_check": audit.GPS_DISTANCE_CHECK_SQL,
    "trolley_condition_status": audit.TROLLEY_CONDITION_STATUS_SQL,
    "location_band_audit": audit.LOCATION_BAND_AUDIT_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL, "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "stock_alert_check": stock.STOCK_ALERT_CHECK_SQL,
    "scan_payload_parse": intake.SCAN_PAYLOAD_PARSE_SQL, "apply_defaults": ingest.APPLY_DEFAULTS_SQL,
    "admit_anonymous": ingest.ADMIT_ANONYMOUS_SQL, "admit_authenticated": ingest.ADMIT_AUTHENTICATED_SQL,
    "quarantine_summary": ingest.QUARANTINE_SUMMARY_SQL, "scan_ingest": ingest.SCAN_INGEST_SQL,
    "restock_ingest": ingest.RESTOCK_INGEST_SQL,
    "check_rows": quality.CHECK_ROWS_SQL, "rows_for_role": audit.ROWS_FOR_ROLE_SQL,
    "scan_table": audit.SCAN_TABLE_SQL, "table_export": audit.TABLE_EXPORT_SQL,
    "approx_busiest_trolleys": audit.APPROX_BUSIEST_TROLLEYS_SQL,
    "dashboard_measures": dashboard.DASHBOARD_MEASURES_SQL, "trolley_position_history": movement.TROLLEY_POSITION_HISTORY_SQL,
    "reward_return_effect": rewards.REWARD_RETURN_EFFECT_SQL, "daily_fleet_run": fleet.DAILY_FLEET_RUN_SQL,
    "opening_stock_needs": needs.OPENING_STOCK_NEEDS_SQL, "stock_alert_periods": needs.STOCK_ALERT_PERIODS_SQL,
    "user_erasure": erasure.USER_ERASURE_SQL, "coordinate_completion": places.COORDINATE_COMPLETION_SQL,
    "quarantine_recovery": ingest.QUARANTINE_RECOVERY_SQL,
    "restock_forecast_backtest": forecast.RESTOCK_FORECAST_BACKTEST_SQL,
}

# Reports whose row order is part of the result and has no ties to leave open.
ORDERED = {"daily_trend", "hourly_pattern", "trolley_activity", "user_activity", "top_users", "stalest_trolleys",
           "zone_ratio"}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(f"{DATA_DIR}/{f}")]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = f"{DATA_DIR}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_matches_check_sql(spark, folder, name):
    path, con = folder
    ok, msg = same_rows(getattr(jobs, name)(spark, path), con, CHECK_SQL[name], ordered=name in ORDERED)
    assert ok, msg
