"""Reports on the invented fixture against results worked out by hand."""

from decimal import Decimal

import pytest

from fleetflow.plans import activity, dwell, rewards, stock
from tests.fixture import LOCATIONS, tables, utc


def naive(text):
    """Collected timestamps come back as naive datetimes in the session zone (UTC)."""
    return utc(text).replace(tzinfo=None)

AS_OF = "2026-04-13T00:00:00Z"


@pytest.fixture(scope="module")
def fx(spark):
    t = tables(spark)
    for df in t.values():
        df.cache()
    return t


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_stock_counts_and_labels(fx):
    ids = {name: i for i, name, *_ in LOCATIONS}
    out = {ids[r["location_name"]]: (r["current_trolleys"], r["stock_status"].split()[0])
           for r in rows(stock.stock_levels(fx["locations"], fx["trolleys"]))}
    assert out == {
        11: (3, "OK"), 12: (3, "OK"), 13: (1, "OK"), 21: (3, "UNDERSTOCKED"), 22: (3, "OVERSTOCKED"),
        23: (1, "UNDERSTOCKED"), 31: (1, "OK"), 32: (1, "OK"), 33: (4, "OVERSTOCKED")}


def test_alerts_report_and_understocked(fx):
    alerts = rows(stock.threshold_alerts(fx["locations"], fx["trolleys"]))
    assert [a["location_id"] for a in alerts] == [21, 22, 33]
    assert alerts[0]["message"] == "Moss & Fern - Gate has 3 trolleys — below minimum of 6. Staff restock needed."
    assert alerts[2]["message"] == "Tern - Gate has 4 trolleys — above maximum of 2. Redistribution needed."
    r, = stock.threshold_report(fx["locations"], fx["trolleys"], "2026-07-01T00:00:00Z").collect()
    assert r["checked_at"] == "2026-07-01T00:00:00.000Z"
    assert (r["locations_checked"], r["alerts_count"]) == (8, 3)
    assert [a["location_id"] for a in r["alerts"]] == [21, 22, 33]
    assert rows(stock.understocked_count(fx["locations"], fx["trolleys"])) == [{"understocked": 2}]


def test_empty_report_is_one_row(fx):
    none_active = fx["locations"].where("false")
    r = stock.threshold_report(none_active, fx["trolleys"], AS_OF).collect()
    assert len(r) == 1 and r[0]["locations_checked"] == 0 and r[0]["alerts"] == []


def test_location_volume(fx):
    out = [(r["location_name"], r["total_events"], r["pickup_pct"])
           for r in rows(activity.location_volume(fx["trolley_events"], fx["locations"]))]
    assert out[0] == ("Quill - Lifts", 4, Decimal("50.0"))
    assert set(out[1:]) == {
        ("Quill - North gate", 2, Decimal("100.0")), ("Moss & Fern - Roof", 1, Decimal("0.0")), ("Harbour", 3, Decimal("100.0")),
        ("Tern - Lifts", 1, Decimal("0.0")), ("Tern - Gate", 2, Decimal("50.0"))}


def test_trolley_activity_and_reach(fx):
    act = rows(activity.trolley_activity(fx["trolley_events"], fx["trolleys"]))
    assert len(act) == 7
    assert (act[0]["trolley_id"], act[0]["total_events"], act[0]["pickups"], act[0]["dropoffs"]) == ("K02", 3, 2, 1)
    reach = {r["trolley_id"]: r["locations_visited"] for r in rows(activity.trolley_reach(fx["trolley_events"]))}
    assert reach == {"K01": 2, "K02": 2, "K03": 1, "K04": 2, "K05": 1, "K06": 2, "K07": 1}


def test_user_activity_covers_every_user(fx):
    out = {r["user_id"]: (r["total_scans"], r["first_scan"]) for r in rows(activity.user_activity(fx["trolley_events"], fx["users"]))}
    assert [out[f"S{i}"][0] for i in range(1, 10)] == [4, 2, 1, 2, 2, 2, 0, 0, 0]
    assert out["S9"][1] is None


def test_daily_trend_local_days(fx):
    out = {str(r["event_date"]): (r["total_events"], r["pickups"], r["dropoffs"], r["unique_trolleys"],
                                  r["unique_users"]) for r in rows(activity.daily_trend(fx["trolley_events"]))}
    assert out == {"2026-04-03": (3, 2, 1, 2, 2), "2026-04-04": (4, 2, 2, 2, 3), "2026-04-05": (2, 1, 1, 1, 2),
                   "2026-04-06": (4, 3, 1, 3, 3)}


def test_hourly_pattern_pools_repeated_hour(fx):
    out = {r["hour_of_day"]: r["total_events"] for r in rows(activity.hourly_pattern(fx["trolley_events"]))}
    assert out == {0: 3, 2: 2, 8: 2, 10: 3, 14: 2, 23: 1}


def test_store_reports(fx):
    ev = fx["trolley_events"]
    out = {(r["store_code"], r["retailer"]): (r["total_events"], r["active_trolleys"], r["unique_users"], r["pickups"], r["dropoffs"])
           for r in rows(activity.store_summary(ev, ev, fx["locations"]))}
    assert out == {("Q1", "Quill"): (6, 4, 4, 4, 2), ("Q2", "Quill"): (0, 0, 0, 0, 0), ("M1", "Moss & Fern"): (1, 1, 1, 0, 1),
                   ("M2", "Moss & Fern"): (0, 0, 0, 0, 0), (None, "Harbour"): (3, 3, 2, 3, 0), ("T1", "Tern"): (3, 2, 2, 1, 2)}
    daily = {(r["store_code"], str(r["event_date"])): (r["total_events"], r["unique_trolleys"], r["unique_users"])
             for r in rows(activity.store_daily_trend(ev, ev, fx["locations"]))}
    assert daily == {("Q1", "2026-04-03"): (2, 2, 2), ("M1", "2026-04-03"): (1, 1, 1), ("Q1", "2026-04-04"): (2, 1, 2),
                     ("T1", "2026-04-04"): (2, 1, 1), (None, "2026-04-05"): (1, 1, 1), ("T1", "2026-04-05"): (1, 1, 1),
                     (None, "2026-04-06"): (2, 2, 2), ("Q1", "2026-04-06"): (2, 2, 1)}


def test_zone_ratio(fx):
    out = rows(activity.zone_ratio(fx["trolley_events"], fx["locations"]))
    assert [(r["zone"], r["pickup_to_dropoff_ratio"]) for r in out] == [
        ("gate", Decimal("3.00")), ("lifts", Decimal("0.67")), ("roof", Decimal("0.00")), ("kerb", None)]


def test_dashboard_measures(fx):
    ev = fx["trolley_events"]
    assert rows(activity.total_pickups(ev)) == [{"total_pickups": 8}]
    assert rows(activity.total_dropoffs(ev)) == [{"total_dropoffs": 5}]
    assert rows(activity.pickup_ratio(ev)) == [{"pickup_ratio": 1.6}]
    by = ("zone", "event_date")
    out = {(r["zone"], str(r["event_date"])): r["pickup_ratio"]
           for r in rows(activity.pickup_ratio(activity.with_filter_columns(ev, fx["locations"], by), by))}
    assert out[("kerb", "2026-04-06")] == 0.0 and out[("lifts", "2026-04-06")] == 1.0 and out[("gate", "2026-04-04")] == 1.0
    with pytest.raises(ValueError):
        activity.with_filter_columns(ev, fx["locations"], ["colour"])


def test_overview_kpis(fx):
    today = fx["trolley_events"].where(activity.local_day_filter("2026-04-06T05:00:00Z"))
    assert rows(activity.overview_kpis(today, fx["trolleys"], fx["locations"])) == [
        {"total_trolleys": 22, "events_today": 4, "active_locations": 8}]


def test_top_users_competition_rank(fx):
    out = [(r["user_id"], r["rank"]) for r in rows(activity.top_users(fx["trolley_events"], fx["users"], 7))]
    assert out == [("S1", 1), ("S2", 2), ("S4", 2), ("S5", 2), ("S6", 2), ("S3", 6), ("S7", 7)]


def test_stalest_and_idle(fx):
    parked = [f"K{n:02d}" for n in range(8, 23)]
    stale = rows(stock.stalest_trolleys(fx["trolleys"], fx["locations"], AS_OF))
    assert [r["trolley_id"] for r in stale] == [*parked, "K01", "K02", "K03", "K04", "K05"]
    assert {r["activity_status"] for r in stale[:15]} == {"Never scanned"}
    idle = rows(stock.idle_trolleys(fx["trolleys"], fx["locations"], AS_OF))
    assert len(idle) == 21
    labels = {r["trolley_id"]: r["activity_status"] for r in
              rows(stock.stalest_trolleys(fx["trolleys"], fx["locations"], AS_OF, limit=100))}
    assert labels["K07"] == "Recently active"  # exactly on the cutoff


def test_dwell_matching_rules(fx):
    out = {r["dropoff_event_id"]: (r["pickup_ts"], r["dwell_minutes"]) for r in rows(dwell.dwell_times(fx["trolley_events"]))}
    assert out == {
        2: (naive("2026-04-02 23:00:00"), Decimal("45.6")),  # 45.55 rounds up
        5: (naive("2026-04-03 13:00:00"), Decimal("20.0")),  # latest pickup, by another user
        9: (naive("2026-04-04 15:30:00"), Decimal("60.0")),  # across the clock change
        12: (naive("2026-04-05 22:00:00"), Decimal("10.0"))}
    unmatched = [r["event_id"] for r in rows(dwell.unmatched_dropoffs(fx["trolley_events"]))]
    assert unmatched == [7]  # only a pickup at the same instant


def test_rewards_owed_then_backfilled(fx):
    owed = rows(rewards.reward_eligibility(fx["trolley_events"], fx["locations"], fx["reward_ledger"]))
    assert [r["event_ts"] for r in owed] == [naive(t) for t in (
        "2026-04-02 23:45:33", "2026-04-03 13:20:00", "2026-04-04 03:00:00", "2026-04-04 16:30:00", "2026-04-05 22:10:00")]
    assert sum(r["points_to_award"] for r in owed) == 50
    paid = rewards.backfill_rewards(fx["trolley_events"], fx["reward_ledger"], AS_OF)
    assert sorted(r["source_event_id"] for r in paid.collect()) == [2, 5, 7, 9, 12]
    ledger = fx["reward_ledger"].unionByName(paid)
    assert rewards.reward_eligibility(fx["trolley_events"], fx["locations"], ledger).count() == 0
    assert rewards.backfill_rewards(fx["trolley_events"], ledger, AS_OF).count() == 0
