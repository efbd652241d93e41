"""Audits, upkeep and smaller reports on a few made-up rows, with results worked out by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fleetflow.operators import quality
from fleetflow.plans import activity, audit, dwell, forecast, ingest, movement, rewards, stock
from fleetflow.sources.tables import SCHEMAS
from tests.fixture import CREATED, tables, utc


@pytest.fixture(scope="module")
def fx(spark):
    return tables(spark)


def event(event_id, trolley="K01", user="S1", loc=11, action="pickup", ts="2026-04-02 01:00:00", gps=(None, None),
          stored=CREATED, condition="good"):
    lat, lon = (None if g is None else Decimal(g) for g in gps)
    return (event_id, trolley, user, loc, action, utc(ts), lat, lon, stored, condition, "app_user", None)


def log(spark, *events):
    return spark.createDataFrame(list(events), SCHEMAS["trolley_events"])


def test_row_key_and_reference_checks(spark, fx):
    bad = log(spark, event(1, action="Pickup"), event(2, user=None), event(2, user=None), event(3, trolley="K99", loc=77),
              event(4, condition="broken"))
    assert sorted(map(tuple, quality.check_rows({"trolley_events": bad}).collect())) == [
        ("trolley_events", "1", "check:action"), ("trolley_events", "2", "not_null:user_id"),
        ("trolley_events", "2", "not_null:user_id"), ("trolley_events", "4", "check:condition")]
    ledger = spark.createDataFrame([(1, "S1", "K01", 10, "trolley_dropoff", 50, CREATED)], SCHEMAS["reward_ledger"])
    frames = fx | {"trolley_events": bad, "trolley_events_v1": bad.limit(0), "events": bad, "reward_ledger": ledger,
                   "restock_requests": spark.createDataFrame([], SCHEMAS["restock_requests"])}
    assert [tuple(r) for r in quality.check_unique(frames).collect()] == [("events", "event_id", "2", 2)]
    assert sorted(map(tuple, quality.check_foreign_keys(frames).collect())) == [
        ("reward_ledger", "source_event_id", "50", 1), ("trolley_events", "location_id", "77", 1),
        ("trolley_events", "trolley_id", "K99", 1)]


def test_coordinates_apply_by_exact_name_when_patches_agree(spark, fx):
    patches = spark.createDataFrame([(n, Decimal(a), Decimal(b)) for n, a, b in [
        ("Harbour", "-37.8", "144.9"), ("Harbour", "-37.8", "144.9"),  # an exact copy
        ("Tern - Gate", "-37.1", "144.1"), ("Tern - Gate", "-37.2", "144.1"),  # two answers
        ("tern - lifts", "-37.3", "144.3")]], SCHEMAS["coordinate_patches"])
    out = {r["location_id"]: r["latitude"] for r in ingest.coordinate_update(fx["locations"], patches).collect()}
    assert len(out) == 9 and {i for i, lat in out.items() if lat is not None} == {31}


def test_rewards_awarded_balanced_and_reconciled(spark, fx):
    later = CREATED + timedelta(days=1)
    ev = log(spark, event(7, action="dropoff", stored=later), event(5, action="dropoff"), event(6), event(4, user="S2", action="dropoff"))
    new = rewards.award_rewards(ev, CREATED, points=10, after=100)
    assert [(r["reward_id"], r["source_event_id"], r["user_id"]) for r in new.orderBy("reward_id").collect()] == [
        (101, 4, "S2"), (102, 5, "S1"), (103, 7, "S1")]
    extra = [(1, "S1", "K01", -3, "manual_adjustment", None, CREATED), (2, "S1", "K01", 10, "trolley_dropoff", 6, CREATED),
             (3, "S3", "K01", 10, "trolley_dropoff", 5, CREATED), (4, "S1", "K01", 10, "trolley_dropoff", 99, CREATED)]
    ledger = new.unionByName(spark.createDataFrame(extra, SCHEMAS["reward_ledger"]))
    assert {r["user_id"]: (r["balance"], r["entries"], r["dropoff_rewards"]) for r in rewards.reward_balances(ledger).collect()} == {
        "S1": (37, 5, 4), "S2": (10, 1, 1), "S3": (10, 1, 1)}
    assert sorted((r["reward_id"], r["issue"]) for r in rewards.reward_reconciliation(ev, ledger).collect()) == [
        (2, "not_dropoff"), (3, "duplicate"), (3, "mismatch"), (4, "no_event"), (102, "duplicate")]


def test_flow_weekday_delay_and_heat(spark, fx):
    ev = fx["trolley_events"]
    flow = {(r["location_id"], str(r["event_date"])): r["net_outflow"] for r in activity.net_flow_by_location_day(ev).collect()}
    assert flow[(12, "2026-04-04")] == 0 and flow[(31, "2026-04-06")] == 2 and flow[(22, "2026-04-03")] == -1
    week = {(r["zone"], r["weekday"], r["hour_of_day"]): r["total_events"] for r in activity.hour_weekday_matrix(ev, fx["locations"]).collect()}
    assert week[("gate", 5, 10)] == 1 and week[("kerb", 1, 0)] == 1 and sum(week.values()) == 13
    delays = log(spark, *(event(i, ts="2026-04-01 00:00:00", stored=CREATED + timedelta(days=d)) for i, d in enumerate((0, 0, 0, 400))))
    assert [(r["events"], r["share"]) for r in activity.late_arrival_profile(delays).collect()] == [(3, 0.75), (1, 0.25)]
    spots = log(spark, event(1, gps=("-37.8004", "144.9009")), event(2, gps=("-37.8001", "144.9001"), trolley="K02", action="dropoff"),
                event(3, gps=("0", "0")), event(4))
    assert [tuple(r) for r in activity.scan_heatmap(spots).collect()] == [(-37801, 144900, 2, 1, 1, 2)]


def test_scan_audits(spark, fx):
    sites = fx["locations"].where("location_id = 11").drop("latitude", "longitude").selectExpr(
        "location_id", "CAST(0 AS DECIMAL(10,7)) AS latitude", "CAST(0 AS DECIMAL(10,7)) AS longitude")
    ev = log(spark, event(1, gps=("0", "0.01")), event(2, gps=("0", "0.001")), event(3, condition="damaged"),
             event(4, ts="2026-04-02 02:00:00", condition=None), event(5, trolley="K02", condition="damaged"),
             event(6, trolley="K02", ts="2026-04-02 02:00:00"))
    far, = audit.gps_distance_check(ev, sites).collect()
    assert far["event_id"] == 1 and abs(far["distance_m"] - 1111.95) < 0.01  # a hundredth of a degree on the equator
    assert [(r["trolley_id"], r["condition"]) for r in audit.trolley_condition_status(ev).collect()] == [("K01", "damaged")]
    twice, = audit.double_scan_detection(log(spark, event(9), event(8), event(7, user="S2"))).collect()
    assert (twice["event_ids"], twice["copies"]) == ([8, 9], 2)
    issues = {r["location_id"]: set(r["issues"]) - {"no_coordinates"} for r in audit.location_band_audit(fx["locations"]).collect()}
    assert {i: x for i, x in issues.items() if x} == {13: {"default_band"}, 21: {"inverted_band"}, 31: {"no_store", "no_separator"}}


def test_position_history_drift_and_losses(spark, fx):
    trolleys, ev = fx["trolleys"], fx["trolley_events"]
    assert stock.trolley_snapshot_drift(trolleys, ev).count() == 0
    moved = ev.unionByName(log(spark, event(20, trolley="K05", loc=13, action="dropoff", ts="2026-04-07 00:00:00")))
    drift, = stock.trolley_snapshot_drift(trolleys, moved).collect()
    assert (drift["trolley_id"], drift["snapshot_location_id"], drift["event_location_id"]) == ("K05", 31, 13)
    days = {(str(r["stock_date"]), r["location_id"]): r["trolleys"]
            for r in stock.daily_stock_history(fx["locations"], trolleys, moved, "2026-04-04", "2026-04-07").collect()}
    assert len(days) == 36
    assert [days[(f"2026-04-0{d}", 31)] for d in (4, 5, 6, 7)] == [0, 0, 1, 0] and days[("2026-04-07", 13)] == 1
    lost = stock.trolley_loss_watch(ev, "2026-04-19T14:00:00Z", days=14).collect()
    assert [(r["trolley_id"], r["days_out"]) for r in lost] == [("K05", 14)]


def test_forecast_follows_outflow_and_restocks(spark, fx):
    friday = utc("2026-04-10 00:00:00")
    def need(brought):
        restocks = spark.createDataFrame([(True, 11, friday, brought)], "accepted boolean, location_id long, event_ts timestamp, trolley_count int")
        out = forecast.restock_demand_forecast(fx["trolley_events"], fx["locations"], restocks, "2026-04-16T14:00:00Z", horizon=1, weeks=2)
        return {r["location_id"]: r["trolleys_to_bring_back"] for r in out.collect()}
    # Friday 3 April saw two pickups at 11 and one dropoff at 22: one trolley a week is missing at 11
    assert need(0) == {11: 1} | {i: 0 for i in (12, 13, 21, 22, 23, 31, 32, 33)}
    assert need(9)[11] == 5


def test_hours_out_across_the_clock_change(spark, fx):
    """One trolley is out from 02:30 to 02:30 local time, through the hour that the night has twice."""
    trips = dwell.dwell_times(fx["trolley_events"])
    out = movement.fleet_utilisation(trips, fx["trolleys"], date(2026, 4, 3), date(2026, 4, 6)).collect()
    assert len(out) == 97
    busy = {(str(r["local_date"]), r["local_hour"], r["hour_start"].hour): r["trolleys_out"] for r in out if r["trolleys_out"]}
    assert busy == {("2026-04-03", 10, 23): 1, ("2026-04-04", 0, 13): 1, ("2026-04-05", 2, 15): 1, ("2026-04-05", 2, 16): 1, ("2026-04-06", 8, 22): 1}
    assert {r["share"] for r in out} == {0, 1 / 21}


def test_hours_out_are_the_same_in_any_number_of_partitions(spark, fx):
    trips = dwell.dwell_times(fx["trolley_events"])
    few, many = (movement.fleet_utilisation(trips, fx["trolleys"], date(2026, 4, 3), date(2026, 4, 6), partitions=n) for n in (None, 29))
    assert "hashpartitioning(trolley_id" in (plan := many._jdf.queryExecution().executedPlan().toString()) and ", 29)" in plan
    assert sorted(few.collect()) == sorted(many.collect())


def test_location_days_are_the_same_in_any_number_of_partitions(spark, fx):
    trips = dwell.dwell_times(fx["trolley_events"])
    few, many = (dwell.location_turnover(fx["trolley_events"], trips, n) for n in (None, 29))
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(location_id") == plan.count("29), REPARTITION_BY_NUM") - 1 == 2  # the third one sorts
    assert few.collect() == many.collect() != []


def test_ledger_repair_pays_each_dropoff_once(spark, fx):
    ev = fx["trolley_events"]
    row = lambda i, user, trolley, points, event: (i, user, trolley, points, "trolley_dropoff", event, CREATED)
    ledger = spark.createDataFrame([
        row(1, "S1", "K01", 15, 2), row(2, "S1", "K01", 10, 2),  # paid twice, the first time with 15
        row(3, "S9", "K02", 10, 5),  # another user
        row(4, "S4", "K03", 10, 6), row(5, "S4", "K03", 10, 7),  # a pickup, and a right one
        row(6, "S1", "K01", 7, None)], SCHEMAS["reward_ledger"])
    fixed = rewards.repair_ledger(ev, ledger, "2026-05-01T00:00:00Z", after=6)
    assert {(r["source_event_id"], r["user_id"]): r["points"] for r in fixed.collect()} == {
        (2, "S1"): -10, (5, "S9"): -10, (5, "S2"): 10, (6, "S4"): -10, (9, "S5"): 10, (12, "S6"): 10}
    assert rewards.repair_ledger(ev, ledger.unionByName(fixed), "2026-05-02T00:00:00Z", after=20).count() == 0
