"""Reports on the invented fleet with answers worked out by hand.  All further rows are made up for the tests."""

from datetime import datetime, timezone

import pytest

from fleetflow.plans import dwell, ingest, movement, needs, rewards
from fleetflow.runtime import fresh_dir
from fleetflow.sources.tables import SCHEMAS, scan_table
from tests.fixture import CREATED, tables, utc


@pytest.fixture(scope="module")
def fx(spark):
    return tables(spark)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trips_by_zone_route_user_and_day(spark, fx):
    trips = dwell.dwell_times(fx["trolley_events"]).cache()
    plain = lambda df: {tuple(float(v) if type(v).__name__ == "Decimal" else v for v in r) for r in df.collect()}
    assert plain(dwell.dwell_summary_by_zone(trips, fx["locations"])) == {("lifts", 3, 30.0, 10.0, 60.0), ("roof", 1, 45.6, 45.6, 45.6)}
    assert plain(dwell.pickup_dropoff_flows(trips)) == {(11, 22, 1, 45.6), (12, 12, 1, 20.0), (31, 12, 1, 10.0), (31, 32, 1, 60.0)}
    assert plain(dwell.trolley_dwell_by_user(trips, 45)) == {
        ("S1", 1, 45.6, 45.6, 1), ("S2", 1, 20.0, 20.0, 0), ("S5", 1, 60.0, 60.0, 1), ("S6", 1, 10.0, 10.0, 0)}
    days = {(r[0], str(r[1])): r[2:] for r in dwell.location_turnover(fx["trolley_events"], trips).collect()}
    assert days[(12, "2026-04-04")] == (1, 1, 1, 20.0)
    assert days[(33, "2026-04-04")] == (1, 1, 0, None)  # both at the same instant


def test_returns_before_and_after_the_first_reward(spark, fx):
    ledger = spark.createDataFrame([(1, "S1", "K01", 10, "trolley_dropoff", 2, utc("2026-04-03 00:00:00"))], SCHEMAS["reward_ledger"])
    assert rows(rewards.reward_return_effect(fx["trolley_events"], ledger)) == [
        ("after", 1, 2, 0, 0.0), ("before", 1, 1, 1, 1.0), ("never", 5, 5, 0, 0.0)]


def test_rejected_scans_and_accepted_restocks_are_summed_up(spark, fx):
    good = '{"trolley_id": "K08", "user_id": "S1", "location_id": 11, "action": "pickup", "event_ts": "2026-04-10T00:01:00Z"}'
    scans = [(1, CREATED, "service_role", p) for p in (good, good, good.replace("K08", "K99"), "{")]
    checked = ingest.validate_scans(spark.createDataFrame(scans, SCHEMAS["scan_intake"]), fx["trolleys"], fx["users"], fx["locations"])
    assert rows(ingest.quarantine_summary(checked)) == [
        (1, "bad_action", 1, 3), (1, "malformed", 1, 3), (1, "missing_event_ts", 1, 3), (1, "unknown_location", 1, 3),
        (1, "unknown_trolley", 2, 3), (1, "unknown_user", 1, 3)]
    late = utc("2026-04-02 13:30:00")  # already 3 April in Melbourne
    brought = [(1, "service_role", 11, 4, "E1", None, late, CREATED), (1, "service_role", 11, 5, " ", None, late, CREATED),
               (1, "service_role", 11, 0, "E1", None, late, CREATED), (1, "anon", 11, 4, "E1", None, late, CREATED)]
    summary = ingest.restock_summary(ingest.validate_restocks(spark.createDataFrame(brought, SCHEMAS["restock_requests"]), fx["locations"]))
    assert [(r[0], str(r[1]), *r[2:]) for r in summary.collect()] == [(11, "2026-04-03", 2, 9)]


def test_a_table_scan_compares_exactly_and_keeps_nulls(spark):
    path = fresh_dir(spark, "scan")
    states = [("K1", "active", 5), ("K2", "Active", 5), ("K3", "active ", 5), ("K4", "active", None), ("K5", "retired", 5)]
    spark.createDataFrame([(t, s, loc, None, None, CREATED) for t, s, loc in states], SCHEMAS["trolleys"]).write.parquet(f"{path}/trolleys.parquet")
    assert rows(scan_table(spark, path, "trolleys", ["trolley_id", "current_location_id"], {"status": "active"})) == [("K1", 5), ("K4", None)]
    assert rows(scan_table(spark, path, "trolleys", ["trolley_id"], {"current_location_id": None})) == [("K4",)]
    assert scan_table(spark, path, "trolleys").columns == SCHEMAS["trolleys"].names


def scans(spark, *events):
    return spark.createDataFrame([(i, t, "S1", loc, a, utc(ts), None, None, CREATED, "good", "app_user", None)
                                  for i, (t, loc, a, ts) in enumerate(events)], SCHEMAS["trolley_events"])


def test_opening_needs(spark, fx):
    log = scans(spark, ("K1", 11, "pickup", "2026-04-02 01:00:00"), ("K2", 11, "pickup", "2026-04-02 01:05:00"), ("K1", 11, "dropoff", "2026-04-02 01:10:00"),
                ("K3", 11, "pickup", "2026-04-02 01:20:00"), ("K4", 11, "pickup", "2026-04-03 01:00:00"), ("K5", 12, "pickup", "2026-04-03 01:00:00"),
                ("K5", 12, "dropoff", "2026-04-03 01:00:00"))
    need = lambda coverage: {r[0]: r[1:] for r in needs.opening_stock_needs(log, fx["locations"], "2026-04-01", "2026-04-04", coverage).collect()}
    assert {c: need(c)[11] for c in (50, 75, 100)} == {50: (2, 0, 2, 0), 75: (2, 1, 2, 0), 100: (2, 2, 2, 0)}
    assert need(95)[12] == (1, 0, 0, 0) and len(need(95)) == 9


def test_periods_of_shortage_and_excess(spark, fx):
    at = lambda day: datetime(2026, 4, day, 1, tzinfo=timezone.utc)
    log = scans(spark, ("K01", 32, "dropoff", "2026-04-02 01:00:00"), ("K02", 32, "dropoff", "2026-04-03 01:00:00"),
                ("K01", 31, "pickup", "2026-04-04 01:00:00"), ("K02", 31, "pickup", "2026-04-05 01:00:00"))
    restocks = spark.createDataFrame([(True, 32, at(6)), (True, 32, at(7)), (False, 32, at(5)), (True, 32, at(4))],
                                     "accepted boolean, location_id long, event_ts timestamp")
    found = needs.stock_alert_periods(movement.trolley_position_history(log), fx["trolleys"], fx["locations"].where("location_id = 32"), restocks,
                                      "2026-04-02", "2026-04-08").collect()
    known = lambda t: t and t.astimezone(timezone.utc)
    assert sorted((known(r["started_at"]), r["status"], known(r["ended_at"]), r["worst_count"], known(r["first_restock_at"])) for r in found) == [
        (utc("2026-04-01 13:00:00"), "UNDERSTOCKED", at(2), 0, None), (at(3), "OVERSTOCKED", at(4), 2, None), (at(5), "UNDERSTOCKED", None, 0, at(6))]


def test_stays_come_from_one_reading_of_the_log(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    log = spark.range(40).selectExpr("id AS event_id", "concat('K', id % 4) AS trolley_id", "id % 3 AS location_id",
                                     "if(id = 39, NULL, timestamp'2026-04-01' + make_interval(0, 0, 0, 0, id)) AS event_ts")
    stays = movement.trolley_position_history(log.mapInArrow(count, log.schema)).collect()
    assert computed.value == 40
    assert sum(r["scans"] for r in stays) == 39 and all(r["valid_from"] for r in stays)
