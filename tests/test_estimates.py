"""Queries without one exact answer, checked against exact computations on the stored tables."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd

from fleetflow import jobs
from fleetflow.plans.dwell import DWELL_TIMES_SQL
from fleetflow.plans.sql import LOG_CTE, local_date
from fleetflow.plans.stock import ACTIVE_STOCK_COUNTS_SQL
from tests.support import duck


def test_daily_unique_users_within_five_percent(spark, medium_dir):
    exact = dict(duck(medium_dir).sql(
        f"WITH {LOG_CTE} SELECT {local_date('event_ts')}, count(DISTINCT user_id) FROM log GROUP BY 1").fetchall())
    got = jobs.approx_daily_unique_users(spark, medium_dir).collect()
    assert {r["event_date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["unique_users_estimate"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


def _exact_quantile(values, p):
    values = sorted(values)
    n = len(values)
    need = max(1, math.ceil(p * n - 1e-9))
    return values[need - 1]


def test_dwell_quantiles_within_rank_bounds(spark, medium_dir):
    con = duck(medium_dir)
    rows = con.sql(f"SELECT l.zone, CAST(dwell_minutes AS DOUBLE) FROM ({DWELL_TIMES_SQL}) d "
                   "JOIN locations l USING (location_id)").fetchall()
    by_zone = defaultdict(list)
    for zone, m in rows:
        by_zone[zone].append(m)
    got = jobs.approx_dwell_quantiles(spark, medium_dir).collect()
    assert {r["zone"] for r in got} == set(by_zone)
    for r in got:
        vals = by_zone[r["zone"]]
        assert r["dropoffs"] == len(vals)
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")):
            lo = _exact_quantile(vals, max(0.0, q - 0.01))
            hi = _exact_quantile(vals, min(1.0, q + 0.01))
            assert lo <= r[col] <= hi


def test_busiest_trolleys_meet_the_bounds(spark, medium_dir):
    counts = dict(duck(medium_dir).sql(f"WITH {LOG_CTE} SELECT trolley_id, count(*) FROM log GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["trolley_id"]: r["events_estimate"] for r in jobs.approx_busiest_trolleys(spark, medium_dir).collect()}
    assert len(got) <= 100
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert all(t in got for t, c in counts.items() if c > kth + 0.002 * n)


def test_redistribution_on_stored_tables_equals_greedy_walk(spark, medium_dir):
    con = duck(medium_dir)
    locs = con.sql(f"""SELECT l.location_id, l.store_code, l.target_min, l.target_max, coalesce(c.current_count, 0)
                       FROM locations l LEFT JOIN ({ACTIVE_STOCK_COUNTS_SQL}) c USING (location_id)
                       WHERE l.is_active AND l.store_code IS NOT NULL""").fetchall()
    stores = defaultdict(lambda: ([], []))
    for lid, store, lo, hi, n in locs:
        if n < lo:
            stores[store][1].append([lo - n, lid])
        elif n > hi:
            stores[store][0].append([n - hi, lid])
    expect = {}
    for store, (donors, receivers) in stores.items():
        donors.sort(key=lambda x: (-x[0], x[1]))
        receivers.sort(key=lambda x: (-x[0], x[1]))
        i = j = 0
        while i < len(donors) and j < len(receivers):
            m = min(donors[i][0], receivers[j][0])
            expect[(donors[i][1], receivers[j][1])] = m
            donors[i][0] -= m
            receivers[j][0] -= m
            i += donors[i][0] == 0
            j += receivers[j][0] == 0
    got = {(r["from_location_id"], r["to_location_id"]): r["trolleys"]
           for r in jobs.redistribution_plan(spark, medium_dir).collect()}
    assert got == expect


def test_forecast_matches_weekday_means(spark, medium_dir):
    con = duck(medium_dir)
    ev = con.sql(f"WITH {LOG_CTE} SELECT location_id, action, {local_date('event_ts')} AS d FROM log").df()
    ev["d"] = pd.to_datetime(ev["d"]).dt.date
    today = pd.Timestamp("2026-07-01 10:00").date()  # local date of the default as_of
    first, last = today - timedelta(days=56), today - timedelta(days=1)
    window = ev[(ev.d >= first) & (ev.d <= last)].copy()
    window["net"] = (window.action == "pickup").astype(int) - (window.action == "dropoff").astype(int)
    window["wd"] = [d.isoweekday() for d in window.d]
    net = window.groupby(["location_id", "wd"]).net.sum().to_dict()
    got = jobs.restock_demand_forecast(spark, medium_dir).collect()
    locations = {r[0] for r in con.sql("SELECT location_id FROM locations").fetchall()}
    assert len(got) == 7 * len(locations)
    for r in got:
        exp = net.get((r["location_id"], r["weekday"]), 0) / 8
        assert abs(r["expected_net_outflow"] - exp) < 1e-9
        assert r["trolleys_to_bring_back"] == max(math.ceil(exp), math.ceil(r["recent_restock_trolleys"]), 0)
        assert today <= r["forecast_date"] < today + timedelta(days=7)


def test_backtest_replays_the_forecast(spark, medium_dir):
    """A run of the forecast, made as of an earlier day, says what the backtest reports for its dates."""
    lists = {r["location_id"]: r["expected_outflow"] for r in jobs.restock_forecast_backtest(spark, medium_dir).collect()}
    for weeks_ago in (8, 1):
        as_of = datetime(2026, 7, 1, 0, tzinfo=timezone.utc) - timedelta(days=7 * weeks_ago)
        at = 56 - 7 * weeks_ago
        for r in jobs.restock_demand_forecast(spark, medium_dir, as_of).collect():
            day = (r["forecast_date"] - as_of.date()).days
            assert lists[r["location_id"]][at + day] == r["expected_net_outflow"]
