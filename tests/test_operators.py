"""Operators against brute-force versions on small invented data, odd rows included."""

import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetflow.operators.asof import latest_prior_anchor
from fleetflow.operators.ids import assign_dense_ids
from fleetflow.plans.stock import redistribution_plan
from fleetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_dense_ids_follow_the_order_across_partitions(spark):
    rng = random.Random(7)
    keys = [(rng.randint(0, 50), rng.choice(["a", "b", None, "é", "Z"]), i) for i in range(2000)]
    df = spark.createDataFrame(keys, "k int, s string, i int").repartition(16)
    out = assign_dense_ids(df, [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), "i"], "id", after=41)
    got = [(r["k"], r["s"], r["i"]) for r in out.orderBy("id").collect()]
    expect = sorted(keys, key=lambda t: (t[0], (t[1] is not None, (t[1] or "").encode()), t[2]))
    assert got == expect
    ids = sorted(r["id"] for r in out.collect())
    assert ids == list(range(42, 42 + 2000))


def _brute_asof(rows):
    out = {}
    for eid, key, ts, is_pickup in rows:
        if is_pickup:
            continue
        best = None
        for eid2, key2, ts2, p2 in rows:
            if p2 and key2 == key and ts2 < ts and (best is None or (ts2, eid2) > best):
                best = (ts2, eid2)
        out[eid] = best
    return out


def test_asof_matches_brute_force_with_ties_and_bucket_edges(spark):
    rng = random.Random(3)
    rows = []
    for eid in range(1, 600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", "c"])
        ts = T0 + timedelta(seconds=rng.randint(0, 4000))  # many exact ties
        rows.append((eid, key, ts, rng.random() < 0.55))
    df = spark.createDataFrame(rows, "event_id long, trolley_id string, event_ts timestamp, is_pickup boolean")
    for bucket in (60_000_000, 600_000_000, 86_400_000_000):  # short buckets force carries between them
        out = latest_prior_anchor(df, "trolley_id", "event_ts", "event_id", F.col("is_pickup"), ~F.col("is_pickup"),
                                  carry=[], bucket_micros=bucket)
        got = {r["event_id"]: (None if r["match"] is None else (r["match"]["event_ts"], r["match"]["event_id"]))
               for r in out.collect()}
        expect = {k: (None if v is None else (v[0].replace(tzinfo=None), v[1])) for k, v in _brute_asof(rows).items()}
        assert got == expect


def test_asof_deals_every_shuffle_into_the_given_partitions(spark):
    df = spark.createDataFrame([(i, f"t{i % 9}", T0 + timedelta(minutes=i), i % 2 == 0) for i in range(200)],
                               "event_id long, trolley_id string, event_ts timestamp, is_pickup boolean")
    out = latest_prior_anchor(df, "trolley_id", "event_ts", "event_id", F.col("is_pickup"), ~F.col("is_pickup"),
                              carry=[], dedupe=True, partitions=37)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {"37"}
    assert out.where("match IS NOT NULL").count() == 96  # all returns but four have the pickup nine minutes before


def _greedy(stores):
    moves = {}
    for store, locs in stores.items():
        donors = sorted([(-s, i, s) for i, s, d in locs if s > 0])
        recv = sorted([(-d, i, d) for i, s, d in locs if d > 0])
        di = ri = 0
        dl = [x[2] for x in donors]
        rl = [x[2] for x in recv]
        while di < len(donors) and ri < len(recv):
            m = min(dl[di], rl[ri])
            moves[(donors[di][1], recv[ri][1])] = moves.get((donors[di][1], recv[ri][1]), 0) + m
            dl[di] -= m
            rl[ri] -= m
            if dl[di] == 0:
                di += 1
            if rl[ri] == 0:
                ri += 1
    return moves


def test_redistribution_equals_greedy_walk(spark):
    rng = random.Random(11)
    created = T0
    locs, trolleys, stores = [], [], {}
    tid = 0
    for loc in range(1, 61):
        store = f"S{loc % 4}"
        lo = rng.randint(0, 10)
        hi = lo + rng.randint(-2, 6)  # inverted bands too
        n = rng.randint(0, 16)
        active = rng.random() < 0.9
        locs.append((loc, f"X - {loc}", store if loc % 13 else None, "z", None, None, lo, hi, active, created))
        for _ in range(n):
            tid += 1
            trolleys.append((f"T{tid}", "active", loc, None, None, created))
        if active and loc % 13:
            need = lo - n if lo - n > 0 else 0
            spare = n - hi if need == 0 and n - hi > 0 else 0
            stores.setdefault(store, []).append((loc, spare, need))
    ldf = spark.createDataFrame(locs, SCHEMAS["locations"])
    tdf = spark.createDataFrame(trolleys, SCHEMAS["trolleys"])
    got = {(r["from_location_id"], r["to_location_id"]): r["trolleys"] for r in redistribution_plan(ldf, tdf).collect()}
    assert got == _greedy(stores)
