"""Properties over generated scan logs (Hypothesis), each checked against plain Python."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetflow.plans import activity, dwell, movement, rewards
from fleetflow.sources.tables import SCHEMAS, upgrade_events

T0 = datetime(2026, 4, 4, 12, 0, tzinfo=timezone.utc)

# Small generated logs: few trolleys and instants, so ties and replayed copies are common.
event = st.tuples(st.sampled_from(["TR1", "TR2", "TR3"]), st.sampled_from(["U1", "U2"]),
                  st.integers(1, 3), st.sampled_from(["pickup", "dropoff"]), st.integers(0, 40))
logs = st.lists(event, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, copies=()):
    data = []
    for i, (t, u, loc, act, minute) in enumerate(rows, start=1):
        ts = T0 + timedelta(minutes=minute * 17)  # crosses the daylight-saving change
        data.append((i, t, u, loc, act, ts, None, None, T0, "good", "app_user", None))
    data += [data[i % len(data)] for i in copies]
    return spark.createDataFrame(data, SCHEMAS["trolley_events"]), data


@pytest.fixture(scope="module")
def sp(spark):
    return spark


@SETTINGS
@given(rows=logs, copies=st.lists(st.integers(0, 39), max_size=5))
def test_counts_add_up_and_copies_do_not_count(sp, rows, copies):
    df, _ = frame(sp, rows, copies)
    log = df.distinct()
    out = activity.location_volume(log, sp.createDataFrame(
        [(i, f"L - {i}", "S", "z", None, None, 0, 1, True, T0) for i in (1, 2, 3)], SCHEMAS["locations"])).collect()
    assert sum(r["total_events"] for r in out) == len(rows)
    assert all(r["pickups"] + r["dropoffs"] == r["total_events"] for r in out)
    daily = activity.daily_trend(log).collect()
    hourly = activity.hourly_pattern(log).collect()
    assert sum(r["total_events"] for r in daily) == sum(r["total_events"] for r in hourly) == len(rows)


@SETTINGS
@given(rows=logs, parts=st.integers(1, 7))
def test_dwell_and_unmatched_cover_every_dropoff_once(sp, rows, parts):
    df, data = frame(sp, rows)
    df = df.repartition(parts)
    matched = {r["dropoff_event_id"]: r for r in dwell.dwell_times(df).collect()}
    unmatched = {r["event_id"] for r in dwell.unmatched_dropoffs(df).collect()}
    drops = {d[0] for d in data if d[4] == "dropoff"}
    assert set(matched) | unmatched == drops and not (set(matched) & unmatched)
    for eid, r in matched.items():
        me = next(d for d in data if d[0] == eid)
        earlier = [(d[5], d[0]) for d in data if d[1] == me[1] and d[4] == "pickup" and d[5] < me[5]]
        ts, pid = max(earlier)
        assert r["pickup_ts"] == ts.replace(tzinfo=None)
        assert r["pickup_location_id"] == next(d[3] for d in data if d[0] == pid)


@SETTINGS
@given(rows=logs, paid=st.lists(st.integers(1, 40), max_size=10))
def test_backfill_is_idempotent_and_empties_owed(sp, rows, paid):
    df, _ = frame(sp, rows)
    ledger = sp.createDataFrame([(100 + i, "U1", "TR1", 10, "trolley_dropoff", p, T0) for i, p in enumerate(paid)]
                                + [(999, "U1", "TR1", 5, "signup_bonus", None, T0)], SCHEMAS["reward_ledger"])
    first = rewards.backfill_rewards(df, ledger, T0, after=999)
    ids = [r["reward_id"] for r in first.collect()]
    assert ids == list(range(1000, 1000 + len(ids)))
    both = ledger.unionByName(first)
    assert rewards.backfill_rewards(df, both, T0).count() == 0
    assert rewards.unpaid_dropoffs(df, both).count() == 0


@SETTINGS
@given(rows=logs, copies=st.lists(st.integers(0, 39), max_size=5))
def test_v2_upgrade_is_idempotent(sp, rows, copies):
    df, _ = frame(sp, rows, copies)
    v1 = df.select(*[c for c in df.columns if c not in ("condition", "source", "dwell_minutes")])
    once = upgrade_events(v1)
    assert once.count() == len(rows)
    assert sorted(map(tuple, upgrade_events(once, v1).collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(offsets=st.lists(st.integers(0, 4 * 365 * 86_400), min_size=1, max_size=60))
def test_local_calendar_matches_zone_rules(sp, offsets):
    from zoneinfo import ZoneInfo


    from fleetflow.functions.timefn import iso_weekday, local_date, local_hour

    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # instants every few seconds around the April and October clock changes, plus random ones
    edges = [datetime(y, m, d, h, tzinfo=timezone.utc) + timedelta(seconds=s)
             for y in (2025, 2026) for (m, d, h) in ((4, 5, 15), (4, 5, 16), (10, 4, 15), (10, 4, 16))
             for s in (-1, 0, 1, 1799, 1800, 3599, 3600)]
    instants = edges + [start + timedelta(seconds=o) for o in offsets]
    df = sp.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, ts timestamp")
    got = {r["i"]: (r["d"], r["h"], r["w"]) for r in
           df.select("i", local_date("ts").alias("d"), local_hour("ts").alias("h"),
                     iso_weekday(local_date("ts")).alias("w")).collect()}
    zone = ZoneInfo("Australia/Melbourne")
    for i, t in enumerate(instants):
        local = t.astimezone(zone)
        assert got[i] == (local.date(), local.hour, local.isoweekday())


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 12)), min_size=1, max_size=40))
def test_half_up_rounding_is_exact(sp, pairs):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from fleetflow.functions.numeric import rounded_ratio

    df = sp.createDataFrame(pairs, "p long, n long")
    got = [(r["pct"], r["ratio"]) for r in df.select(rounded_ratio("p", "n", 1, factor=100).alias("pct"),
                                                     rounded_ratio("p", "n", 2).alias("ratio")).collect()]
    with localcontext() as ctx:
        ctx.prec = 60  # exact enough that the expected value is not itself rounded twice
        for (p, n), (pct, ratio) in zip(pairs, got):
            assert pct == (Decimal(100 * p) / Decimal(n)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert ratio == (Decimal(p) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(rows=logs, parts=st.integers(1, 7))
def test_position_history_equals_a_walk_through_time(sp, rows, parts):
    df, data = frame(sp, rows)
    wanted = set()
    for trolley in {d[1] for d in data}:
        instants = {}
        for d in sorted(d for d in data if d[1] == trolley):
            instants[d[5]] = (d[3], instants.get(d[5], (0, 0))[1] + 1)
        stays = []
        for ts, (location, scans) in sorted(instants.items()):
            if stays and stays[-1][0] == location:
                stays[-1][2] += scans
            else:
                stays.append([location, ts, scans])
        ends = [s[1] for s in stays[1:]] + [None]
        wanted |= {(trolley, location, ts, end, scans) for (location, ts, scans), end in zip(stays, ends)}
    utc = lambda t: t and t.astimezone(timezone.utc)
    found = [(r[0], r[1], utc(r[2]), utc(r[3]), r[4]) for r in movement.trolley_position_history(df.repartition(parts)).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
