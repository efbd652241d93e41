"""An invented fleet of 9 sites, 22 trolleys, 9 users and 13 scans.

The rows are made up for the tests.  They span the end of daylight saving in Melbourne
(2026-04-04 16:00 UTC) and include a pickup and a dropoff of one trolley at the same
instant, an inverted band, a band of one value, an inactive site, a site without a store and
never-scanned trolleys.
"""

from datetime import datetime, timezone

from fleetflow.sources.tables import SCHEMAS

CREATED = datetime(2026, 4, 1, tzinfo=timezone.utc)

# id, name, store, zone, least and most trolleys, active
LOCATIONS = [
    (11, "Quill - North gate", "Q1", "gate", 2, 4, True),
    (12, "Quill - Lifts", "Q1", "lifts", 1, 3, True),
    (13, "Quill - Taxi rank", "Q2", "rank", 0, 9999, True),
    (21, "Moss & Fern - Gate", "M1", "gate", 6, 2, True),
    (22, "Moss & Fern - Roof", "M1", "roof", 1, 2, True),
    (23, "Moss & Fern - Rank", "M2", "rank", 3, 5, False),
    (31, "Harbour", None, "kerb", 0, 1, True),
    (32, "Tern - Lifts", "T1", "lifts", 1, 1, True),
    (33, "Tern - Gate", "T1", "gate", 0, 2, True),
]

EVENTS = [
    (1, "K01", "S1", 11, "pickup", "2026-04-02 23:00:00"),
    (2, "K01", "S1", 22, "dropoff", "2026-04-02 23:45:33"),
    (3, "K02", "S2", 11, "pickup", "2026-04-03 12:59:59"),
    (4, "K02", "S3", 12, "pickup", "2026-04-03 13:00:00"),
    (5, "K02", "S2", 12, "dropoff", "2026-04-03 13:20:00"),
    (6, "K03", "S4", 33, "pickup", "2026-04-04 03:00:00"),
    (7, "K03", "S4", 33, "dropoff", "2026-04-04 03:00:00"),
    (8, "K04", "S1", 31, "pickup", "2026-04-04 15:30:00"),
    (9, "K04", "S5", 32, "dropoff", "2026-04-04 16:30:00"),
    (10, "K05", "S5", 31, "pickup", "2026-04-05 14:00:00"),
    (11, "K06", "S1", 31, "pickup", "2026-04-05 22:00:00"),
    (12, "K06", "S6", 12, "dropoff", "2026-04-05 22:10:00"),
    (13, "K07", "S6", 12, "pickup", "2026-04-06 00:00:00"),
]

# where trolleys without scans stand
PARKED = {11: ["K08", "K09", "K10"], 13: ["K11"], 21: ["K12", "K13", "K14"], 22: ["K15", "K16"], 23: ["K17"],
          33: ["K18", "K19", "K20"]}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def tables(spark):
    """DataFrames of the fixture; trolley state is taken from each trolley's newest scan."""
    from fleetflow.plans.stock import refresh_trolley_state

    locations = spark.createDataFrame(
        [(i, n, s, z, None, None, lo, hi, a, CREATED) for i, n, s, z, lo, hi, a in LOCATIONS],
        SCHEMAS["locations"])
    events = spark.createDataFrame(
        [(i, t, u, loc, act, utc(ts), None, None, CREATED, "good", "app_user", None)
         for i, t, u, loc, act, ts in EVENTS], SCHEMAS["trolley_events"])
    parked = {t: loc for loc, ids in PARKED.items() for t in ids} | {"K21": 11}
    base = [(t, "retired" if t == "K21" else "active", parked.get(t), None, None, CREATED)
            for t in (f"K{n:02d}" for n in range(1, 23))]
    trolleys = refresh_trolley_state(spark.createDataFrame(base, SCHEMAS["trolleys"]), events)
    users = spark.createDataFrame([(f"S{n}", "app", CREATED) for n in range(1, 10)], SCHEMAS["users"])
    ledger = spark.createDataFrame([], SCHEMAS["reward_ledger"])
    return {"locations": locations, "trolley_events": events, "trolleys": trolleys, "users": users,
            "reward_ledger": ledger}
