"""Trolley stock per location: counts, bands, alerts, snapshot refresh and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.stock import (OK_LABEL, OVERSTOCKED_LABEL, UNDERSTOCKED_LABEL, alert_message,
                                       band_status)
from fleetflow.functions.timefn import local_date
from fleetflow.operators.latest import newest_per_key
from fleetflow.runtime import date_lit, to_utc_datetime, ts_lit

ACTIVE = "active"


def active_stock_counts(trolleys: DataFrame) -> DataFrame:
    """Active trolleys per non-null location in the snapshot (status exactly 'active')."""
    return (trolleys.where((F.col("status") == ACTIVE) & F.col("current_location_id").isNotNull())
            .groupBy(F.col("current_location_id").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("current_count")))


ACTIVE_STOCK_COUNTS_SQL = """
SELECT current_location_id AS location_id, count(*) AS current_count
FROM trolleys WHERE status = 'active' AND current_location_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def with_counts(locations: DataFrame, trolleys: DataFrame, name: str = "current_count") -> DataFrame:
    """Every location with the number of active trolleys that stand there."""
    counts = active_stock_counts(trolleys)
    return (locations.join(counts, "location_id", "left")
            .withColumn(name, F.coalesce(F.col("current_count"), F.lit(0)).cast("long")))


def stock_levels(locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Every location, inactive and empty ones included, against its band, with a label."""
    df = with_counts(locations, trolleys, "current_trolleys")
    status = band_status(F.col("current_trolleys"), F.col("target_min"), F.col("target_max"),
                         UNDERSTOCKED_LABEL, OVERSTOCKED_LABEL, OK_LABEL)
    return (df.select("location_name", "store_code", "zone", "target_min", "target_max", "current_trolleys",
                      status.alias("stock_status"), "location_id")
            .orderBy(F.asc_nulls_last("store_code"), F.asc_nulls_last("zone"), F.asc_nulls_last("location_name"),
                     "location_id")
            .drop("location_id"))


STOCK_LEVELS_SQL = """
WITH c AS (SELECT current_location_id AS location_id, count(*) AS n FROM trolleys
           WHERE status = 'active' AND current_location_id IS NOT NULL GROUP BY 1)
SELECT location_name, store_code, zone, target_min, target_max, coalesce(n, 0) AS current_trolleys,
       CASE WHEN coalesce(n, 0) < target_min THEN 'UNDERSTOCKED ⚠️'
            WHEN coalesce(n, 0) > target_max THEN 'OVERSTOCKED ⚠️' ELSE 'OK ✅' END AS stock_status
FROM locations LEFT JOIN c USING (location_id)
ORDER BY store_code NULLS LAST, zone NULLS LAST, location_name NULLS LAST
"""

ALERT_COLUMNS = ["location_id", "location_name", "store_code", "zone", "current_count", "target_min",
                 "target_max", "status", "message"]


def _classified(locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    df = with_counts(locations, trolleys)
    status = band_status(F.col("current_count"), F.col("target_min"), F.col("target_max"), ok=None)
    df = df.withColumn("status", status)
    msg = alert_message(F.col("location_name"), F.col("current_count"), F.col("target_min"),
                        F.col("target_max"), F.col("status"))
    return df.withColumn("message", msg)


def threshold_alerts(locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Active locations outside their band, with status and staff message."""
    df = _classified(locations.where(F.col("is_active")), trolleys)
    return df.where(F.col("status").isNotNull()).select(*ALERT_COLUMNS).orderBy("location_id")


THRESHOLD_ALERTS_SQL = """
WITH c AS (SELECT current_location_id AS location_id, count(*) AS n FROM {trolleys}
           WHERE status = 'active' AND current_location_id IS NOT NULL GROUP BY 1),
k AS (SELECT l.*, coalesce(n, 0) AS current_count,
             CASE WHEN coalesce(n, 0) < target_min THEN 'UNDERSTOCKED'
                  WHEN coalesce(n, 0) > target_max THEN 'OVERSTOCKED' END AS status
      FROM locations l LEFT JOIN c USING (location_id) WHERE is_active)
SELECT location_id, location_name, store_code, zone, current_count, target_min, target_max, status,
       CASE WHEN status = 'UNDERSTOCKED'
            THEN location_name || ' has ' || current_count || ' trolleys — below minimum of ' || target_min
                 || '. Staff restock needed.'
            ELSE location_name || ' has ' || current_count || ' trolleys — above maximum of ' || target_max
                 || '. Redistribution needed.' END AS message
FROM k WHERE status IS NOT NULL ORDER BY location_id
"""

ALERT_STRUCT = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("location_name", T.StringType()),
    T.StructField("store_code", T.StringType()), T.StructField("zone", T.StringType()),
    T.StructField("current_count", T.LongType()), T.StructField("target_min", T.IntegerType()),
    T.StructField("target_max", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType())])


def threshold_report(locations: DataFrame, trolleys: DataFrame, as_of) -> DataFrame:
    """Exactly one row: check time, active locations checked, alert count and the alerts.

    One global aggregate over the classified locations: the alert list is bounded by
    the number of active locations, which is what the report document carries.
    """
    checked_at = to_utc_datetime(as_of).strftime("%Y-%m-%dT%H:%M:%S.") + \
        f"{to_utc_datetime(as_of).microsecond // 1000:03d}Z"
    df = _classified(locations.where(F.col("is_active")), trolleys)
    alert = F.when(F.col("status").isNotNull(), F.struct(*[F.col(c) for c in ALERT_COLUMNS]))
    agg = df.agg(F.count(F.lit(1)).alias("locations_checked"),
                 F.array_sort(F.collect_list(alert)).alias("alerts"))
    return agg.select(F.lit(checked_at).alias("checked_at"), "locations_checked",
                      F.size("alerts").cast("long").alias("alerts_count"),
                      F.col("alerts").cast(T.ArrayType(ALERT_STRUCT)).alias("alerts"))


def understocked_count(locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Locations, inactive ones included, holding fewer active trolleys than their minimum."""
    df = with_counts(locations, trolleys)
    return df.agg(F.count_if(F.col("current_count") < F.col("target_min")).alias("understocked"))


UNDERSTOCKED_COUNT_SQL = """
WITH c AS (SELECT current_location_id AS location_id, count(*) AS n FROM trolleys
           WHERE status = 'active' AND current_location_id IS NOT NULL GROUP BY 1)
SELECT count(*) FILTER (WHERE coalesce(n, 0) < target_min) AS understocked
FROM locations LEFT JOIN c USING (location_id)
"""

# ---------------------------------------------------------------- trolley recency

NEVER, IDLE, RECENT = "Never scanned", "Inactive > 7 days", "Recently active"


def _activity_status(as_of, days: int):
    cutoff = ts_lit(to_utc_datetime(as_of)) - F.make_dt_interval(F.lit(days))
    ts = F.col("last_event_ts")
    return F.when(ts.isNull(), F.lit(NEVER)).when(ts < cutoff, F.lit(IDLE)).otherwise(F.lit(RECENT))


def _with_location_name(trolleys: DataFrame, locations: DataFrame) -> DataFrame:
    names = locations.select(F.col("location_id").alias("current_location_id"),
                             F.col("location_name").alias("current_location"))
    return trolleys.join(names, "current_location_id", "left")


RECENCY_COLUMNS = ["trolley_id", "status", "last_event_ts", "last_action", "current_location", "activity_status"]


def stalest_trolleys(trolleys: DataFrame, locations: DataFrame, as_of, days: int = 7, limit: int = 20) -> DataFrame:
    """The ``limit`` least recently scanned trolleys (never scanned first), labelled, not filtered.

    The cut happens before the name lookup, so only ``limit`` rows reach the join.
    """
    top = (trolleys.select("trolley_id", "status", "last_event_ts", "last_action", "current_location_id")
           .orderBy(F.asc_nulls_first("last_event_ts"), "trolley_id").limit(limit))
    out = _with_location_name(top, locations).withColumn("activity_status", _activity_status(as_of, days))
    return out.select(*RECENCY_COLUMNS).orderBy(F.asc_nulls_first("last_event_ts"), "trolley_id")


STALEST_TROLLEYS_SQL = """
SELECT t.trolley_id, t.status, t.last_event_ts, t.last_action, l.location_name AS current_location,
       CASE WHEN t.last_event_ts IS NULL THEN 'Never scanned'
            WHEN t.last_event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY THEN 'Inactive > 7 days'
            ELSE 'Recently active' END AS activity_status
FROM trolleys t LEFT JOIN locations l ON l.location_id = t.current_location_id
ORDER BY t.last_event_ts ASC NULLS FIRST, t.trolley_id LIMIT 20
"""


def idle_trolleys(trolleys: DataFrame, locations: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Every trolley never scanned or not scanned since the cutoff; no limit."""
    labelled = trolleys.withColumn("activity_status", _activity_status(as_of, days))
    idle = labelled.where(F.col("activity_status") != F.lit(RECENT))
    return _with_location_name(idle, locations).select(*RECENCY_COLUMNS)


IDLE_TROLLEYS_SQL = """
SELECT * FROM (
  SELECT t.trolley_id, t.status, t.last_event_ts, t.last_action, l.location_name AS current_location,
         CASE WHEN t.last_event_ts IS NULL THEN 'Never scanned'
              WHEN t.last_event_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY THEN 'Inactive > 7 days'
              ELSE 'Recently active' END AS activity_status
  FROM trolleys t LEFT JOIN locations l ON l.location_id = t.current_location_id)
WHERE activity_status <> 'Recently active'
"""

# ---------------------------------------------------------------- snapshot refresh

TROLLEY_COLUMNS = ["trolley_id", "status", "current_location_id", "last_action", "last_event_ts", "created_at"]


ACTIONS = ["pickup", "dropoff"]


def newest_events(raw_log: DataFrame) -> DataFrame:
    """Newest event per trolley by (event_ts, event_id); replayed copies need no removal."""
    return newest_per_key(raw_log, ["trolley_id"], ["event_ts", "event_id"], ["location_id", "action"],
                          codes={"action": ACTIONS})


def refresh_trolley_state(trolleys: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Snapshot with each trolley's position, last action and time taken from its newest scan.

    A scan newer than the stored ``last_event_ts`` (or any scan when it is NULL) wins;
    an older or equal one leaves the row alone, as do trolleys without scans.
    """
    newest = newest_events(raw_log)
    t = trolleys.join(newest, "trolley_id", "left")
    n = F.col("newest")
    take = n.isNotNull() & (F.col("last_event_ts").isNull() | (F.col("last_event_ts") < n["event_ts"]))
    return t.select(
        "trolley_id", "status",
        F.when(take, n["location_id"]).otherwise(F.col("current_location_id")).alias("current_location_id"),
        F.when(take, n["action"]).otherwise(F.col("last_action")).alias("last_action"),
        F.when(take, n["event_ts"]).otherwise(F.col("last_event_ts")).alias("last_event_ts"),
        "created_at")


TROLLEY_STATE_REFRESH_SQL = """
WITH ev AS (SELECT * FROM trolley_events UNION ALL
            SELECT *, NULL, NULL, NULL FROM trolley_events_v1),
n AS (SELECT trolley_id, arg_max(location_id, (event_ts, event_id)) AS loc,
             arg_max(action, (event_ts, event_id)) AS act, max(event_ts) AS ts
      FROM ev GROUP BY trolley_id)
SELECT t.trolley_id, t.status,
       CASE WHEN n.ts IS NOT NULL AND (t.last_event_ts IS NULL OR t.last_event_ts < n.ts)
            THEN n.loc ELSE t.current_location_id END AS current_location_id,
       CASE WHEN n.ts IS NOT NULL AND (t.last_event_ts IS NULL OR t.last_event_ts < n.ts)
            THEN n.act ELSE t.last_action END AS last_action,
       CASE WHEN n.ts IS NOT NULL AND (t.last_event_ts IS NULL OR t.last_event_ts < n.ts)
            THEN n.ts ELSE t.last_event_ts END AS last_event_ts,
       t.created_at
FROM trolleys t LEFT JOIN n USING (trolley_id)
"""

STOCK_ALERT_CHECK_SQL = THRESHOLD_ALERTS_SQL.replace("{trolleys}", "refreshed").replace(
    "WITH c AS", "WITH refreshed AS (" + TROLLEY_STATE_REFRESH_SQL + "),\nc AS", 1)
THRESHOLD_ALERTS_SQL = THRESHOLD_ALERTS_SQL.replace("{trolleys}", "trolleys")


def trolley_snapshot_drift(trolleys: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Trolleys whose stored position, action or time disagrees with their newest scan."""
    newest = newest_events(raw_log)
    t = trolleys.join(newest, "trolley_id")
    n = F.col("newest")
    differs = (~F.col("current_location_id").eqNullSafe(n["location_id"])
               | ~F.col("last_action").eqNullSafe(n["action"])
               | ~F.col("last_event_ts").eqNullSafe(n["event_ts"]))
    return t.where(differs).select(
        "trolley_id", F.col("current_location_id").alias("snapshot_location_id"),
        F.col("last_action").alias("snapshot_action"), F.col("last_event_ts").alias("snapshot_ts"),
        n["location_id"].alias("event_location_id"), n["action"].alias("event_action"),
        n["event_ts"].alias("event_ts"))


TROLLEY_SNAPSHOT_DRIFT_SQL = """
WITH ev AS (SELECT event_id, trolley_id, location_id, action, event_ts FROM trolley_events UNION ALL
            SELECT event_id, trolley_id, location_id, action, event_ts FROM trolley_events_v1),
n AS (SELECT trolley_id, arg_max(location_id, (event_ts, event_id)) AS loc,
             arg_max(action, (event_ts, event_id)) AS act, max(event_ts) AS ts
      FROM ev GROUP BY trolley_id)
SELECT t.trolley_id, t.current_location_id AS snapshot_location_id, t.last_action AS snapshot_action,
       t.last_event_ts AS snapshot_ts, n.loc AS event_location_id, n.act AS event_action, n.ts AS event_ts
FROM trolleys t JOIN n USING (trolley_id)
WHERE t.current_location_id IS DISTINCT FROM n.loc OR t.last_action IS DISTINCT FROM n.act
   OR t.last_event_ts IS DISTINCT FROM n.ts
"""

# ---------------------------------------------------------------- history

def day_ends(dated: DataFrame, keys: tuple[str, ...] = ("trolley_id", "d")) -> DataFrame:
    """Where each trolley stood at the end of each date ``d`` with scans: the newest event by (event_ts, event_id)."""
    ends = newest_per_key(dated, list(keys), ["event_ts", "event_id"], ["location_id"], "last")
    return ends.select(*keys, "last.*")


def stock_changes(ends: DataFrame, date_from, date_to) -> DataFrame:
    """Arrivals (+1) and departures (-1) per ``location_id`` and date ``d`` of the range, from ``day_ends``.

    A trolley arrives on its first day at a place and leaves on its next day with scans.  What came before
    the range counts on its first day.
    """
    d0, d1 = date_lit(date_from), date_lit(date_to)
    # one row per (trolley, day with scans): bounded by the days in the log, even for a hot trolley
    moves = ends.select("location_id", "d", F.lead("d").over(Window.partitionBy("trolley_id").orderBy("d")).alias("next_d"))
    # both changes come from one row
    changes = F.array(F.struct(F.greatest("d", d0).alias("d"), F.lit(1).alias("delta")),
                      F.struct(F.greatest("next_d", d0).alias("d"), F.lit(-1).alias("delta")))
    return (moves.select("location_id", "next_d", F.inline(changes))
            .where((F.col("d") <= d1) & ((F.col("delta") == 1) | F.col("next_d").isNotNull())).drop("next_d"))


def stock_on_dates(locations: DataFrame, date_from, date_to) -> DataFrame:
    """Every location on every date ``d`` of the range, with its band."""
    return locations.select("location_id", "target_min", "target_max",
                            F.explode(F.sequence(date_lit(date_from), date_lit(date_to))).alias("d"))


def history_rows(counted: DataFrame) -> DataFrame:
    """The report's columns for rows of ``stock_on_dates`` with their number of ``trolleys``."""
    status = band_status(F.col("trolleys"), F.col("target_min"), F.col("target_max"))
    return counted.select(F.col("d").alias("stock_date"), "location_id", "trolleys", status.alias("stock_status"))


def daily_stock_history(locations: DataFrame, trolleys: DataFrame, raw_log: DataFrame,
                        date_from="2026-01-01", date_to="2026-06-30") -> DataFrame:
    """End-of-local-day active trolley count and band status per location and date.

    Each trolley's newest event per local day gives its position at that day's end.
    Position changes become +1/-1 deltas at (location, day); a running sum per location
    over days yields the counts.  No trolley-by-day grid is built: work grows with the
    number of (trolley, day) pairs that have scans, and the output grid is generated per
    location with ``sequence``.
    """
    active_ids = trolleys.where(F.col("status") == ACTIVE).select("trolley_id")
    per_day = (raw_log.select("trolley_id", "event_ts", "event_id", "location_id",
                              local_date("event_ts").alias("d"))
               .join(active_ids, "trolley_id", "left_semi"))
    deltas = stock_changes(day_ends(per_day), date_from, date_to).groupBy("location_id", "d").agg(F.sum("delta").alias("delta"))
    filled = stock_on_dates(locations, date_from, date_to).join(deltas, ["location_id", "d"], "left")
    run = Window.partitionBy("location_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    counts = filled.withColumn("trolleys", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(run).cast("long"))
    return history_rows(counts).orderBy("stock_date", "location_id")


DAILY_STOCK_HISTORY_SQL = """
WITH ev AS (SELECT event_id, trolley_id, location_id, event_ts FROM trolley_events UNION ALL
            SELECT event_id, trolley_id, location_id, event_ts FROM trolley_events_v1),
e AS (SELECT ev.*, CAST(timezone('Australia/Melbourne', event_ts) AS DATE) AS d FROM ev
      WHERE trolley_id IN (SELECT trolley_id FROM trolleys WHERE status = 'active')),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
pos AS (SELECT days.d, e.trolley_id, arg_max(e.location_id, (e.event_ts, e.event_id)) AS loc
        FROM days JOIN e ON e.d <= days.d GROUP BY days.d, e.trolley_id),
c AS (SELECT d, loc AS location_id, count(*) AS n FROM pos GROUP BY 1, 2)
SELECT days.d AS stock_date, l.location_id, coalesce(c.n, 0) AS trolleys,
       CASE WHEN coalesce(c.n, 0) < l.target_min THEN 'UNDERSTOCKED'
            WHEN coalesce(c.n, 0) > l.target_max THEN 'OVERSTOCKED' ELSE 'OK' END AS stock_status
FROM days CROSS JOIN locations l LEFT JOIN c ON c.d = days.d AND c.location_id = l.location_id
ORDER BY 1, 2
"""

# ---------------------------------------------------------------- redistribution


def redistribution_plan(locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Moves within each store from overstocked to understocked active locations, largest first.

    The greedy two-list walk equals matching cumulative intervals: donor i owns
    [S(i-1), S(i)) of the store's running surplus and receiver j owns [D(j-1), D(j)) of the
    running deficit; a move is the overlap of the two.  The interval starts of both lists
    are merged into one ordered sweep per store, and each segment between consecutive
    starts belongs to exactly one donor and one receiver, so no donor-receiver pairs are
    enumerated.
    """
    df = with_counts(locations.where(F.col("is_active") & F.col("store_code").isNotNull()), trolleys)
    deficit = F.col("target_min") - F.col("current_count")
    surplus = F.col("current_count") - F.col("target_max")
    df = df.select("store_code", "location_id",
                   F.when(deficit > 0, deficit).otherwise(0).cast("long").alias("need"),
                   F.when((deficit <= 0) & (surplus > 0), surplus).otherwise(0).cast("long").alias("spare"))

    def intervals(amount: str, role: str) -> DataFrame:
        w = (Window.partitionBy("store_code").orderBy(F.desc(amount), "location_id")
             .rowsBetween(Window.unboundedPreceding, 0))
        side = df.where(F.col(amount) > 0)
        return side.select("store_code", F.col("location_id").alias(role),
                           (F.sum(amount).over(w) - F.col(amount)).alias("start"),
                           F.sum(amount).over(Window.partitionBy("store_code")).alias("total"))

    donors, receivers = intervals("spare", "donor"), intervals("need", "receiver")
    marks = (donors.select("store_code", "start", "donor", F.lit(None).cast("long").alias("receiver"), "total")
             .unionByName(receivers.select("store_code", "start", F.lit(None).cast("long").alias("donor"),
                                           "receiver", "total")))
    w = Window.partitionBy("store_code").orderBy("start")
    sweep = marks.select(
        "store_code", "start",
        F.last("donor", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("donor"),
        F.last("receiver", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("receiver"),
        F.lead("start").over(w).alias("next_start"),
        F.min("total").over(Window.partitionBy("store_code")).alias("limit"))
    seg = sweep.select("store_code", "donor", "receiver",
                       (F.least(F.coalesce("next_start", "limit"), F.col("limit")) - F.col("start")).alias("len"))
    return (seg.where((F.col("len") > 0) & F.col("donor").isNotNull() & F.col("receiver").isNotNull())
            .groupBy("store_code", F.col("donor").alias("from_location_id"),
                     F.col("receiver").alias("to_location_id"))
            .agg(F.sum("len").cast("long").alias("trolleys"))
            .orderBy("store_code", "from_location_id", "to_location_id"))


def trolley_loss_watch(raw_log: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Trolleys whose newest scan is a pickup at least ``days`` before ``as_of``: taken and never
    returned, candidates for lost or abandoned trolleys, with where and by whom they were taken.

    The newest scan per trolley is a hash aggregate (no de-duplication needed); newest is
    decided by (event_ts, event_id) as everywhere else.  ``days_out`` is whole days from the
    pickup to ``as_of``.
    """
    newest = newest_per_key(raw_log, ["trolley_id"], ["event_ts", "event_id"], ["location_id", "user_id", "action"],
                            codes={"action": ACTIONS})
    cutoff = ts_lit(to_utc_datetime(as_of)) - F.make_dt_interval(F.lit(days))
    n = F.col("newest")
    out = newest.where((n["action"] == "pickup") & (n["event_ts"] <= cutoff))
    days_out = F.floor((F.unix_micros(ts_lit(to_utc_datetime(as_of))) - F.unix_micros(n["event_ts"]))
                       / F.lit(86_400_000_000)).cast("long")
    return (out.select("trolley_id", n["event_ts"].alias("picked_up_at"), n["location_id"].alias("location_id"),
                       n["user_id"].alias("user_id"), n["event_id"].alias("event_id"), days_out.alias("days_out"))
            .orderBy(F.desc("days_out"), "trolley_id"))


TROLLEY_LOSS_WATCH_SQL = """
WITH ev AS (SELECT event_id, trolley_id, user_id, location_id, action, event_ts FROM trolley_events
            UNION ALL SELECT event_id, trolley_id, user_id, location_id, action, event_ts FROM trolley_events_v1),
n AS (SELECT trolley_id, arg_max(action, (event_ts, event_id)) AS action, max(event_ts) AS picked_up_at,
             arg_max(location_id, (event_ts, event_id)) AS location_id, arg_max(user_id, (event_ts, event_id)) AS user_id,
             arg_max(event_id, (event_ts, event_id)) AS event_id
      FROM ev GROUP BY trolley_id)
SELECT trolley_id, picked_up_at, location_id, user_id, event_id,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(picked_up_at)) / 86400000000) AS BIGINT)
         AS days_out
FROM n WHERE action = 'pickup' AND picked_up_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 14 DAY
ORDER BY days_out DESC, trolley_id
"""
