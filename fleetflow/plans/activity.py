"""Scan activity reports over the merged scan log.

Every report aggregates the log first and joins dimensions afterwards (dimension keys
are unique, so counts survive the join), which keeps the large side of each plan to a
partial aggregate, one shuffle on the grouping key, and a join of small results.
Hot keys (a car park with a tenth of all scans, staff accounts) are absorbed by the
map-side partial aggregation.
"""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.numeric import rounded_ratio
from fleetflow.functions.timefn import (iso_weekday, local_date, local_date_of, local_day_bounds,
                                        local_hour, micros_between)
from fleetflow.plans.sql import LOG_CTE, local_date as sql_local_date, local_hour as sql_local_hour
from fleetflow.runtime import to_utc_datetime, ts_lit

PICKUP, DROPOFF = "pickup", "dropoff"


def _is(action: str):
    return F.col("action") == F.lit(action)


def action_counts(total: str | None = "total_events") -> list:
    aggs = [F.count_if(_is(PICKUP)).alias("pickups"), F.count_if(_is(DROPOFF)).alias("dropoffs")]
    return ([F.count(F.lit(1)).alias(total)] if total else []) + aggs


# ---------------------------------------------------------------- location activity

def location_volume(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Activity per location with scans; pickup share as a percentage to one decimal."""
    per_loc = log.groupBy("location_id").agg(*action_counts())
    out = (per_loc.join(locations.select("location_id", "location_name", "store_code", "zone"), "location_id")
           .withColumn("pickup_pct", rounded_ratio("pickups", "total_events", 1, factor=100)))
    return (out.orderBy(F.desc("total_events"), F.asc("location_name"), F.asc("location_id"))
            .select("location_name", "store_code", "zone", "total_events", "pickups", "dropoffs", "pickup_pct"))


LOCATION_VOLUME_SQL = f"""
WITH {LOG_CTE}
SELECT l.location_name, l.store_code, l.zone, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
       CAST((2000 * count(*) FILTER (WHERE action = 'pickup') + count(*)) // (2 * count(*)) / 10.0
            AS DECIMAL(18,1)) AS pickup_pct
FROM log JOIN locations l USING (location_id)
GROUP BY l.location_id, l.location_name, l.store_code, l.zone
ORDER BY total_events DESC, location_name
"""


def zone_ratio(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Pickups per dropoff for each zone with scans; NULL when a zone has no dropoffs."""
    per_loc = log.groupBy("location_id").agg(*action_counts(total=None))
    per_zone = (per_loc.join(locations.select("location_id", "zone"), "location_id")
                .groupBy("zone").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")))
    out = per_zone.withColumn("pickup_to_dropoff_ratio", rounded_ratio("pickups", "dropoffs", 2))
    return out.orderBy(F.desc_nulls_last("pickup_to_dropoff_ratio"), F.asc_nulls_last("zone"))


ZONE_RATIO_SQL = f"""
WITH {LOG_CTE},
z AS (SELECT l.zone, count(*) FILTER (WHERE action = 'pickup') AS pickups,
             count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
      FROM log JOIN locations l USING (location_id) GROUP BY l.zone)
SELECT zone, pickups, dropoffs,
       CASE WHEN dropoffs > 0 THEN CAST(((200 * pickups + dropoffs) // (2 * dropoffs)) / 100.0 AS DECIMAL(18,2)) END
         AS pickup_to_dropoff_ratio
FROM z ORDER BY pickup_to_dropoff_ratio DESC NULLS LAST, zone NULLS LAST
"""


def _retailer(name):
    """Text before the first ' - ' of a location name, or the whole name."""
    return F.split_part(name, F.lit(" - "), F.lit(1))


def _grouped_activity(log: DataFrame, raw_log: DataFrame, groups: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Counts and distinct trolleys/users per group of locations (``groups``: location_id -> keys).

    The log is reduced before it meets the location dimension: counts per location (and
    ``extra`` columns), and distinct (location, trolley) and (location, user) pairs.  Replayed
    copies cannot change distinct pairs, so these come from ``raw_log`` and only the counts
    need the de-duplicated ``log``.  Only
    these, not every event, are joined to the groups, so a large location table and a
    location holding much of the traffic cost a join of distinct pairs.  Distinct counts
    are then taken per group from the pairs (a trolley seen at two locations of one store
    counts once).
    """
    lk = ["location_id", *extra]
    counts = log.groupBy(*lk).agg(*action_counts())
    trolleys = raw_log.select(*lk, "trolley_id").distinct()
    users = raw_log.select(*lk, "user_id").distinct()
    gk = [*keys, *extra]
    c = counts.join(groups, "location_id").groupBy(*gk).agg(
        *[F.sum(x).alias(x) for x in ("total_events", "pickups", "dropoffs")])
    t = (trolleys.join(groups, "location_id").groupBy(*gk).agg(F.count_distinct("trolley_id").alias("trolleys"))
         .select(*[F.col(k).alias(f"_t_{k}") for k in gk], "trolleys"))
    u = (users.join(groups, "location_id").groupBy(*gk).agg(F.count_distinct("user_id").alias("users"))
         .select(*[F.col(k).alias(f"_u_{k}") for k in gk], "users"))

    def on(prefix):
        cond = None
        for k in gk:
            term = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
            cond = term if cond is None else cond & term
        return cond

    joined = c.join(t, on("_t_")).join(u, on("_u_"))
    return joined.select(*gk, "total_events", "pickups", "dropoffs", "trolleys", "users")


def store_summary(log: DataFrame, raw_log: DataFrame, locations: DataFrame) -> DataFrame:
    """Activity per (store, retailer), distinct trolleys and users; stores without scans give zeros."""
    stores = locations.select("location_id", "store_code", _retailer(F.col("location_name")).alias("retailer"))
    activity = _grouped_activity(log, raw_log, stores, ["store_code", "retailer"]) \
        .withColumnRenamed("trolleys", "active_trolleys").withColumnRenamed("users", "unique_users")
    keys = stores.select("store_code", "retailer").distinct()
    joined = keys.join(activity, keys["store_code"].eqNullSafe(activity["store_code"])
                       & (keys["retailer"] == activity["retailer"]), "left")
    out = joined.select(
        keys["store_code"], keys["retailer"],
        *[F.coalesce(activity[c], F.lit(0)).cast("long").alias(c)
          for c in ("total_events", "active_trolleys", "unique_users", "pickups", "dropoffs")])
    return out.orderBy(F.desc("total_events"), F.asc_nulls_last("store_code"), F.asc("retailer"))


STORE_SUMMARY_SQL = f"""
WITH {LOG_CTE},
s AS (SELECT location_id, store_code,
             CASE WHEN strpos(location_name, ' - ') > 0
                  THEN substr(location_name, 1, strpos(location_name, ' - ') - 1)
                  ELSE location_name END AS retailer
      FROM locations),
a AS (SELECT s.store_code, s.retailer, count(*) AS total_events,
             count(DISTINCT trolley_id) AS active_trolleys, count(DISTINCT user_id) AS unique_users,
             count(*) FILTER (WHERE action = 'pickup') AS pickups,
             count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
      FROM log JOIN s USING (location_id) GROUP BY s.store_code, s.retailer),
k AS (SELECT DISTINCT store_code, retailer FROM s)
SELECT k.store_code, k.retailer, coalesce(a.total_events, 0) AS total_events,
       coalesce(a.active_trolleys, 0) AS active_trolleys, coalesce(a.unique_users, 0) AS unique_users,
       coalesce(a.pickups, 0) AS pickups, coalesce(a.dropoffs, 0) AS dropoffs
FROM k LEFT JOIN a ON k.store_code IS NOT DISTINCT FROM a.store_code AND k.retailer = a.retailer
ORDER BY total_events DESC, store_code NULLS LAST, retailer
"""


def store_daily_trend(log: DataFrame, raw_log: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily activity per store (NULL store a store of its own) with distinct trolleys and users."""
    day = local_date("event_ts").alias("event_date")
    dated = log.select("location_id", "action", day)
    raw = raw_log.select("location_id", "trolley_id", "user_id", day)
    stores = locations.select("location_id", "store_code")
    out = _grouped_activity(dated, raw, stores, ["store_code"], extra=["event_date"])
    return (out.select("store_code", "event_date", "total_events", "pickups", "dropoffs",
                       F.col("trolleys").alias("unique_trolleys"), F.col("users").alias("unique_users"))
            .orderBy(F.asc_nulls_last("store_code"), "event_date"))


STORE_DAILY_TREND_SQL = f"""
WITH {LOG_CTE}
SELECT l.store_code, {sql_local_date('event_ts')} AS event_date, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
       count(DISTINCT trolley_id) AS unique_trolleys, count(DISTINCT user_id) AS unique_users
FROM log JOIN locations l USING (location_id)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""


def net_flow_by_location_day(log: DataFrame) -> DataFrame:
    """Pickups minus dropoffs per location and local day."""
    return (log.groupBy("location_id", local_date("event_ts").alias("event_date"))
            .agg(*action_counts(total=None))
            .withColumn("net_outflow", F.col("pickups") - F.col("dropoffs"))
            .orderBy("location_id", "event_date"))


NET_FLOW_BY_LOCATION_DAY_SQL = f"""
WITH {LOG_CTE}
SELECT location_id, {sql_local_date('event_ts')} AS event_date,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
       count(*) FILTER (WHERE action = 'pickup') - count(*) FILTER (WHERE action = 'dropoff') AS net_outflow
FROM log GROUP BY 1, 2 ORDER BY 1, 2
"""


def hour_weekday_matrix(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Scans per zone, local ISO weekday and local hour."""
    per_loc = (log.select("location_id", "action", local_date("event_ts").alias("d"),
                          local_hour("event_ts").alias("hour_of_day"))
               .groupBy("location_id", iso_weekday("d").alias("weekday"), "hour_of_day")
               .agg(*action_counts()))
    return (per_loc.join(locations.select("location_id", "zone"), "location_id")
            .groupBy("zone", "weekday", "hour_of_day")
            .agg(*[F.sum(c).alias(c) for c in ("total_events", "pickups", "dropoffs")])
            .orderBy(F.asc_nulls_last("zone"), "weekday", "hour_of_day"))


HOUR_WEEKDAY_MATRIX_SQL = f"""
WITH {LOG_CTE}
SELECT l.zone, CAST(isodow({sql_local_date('event_ts')}) AS INTEGER) AS weekday,
       {sql_local_hour('event_ts')} AS hour_of_day, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
FROM log JOIN locations l USING (location_id)
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2, 3
"""


# ---------------------------------------------------------------- time activity

def daily_trend(log: DataFrame) -> DataFrame:
    """Activity per local calendar day with distinct trolleys and users."""
    return (log.groupBy(local_date("event_ts").alias("event_date"))
            .agg(*action_counts(),
                 F.count_distinct("trolley_id").alias("unique_trolleys"),
                 F.count_distinct("user_id").alias("unique_users"))
            .orderBy("event_date"))


DAILY_TREND_SQL = f"""
WITH {LOG_CTE}
SELECT {sql_local_date('event_ts')} AS event_date, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
       count(DISTINCT trolley_id) AS unique_trolleys, count(DISTINCT user_id) AS unique_users
FROM log GROUP BY 1 ORDER BY 1
"""


def hourly_pattern(log: DataFrame) -> DataFrame:
    """Activity per local hour of day, pooled over all dates."""
    return (log.groupBy(local_hour("event_ts").alias("hour_of_day"))
            .agg(*action_counts()).orderBy("hour_of_day"))


HOURLY_PATTERN_SQL = f"""
WITH {LOG_CTE}
SELECT {sql_local_hour('event_ts')} AS hour_of_day, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
FROM log GROUP BY 1 ORDER BY 1
"""


def approx_daily_unique_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact scans and a HyperLogLog++ estimate of distinct users per local day.

    ``rsd`` 0.01 keeps the estimate within a few percent per day at a fixed few KB of
    state per day, instead of the exact distinct count's shuffle of (day, user) pairs.
    """
    return (log.groupBy(local_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("unique_users_estimate"))
            .orderBy("event_date"))


# Buckets of storage delay (created_at - event_ts); each bound belongs to the next bucket up.
DELAY_BUCKETS = [("future", 0), ("under_1m", 60), ("1m_to_1h", 3_600), ("1h_to_1d", 86_400),
                 ("1d_to_7d", 7 * 86_400), ("over_7d", None)]


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Events by delay between scan time and storage time, with their share of all events."""
    delay = micros_between("event_ts", "created_at")
    bucket = None
    for name, bound in DELAY_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(name))
        else:
            cond = delay < F.lit(bound * 1_000_000)
            bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = log.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    # at most six rows: the global window below is over the aggregate, not the log
    share = F.col("events") / F.sum("events").over(Window.partitionBy())
    order = F.create_map(*[x for i, (n, _) in enumerate(DELAY_BUCKETS) for x in (F.lit(n), F.lit(i))])
    return counts.withColumn("share", share).orderBy(order[F.col("bucket")])


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {LOG_CTE},
d AS (SELECT epoch_us(created_at) - epoch_us(event_ts) AS us FROM log),
b AS (SELECT CASE WHEN us < 0 THEN 'future' WHEN us < 60000000 THEN 'under_1m'
                  WHEN us < 3600000000 THEN '1m_to_1h' WHEN us < 86400000000 THEN '1h_to_1d'
                  WHEN us < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket FROM d)
SELECT bucket, count(*) AS events, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
"""


# ---------------------------------------------------------------- trolleys and users

def trolley_activity(log: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Activity per scanned trolley of any status; no limit."""
    per = log.groupBy("trolley_id").agg(*action_counts(), F.min("event_ts").alias("first_seen"),
                                        F.max("event_ts").alias("last_seen"))
    return (per.join(trolleys.select("trolley_id", "status"), "trolley_id")
            .select("trolley_id", "status", "total_events", "pickups", "dropoffs", "first_seen", "last_seen")
            .orderBy(F.desc("total_events"), "trolley_id"))


TROLLEY_ACTIVITY_SQL = f"""
WITH {LOG_CTE}
SELECT t.trolley_id, t.status, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM log JOIN trolleys t USING (trolley_id)
GROUP BY t.trolley_id, t.status ORDER BY total_events DESC, trolley_id
"""


def trolley_reach(log: DataFrame) -> DataFrame:
    """Events and distinct locations per scanned trolley."""
    return (log.groupBy("trolley_id")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("location_id").alias("locations_visited"))
            .orderBy(F.desc("total_events"), "trolley_id"))


TROLLEY_REACH_SQL = f"""
WITH {LOG_CTE}
SELECT trolley_id, count(*) AS total_events, count(DISTINCT location_id) AS locations_visited
FROM log GROUP BY trolley_id ORDER BY total_events DESC, trolley_id
"""


def approx_busiest_trolleys(log: DataFrame, k: int = 100) -> DataFrame:
    """The k most scanned trolleys with their scan counts.

    Counting is a partially aggregated hash aggregate (bounded memory per task, spills if
    needed) and the cut is a per-partition top-k merged on the driver
    (``TakeOrderedAndProject``), so only k rows per partition move.  The counts are exact,
    which meets any error bound an approximate sketch would be allowed.
    """
    counts = log.groupBy("trolley_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    return counts.orderBy(F.desc("events_estimate"), "trolley_id").limit(k)


def user_activity(log: DataFrame, users: DataFrame) -> DataFrame:
    """Activity for every registered user; users without scans get zeros and NULL times."""
    per = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_scans"),
        F.count_distinct("trolley_id").alias("unique_trolleys"),
        F.count_distinct("location_id").alias("locations_visited"),
        *action_counts(total=None),
        F.min("event_ts").alias("first_scan"), F.max("event_ts").alias("last_scan"))
    out = users.select("user_id", "source").join(per, "user_id", "left")
    counts = ("total_scans", "unique_trolleys", "locations_visited", "pickups", "dropoffs")
    return (out.select("user_id", "source", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                       "first_scan", "last_scan")
            .orderBy(F.desc("total_scans"), "user_id"))


USER_ACTIVITY_SQL = f"""
WITH {LOG_CTE},
a AS (SELECT user_id, count(*) AS total_scans, count(DISTINCT trolley_id) AS unique_trolleys,
             count(DISTINCT location_id) AS locations_visited,
             count(*) FILTER (WHERE action = 'pickup') AS pickups,
             count(*) FILTER (WHERE action = 'dropoff') AS dropoffs,
             min(event_ts) AS first_scan, max(event_ts) AS last_scan
      FROM log GROUP BY user_id)
SELECT u.user_id, u.source, coalesce(total_scans, 0) AS total_scans,
       coalesce(unique_trolleys, 0) AS unique_trolleys, coalesce(locations_visited, 0) AS locations_visited,
       coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs, first_scan, last_scan
FROM users u LEFT JOIN a USING (user_id)
ORDER BY total_scans DESC, user_id
"""


def top_users(log: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """Leaderboard: users by scans, then dropoffs, then id; competition rank within the top k."""
    per = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_scans"),
                                     F.count_if(_is(DROPOFF)).alias("dropoffs"))
    everyone = (users.select("user_id").join(per, "user_id", "left")
                .select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("total_scans", "dropoffs")]))
    top = everyone.orderBy(F.desc("total_scans"), F.desc("dropoffs"), "user_id").limit(k)
    # the window runs over the k kept rows only
    rank = F.rank().over(Window.orderBy(F.desc("total_scans"), F.desc("dropoffs")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "total_scans", "dropoffs").orderBy("rank", "user_id")


TOP_USERS_SQL = f"""
WITH {LOG_CTE},
a AS (SELECT u.user_id, count(l.event_id) AS total_scans,
             count(l.event_id) FILTER (WHERE l.action = 'dropoff') AS dropoffs
      FROM users u LEFT JOIN log l USING (user_id) GROUP BY u.user_id),
t AS (SELECT * FROM a ORDER BY total_scans DESC, dropoffs DESC, user_id LIMIT 20)
SELECT CAST(rank() OVER (ORDER BY total_scans DESC, dropoffs DESC) AS INTEGER) AS rank,
       user_id, total_scans, dropoffs
FROM t ORDER BY rank, user_id
"""


# ---------------------------------------------------------------- dashboard measures

# what a visual or slicer can filter the measures by
FILTERS = ("store_code", "zone", "location_id", "event_date")


def with_filter_columns(log: DataFrame, locations: DataFrame, by) -> DataFrame:
    """The log with the columns of ``by`` that it lacks: its local date and its location's store and zone."""
    if unknown := set(by) - set(FILTERS):
        raise ValueError(f"measures can be taken by {', '.join(FILTERS)}, not by {', '.join(sorted(unknown))}")
    if "event_date" in by:
        log = log.withColumn("event_date", local_date("event_ts"))
    own = [c for c in by if c in ("store_code", "zone")]
    return log.join(locations.select("location_id", *own), "location_id") if own else log


def total_pickups(log: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Pickup scans, overall or per ``by`` columns (a dashboard visual's filter context)."""
    return log.groupBy(*by).agg(F.count_if(_is(PICKUP)).alias("total_pickups"))


TOTAL_PICKUPS_SQL = f"WITH {LOG_CTE} SELECT count(*) FILTER (WHERE action = 'pickup') AS total_pickups FROM log"


def total_dropoffs(log: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Dropoff scans, overall or per ``by`` columns."""
    return log.groupBy(*by).agg(F.count_if(_is(DROPOFF)).alias("total_dropoffs"))


TOTAL_DROPOFFS_SQL = f"WITH {LOG_CTE} SELECT count(*) FILTER (WHERE action = 'dropoff') AS total_dropoffs FROM log"


def pickup_ratio(log: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Pickups per dropoff, unrounded; 0 when there are no dropoffs (a dashboard blank)."""
    counts = log.groupBy(*by).agg(*action_counts(total=None))
    ratio = F.when(F.col("dropoffs") == 0, F.lit(0.0)).otherwise(
        F.col("pickups").cast("double") / F.col("dropoffs").cast("double"))
    return counts.select(*by, ratio.alias("pickup_ratio"))


PICKUP_RATIO_SQL = f"""
WITH {LOG_CTE},
c AS (SELECT count(*) FILTER (WHERE action = 'pickup') AS p, count(*) FILTER (WHERE action = 'dropoff') AS d FROM log)
SELECT CASE WHEN d = 0 THEN 0.0 ELSE CAST(p AS DOUBLE) / d END AS pickup_ratio FROM c
"""


def local_day_filter(as_of, partitioned: bool = False):
    """Predicate on ``event_ts`` for the local day of ``as_of``, as a UTC range the scan can prune on.

    ``partitioned=True`` adds the UTC dates that range spans on the ``event_date`` partition
    column of a compacted log, so only those folders are listed and read.
    """
    start, end = local_day_bounds(local_date_of(to_utc_datetime(as_of)))
    cond = (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end))
    if partitioned:
        first = start.astimezone(timezone.utc).date()
        last = (end - timedelta(microseconds=1)).astimezone(timezone.utc).date()
        cond = cond & F.col("event_date").between(F.lit(first), F.lit(last))
    return cond


def overview_kpis(today: DataFrame, trolleys: DataFrame, locations: DataFrame) -> DataFrame:
    """One row: all trolleys, scans on the current local day, active locations.

    ``today`` is the scan log already restricted with ``local_day_filter(as_of)``.
    """
    parts = [
        trolleys.select(F.lit(1).alias("k"), F.lit(0).alias("v")),
        today.select(F.lit(2).alias("k"), F.lit(0).alias("v")),
        locations.where(F.col("is_active")).select(F.lit(3).alias("k"), F.lit(0).alias("v")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(F.count_if(F.col("k") == 1).alias("total_trolleys"),
                 F.count_if(F.col("k") == 2).alias("events_today"),
                 F.count_if(F.col("k") == 3).alias("active_locations"))


OVERVIEW_KPIS_SQL = f"""
WITH {LOG_CTE}
SELECT (SELECT count(*) FROM trolleys) AS total_trolleys,
       (SELECT count(*) FROM log WHERE {sql_local_date('event_ts')} =
          {sql_local_date("TIMESTAMPTZ '2026-06-30 05:00:00+00'")}) AS events_today,
       (SELECT count(*) FROM locations WHERE is_active) AS active_locations
"""


# ---------------------------------------------------------------- GPS

def scan_heatmap(log: DataFrame) -> DataFrame:
    """Scans per 0.001-degree latitude/longitude cell, floored exactly on the decimals."""
    gps = log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    cells = gps.select(F.floor(F.col("latitude") * F.lit(1000)).cast("long").alias("lat_cell"),
                       F.floor(F.col("longitude") * F.lit(1000)).cast("long").alias("lon_cell"),
                       "trolley_id", "action")
    return (cells.groupBy("lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("scans"), *action_counts(total=None),
                 F.count_distinct("trolley_id").alias("trolleys"))
            .orderBy("lat_cell", "lon_cell"))


SCAN_HEATMAP_SQL = f"""
WITH {LOG_CTE}
SELECT CAST(floor(latitude * 1000) AS BIGINT) AS lat_cell, CAST(floor(longitude * 1000) AS BIGINT) AS lon_cell,
       count(*) AS scans, count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs, count(DISTINCT trolley_id) AS trolleys
FROM log WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2 ORDER BY 1, 2
"""
