"""Audits of configuration and scan data: band setup, double scans, GPS, reported condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.geo import haversine_m
from fleetflow.operators.latest import newest_per_key
from fleetflow.plans.sql import LOG_CTE

# Location configuration issues, in report order.
BAND_ISSUES = ["inverted_band", "default_band", "no_store", "no_separator", "no_coordinates", "zone_unnormalised"]


def location_band_audit(locations: DataFrame) -> DataFrame:
    """Locations (inactive ones too) whose configuration distorts stock reports, with their issues."""
    tests = {
        "inverted_band": F.col("target_min") > F.col("target_max"),
        "default_band": (F.col("target_min") == 0) & (F.col("target_max") == 9999),
        "no_store": F.col("store_code").isNull(),
        "no_separator": ~F.col("location_name").contains(" - "),
        "no_coordinates": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "zone_unnormalised": F.col("zone").isNotNull() & (F.col("zone") != F.trim(F.lower(F.col("zone")))),
    }
    issues = F.array_compact(F.array(*[F.when(F.coalesce(tests[n], F.lit(False)), F.lit(n)) for n in BAND_ISSUES]))
    return (locations.select("location_id", "location_name", issues.alias("issues"))
            .where(F.size("issues") > 0).orderBy("location_id"))


def double_scan_detection(log: DataFrame) -> DataFrame:
    """Scan contents stored under two or more event ids, with those ids ascending.

    Contents are first counted with a hash aggregate (no id lists); only the rare
    contents held by several ids are then matched back (a semi join whose small side is
    that set) and have their ids collected, so no list is built for single scans.
    """
    keys = ["trolley_id", "user_id", "location_id", "action", "event_ts"]
    repeated = (log.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
                .select(*keys))
    ids = log.select(*keys, "event_id").join(repeated, [log[k].eqNullSafe(repeated[k]) for k in keys], "left_semi")
    return (ids.groupBy(*keys)
            .agg(F.array_sort(F.collect_list("event_id")).alias("event_ids"), F.count(F.lit(1)).alias("copies"))
            .orderBy(*keys))


DOUBLE_SCAN_DETECTION_SQL = f"""
WITH {LOG_CTE}
SELECT trolley_id, user_id, location_id, action, event_ts, list_sort(list(event_id)) AS event_ids, count(*) AS copies
FROM log GROUP BY ALL HAVING count(*) >= 2 ORDER BY 1, 2, 3, 4, 5
"""


def gps_distance_check(log: DataFrame, locations: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Scans whose GPS lies more than ``max_m`` metres from their location's coordinates."""
    gps = log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("event_id", "location_id", "latitude", "longitude")
    sites = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("location_id", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon"))
    return (gps.join(sites, "location_id").select("event_id", "location_id", d.alias("distance_m"))
            .where(F.col("distance_m") > F.lit(max_m)).orderBy("event_id"))


GPS_DISTANCE_CHECK_SQL = f"""
WITH {LOG_CTE},
j AS (SELECT e.event_id, e.location_id, radians(CAST(e.latitude AS DOUBLE)) AS p1,
             radians(CAST(l.latitude AS DOUBLE)) AS p2,
             radians(CAST(l.latitude AS DOUBLE)) - radians(CAST(e.latitude AS DOUBLE)) AS dp,
             radians(CAST(l.longitude AS DOUBLE)) - radians(CAST(e.longitude AS DOUBLE)) AS dl
      FROM log e JOIN locations l USING (location_id)
      WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL),
d AS (SELECT event_id, location_id,
             2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(dp / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2))))
               AS distance_m FROM j)
SELECT * FROM d WHERE distance_m > 500 ORDER BY event_id
"""


def trolley_condition_status(raw_log: DataFrame) -> DataFrame:
    """Trolleys whose newest reported condition is damaged or needs cleaning.

    Pre-v2 rows count as 'good'.  Newest per trolley is an aggregate, so replayed copies
    need no removal and a hot trolley costs one partial row per task.
    """
    reported = raw_log.where(F.col("condition").isNotNull())
    newest = newest_per_key(reported, ["trolley_id"], ["event_ts", "event_id"], ["condition", "location_id"], "n",
                            codes={"condition": ["good", "damaged", "needs_cleaning"]})
    n = F.col("n")
    return (newest.where(n["condition"].isin("damaged", "needs_cleaning"))
            .select("trolley_id", n["condition"].alias("condition"), n["event_ts"].alias("reported_at"),
                    n["location_id"].alias("location_id"), n["event_id"].alias("event_id"))
            .orderBy("trolley_id"))


TROLLEY_CONDITION_STATUS_SQL = """
WITH ev AS (SELECT event_id, trolley_id, location_id, event_ts, condition FROM trolley_events
            UNION ALL SELECT event_id, trolley_id, location_id, event_ts, 'good' FROM trolley_events_v1),
n AS (SELECT trolley_id, arg_max(condition, (event_ts, event_id)) AS condition, max(event_ts) AS reported_at,
             arg_max(location_id, (event_ts, event_id)) AS location_id, arg_max(event_id, (event_ts, event_id)) AS event_id
      FROM ev WHERE condition IS NOT NULL GROUP BY trolley_id)
SELECT * FROM n WHERE condition IN ('damaged', 'needs_cleaning') ORDER BY trolley_id
"""


LOCATION_BAND_AUDIT_SQL = """
WITH i AS (
  SELECT location_id, location_name, list_filter([
      CASE WHEN target_min > target_max THEN 'inverted_band' END,
      CASE WHEN target_min = 0 AND target_max = 9999 THEN 'default_band' END,
      CASE WHEN store_code IS NULL THEN 'no_store' END,
      CASE WHEN strpos(location_name, ' - ') = 0 THEN 'no_separator' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END,
      CASE WHEN zone IS NOT NULL AND zone <> trim(lower(zone)) THEN 'zone_unnormalised' END], lambda x: x IS NOT NULL)
    AS issues
  FROM locations)
SELECT * FROM i WHERE len(issues) > 0 ORDER BY location_id
"""

ROWS_FOR_ROLE_SQL = """
SELECT * FROM (VALUES ('locations', (SELECT count(*) FROM locations)),
                      ('trolleys', (SELECT count(*) FROM trolleys)),
                      ('users', (SELECT count(*) FROM users)),
                      ('trolley_events', (SELECT count(*) FROM trolley_events)),
                      ('trolley_events_v1', (SELECT count(*) FROM trolley_events_v1)),
                      ('reward_ledger', 0::BIGINT),
                      ('restock_requests', (SELECT count(*) FROM restock_requests))) AS t(table_name, readable_rows)
"""

SCAN_TABLE_SQL = "SELECT trolley_id, current_location_id FROM trolleys WHERE status = 'active'"

TABLE_EXPORT_SQL = "SELECT * FROM trolley_events"

APPROX_BUSIEST_TROLLEYS_SQL = f"""
WITH {LOG_CTE}
SELECT trolley_id, count(*) AS events_estimate FROM log GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100
"""
