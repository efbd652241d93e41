"""The dashboard's measures for every combination of filters at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.timefn import local_date
from fleetflow.plans.activity import action_counts
from fleetflow.plans.sql import LOG_CTE
from fleetflow.plans.sql import local_date as sql_local_date
from fleetflow.plans.stock import active_stock_counts


def dashboard_measures(log: DataFrame, locations: DataFrame, trolleys: DataFrame) -> DataFrame:
    """Pickups, dropoffs, their ratio and understocked locations for each store, zone and day, or any of them left open.

    Events are counted per location and day first; only these counts are expanded into the
    eight filter combinations.  An open filter is NULL with its ``all_`` flag set.
    """
    cells = (log.groupBy("location_id", local_date("event_ts").alias("event_date")).agg(*action_counts(total=None))
             .join(locations.select("location_id", "store_code", "zone"), "location_id", "left")
             .groupBy("store_code", "zone", "event_date").agg(F.sum("pickups").alias("p"), F.sum("dropoffs").alias("d")))
    flag = lambda column, name: (F.grouping(column) == 1).alias(name)
    keys = ["store_code", "zone", "all_stores", "all_zones"]
    events = cells.cube("store_code", "zone", "event_date").agg(
        flag("store_code", "all_stores"), flag("zone", "all_zones"), flag("event_date", "all_dates"), F.sum("p").alias("p"), F.sum("d").alias("d"))
    held = locations.join(active_stock_counts(trolleys).toDF("location_id", "held"), "location_id", "left")
    short = (held.select("store_code", "zone", (F.coalesce("held", F.lit(0)) < F.col("target_min")).alias("short"))
             .cube("store_code", "zone").agg(flag("store_code", "all_stores"), flag("zone", "all_zones"), F.count_if("short").alias("understocked")))
    sites = short.select(*keys[:2], F.lit(None).cast("date").alias("event_date"), *keys[2:], F.lit(True).alias("all_dates"),
                         F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("d"))
    contexts = (events.select(*sites.columns).union(sites).groupBy(*keys, "event_date", "all_dates")
                .agg(F.coalesce(F.sum("p"), F.lit(0)).alias("total_pickups"), F.coalesce(F.sum("d"), F.lit(0)).alias("total_dropoffs")))
    right = short.select(*[F.col(k).alias(f"_{k}") for k in keys], "understocked")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    ratio = F.when(F.col("total_dropoffs") == 0, 0.0).otherwise(F.col("total_pickups") / F.col("total_dropoffs"))
    return contexts.join(right, same, "left").select(
        "store_code", "zone", "event_date", "all_stores", "all_zones", "all_dates", "total_pickups", "total_dropoffs",
        ratio.alias("pickup_ratio"), F.coalesce("understocked", F.lit(0)).cast("long").alias("understocked"))


DASHBOARD_MEASURES_SQL = f"""
WITH {LOG_CTE},
e AS (SELECT l.store_code, l.zone, {sql_local_date('event_ts')} AS event_date, action FROM log LEFT JOIN locations l USING (location_id)),
c AS (SELECT store_code, zone, event_date, grouping(store_code) = 1 AS all_stores, grouping(zone) = 1 AS all_zones, grouping(event_date) = 1 AS all_dates,
             count(*) FILTER (WHERE action = 'pickup') AS p, count(*) FILTER (WHERE action = 'dropoff') AS d
      FROM e GROUP BY CUBE (store_code, zone, event_date)),
s AS (SELECT l.store_code, l.zone, (SELECT count(*) FROM trolleys t WHERE t.status = 'active' AND t.current_location_id = l.location_id) < target_min AS short
      FROM locations l),
u AS (SELECT store_code, zone, grouping(store_code) = 1 AS all_stores, grouping(zone) = 1 AS all_zones, count(*) FILTER (WHERE short) AS n
      FROM s GROUP BY CUBE (store_code, zone)),
k AS (SELECT store_code, zone, event_date, all_stores, all_zones, all_dates FROM c
      UNION SELECT store_code, zone, NULL, all_stores, all_zones, true FROM u)
SELECT k.*, coalesce(c.p, 0) AS total_pickups, coalesce(c.d, 0) AS total_dropoffs,
       CASE WHEN coalesce(c.d, 0) = 0 THEN 0.0 ELSE CAST(c.p AS DOUBLE) / c.d END AS pickup_ratio, coalesce(u.n, 0) AS understocked
FROM k LEFT JOIN c ON (k.store_code, k.zone, k.event_date, k.all_stores, k.all_zones, k.all_dates)
                      IS NOT DISTINCT FROM (c.store_code, c.zone, c.event_date, c.all_stores, c.all_zones, c.all_dates)
LEFT JOIN u ON (k.store_code, k.zone, k.all_stores, k.all_zones) IS NOT DISTINCT FROM (u.store_code, u.zone, u.all_stores, u.all_zones)
"""
