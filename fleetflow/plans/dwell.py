"""Pickup-to-return matching (dwell time) and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.numeric import minutes_tenths
from fleetflow.functions.timefn import local_date, micros_between
from fleetflow.operators.asof import latest_prior_anchor
from fleetflow.plans.sql import LOG_CTE
from fleetflow.runtime import deal

DWELL_COLUMNS = ["dropoff_event_id", "trolley_id", "user_id", "location_id", "pickup_ts", "dropoff_ts",
                 "dwell_minutes", "pickup_location_id"]


def dwell_times(log: DataFrame, deduplicated: bool = True, partitions: int | None = None) -> DataFrame:
    """Each dropoff matched to the latest strictly earlier pickup of the same trolley.

    Users and gaps do not matter and several dropoffs may share a pickup; a pickup at
    the same instant never matches and tied pickups go to the highest event id.
    Unmatched dropoffs are absent.  Minutes are rounded on UTC instants.  Pass the raw
    log with ``deduplicated=False``: replayed copies are then dropped inside the match,
    on the partitioning it needs anyway, in as many ``partitions`` as given.
    """
    ev = log.select("event_id", "trolley_id", "user_id", "location_id", "action", "event_ts")
    matched = latest_prior_anchor(ev, "trolley_id", "event_ts", "event_id",
                                  is_anchor=F.col("action") == "pickup", is_probe=F.col("action") == "dropoff",
                                  carry=["location_id"], dedupe=not deduplicated, partitions=partitions)
    m = F.col("match")
    return (matched.where(m.isNotNull())
            .select(F.col("event_id").alias("dropoff_event_id"), "trolley_id", "user_id", "location_id",
                    m["event_ts"].alias("pickup_ts"), F.col("event_ts").alias("dropoff_ts"),
                    minutes_tenths(micros_between(m["event_ts"], F.col("event_ts"))).alias("dwell_minutes"),
                    m["location_id"].alias("pickup_location_id")))


DWELL_TIMES_SQL = f"""
WITH {LOG_CTE},
d AS (SELECT * FROM log WHERE action = 'dropoff'),
p AS (SELECT * FROM log WHERE action = 'pickup'),
m AS (SELECT d.event_id AS dropoff_event_id, d.trolley_id, d.user_id, d.location_id, d.event_ts AS dropoff_ts,
             arg_max(p.event_ts, (p.event_ts, p.event_id)) AS pickup_ts,
             arg_max(p.location_id, (p.event_ts, p.event_id)) AS pickup_location_id
      FROM d JOIN p ON p.trolley_id = d.trolley_id AND p.event_ts < d.event_ts
      GROUP BY ALL)
SELECT dropoff_event_id, trolley_id, user_id, location_id, pickup_ts, dropoff_ts,
       CAST(((epoch_us(dropoff_ts) - epoch_us(pickup_ts) + 3000000) // 6000000) / 10.0 AS DECIMAL(18,1))
         AS dwell_minutes, pickup_location_id
FROM m
"""


def unmatched_dropoffs(log: DataFrame) -> DataFrame:
    """Dropoffs with no strictly earlier pickup of the same trolley.

    Such a dropoff is one at or before its trolley's first pickup, so this needs only the
    first pickup time per trolley (a partially aggregated minimum) and one join.
    """
    first_pickup = (log.where(F.col("action") == "pickup").groupBy("trolley_id")
                    .agg(F.min("event_ts").alias("first_pickup")))
    drops = log.where(F.col("action") == "dropoff").select("event_id", "trolley_id", "user_id", "location_id",
                                                           "event_ts")
    out = drops.join(first_pickup, "trolley_id", "left")
    return (out.where(F.col("first_pickup").isNull() | (F.col("event_ts") <= F.col("first_pickup")))
            .select("event_id", "trolley_id", "user_id", "location_id", "event_ts"))


UNMATCHED_DROPOFFS_SQL = f"""
WITH {LOG_CTE}
SELECT d.event_id, d.trolley_id, d.user_id, d.location_id, d.event_ts
FROM log d WHERE d.action = 'dropoff' AND NOT EXISTS (
  SELECT 1 FROM log p WHERE p.action = 'pickup' AND p.trolley_id = d.trolley_id AND p.event_ts < d.event_ts)
"""


def dwell_summary_by_zone(dwell: DataFrame, locations: DataFrame) -> DataFrame:
    """Matched dropoffs per return zone with mean, minimum and maximum minutes out."""
    per_loc = dwell.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dwell_minutes").alias("s"),
        F.min("dwell_minutes").alias("lo"), F.max("dwell_minutes").alias("hi"))
    per_zone = (per_loc.join(locations.select("location_id", "zone"), "location_id")
                .groupBy("zone").agg(F.sum("n").alias("dropoffs"), F.sum("s").alias("s"),
                                     F.min("lo").alias("min_minutes"), F.max("hi").alias("max_minutes")))
    return per_zone.select("zone", F.col("dropoffs").cast("long").alias("dropoffs"),
                           (F.col("s").cast("double") / F.col("dropoffs")).alias("mean_minutes"),
                           "min_minutes", "max_minutes").orderBy(F.asc_nulls_last("zone"))


DWELL_SUMMARY_BY_ZONE_SQL = f"""
WITH dw AS ({DWELL_TIMES_SQL})
SELECT l.zone, count(*) AS dropoffs, avg(CAST(dwell_minutes AS DOUBLE)) AS mean_minutes,
       min(dwell_minutes) AS min_minutes, max(dwell_minutes) AS max_minutes
FROM dw JOIN locations l USING (location_id) GROUP BY l.zone ORDER BY l.zone NULLS LAST
"""


def pickup_dropoff_flows(dwell: DataFrame) -> DataFrame:
    """Trips per (pickup location, return location) with their mean minutes out."""
    return (dwell.groupBy("pickup_location_id", F.col("location_id").alias("dropoff_location_id"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("dwell_minutes").alias("s"))
            .select("pickup_location_id", "dropoff_location_id", "trips",
                    (F.col("s").cast("double") / F.col("trips")).alias("mean_minutes"))
            .orderBy("pickup_location_id", "dropoff_location_id"))


PICKUP_DROPOFF_FLOWS_SQL = f"""
WITH dw AS ({DWELL_TIMES_SQL})
SELECT pickup_location_id, location_id AS dropoff_location_id, count(*) AS trips,
       avg(CAST(dwell_minutes AS DOUBLE)) AS mean_minutes
FROM dw GROUP BY 1, 2 ORDER BY 1, 2
"""


def approx_dwell_quantiles(dwell: DataFrame, locations: DataFrame, k: int = 2_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes out per return zone.

    Each location's returns are summarised in a mergeable KLL quantile sketch (size set by
    ``k``; k=2000 keeps the rank error near 0.15%), built map-side; only one sketch per
    location meets the location table, and the sketches are merged per zone.  No return row
    is joined or sorted, so a zone holding most returns costs no more than any other.
    """
    per_loc = dwell.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double(F.col("dwell_minutes").cast("double"), k).alias("sketch"))
    per_zone = (per_loc.join(locations.select("location_id", "zone"), "location_id")
                .groupBy("zone").agg(F.sum("n").cast("long").alias("dropoffs"),
                                     F.kll_merge_agg_double("sketch", k).alias("sketch")))
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return (per_zone.select("zone", "dropoffs", q.alias("q"))
            .select("zone", "dropoffs", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"),
                    F.col("q")[2].alias("p99_minutes"))
            .orderBy(F.asc_nulls_last("zone")))


def location_turnover(log: DataFrame, dwell: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per location and local day: trips started (pickups), trips ended (dropoffs), how many of
    those returns were matched to a pickup, and their mean minutes out (NULL when none).

    Both inputs are aggregated to (location, day) before they are joined.  There can be nearly
    as many of these as scans, so ``partitions`` sets how many parts they are dealt into.
    """
    day = ["location_id", "event_date"]

    def dated(rows: DataFrame, ts: str, *columns: str) -> DataFrame:
        rows = rows.select("location_id", local_date(ts).alias("event_date"), *columns)
        return deal(rows, partitions, *day) if partitions else rows

    flows = (dated(log, "event_ts", "action").groupBy(*day)
             .agg(F.count_if(F.col("action") == "pickup").alias("pickups"),
                  F.count_if(F.col("action") == "dropoff").alias("dropoffs")))
    returns = (dated(dwell, "dropoff_ts", "dwell_minutes").groupBy(*day)
               .agg(F.count(F.lit(1)).alias("matched_returns"), F.sum("dwell_minutes").alias("_s")))
    out = flows.join(returns, day, "left").select(
        *day, "pickups", "dropoffs", F.coalesce(F.col("matched_returns"), F.lit(0)).cast("long").alias("matched_returns"),
        (F.col("_s").cast("double") / F.col("matched_returns")).alias("mean_dwell_minutes"))
    return out.repartitionByRange(partitions, *day).sortWithinPartitions(*day) if partitions else out.orderBy(*day)


LOCATION_TURNOVER_SQL = f"""
WITH {LOG_CTE},
dw AS ({DWELL_TIMES_SQL}),
f AS (SELECT location_id, CAST(timezone('Australia/Melbourne', event_ts) AS DATE) AS event_date,
             count(*) FILTER (WHERE action = 'pickup') AS pickups,
             count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
      FROM log GROUP BY 1, 2),
r AS (SELECT location_id, CAST(timezone('Australia/Melbourne', dropoff_ts) AS DATE) AS event_date,
             count(*) AS matched_returns, sum(CAST(dwell_minutes AS DOUBLE)) AS s
      FROM dw GROUP BY 1, 2)
SELECT f.location_id, f.event_date, f.pickups, f.dropoffs, coalesce(r.matched_returns, 0) AS matched_returns,
       r.s / r.matched_returns AS mean_dwell_minutes
FROM f LEFT JOIN r USING (location_id, event_date) ORDER BY 1, 2
"""


LONG_RETURN_MINUTES = 120


def trolley_dwell_by_user(dwell: DataFrame, long_minutes: int = LONG_RETURN_MINUTES) -> DataFrame:
    """Matched returns per returning user: how many, mean and longest minutes out, and how many
    stayed out longer than ``long_minutes``; finds shoppers who keep trolleys far longer than others.

    All measures are partial aggregates, so a staff account with a large share of returns
    is summarised map-side (an exact median would gather its values into one task).
    """
    return (dwell.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("returns"), F.sum("dwell_minutes").alias("_s"),
                 F.max("dwell_minutes").alias("max_minutes"),
                 F.count_if(F.col("dwell_minutes") > F.lit(long_minutes)).alias("long_returns"))
            .select("user_id", "returns", (F.col("_s").cast("double") / F.col("returns")).alias("mean_minutes"),
                    "max_minutes", "long_returns")
            .orderBy(F.desc("mean_minutes"), "user_id"))


TROLLEY_DWELL_BY_USER_SQL = f"""
WITH dw AS ({DWELL_TIMES_SQL})
SELECT user_id, count(*) AS returns, sum(CAST(dwell_minutes AS DOUBLE)) / count(*) AS mean_minutes,
       max(dwell_minutes) AS max_minutes, count(*) FILTER (WHERE dwell_minutes > 120) AS long_returns
FROM dw GROUP BY user_id ORDER BY mean_minutes DESC, user_id
"""
