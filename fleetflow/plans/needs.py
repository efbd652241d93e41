"""What locations need: trolleys at opening to get through the day, and how long they were short or overfull."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.stock import band_status
from fleetflow.functions.timefn import MICROS_PER_DAY, MICROS_PER_HOUR, local_date, local_day_bounds
from fleetflow.operators.running import running_total
from fleetflow.plans.sql import LOG_CTE
from fleetflow.plans.sql import local_date as sql_local_date
from fleetflow.plans.stock import ACTIVE
from fleetflow.runtime import deal, ts_lit


def in_days(date_from: str, date_to: str) -> Column:
    """Predicate on ``event_ts`` for the local days from ``date_from`` to ``date_to``, as a range that the scan can prune on."""
    start, end = local_day_bounds(date.fromisoformat(date_from))[0], local_day_bounds(date.fromisoformat(date_to))[1]
    return (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end))


def opening_stock_needs(log: DataFrame, locations: DataFrame, date_from: str, date_to: str, coverage: int = 95) -> DataFrame:
    """Per location: its stored minimum, the opening stock that suffices on ``coverage`` percent of the dates, and the highest need.

    A day's need is the most by which pickups were ever ahead of dropoffs since its start.  Only days with a
    need are kept, at most one number per date; all other dates count as zero.  ``log`` holds the de-duplicated events of the range.
    """
    dates = (date.fromisoformat(date_to) - date.fromisoformat(date_from)).days + 1
    ahead = F.count_if(F.col("action") == "pickup") - F.count_if(F.col("action") == "dropoff")
    moments = log.groupBy("location_id", local_date("event_ts").alias("d"), "event_ts").agg(ahead.alias("ahead"))
    needs = (moments.withColumn("ahead", F.sum("ahead").over(Window.partitionBy("location_id", "d").orderBy("event_ts")))
             .groupBy("location_id", "d").agg(F.max("ahead").alias("need")).where("need > 0")
             .groupBy("location_id").agg(F.array_sort(F.collect_list("need")).alias("needs")))
    known = locations.select("location_id", "target_min").join(needs, "location_id", "left").withColumn(
        "needs", F.coalesce("needs", F.array().cast("array<bigint>")))
    quiet = F.lit(dates) - F.size("needs")
    at = F.lit(-(-coverage * dates // 100)) - quiet  # the position of the least sufficient need among those above zero
    return known.select(
        "location_id", "target_min", F.when(at > 0, F.element_at("needs", F.greatest(at, F.lit(1)).cast("int"))).otherwise(0).cast("long").alias("advised_min"),
        F.coalesce(F.array_max("needs"), F.lit(0)).alias("peak_need"),
        (F.size(F.filter("needs", lambda n: n > F.col("target_min"))) + F.when(F.col("target_min") < 0, quiet).otherwise(0)).cast("long").alias("days_short"))


OPENING_STOCK_NEEDS_SQL = f"""
WITH {LOG_CTE},
m AS (SELECT location_id, {sql_local_date('event_ts')} AS d, event_ts,
             count(*) FILTER (WHERE action = 'pickup') - count(*) FILTER (WHERE action = 'dropoff') AS n FROM log GROUP BY ALL),
r AS (SELECT location_id, d, sum(n) OVER (PARTITION BY location_id, d ORDER BY event_ts) AS ahead FROM m),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
g AS (SELECT l.location_id, l.target_min, days.d, greatest(coalesce(max(ahead), 0), 0) AS need
      FROM locations l CROSS JOIN days LEFT JOIN r ON r.location_id = l.location_id AND r.d = days.d GROUP BY ALL)
SELECT location_id, target_min, CAST(quantile_disc(need, 0.95) AS BIGINT) AS advised_min, CAST(max(need) AS BIGINT) AS peak_need,
       count(*) FILTER (WHERE need > target_min) AS days_short
FROM g GROUP BY 1, 2
"""


def stock_alert_periods(history: DataFrame, trolleys: DataFrame, locations: DataFrame, restocks: DataFrame,
                        date_from: str, date_to: str, partitions: int | None = None) -> DataFrame:
    """Each unbroken period in which an active location was short of trolleys or overfull, cut to the range of local dates.

    ``history`` is ``trolley_position_history``: a stay adds one trolley where it begins and takes it away where it ends.  Counts at each
    instant are running totals of these changes; the status before an instant follows from its count less its
    change, so period starts need no look at other rows, and their running number names the periods.  Accepted ``restocks`` ride along as
    instants without a change.

    One shuffle by location and hour, into as many ``partitions`` as given, serves to add up the changes of an instant and to count.
    Periods are numbered by day, in a shuffle of its own, so that no task holds the rows of both running totals at once.
    No step puts all instants of a location into one task.
    """
    start, end = (ts_lit(local_day_bounds(date.fromisoformat(d))[i]) for i, d in enumerate((date_from, date_to)))
    active = trolleys.where(F.col("status") == ACTIVE).select("trolley_id")
    sites = locations.where("is_active").select("location_id", "target_min", "target_max")
    none = F.lit(None).cast("timestamp")
    # of the stays before the range only those that reach into it count, at most one per trolley
    standing = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > start))
    changes = standing.join(active, "trolley_id", "left_semi").select("location_id", F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change"))))).where("at IS NOT NULL")
    moments = (changes.select("location_id", F.greatest("at", start).alias("at"), "change", none.alias("restock"))
               .union(sites.select("location_id", start, F.lit(0), none))
               .union(restocks.where("accepted").where(F.col("event_ts") >= start).select("location_id", "event_ts", F.lit(0), "event_ts"))
               .where(F.col("at") < end).withColumn("hour", F.floor(F.unix_micros("at") / F.lit(MICROS_PER_HOUR))))
    moments = (deal(moments, partitions, "location_id", "hour").groupBy("location_id", "hour", "at")
               .agg(F.sum("change").alias("change"), F.min("restock").alias("restock")))
    counted = running_total(moments, "location_id", "at", F.col("hour"), "change", "n").join(sites, "location_id")
    status = lambda n: band_status(n, F.col("target_min"), F.col("target_max"), ok=None)
    before = F.when(F.col("at") > start, status(F.col("n") - F.col("change")))
    now = status(F.col("n"))
    marked = counted.select("location_id", "at", "n", "restock", (now == "UNDERSTOCKED").alias("short"), (~now.eqNullSafe(before)).cast("int").alias("turn"))
    day = F.floor(F.unix_micros("at") / F.lit(MICROS_PER_DAY))
    numbered = running_total(marked, "location_id", "at", day, "turn", "period")
    # the first instant of a period also ends the one before it
    own = F.col("back") == 0
    periods = (numbered.withColumn("back", F.explode(F.sequence(F.lit(0), "turn")))
               .groupBy("location_id", (F.col("period") - F.col("back")).alias("period"))
               .agg(F.max(F.when(own, F.col("short"))).alias("short"), F.min(F.when(own, F.col("at"))).alias("started_at"),
                    F.min(F.when(~own, F.col("at"))).alias("ended_at"), F.min(F.when(own, F.col("n"))).alias("least"),
                    F.max(F.when(own, F.col("n"))).alias("most"), F.min(F.when(own, F.col("restock"))).alias("first_restock_at"))
               .where("short IS NOT NULL"))
    return periods.select(
        "location_id", F.when(F.col("short"), "UNDERSTOCKED").otherwise("OVERSTOCKED").alias("status"), "started_at", "ended_at",
        F.when(F.col("short"), F.col("least")).otherwise(F.col("most")).alias("worst_count"), "first_restock_at")


STOCK_ALERT_PERIODS_SQL = f"""
WITH {LOG_CTE},
b AS (SELECT timezone('Australia/Melbourne', TIMESTAMP '2026-01-01') AS a, timezone('Australia/Melbourne', TIMESTAMP '2026-07-01') AS z),
e AS (SELECT trolley_id, event_ts, arg_max(location_id, event_id) AS loc FROM log
      WHERE trolley_id IN (SELECT trolley_id FROM trolleys WHERE status = 'active') GROUP BY 1, 2),
p AS (SELECT loc, event_ts, lead(event_ts) OVER (PARTITION BY trolley_id ORDER BY event_ts) AS until FROM e),
c AS (SELECT loc AS location_id, event_ts AS moment, 1 AS n FROM p UNION ALL SELECT loc, until, -1 FROM p WHERE until IS NOT NULL
      UNION ALL SELECT location_id, a, 0 FROM locations, b),
s AS (SELECT location_id, greatest(moment, a) AS moment, sum(n) AS n FROM c, b WHERE moment < z GROUP BY 1, 2),
k AS (SELECT location_id, moment, sum(n) OVER (PARTITION BY location_id ORDER BY moment) AS n FROM s),
t AS (SELECT k.*, CASE WHEN n < target_min THEN 'UNDERSTOCKED' WHEN n > target_max THEN 'OVERSTOCKED' END AS status
      FROM k JOIN locations USING (location_id) WHERE is_active),
u AS (SELECT *, row_number() OVER w > 1 AND status IS NOT DISTINCT FROM lag(status) OVER w AS same FROM t WINDOW w AS (PARTITION BY location_id ORDER BY moment)),
v AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY location_id ORDER BY moment) AS r FROM u),
g AS (SELECT location_id, r, any_value(status) AS status, min(moment) AS started_at, min(n) AS lo, max(n) AS hi FROM v GROUP BY 1, 2),
h AS (SELECT *, lead(started_at) OVER (PARTITION BY location_id ORDER BY r) AS ended_at FROM g),
q AS (SELECT DISTINCT location_id, coalesce(event_ts, submitted_at) AS ts FROM restock_requests
      WHERE role = 'service_role' AND trolley_count > 0 AND staff_id IS NOT NULL)
SELECT h.location_id, status, started_at, ended_at, CAST(CASE status WHEN 'UNDERSTOCKED' THEN lo ELSE hi END AS BIGINT) AS worst_count,
       (SELECT min(ts) FROM q, b WHERE q.location_id = h.location_id AND ts >= started_at AND ts < coalesce(ended_at, z)) AS first_restock_at
FROM h WHERE status IS NOT NULL
"""
