"""Where trolleys were and when they were out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.timefn import MICROS_PER_HOUR, local_date, local_day_bounds, local_hour
from fleetflow.plans.sql import LOG_CTE
from fleetflow.plans.stock import ACTIVE
from fleetflow.runtime import deal


def trolley_position_history(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Periods without gaps: where each trolley was from when to when, and how often it was scanned there.

    A trolley's instants are reduced to one row each; of several events at one instant the highest id
    says where the trolley was.  Stays are then found inside each clock hour and joined up through a summary of one
    row per trolley and hour: an hour's first stay may go on from the hour before, and its last one ends
    with the next start in a later hour.  So a trolley with a large share of all scans is spread over many tasks.

    ``log`` may hold replayed copies: one shuffle by trolley and hour, into as many ``partitions`` as given, serves to drop them and to find the stays.
    """
    key = ["trolley_id", "hour"]
    scans = log.select("event_id", "trolley_id", "location_id", "event_ts", F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_HOUR)).alias("hour"))
    scans = scans.where("hour IS NOT NULL")  # said here for both uses of the stays, so that they share one shuffle
    instants = deal(scans, partitions, *key).distinct().groupBy(*key, "event_ts").agg(
        F.max(F.struct("event_id", "location_id"))["location_id"].alias("location_id"), F.count(F.lit(1)).alias("scans"))
    inside = Window.partitionBy(*key).orderBy("event_ts")
    moved = (F.row_number().over(inside) == 1) | ~F.lag("location_id").over(inside).eqNullSafe(F.col("location_id"))
    stays = (instants.withColumn("moved", moved).withColumn("stay", F.count_if("moved").over(inside)).groupBy(*key, "stay")
             .agg(F.first("location_id").alias("location_id"), F.min("event_ts").alias("valid_from"), F.sum("scans").alias("scans"))
             .withColumn("next_stay", F.lead("valid_from").over(Window.partitionBy(*key).orderBy("stay"))))

    first = F.col("stay") == 1
    hours = stays.groupBy(*key).agg(
        F.min_by("location_id", "stay").alias("came_from"), F.max_by("location_id", "stay").alias("left_at"), F.min("valid_from").alias("began"),
        F.min(F.when(first, F.col("next_stay"))).alias("second"), F.sum(F.when(first, F.col("scans"))).alias("scans"))
    onwards, back = (Window.partitionBy("trolley_id").orderBy(o) for o in ("hour", F.desc("hour")))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.lag("hour").over(onwards).isNotNull() & F.lag("left_at").over(onwards).eqNullSafe(F.col("came_from"))
    links = (hours.withColumn("goes_on", goes_on)
             .withColumn("start", F.when(F.col("goes_on"), F.col("second")).otherwise(F.col("began")))
             .withColumn("so_far", F.sum(F.when(F.col("goes_on"), F.col("scans")).otherwise(0)).over(onwards))
             .withColumn("in_all", F.max("so_far").over(Window.partitionBy("trolley_id")))
             .select(*key, "goes_on", F.last("start", ignorenulls=True).over(later).alias("next_start"),
                     (F.coalesce(F.last(F.when(F.col("start").isNotNull(), F.col("so_far")), ignorenulls=True).over(later), F.col("in_all"))
                      - F.col("so_far")).alias("carried")))
    last = F.col("next_stay").isNull()
    return (stays.join(links, key).where(~(first & F.col("goes_on")))
            .select("trolley_id", "location_id", "valid_from", F.coalesce("next_stay", "next_start").alias("valid_to"),
                    (F.col("scans") + F.when(last, F.col("carried")).otherwise(0)).alias("scans")))


TROLLEY_POSITION_HISTORY_SQL = f"""
WITH {LOG_CTE},
i AS (SELECT trolley_id, event_ts, arg_max(location_id, event_id) AS location_id, count(*) AS scans FROM log GROUP BY 1, 2),
m AS (SELECT *, location_id IS DISTINCT FROM lag(location_id) OVER (PARTITION BY trolley_id ORDER BY event_ts) AS moved FROM i),
r AS (SELECT *, count(*) FILTER (WHERE moved) OVER (PARTITION BY trolley_id ORDER BY event_ts) AS run FROM m),
p AS (SELECT trolley_id, run, any_value(location_id) AS location_id, min(event_ts) AS valid_from, CAST(sum(scans) AS BIGINT) AS scans
      FROM r GROUP BY 1, 2)
SELECT trolley_id, location_id, valid_from, lead(valid_from) OVER (PARTITION BY trolley_id ORDER BY run) AS valid_to, scans FROM p
"""


def fleet_utilisation(dwell: DataFrame, trolleys: DataFrame, date_from, date_to, partitions: int | None = None) -> DataFrame:
    """Per clock hour of the local days: active trolleys out between a pickup and its matched return, and their share.

    A trip counts in each hour that it touches, a trolley once an hour.  Trips become one
    change up and one down, after hours that an earlier trip of the trolley covers are taken
    off, so long trips cost no more than short ones.  ``partitions`` sets how many parts the trips are dealt into.
    """
    start, end = (int(t.timestamp()) // 3600 for t in (local_day_bounds(date_from)[0], local_day_bounds(date_to)[1] - timedelta(hours=1)))
    active = trolleys.where(F.col("status") == ACTIVE).select("trolley_id")
    fleet = active.count()
    hour = lambda micros: F.floor(micros / F.lit(MICROS_PER_HOUR))
    trips = (dwell.join(active, "trolley_id", "left_semi")
             .select("trolley_id", hour(F.unix_micros("pickup_ts")).alias("a"), hour(F.unix_micros("dropoff_ts") - 1).alias("b")))
    if partitions:
        trips = deal(trips, partitions, "trolley_id")
    trips = trips.groupBy("trolley_id", "a").agg(F.max("b").alias("b"))
    earlier = Window.partitionBy("trolley_id").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    own = (trips.withColumn("a", F.greatest(F.col("a"), F.max("b").over(earlier) + 1, F.lit(start)))
           .where((F.col("a") <= F.col("b")) & (F.col("a") <= end)))
    changes = own.select(F.inline(F.array(F.struct(F.col("a").alias("h"), F.lit(1).alias("n")), F.struct((F.col("b") + 1).alias("h"), F.lit(-1).alias("n")))))
    hours = dwell.sparkSession.range(start, end + 1).select(F.col("id").alias("h"))
    # one row per hour of the range: a small table in one window
    out = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("h")).cast("long")
    counted = hours.join(changes.groupBy("h").agg(F.sum("n").alias("n")), "h", "left").select("h", out.alias("trolleys_out"))
    at = F.timestamp_seconds(F.col("h") * 3600)
    share = F.col("trolleys_out") / F.lit(fleet) if fleet else F.lit(None).cast("double")
    return counted.select(at.alias("hour_start"), local_date(at).alias("local_date"), local_hour(at).cast("int").alias("local_hour"),
                          "trolleys_out", share.alias("share"))
