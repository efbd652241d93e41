"""The report that closes a scheduled run: what was taken in per location, and where its stock stands now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.stock import band_status
from fleetflow.plans.activity import action_counts
from fleetflow.plans.ingest import SCAN_INGEST_SQL
from fleetflow.plans.stock import with_counts


def run_report(locations: DataFrame, trolleys: DataFrame, accepted: DataFrame, points: int = 10) -> DataFrame:
    """One row per location, inactive ones included: accepted scans, points for dropoffs, parked trolleys and any alert."""
    taken = accepted.groupBy("location_id").agg(*action_counts()).drop("total_events")
    status = band_status(F.col("current_count"), F.col("target_min"), F.col("target_max"), ok=None)
    return (with_counts(locations, trolleys).join(taken, "location_id", "left")
            .select("location_id", F.coalesce("pickups", F.lit(0)).alias("pickups"), F.coalesce("dropoffs", F.lit(0)).alias("dropoffs"),
                    (F.coalesce("dropoffs", F.lit(0)) * points).alias("points_awarded"), "current_count",
                    F.when(F.col("is_active"), status).alias("alert")))


DAILY_FLEET_RUN_SQL = f"""
WITH s AS (SELECT * FROM ({SCAN_INGEST_SQL}) WHERE accepted),
ev AS (SELECT trolley_id, location_id, event_ts, event_id FROM trolley_events
       UNION ALL SELECT trolley_id, location_id, event_ts, event_id FROM trolley_events_v1
       UNION ALL SELECT trolley_id, location_id, event_ts, event_id FROM s),
n AS (SELECT trolley_id, arg_max(location_id, (event_ts, event_id)) AS loc, max(event_ts) AS ts FROM ev GROUP BY 1),
p AS (SELECT CASE WHEN n.ts IS NOT NULL AND (t.last_event_ts IS NULL OR t.last_event_ts < n.ts)
                  THEN n.loc ELSE t.current_location_id END AS location_id, count(*) AS parked
      FROM trolleys t LEFT JOIN n USING (trolley_id) WHERE t.status = 'active' GROUP BY 1),
c AS (SELECT location_id, count(*) FILTER (WHERE action = 'pickup') AS pickups,
             count(*) FILTER (WHERE action = 'dropoff') AS dropoffs FROM s GROUP BY 1)
SELECT l.location_id, coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs,
       10 * coalesce(dropoffs, 0) AS points_awarded, coalesce(parked, 0) AS current_count,
       CASE WHEN NOT is_active THEN NULL WHEN coalesce(parked, 0) < target_min THEN 'UNDERSTOCKED'
            WHEN coalesce(parked, 0) > target_max THEN 'OVERSTOCKED' END AS alert
FROM locations l LEFT JOIN p USING (location_id) LEFT JOIN c USING (location_id)
"""
