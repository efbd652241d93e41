"""Coordinates for every location: surveyed, stored, or estimated from the scans made there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.running import running_total
from fleetflow.plans.ingest import surveyed_pairs
from fleetflow.plans.sql import LOG_CTE
from fleetflow.sources.intake import parse_scan_payloads, parsed_intake_sql
from fleetflow.sources.tables import COORD


def _lower_medians(scans: DataFrame, column: str) -> DataFrame:
    """The lower median of ``column`` per location, exact: the least value that at least half of the scans do not exceed.

    Equal values are counted first, and the counts are summed up over slices of a hundredth of a degree, so a busy
    location is spread over many tasks.
    """
    counts = scans.groupBy("location_id", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upto = running_total(counts, "location_id", "value", F.floor(F.col("value") * 100), "n", "upto")
    total = counts.groupBy("location_id").agg(F.sum("n").alias("total"))
    median = F.min("value").cast("decimal(20,12)")
    return upto.join(total, "location_id").where("2 * upto >= total").groupBy("location_id").agg(F.round(median, 7).cast(COORD).alias(column))


def coordinate_completion(locations: DataFrame, patches: DataFrame, log: DataFrame, intake: DataFrame) -> DataFrame:
    """All columns of ``locations`` with completed coordinates, their ``coordinate_source`` and the number of ``gps_scans``.

    ``log`` is the de-duplicated log; of ``intake`` every distinct row counts that holds a position, accepted or not.
    """
    columns = ["location_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")]
    sent = parse_scan_payloads(intake.distinct())
    scans = (log.select(*columns).unionByName(sent.select(*columns))
             .where("abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"))
    estimated = _lower_medians(scans, "latitude").join(_lower_medians(scans, "longitude"), "location_id").select(
        "location_id", F.struct("latitude", "longitude").alias("estimated"))
    counted = scans.groupBy("location_id").agg(F.count(F.lit(1)).alias("gps_scans"))
    surveyed = surveyed_pairs(patches).select("location_name", F.struct(F.col("p_lat").alias("latitude"), F.col("p_lon").alias("longitude")).alias("surveyed"))
    stored = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    j = (locations.withColumn("stored", stored).join(surveyed, "location_name", "left").join(estimated, "location_id", "left")
         .join(counted, "location_id", "left"))
    pair = F.coalesce("surveyed", "stored", "estimated")
    source = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in ("surveyed", "stored", "estimated")])
    return j.select(*[pair[c].alias(c) if c in ("latitude", "longitude") else F.col(c) for c in locations.columns],
                    source.alias("coordinate_source"), F.coalesce("gps_scans", F.lit(0)).alias("gps_scans"))


COORDINATE_COMPLETION_SQL = f"""
WITH {LOG_CTE},
s AS (SELECT * FROM (SELECT location_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM log UNION ALL
        SELECT location_id, latitude, longitude FROM {parsed_intake_sql("(SELECT DISTINCT * FROM scan_intake)")})
      WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)),
e AS (SELECT location_id, quantile_disc(lat, 0.5) AS lat, quantile_disc(lon, 0.5) AS lon, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT location_name, min(latitude) AS lat, min(longitude) AS lon FROM (SELECT DISTINCT * FROM coordinate_patches) GROUP BY 1 HAVING count(*) = 1)
SELECT l.location_id,
       CASE WHEN p.location_name IS NOT NULL THEN p.lat WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.latitude
            ELSE CAST(e.lat AS DECIMAL(10,7)) END AS latitude,
       CASE WHEN p.location_name IS NOT NULL THEN p.lon WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.longitude
            ELSE CAST(e.lon AS DECIMAL(10,7)) END AS longitude,
       CASE WHEN p.location_name IS NOT NULL THEN 'surveyed' WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN 'stored'
            WHEN e.n > 0 THEN 'estimated' END AS coordinate_source, coalesce(e.n, 0) AS gps_scans
FROM locations l LEFT JOIN p USING (location_name) LEFT JOIN e ON e.location_id = l.location_id
"""
