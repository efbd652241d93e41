"""Backward as-of matching: each probe row takes the latest earlier anchor row of its key.

Spark has no as-of join.  The plain form is a running ``last(..., ignorenulls)`` over a
window partitioned by the key, but one hot key (a trolley scanned far more than the
rest) would then sit in a single task.  This operator splits each key's timeline into
time buckets and runs a two-level prefix scan:

1. within each (key, bucket) partition a running window finds the latest anchor before
   each probe row;
2. the same window pass also yields each bucket's newest anchor (a whole-bucket frame,
   so no extra sort); one row per (key, bucket) is kept with a hash aggregate, and a
   running window over those summaries gives every bucket the newest anchor of all
   earlier buckets;
3. probe rows with no anchor inside their bucket take that carried anchor.

Buckets are an hour wide for every key, so even a trolley with a large share of all scans
is spread over as many tasks as it has hours with scans.  The summary has one row per
(key, bucket) rather than per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.runtime import deal

HOUR_MICROS = 3_600_000_000


def latest_prior_anchor(df: DataFrame, key: str, ts: str, tiebreak: str, is_anchor, is_probe,
                        carry: list[str], bucket_micros: int = HOUR_MICROS, dedupe: bool = False,
                        partitions: int | None = None) -> DataFrame:
    """Probe rows with a struct ``match`` of the newest anchor strictly earlier in ``ts``.

    Anchors at the same instant as the probe never match (probes sort before anchors at
    equal ``ts``); among anchors tied in ``ts`` the highest ``tiebreak`` wins.  ``carry``
    names anchor columns to return inside ``match`` (after ``ts`` and ``tiebreak``).
    Probes without a match get ``match`` NULL; rows with a NULL key can never match and
    are left out (this also lets both branches below share one shuffle).

    ``dedupe=True`` removes identical rows (replayed copies) on the same hash
    partitioning the window needs: copies share key and bucket, so de-duplication costs
    no shuffle of its own.  ``partitions`` sets how many parts the rows are then dealt into,
    and likewise the buckets' newest anchors, of which there can be nearly as many.
    """
    cols = [ts, tiebreak] + [c for c in carry if c not in (ts, tiebreak)]
    anchor = F.when(is_anchor, F.struct(*[F.col(c) for c in cols]))
    keyed = df.where(F.col(key).isNotNull())
    bucketed = keyed.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
    if dedupe:
        bucketed = deal(bucketed, partitions, key, "_bucket").distinct()
    tagged = bucketed.select("*", is_anchor.alias("_is_anchor"), is_probe.alias("_is_probe"),
                             anchor.alias("_anchor"))

    # 1. inside the bucket: probes before anchors at equal time, anchors ascending by tiebreak
    order = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col("_is_anchor").cast("int"), F.col(tiebreak))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = tagged.select("*", F.last("_anchor", ignorenulls=True).over(running).alias("_local"),
                          F.last("_anchor", ignorenulls=True).over(whole).alias("_newest"))
    probes = local.where(F.col("_is_probe"))

    # 2. newest anchor per bucket, carried forward across buckets of the same key
    per_bucket = local.select(key, "_bucket", "_newest").distinct()
    if partitions:
        per_bucket = deal(per_bucket, partitions, key)
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bucket", F.last("_newest", ignorenulls=True).over(across).alias("_carried"))

    # 3. fall back to the carried anchor
    out = probes.join(carried, [key, "_bucket"], "left")
    return (out.withColumn("match", F.coalesce(F.col("_local"), F.col("_carried")))
            .drop("_bucket", "_is_anchor", "_is_probe", "_anchor", "_local", "_newest", "_carried"))
