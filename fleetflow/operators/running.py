"""Running totals per key that no single task has to hold.

The plain form is a window over the whole key, so one key with a large share of all rows would sit in one
task.  Here each key's rows are dealt into buckets that follow the order.  A window inside the bucket gives the
local total, and one row per bucket carries the totals of all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, order: str, bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one in ``order``, rows that tie with it included.

    ``bucket`` must not fall as ``order`` rises, and rows that tie must share it.
    """
    dealt = df.withColumn("_bucket", bucket)
    inside = dealt.withColumn("_inside", F.sum(value).over(Window.partitionBy(key, "_bucket").orderBy(order)))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
               .select(key, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    return inside.join(carried, [key, "_bucket"]).withColumn(name, F.col("_inside") + F.col("_carried")).drop("_bucket", "_inside", "_carried")
