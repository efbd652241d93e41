"""Dense, ordered integer ids without a single-partition bottleneck.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the requested order (Spark's distributed sort, which
also splits hot key ranges), each row gets its position inside its partition
(``monotonically_increasing_id`` keeps the partition index in its upper bits), and the
result is checkpointed to the shared folder so positions never change on recompute.
The per-partition row counts, one row per partition, are prefix-summed and broadcast;
their size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.runtime import shared_root

_LOW_BITS = (1 << 33) - 1


def assign_dense_ids(df: DataFrame, order: list[Column | str], id_col: str, after: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = ``after`` + 1-based position of each row in ``order``.

    ``order`` should be a total order over the rows (ties get an arbitrary but fixed
    order).  ``after`` may be an int or a scalar Column (for example a stored maximum).
    """
    shared_root(df.sparkSession)  # make sure the reliable checkpoint folder exists
    positioned = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    fixed = positioned.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), 33)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition of the sorted data; the window below runs on that small table
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    base = after if isinstance(after, Column) else F.lit(after)
    joined = fixed.join(F.broadcast(offsets), part == F.col("_part"))
    new_id = (base.cast("long") + F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1))
    cols = [c for c in df.columns]
    return joined.select(new_id.cast("long").alias(id_col), *cols)


def max_id(*columns_of: tuple[DataFrame, str]) -> int:
    """Largest value of the given id columns across frames (0 when all are empty).

    One global aggregate per frame returning a single scalar to the driver.
    """
    best = 0
    for df, col in columns_of:
        row = df.agg(F.max(col).alias("m")).first()
        if row is not None and row["m"] is not None:
            best = max(best, int(row["m"]))
    return best
