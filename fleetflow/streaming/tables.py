"""Batch-keyed output tables for streams.

An ``EpochTable`` is a folder of ``epoch=<n>`` sub-folders, one per micro-batch.  An epoch counts once
its write has ended (:mod:`fleetflow.sources.sinks`), so readers see the state before a batch or the
state after it, never half of it.  A finished epoch is never written again: a batch that is replayed after
a stop completes what is missing and leaves the rest.  A new checkpoint numbers its batches anew and so needs new tables.

Upserted tables are compacted as they grow: every ``COMPACT_EVERY`` epochs the rows that are
current go into one ``base=<n>`` folder, and readers take the newest finished base and the epochs
after it.  So a read costs the same after a thousand batches as after ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.sources.sinks import finished, write_marked

COMPACT_EVERY = 10


class EpochTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _numbers(self, kind: str) -> list[int]:
        return [int(n) for n in finished(self.spark, self.path, kind)]

    def has(self, epoch: int) -> bool:
        return epoch in self._numbers("epoch")

    def write(self, df: DataFrame, epoch: int, partition_by: list[str] | None = None) -> None:
        """Write one epoch unless it is there.  With ``partition_by`` the rows are first shuffled by
        those columns, so each partition folder gets one file instead of one per task.  The shuffle is by
        hash, because ranges would have to be sampled, which computes all rows of the epoch twice."""
        self._write(df, "epoch", epoch, partition_by)

    def _write(self, df: DataFrame, kind: str, number: int, partition_by: list[str] | None) -> None:
        if number in self._numbers(kind):
            return
        out = df.select(*[f.name for f in self.schema.fields])
        if partition_by:
            out = out.repartition(*partition_by)
        write_marked(out, f"{self.path}/{kind}={number:012d}", partition_by)

    def upsert(self, df: DataFrame, epoch: int, keys: list[str], partition_by: list[str] | None = None) -> None:
        """Write one epoch of rows that replace earlier ones with the same ``keys``; compact when it is time."""
        self.write(df, epoch, partition_by)
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            self._write(self.current(keys, upto=epoch), "base", epoch, partition_by)

    def _read(self, kind: str, numbers: list[int]) -> DataFrame:
        """Rows of the given ``epoch`` or ``base`` folders, with the folder's number as ``epoch``."""
        schema = T.StructType([*self.schema.fields, T.StructField(kind, T.LongType())])
        if not numbers:
            return self.spark.createDataFrame([], schema).withColumnRenamed(kind, "epoch")
        folders = [f"{self.path}/{kind}={n:012d}" for n in numbers]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).withColumnRenamed(kind, "epoch")

    def read(self, before_epoch: int | None = None, only_epoch: int | None = None) -> DataFrame:
        """All rows written so far, only those of earlier epochs, or only those of one."""
        numbers = [n for n in self._numbers("epoch")
                   if (before_epoch is None or n < before_epoch) and (only_epoch is None or n == only_epoch)]
        return self._read("epoch", numbers).drop("epoch")

    def current(self, keys: list[str], upto: int | None = None, where=None) -> DataFrame:
        """Upsert view: per key, the row written by the newest epoch (the newest one up to ``upto``).

        The newest row per key is taken with a max-struct aggregate, so a key updated in
        every batch costs one partial row per task, not a sorted partition.  ``where`` must only
        look at ``keys`` and columns that depend on them; on partition columns it prunes folders.
        """
        bases = [n for n in self._numbers("base") if upto is None or n <= upto][-1:]
        since = [n for n in self._numbers("epoch") if (not bases or n > bases[0]) and (upto is None or n <= upto)]
        df = self._read("epoch", since).unionByName(self._read("base", bases))
        if where is not None:
            df = df.where(where)
        others = [f.name for f in self.schema.fields if f.name not in keys]
        latest = df.groupBy(*keys).agg(F.max(F.struct(F.col("epoch"), *[F.col(c) for c in others])).alias("r"))
        return latest.select(*keys, *[F.col("r")[c].alias(c) for c in others]) \
            .select(*[f.name for f in self.schema.fields])

    def latest_epoch(self, before: int | None = None) -> DataFrame:
        """Rows of the newest epoch only (a table republished whole each batch); none if that batch had none."""
        return self._read("epoch", [n for n in self._numbers("epoch") if before is None or n < before][-1:]).drop("epoch")
