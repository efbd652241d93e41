"""Session-level helpers: where jobs may write, and literal construction.

Jobs that write (snapshots, appends, exports, stream checkpoints) write below the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
set by whoever runs the job; only a local-mode session without one gets a fresh
temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is
    set and the master is local, a new temporary folder is created and registered as
    the checkpoint dir; on a cluster an unset value is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured and not current:
        sc.setCheckpointDir(configured)  # the configured shared folder, for Dataset.checkpoint()
        current = sc.getCheckpointDir()
    root = configured or current
    if root:
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def to_utc_datetime(value) -> datetime:
    """Accept an ISO string or datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for an instant, independent of any session or OS time zone."""
    micros = (to_utc_datetime(value) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def deal(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Rows shuffled by ``keys`` into ``partitions`` parts, or into as many as Spark chooses."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
