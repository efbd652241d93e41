"""Writers for snapshots, append-only tables and BI exports.

Snapshots are always written to a new folder and never over the one being read.
Append-only tables are folders of batch sub-folders (``batch=<id>``).  A batch counts once its
write has ended, which Spark marks by a last file in the folder; readers pass over all others.  So a
write that was stopped leaves nothing to be seen, and the next attempt at the same batch replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# JSON export settings: explicit nulls, microsecond UTC timestamps with offset.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; fails if ``path`` already exists, so a snapshot is never overwritten."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(*([path] if isinstance(path, str) else path))


def write_marked(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a folder that bears a mark once it is whole, replacing what an unfinished attempt left there."""
    w = df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def finished(spark: SparkSession, table_dir: str, key: str = "batch") -> list[str]:
    """The values of ``<key>=<value>`` folders below ``table_dir`` whose write has ended, in order; none if it does not exist."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{key}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName().split("=", 1)[1] for f in found or [])


def append_batch(df: DataFrame, table_dir: str, batch_id: str | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` of an append-only table and return the batch folder."""
    path = f"{table_dir.rstrip('/')}/batch={batch_id or uuid.uuid4().hex}"
    write_marked(df, path)
    return path


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All finished batches of an append-only table, or None when there are none."""
    folders = [f"{table_dir.rstrip('/')}/batch={b}" for b in finished(spark, table_dir)]
    return read_parquet(spark, folders, schema) if folders else None


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines with every field present (nulls explicit) and microsecond UTC timestamps."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def export_table(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Whole-table extract for a BI tool as JSON lines (nulls and microseconds kept) or Parquet."""
    if fmt == "json":
        export_json(df, path)
    elif fmt == "parquet":
        write_snapshot(df, path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
