"""Declared schemas of the stored tables and a typed loader.

Every table is read with its declared ``StructType`` (no inference), so a missing or
retyped column fails at read time rather than deep inside a report.  Spark does not
enforce NOT NULL on files; ``operators.quality.check_rows`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.runtime import deal, ts_lit

COORD = T.DecimalType(10, 7)
DWELL = T.DecimalType(18, 1)

TASK_ROWS = 250_000  # scans that one task of a shuffle of the log holds in memory


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_V1_FIELDS = (
    ("event_id", T.LongType()),
    ("trolley_id", T.StringType()),
    ("user_id", T.StringType()),
    ("location_id", T.LongType()),
    ("action", T.StringType()),
    ("event_ts", T.TimestampType()),
    ("latitude", COORD),
    ("longitude", COORD),
    ("created_at", T.TimestampType()),
)
EVENT_V2_EXTRA = (
    ("condition", T.StringType()),
    ("source", T.StringType()),
    ("dwell_minutes", DWELL),
)

SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", T.LongType()),
        ("location_name", T.StringType()),
        ("store_code", T.StringType()),
        ("zone", T.StringType()),
        ("latitude", COORD),
        ("longitude", COORD),
        ("target_min", T.IntegerType()),
        ("target_max", T.IntegerType()),
        ("is_active", T.BooleanType()),
        ("created_at", T.TimestampType()),
    ),
    "trolleys": _schema(
        ("trolley_id", T.StringType()),
        ("status", T.StringType()),
        ("current_location_id", T.LongType()),
        ("last_action", T.StringType()),
        ("last_event_ts", T.TimestampType()),
        ("created_at", T.TimestampType()),
    ),
    "users": _schema(
        ("user_id", T.StringType()),
        ("source", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "trolley_events": _schema(*EVENT_V1_FIELDS, *EVENT_V2_EXTRA),
    "trolley_events_v1": _schema(*EVENT_V1_FIELDS),
    "reward_ledger": _schema(
        ("reward_id", T.LongType()),
        ("user_id", T.StringType()),
        ("trolley_id", T.StringType()),
        ("points", T.IntegerType()),
        ("reason", T.StringType()),
        ("source_event_id", T.LongType()),
        ("created_at", T.TimestampType()),
    ),
    "restock_events": _schema(
        ("restock_id", T.LongType()),
        ("location_id", T.LongType()),
        ("trolley_count", T.IntegerType()),
        ("staff_id", T.StringType()),
        ("notes", T.StringType()),
        ("event_ts", T.TimestampType()),
        ("created_at", T.TimestampType()),
    ),
    "scan_intake": _schema(
        ("batch_id", T.LongType()),
        ("received_at", T.TimestampType()),
        ("role", T.StringType()),
        ("payload", T.StringType()),
    ),
    "restock_requests": _schema(
        ("batch_id", T.LongType()),
        ("role", T.StringType()),
        ("location_id", T.LongType()),
        ("trolley_count", T.IntegerType()),
        ("staff_id", T.StringType()),
        ("notes", T.StringType()),
        ("event_ts", T.TimestampType()),
        ("submitted_at", T.TimestampType()),
    ),
    "coordinate_patches": _schema(
        ("location_name", T.StringType()),
        ("latitude", COORD),
        ("longitude", COORD),
    ),
}

EVENT_COLUMNS = [n for n, _ in EVENT_V1_FIELDS + EVENT_V2_EXTRA]

# Values the v2 migration gives to rows that predate the condition and source columns.
V1_DEFAULTS = {"condition": "good", "source": "app_user", "dwell_minutes": None}


NOW = object()  # marks a default of "the time of insert"

# Declared column defaults of the stored tables, applied when an insert omits the column.
TABLE_DEFAULTS: dict[str, dict] = {
    "locations": {"target_min": 0, "target_max": 9999, "is_active": True, "created_at": NOW},
    "trolleys": {"status": "active", "created_at": NOW},
    "users": {"source": "shopback", "created_at": NOW},
    "trolley_events": {"condition": "good", "source": "app_user", "created_at": NOW},
    "trolley_events_v1": {"created_at": NOW},
    "reward_ledger": {"created_at": NOW},
    "restock_events": {"event_ts": NOW, "created_at": NOW},
}


def with_table_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Rows shaped as ``table``: omitted columns take their declared default (``as_of`` for
    insert-time defaults) or NULL; columns present are kept as given, explicit NULLs included.
    Identity columns are left NULL for ``operators.ids.assign_dense_ids``.
    """
    defaults = TABLE_DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            lit = ts_lit(as_of) if value is NOW else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of parts) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy, typed access to the stored tables of one folder: ``Tables(spark, root).trolleys``.

    ``compacted_log`` names a log written by ``event_log_compaction`` (with the archive merged in
    by ``events_v2_upgrade`` first).  Reports then read it instead of the two event tables and
    need no shuffle to drop replayed copies.  Jobs accept such an object in place of a folder.
    """

    def __init__(self, spark: SparkSession, root: str, compacted_log: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compacted_log = compacted_log
        self._cache: dict[str, DataFrame] = {}
        self._partitions: dict[str, int | None] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def upgrade_events(*frames: DataFrame) -> DataFrame:
    """Bring event frames of either schema version to v2 and merge them.

    Columns a frame lacks take the v2 migration's values; columns it has are kept as
    they are, NULLs included.  Rows sharing an ``event_id`` are copies and are kept
    once, so running this on its own output (with or without the inputs) is a no-op.
    """
    typed = {f.name: f.dataType for f in SCHEMAS["trolley_events"].fields}
    aligned = []
    for df in frames:
        cols = []
        for name in EVENT_COLUMNS:
            if name in df.columns:
                cols.append(F.col(name).cast(typed[name]).alias(name))
            else:
                cols.append(F.lit(V1_DEFAULTS[name]).cast(typed[name]).alias(name))
        aligned.append(df.select(*cols))
    merged = reduce(lambda a, b: a.unionByName(b), aligned)
    # copies are identical in every column, so a full-row distinct keeps one per event_id
    # and stays a hash aggregate (a keyed dropDuplicates over strings sorts instead)
    return merged.distinct()


def raw_event_log(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """Both event tables as one v2-shaped frame, replayed copies still present.

    Use it where copies cannot change the answer (newest event per trolley, sets of
    ids); it avoids the shuffle that de-duplication costs.
    """
    cols = columns or EVENT_COLUMNS
    if tables.compacted_log:
        return read_compacted_log(tables.spark, tables.compacted_log).select(*cols)
    v2 = tables.trolley_events
    v1 = tables.trolley_events_v1
    typed = {f.name: f.dataType for f in SCHEMAS["trolley_events"].fields}

    def pick(df: DataFrame) -> DataFrame:
        return df.select(*[
            F.col(c) if c in df.columns else F.lit(V1_DEFAULTS[c]).cast(typed[c]).alias(c)
            for c in cols
        ])

    return pick(v2).unionByName(pick(v1))


def log_partitions(tables: Tables) -> int | None:
    """How many partitions a shuffle of the scan log needs so that a task's memory does not grow with the log.

    Spark sizes partitions by their compressed bytes, which says little about the memory of a hash table or a sort over
    repetitive ids.  A log that fills few tasks is left to Spark (None).  Row counts come from the Parquet footers.
    """
    if "log" not in tables._partitions:
        needed = -(-raw_event_log(tables, ["event_id"]).count() // TASK_ROWS)
        usual = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
        tables._partitions["log"] = max(needed, usual) if needed > tables.spark.sparkContext.defaultParallelism else None
    return tables._partitions["log"]


def event_log(tables: Tables, columns: list[str] | None = None, where=None) -> DataFrame:
    """The scan log: both event tables, one row per ``event_id``.

    Replayed copies share an ``event_id`` and are identical in every column.  The rows are
    shuffled by ``event_id``, with only the requested columns, and copies dropped by a hash
    ``distinct`` on that partitioning, so later joins on the event id need no other shuffle.
    Scans stored twice under two ids stay two events.  A compacted log needs none of this.
    ``where`` filters rows before de-duplication (copies are identical, so this is equivalent
    and lets the filter reach the Parquet scan).
    """
    cols = list(columns or EVENT_COLUMNS)
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    log = raw_event_log(tables, cols)
    if where is not None:
        log = log.where(where)
    return log if tables.compacted_log else deal(log, log_partitions(tables), "event_id").distinct()


def read_compacted_log(spark: SparkSession, path: str) -> DataFrame:
    """A log written by ``event_log_compaction``: one row per event, with its ``event_date``
    (UTC date of ``event_ts``) partition column, so date filters prune whole folders."""
    schema = T.StructType([*SCHEMAS["trolley_events"].fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, root: str, table: str, columns: list[str] | None = None,
               equals: dict | None = None) -> DataFrame:
    """Typed read with optional projection and equality filters (pushed to the scan)."""
    df = read_table(spark, root, table)
    for col, value in (equals or {}).items():
        df = df.where(F.col(col).eqNullSafe(F.lit(value)) if value is None else F.col(col) == F.lit(value))
    if columns:
        df = df.select(*columns)
    return df
