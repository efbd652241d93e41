"""Data-quality checks the database would enforce on write: NOT NULL, CHECK, keys.

Spark does not enforce constraints on files, so these run as set-based jobs: one scan
per table for row rules, an aggregate per key for uniqueness, and an anti join of
aggregated child keys for references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Table -> (columns that must not be NULL, {column: allowed values or a predicate}).
ROW_RULES: dict[str, tuple[list[str], dict]] = {
    "locations": (["location_name", "target_min", "target_max", "is_active", "created_at"], {}),
    "trolleys": (["status", "created_at"], {"last_action": ("pickup", "dropoff")}),
    "users": (["source", "created_at"], {}),
    "trolley_events": (["trolley_id", "user_id", "location_id", "action", "event_ts", "created_at"],
                       {"action": ("pickup", "dropoff"), "condition": ("good", "damaged", "needs_cleaning"),
                        "source": ("app_user", "staff_manual", "bulk_restock")}),
    "trolley_events_v1": (["trolley_id", "user_id", "location_id", "action", "event_ts", "created_at"],
                          {"action": ("pickup", "dropoff")}),
    "reward_ledger": (["user_id", "trolley_id", "points", "reason", "created_at"], {}),
    "restock_requests": (["location_id", "trolley_count", "staff_id"],
                         {"trolley_count": lambda c: c > 0}),
}

# Child (table, column) -> parent (table, column) for every declared many-to-one link.
FOREIGN_KEYS = [
    ("trolleys", "current_location_id", "locations", "location_id"),
    ("trolley_events", "location_id", "locations", "location_id"),
    ("trolley_events_v1", "location_id", "locations", "location_id"),
    ("restock_requests", "location_id", "locations", "location_id"),
    ("trolley_events", "trolley_id", "trolleys", "trolley_id"),
    ("trolley_events_v1", "trolley_id", "trolleys", "trolley_id"),
    ("reward_ledger", "trolley_id", "trolleys", "trolley_id"),
    ("trolley_events", "user_id", "users", "user_id"),
    ("trolley_events_v1", "user_id", "users", "user_id"),
    ("reward_ledger", "user_id", "users", "user_id"),
    ("reward_ledger", "source_event_id", "events", "event_id"),
]

UNIQUE_KEYS = [("locations", "location_id"), ("locations", "location_name"), ("trolleys", "trolley_id"),
               ("users", "user_id"), ("reward_ledger", "reward_id"), ("events", "event_id")]


def _rule_checks(table: str) -> list[Column]:
    not_null, checks = ROW_RULES[table]
    out = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    for col, allowed in checks.items():
        ok = allowed(F.col(col)) if callable(allowed) else F.col(col).isin(*allowed)
        out.append(F.when(F.col(col).isNotNull() & ~ok, F.lit(f"check:{col}")))
    return out


def check_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (input row, broken rule): ``table_name, row_key, rule``.

    Each table is scanned once; its rules become one array per row that is exploded, so
    a valid row emits nothing.  ``row_key`` is the table's first column as text.
    """
    parts = []
    for table, df in frames.items():
        key = F.col(df.columns[0]).cast("string")
        broken = F.array_compact(F.array(*_rule_checks(table)))
        parts.append(df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                               F.explode(broken).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def check_unique(frames: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row of a key column (copies count separately)."""
    parts = []
    for table, col in UNIQUE_KEYS:
        df = frames[table]
        parts.append(df.where(F.col(col).isNotNull())
                     .groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row: ``table_name, column_name, value, rows``.

    Child keys are aggregated first (one row per distinct value with its row count), so
    the anti join against the parent keys moves distinct values, not rows.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        refs = (frames[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("rows")))
        keys = frames[parent].select(F.col(pcol).alias("_k"))
        missing = refs.join(keys, "_k", "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col("_k").cast("string").alias("value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_SQL = """
SELECT * FROM (
  SELECT 'locations' AS table_name, 'location_id' AS column_name, CAST(location_id AS VARCHAR) AS value,
         count(*) AS occurrences FROM locations GROUP BY location_id HAVING count(*) > 1
  UNION ALL SELECT 'locations', 'location_name', location_name, count(*) FROM locations
         GROUP BY location_name HAVING count(*) > 1
  UNION ALL SELECT 'trolleys', 'trolley_id', trolley_id, count(*) FROM trolleys GROUP BY trolley_id HAVING count(*) > 1
  UNION ALL SELECT 'users', 'user_id', user_id, count(*) FROM users GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'reward_ledger', 'reward_id', CAST(reward_id AS VARCHAR), count(*) FROM reward_ledger
         GROUP BY reward_id HAVING count(*) > 1
  UNION ALL SELECT 'events', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM
         (SELECT event_id FROM trolley_events UNION ALL SELECT event_id FROM trolley_events_v1)
         GROUP BY event_id HAVING count(*) > 1)
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH ev AS (SELECT event_id FROM trolley_events UNION ALL SELECT event_id FROM trolley_events_v1)
SELECT * FROM (
  SELECT 'trolleys' AS table_name, 'current_location_id' AS column_name,
         CAST(current_location_id AS VARCHAR) AS value, count(*) AS rows
  FROM trolleys WHERE current_location_id IS NOT NULL
    AND current_location_id NOT IN (SELECT location_id FROM locations) GROUP BY 3
  UNION ALL SELECT 'trolley_events', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM trolley_events
    WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 3
  UNION ALL SELECT 'trolley_events_v1', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM trolley_events_v1
    WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 3
  UNION ALL SELECT 'restock_requests', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM restock_requests
    WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 3
  UNION ALL SELECT 'trolley_events', 'trolley_id', trolley_id, count(*) FROM trolley_events
    WHERE trolley_id NOT IN (SELECT trolley_id FROM trolleys) GROUP BY 3
  UNION ALL SELECT 'trolley_events_v1', 'trolley_id', trolley_id, count(*) FROM trolley_events_v1
    WHERE trolley_id NOT IN (SELECT trolley_id FROM trolleys) GROUP BY 3
  UNION ALL SELECT 'reward_ledger', 'trolley_id', trolley_id, count(*) FROM reward_ledger
    WHERE trolley_id NOT IN (SELECT trolley_id FROM trolleys) GROUP BY 3
  UNION ALL SELECT 'trolley_events', 'user_id', user_id, count(*) FROM trolley_events
    WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'trolley_events_v1', 'user_id', user_id, count(*) FROM trolley_events_v1
    WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'reward_ledger', 'user_id', user_id, count(*) FROM reward_ledger
    WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'reward_ledger', 'source_event_id', CAST(source_event_id AS VARCHAR), count(*) FROM reward_ledger
    WHERE source_event_id IS NOT NULL AND source_event_id NOT IN (SELECT event_id FROM ev) GROUP BY 3)
"""


def _check_rows_sql() -> str:
    parts = []
    firsts = {"locations": "location_id", "trolleys": "trolley_id", "users": "user_id", "trolley_events": "event_id",
              "trolley_events_v1": "event_id", "reward_ledger": "reward_id", "restock_requests": "batch_id"}
    for table, (not_null, checks) in ROW_RULES.items():
        key = f"CAST({firsts[table]} AS VARCHAR)"
        for c in not_null:
            parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, 'not_null:{c}' AS rule "
                         f"FROM {table} WHERE {c} IS NULL")
        for c, allowed in checks.items():
            bad = f"{c} <= 0" if callable(allowed) else f"{c} NOT IN ({', '.join(repr(v) for v in allowed)})"
            parts.append(f"SELECT '{table}', {key}, 'check:{c}' FROM {table} WHERE {c} IS NOT NULL AND {bad}")
    return "\nUNION ALL ".join(parts)


CHECK_ROWS_SQL = _check_rows_sql()


def repeated_keys(batch: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Keys a new batch would repeat: ``key, in_batch, stored``.

    ``in_batch`` counts the batch rows holding the key (reported when above 1);
    ``stored`` is true when the key is already in ``existing`` (found with a semi join
    of the stored keys against the batch's keys, so the stored table is not shuffled
    whole).  Keys appearing once in the batch and not stored give no row.
    """
    counts = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("in_batch"))
    if existing is None:
        return counts.where(F.col("in_batch") > 1).withColumn("stored", F.lit(False))
    hits = (existing.select(key).join(counts.select(key), key, "left_semi").distinct()
            .withColumn("stored", F.lit(True)))
    out = counts.join(hits, key, "left").withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    return out.where((F.col("in_batch") > 1) | F.col("stored"))
