"""Take people's identity out of the stored tables without changing any total.

A random substitute stands for each person in all tables, so counts, balances and references hold.  The pairs
exist only in the memory of the run that made them: nothing that links an old id to its substitute is stored.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMED_IN = ["users", "trolley_events", "trolley_events_v1", "reward_ledger", "scan_intake"]


def substitutes(user_ids: list[str], users: DataFrame) -> dict[str, str]:
    """A new random id for each person, none of them stored."""
    while True:
        chosen = {old: f"usr_{secrets.token_hex(16)}" for old in user_ids}
        if users.where(F.col("user_id").isin(list(chosen.values()))).isEmpty():
            return chosen


def _quoted(user_id: str) -> Column:
    return F.lit(f'"{user_id}"')


def names_any(df: DataFrame, user_ids: list[str]) -> Column:
    """Whether a row names one of the people: as its user, or between double quotes in its payload."""
    if "payload" in df.columns:
        return reduce(lambda a, b: a | b, [F.contains("payload", _quoted(u)) for u in user_ids], F.lit(False))
    return F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))


def erase(df: DataFrame, chosen: dict[str, str]) -> DataFrame:
    """The same rows with the substitutes in place; all other characters stay."""
    if "payload" in df.columns:
        return df.withColumn("payload", reduce(lambda text, pair: F.replace(text, *map(_quoted, pair)), chosen.items(), F.col("payload")))
    return df.withColumn("user_id", reduce(lambda value, pair: F.when(F.col("user_id") == pair[0], F.lit(pair[1])).otherwise(value),
                                           chosen.items(), F.col("user_id")))


USER_ERASURE_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE " + " OR ".join(
        f"contains(payload, '\"{u}\"')" if table == "scan_intake" else f"user_id = '{u}'" for u in ("usr_0009e3779b1", "usr_0013c6ef362"))
    + f") AS changed_rows FROM {table}" for table in NAMED_IN)
