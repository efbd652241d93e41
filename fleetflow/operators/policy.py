"""Row-level access rules of the three roles, as DataFrame predicates.

These filter data; they are not a security boundary.  Role names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("anon", "authenticated", "service_role")
ACTIONS = ("pickup", "dropoff")

# Which stored tables each role may read: every row, or none.
READABLE = {
    "anon": {"locations", "trolleys", "users", "trolley_events", "trolley_events_v1", "restock_requests",
             "restock_events"},
    "authenticated": {"locations", "trolleys", "users", "trolley_events", "trolley_events_v1",
                      "restock_requests", "restock_events"},
    "service_role": {"locations", "trolleys", "users", "trolley_events", "trolley_events_v1", "reward_ledger",
                     "restock_requests", "restock_events"},
}


def known(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str,
          condition: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: ``key`` names a parent row (optionally one meeting ``condition``).

    The parent is first cut down to the keys the batch actually uses (a semi join whose
    small side is the batch's distinct keys, which adaptive execution broadcasts when
    it measures it small), so a large dimension is scanned but not shuffled; the batch
    is then left-joined to that small key set.  Rows are neither dropped nor multiplied.
    """
    p = parent if condition is None else parent.where(condition)
    wanted = df.select(key).where(F.col(key).isNotNull()).distinct()
    hits = (p.select(F.col(parent_key).alias(key)).join(wanted, key, "left_semi").distinct()
            .withColumn(flag, F.lit(True)))
    return df.join(hits, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def anonymous_admits(scans: DataFrame) -> Column:
    """Anonymous inserts need a known trolley, a known active location and a valid action.

    Expects the flags ``trolley_known`` and ``location_active`` from ``known``.
    """
    return F.col("trolley_known") & F.col("location_active") & F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))


def authenticated_admits(scans: DataFrame) -> Column:
    """Signed-in inserts need only a known user (the location may be inactive)."""
    return F.col("user_known")


def admits(role: Column) -> Column:
    """Whether the role may insert the scan; unknown roles may insert nothing."""
    return (F.when(role == "service_role", F.lit(True))
            .when(role == "anon", anonymous_admits(None))
            .when(role == "authenticated", authenticated_admits(None))
            .otherwise(F.lit(False)))


def readable_tables(role: str) -> set[str]:
    return READABLE.get(role, set())


def rows_for_role(df: DataFrame, table: str, role: str, op: str = "read", trolleys: DataFrame | None = None,
                  users: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """The rows of ``table`` that ``role`` may read (``op="read"``) or insert (``op="insert"``).

    Reads are all-or-nothing per table.  Inserts are open to the service role only,
    except scans: anonymous scans need a known trolley, a known active location and a
    valid action, and signed-in scans a known user (pass the parent tables for those).
    Role names compare exactly; an unknown role gets no rows.
    """
    if op == "read":
        return df.where(F.lit(table in readable_tables(role)))
    if op != "insert":
        raise ValueError(f"unknown operation: {op}")
    if role == "service_role":
        return df
    if table == "trolley_events" and role == "anon":
        flagged = known(df, "trolley_id", trolleys, "trolley_id", "_trolley_known")
        flagged = known(flagged, "location_id", locations, "location_id", "_location_active",
                        condition=F.col("is_active"))
        ok = (F.col("_trolley_known") & F.col("_location_active")
              & F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)))
        return flagged.where(ok).drop("_trolley_known", "_location_active")
    if table == "trolley_events" and role == "authenticated":
        flagged = known(df, "user_id", users, "user_id", "_user_known")
        return flagged.where(F.col("_user_known")).drop("_user_known")
    return df.where(F.lit(False))
