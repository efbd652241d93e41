"""Compare a Spark DataFrame with DuckDB check SQL over the same Parquet tables."""

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["locations", "trolleys", "users", "trolley_events", "trolley_events_v1", "reward_ledger", "scan_intake",
          "restock_requests", "coordinate_patches"]


def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - v.utcoffset()
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def same_rows(df, con, sql, ordered=False):
    """(ok, message): equal multisets of rows (or equal sequences when ``ordered``)."""
    a, b = spark_rows(df), duck_rows(con, sql)
    cols = con.sql(sql).columns
    if list(df.columns) != list(cols):
        return False, f"columns differ: {df.columns} vs {cols}"
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    if not ordered:
        a, b = sorted(a, key=key), sorted(b, key=key)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        return False, f"{len(a)} vs {len(b)} rows; first differences {diff}"
    return True, ""
