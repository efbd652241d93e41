"""Exact decimal rounding, halves away from zero, done in integer arithmetic.

Dividing decimals first and rounding afterwards can round twice; these helpers form
the rounded integer numerator directly, ``(2*k*p + q) div (2*q)``, with exact 64-bit
integer division, and only then scale the result to a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled(units: Column, scale: int) -> Column:
    return (units.cast("decimal(18,0)") / F.lit(10 ** scale)).cast(f"decimal(18,{scale})")


def rounded_ratio(num: str, den: str, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` for non-negative integer columns; NULL when ``den`` is 0."""
    k = factor * 10 ** scale
    units = F.expr(
        f"CASE WHEN `{den}` <> 0 THEN (CAST({2 * k} AS BIGINT) * `{num}` + `{den}`) div (2 * `{den}`) END"
    )
    return _scaled(units, scale)


def minutes_tenths(micros: Column) -> Column:
    """Non-negative elapsed microseconds as minutes to one decimal, halves away from zero."""
    units = F.floor((micros + F.lit(3_000_000)) / F.lit(6_000_000))
    return _scaled(units, 1)
