"""Newest row per key as a hash aggregate.

The newest row per key is picked with ``max_by(value, order_key)`` for each wanted
column, where ``order_key`` packs the ordering columns (an instant and a 64-bit
tiebreak id) into one DECIMAL(38,0) that sorts exactly like the pair.  All aggregation
buffers are then fixed-width, so Spark uses hash aggregation with a map-side partial
step: a hot key costs one partial row per task, and the log is never sorted.
(``max(struct(...))`` would fall back to sort-based aggregation.)

Text columns from a small known set travel as integer codes and are decoded after the
aggregate; a value outside the set decodes to NULL.  Identical copies give the same
result, so the input needs no de-duplication.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
_SHIFT = Decimal(2 ** 64)
_OFFSET = Decimal(2 ** 63)


def order_key(ts: str, tiebreak: str) -> Column:
    """(ts, tiebreak) as one DECIMAL(38,0) ordered like the pair (any 64-bit tiebreak)."""
    micros = F.unix_micros(F.col(ts)).cast(_DEC)
    return (micros * F.lit(_SHIFT) + (F.col(tiebreak).cast(_DEC) + F.lit(_OFFSET))).cast(_DEC)


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   name: str = "newest", codes: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per ``keys`` with a struct ``name`` of ``order + payload`` taken from the newest row.

    ``order`` is ``[instant column, 64-bit id column]``.  ``codes`` maps text payload
    columns to their known values.
    """
    codes = codes or {}
    ts, tiebreak = order
    k = order_key(ts, tiebreak)
    cols = order + [p for p in payload if p not in order]

    def encoded(c: str) -> Column:
        if c in codes:
            return F.array_position(F.array(*[F.lit(v) for v in codes[c]]), F.col(c))
        return F.col(c)

    def decoded(c: str) -> Column:
        if c in codes:
            values = F.array(*[F.lit(v) for v in codes[c]])
            return F.when(F.col(c) > 0, F.element_at(values, F.col(c).cast("int"))).alias(c)
        return F.col(c)

    picked = df.groupBy(*keys).agg(*[F.max_by(encoded(c), k).alias(c) for c in cols])
    return picked.select(*keys, F.struct(*[decoded(c) for c in cols]).alias(name))
