"""Stock band classification and the staff-facing alert message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels: the warning sign is U+26A0 U+FE0F, the tick U+2705.
UNDERSTOCKED_LABEL = "UNDERSTOCKED ⚠️"
OVERSTOCKED_LABEL = "OVERSTOCKED ⚠️"
OK_LABEL = "OK ✅"


def band_status(count: Column, low: Column, high: Column,
                under: str = "UNDERSTOCKED", over: str = "OVERSTOCKED", ok: str | None = "OK") -> Column:
    """Inclusive band test; the low test runs first, so an inverted band reads understocked."""
    status = F.when(count < low, F.lit(under)).when(count > high, F.lit(over))
    return status.otherwise(F.lit(ok)) if ok is not None else status


def alert_message(name: Column, count: Column, low: Column, high: Column, status: Column) -> Column:
    """'<name> has <n> trolleys — below minimum of <min>. Staff restock needed.' or the overstock form."""
    head = F.concat(name, F.lit(" has "), count.cast("string"), F.lit(" trolleys — "))
    return (F.when(status == "UNDERSTOCKED",
                   F.concat(head, F.lit("below minimum of "), low.cast("string"), F.lit(". Staff restock needed.")))
            .when(status == "OVERSTOCKED",
                  F.concat(head, F.lit("above maximum of "), high.cast("string"), F.lit(". Redistribution needed."))))
