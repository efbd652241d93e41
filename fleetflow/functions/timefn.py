"""Local calendar arithmetic that does not depend on the session time zone.

Reports use Melbourne local time with daylight saving.  ``from_utc_timestamp`` shifts
an instant by the zone's offset at that instant; reading the shifted value back as
epoch microseconds and doing integer day/hour arithmetic on it keeps every result
independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Australia/Melbourne"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock microseconds since the epoch in ``tz`` for the instant ``ts``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_instant(wall: Column, tz: str = LOCAL_TZ) -> Column:
    """The instant at which clocks in ``tz`` show ``wall`` (as from ``local_micros``); the earlier of two, NULL if they never do.

    Tried are the zone's offsets a day before and a day after, which differ only around a change of the clocks.
    """
    offsets = [local_micros(F.timestamp_micros(wall + days * MICROS_PER_DAY), tz) - (wall + days * MICROS_PER_DAY) for days in (-1, 1)]
    tried = [F.timestamp_micros(wall - offset) for offset in offsets]
    return F.least(*[F.when(local_micros(t, tz) == wall, t) for t in tried])


def local_date(ts, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts, tz: str = LOCAL_TZ) -> Column:
    """Local hour 0-23 of an instant; both passes through a repeated hour give that hour."""
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_weekday(d) -> Column:
    """ISO weekday of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant (used to partition the log)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def local_day_bounds(day: date, tz: str = LOCAL_TZ) -> tuple[datetime, datetime]:
    """UTC instants [start, end) of a local calendar day, for range filters the scan can prune."""
    zone = ZoneInfo(tz)
    start = datetime.combine(day, time(0), tzinfo=zone)
    end = datetime.combine(day + timedelta(days=1), time(0), tzinfo=zone)
    return start, end


def local_date_of(instant: datetime, tz: str = LOCAL_TZ) -> date:
    return instant.astimezone(ZoneInfo(tz)).date()


def micros_between(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))
