"""Time expressions: window bounds, shifts, zones, parsing and rendering.

Bounds are computed once on the driver from an explicit `as_of` and bound
as literals, so filters on the raw time column reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

_UNITS = {"hour": dt.timedelta(hours=1), "minute": dt.timedelta(minutes=1)}


def as_utc(moment: dt.datetime | str) -> dt.datetime:
    """A zone-aware UTC datetime from a datetime or ISO text; naive values are taken as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def ts_lit(moment: dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the driver's zone."""
    return F.lit(as_utc(moment))


def floor_to(moment: dt.datetime, unit: str) -> dt.datetime:
    """Cut an instant down to the start of its hour or minute (UTC)."""
    moment = as_utc(moment)
    if unit == "hour":
        return moment.replace(minute=0, second=0, microsecond=0)
    if unit == "minute":
        return moment.replace(second=0, microsecond=0)
    raise ValueError(f"unsupported unit {unit!r}")


def closed_bounds(as_of: dt.datetime, unit: str, n: int) -> tuple[dt.datetime, dt.datetime]:
    """[floor(as_of) - n units, floor(as_of)): the last n closed hours or minutes."""
    if n < 0:
        raise ValueError(f"the number of {unit}s must not be negative, got {n}")
    hi = floor_to(as_of, unit)
    return hi - n * _UNITS[unit], hi


def trailing_bounds(as_of: dt.datetime, hours: float = 1) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - hours, as_of], not aligned to clock hours."""
    if hours < 0:
        raise ValueError(f"hours must not be negative, got {hours}")
    hi = as_utc(as_of)
    return hi - dt.timedelta(hours=hours), hi


def shift_hours(ts: Column, hours: int) -> Column:
    """Add a fixed number of hours, ignoring zones and daylight saving."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The zone-less wall-clock time of a UTC instant in `zone` (DST aware)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


# ISO-8601 instants as the feeds send them: date, T, clock, optional fraction,
# optional Z or numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# Trade-file times: T or space between date and clock, 1-6 fraction digits,
# optional Z or numeric offset.
FILE_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_instant(text: Column, pattern: str = ISO_INSTANT) -> Column:
    """Parse text of the given shape into a UTC instant; null if the shape is
    wrong or the date or clock does not exist (Feb 30, hour 24)."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text))


def format_iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def format_hour_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:00")


def format_clock(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def epoch_seconds(ts: Column) -> Column:
    """Fractional seconds since the epoch at microsecond precision."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
