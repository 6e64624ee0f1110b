"""Building zone-less UTC timestamps from text fields without depending on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as they appear in log and feed timestamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_number(name: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name)
    return F.when(pos > 0, pos.cast("int"))


def utc_from_fields(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                    second: Column, sign: Column, off_hours: Column, off_minutes: Column) -> Column:
    """Wall-clock fields plus a ``+hhmm`` offset to a UTC ``timestamp_ntz``; null if invalid."""
    local = F.try_make_timestamp_ntz(years=year, months=month, days=day, hours=hour, mins=minute,
                                     secs=second.cast("decimal(16,6)"))
    direction = F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    return local - F.make_dt_interval(mins=direction * (off_hours * 60 + off_minutes))
