"""Time arithmetic on wall clocks, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less timestamp to another.

    ``timestamp_diff`` would read both in the session's zone, where an hour can be missing or occur twice."""
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.date_part(F.lit(p), span) for p in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("long")


def hour_of(moment: Column | str) -> Column:
    """A zone-less timestamp cut to its hour."""
    c = (F.col(moment) if isinstance(moment, str) else moment).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
