"""Date-partition scans: one daily partition, or an inclusive range of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_date_partition(df: DataFrame, date: str, column: str = "partition_date") -> DataFrame:
    """Rows of one daily partition.  The equality reaches the Parquet scan as a
    partition or pushed filter, so other days are not read."""
    return df.where(F.col(column) == F.lit(date))


def date_bounds(start: str, end: str | None = None) -> tuple[str, str]:
    """Inclusive (low, high) of a range given in either order; ``end`` defaults to ``start``."""
    end = start if end is None else end
    return (start, end) if start <= end else (end, start)


def scan_date_range(df: DataFrame, start: str, end: str | None = None, column: str = "partition_date") -> DataFrame:
    """Rows whose partition lies between the two dates, both included, in
    either order.  One scan replaces a loop over days; ``partition_date`` stays
    a column so later aggregations keep each day apart."""
    low, high = date_bounds(start, end)
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))
