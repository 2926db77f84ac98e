"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RUN = 100_000


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str, counted: DataFrame | None = None) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``name``.

    A group is cut into runs of about ``ROWS_PER_RUN`` rows by a hash of its
    order columns.  Rows are numbered within their run and start after the runs
    before it, so no task ever sorts a whole group.  ``order`` should tell rows
    apart; rows that it doesn't are numbered in any order within one run.
    ``rows`` is read three times and should be cheap to read; otherwise give
    the ``keys`` and ``order`` columns of the same rows as ``counted``, which is
    then read twice and ``rows`` once."""
    counted = rows if counted is None else counted
    run = F.pmod(F.xxhash64(*order), F.lit(counted.count() // ROWS_PER_RUN + 1))
    cut = rows.withColumn("_run", run)
    group, by = ", ".join(keys), ", ".join(order)
    before = counted.withColumn("_run", run).groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_rows")).selectExpr(
        *keys, "_run", f"sum(_rows) OVER (PARTITION BY {group} ORDER BY _run) - _rows AS _before")
    at = cut.selectExpr("*", f"row_number() OVER (PARTITION BY {group}, _run ORDER BY {by}) - 1 AS _at")
    return at.join(before, [*keys, "_run"]).withColumn(name, F.col("_before") + F.col("_at")).drop(
        "_run", "_before", "_at")
