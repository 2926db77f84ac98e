"""Hourly landing folders: every file under one 'YYYY-MM-DD_HH' directory.

A missing hour is an ordinary, successful no-op and yields an empty, typed
DataFrame.  Any other read failure (permissions, corrupt files) propagates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def hour_path(pattern: str, run_id: str) -> str:
    """Fill ``{hour}`` in a path pattern with the run id 'YYYY-MM-DD_HH'."""
    return pattern.format(hour=run_id)


def scan_landing_hour(
    spark: SparkSession,
    pattern: str,
    run_id: str,
    reader: Callable[[str], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Read one landed hour with ``reader``; a path that does not exist gives
    an empty DataFrame of ``schema``."""
    path = hour_path(pattern, run_id)
    try:
        return reader(path)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def landed_rows(df: DataFrame, run_id: str, column: str = "landing_hour") -> DataFrame:
    """Rows of a landing table that arrived in one hour (pushed to the scan)."""
    from pyspark.sql import functions as F

    return df.where(F.col(column) == F.lit(run_id))
