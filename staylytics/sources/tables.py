"""Readers for tables stored as Parquet below one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table; an explicit column list is pruned at the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet table that a job keeps, or None before its first run.

    With the schema given, a folder left without files by a stopped write is an empty table."""
    try:
        stored = spark.read.schema(schema).parquet(path)
        stored.schema  # resolves the path now
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return stored
