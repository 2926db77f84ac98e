"""Headerless key lists, typed like the key column of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_key_list(spark: SparkSession, path: str, like: DataFrame, key: str) -> DataFrame:
    """Read a one-column headerless CSV whose type is borrowed from ``like[key]``.

    No inference pass is run over the file."""
    return spark.read.csv(path, schema=like.select(key).schema, header=False)
