"""Relational sources read through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, **options: str) -> DataFrame:
    """Rows of a table, or of a query when the text starts with SELECT.

    Filters applied to the result are pushed to the database by Spark; pass
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` to read
    a large table with parallel connections."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
