"""Table management: create-if-absent tables, temporary staging views,
partitioned appends and positional full refreshes."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_table(spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = (),
                 location: str | None = None, comments: Mapping[str, str] | None = None) -> None:
    """Create the database and a Snappy Parquet table if they do not exist."""
    comments = comments or {}
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    cols = []
    for f in schema.fields:
        c = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            c += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        cols.append(c)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    ddl += " OPTIONS ('compression' 'snappy')"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


@contextlib.contextmanager
def staging_view(df: DataFrame, name: str) -> Iterator[str]:
    """Name a relation for the length of a load; dropping it leaves the data."""
    df.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append each row to the partition computed from its own values.

    Rows are clustered by the partition columns first, so each partition is
    written by few tasks instead of every task writing a small file to every
    partition."""
    (df.repartition(*partition_by).write.mode("append").option("compression", "snappy")
       .partitionBy(*partition_by).parquet(path))


def replace_table(df: DataFrame, name: str, folder: str) -> None:
    """Give a catalog table a wholly new content; columns match by position.

    The rows are written to a folder of their own below ``folder``, and then
    the table is pointed to it.  Whoever reads the table meanwhile sees the old
    rows or the new ones, never a part, and a write that fails changes nothing.
    Folders of earlier contents stay for such readers."""
    spark = df.sparkSession
    schema = spark.table(name).schema
    version = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.select(*[F.col(f"`{old}`").cast(f.dataType).alias(f.name) for old, f in zip(df.columns, schema, strict=True)]).write.parquet(version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
