"""Shared pieces of the incremental jobs: file-stream sources over landing
folders, idempotent per-batch sinks and reading a stream's latest output.

Every sink writes a micro-batch to a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it; together with the stream checkpoint this gives
exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staylytics.sources.tables import read_stored

BATCH = "batch_id"
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 50) -> DataFrame:
    """New Parquet files under ``landing`` as a stream, oldest first.

    By default Spark passes over files a week older than the newest it has seen;
    here a file delivered late counts whatever its age."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").option("maxFileAge", ANY_AGE).parquet(landing))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(root, batch_id))


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Note that a batch is written as a whole; only then do readers of ``root`` see it."""
    spark.range(1).select(F.lit(batch_id).alias(BATCH)).write.mode("overwrite").parquet(f"{root.rstrip('/')}/_commits/{batch_id:012d}")


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches that are written as a whole."""
    commits = read_stored(spark, f"{root.rstrip('/')}/_commits/*", f"{BATCH} long")
    return sorted(r[BATCH] for r in commits.collect()) if commits is not None else []


def run_until_done(writer, checkpoint: str, fn: Callable[[DataFrame, int], None] | None = None,
                   output_mode: str = "append") -> StreamingQuery:
    """Start a stream with ``foreachBatch(fn)`` that processes everything
    available now, wait for it, and return the finished query."""
    w = writer.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if fn is not None:
        w = w.foreachBatch(fn)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All rows written by every batch (batch_id kept as a column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add(BATCH, "long"))
    return reader.parquet(root)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the most recent batch (for complete-mode tables)."""
    all_rows = spark.read.parquet(root)
    last = all_rows.agg(F.max(BATCH)).first()[0]
    return all_rows.where(F.col(BATCH) == F.lit(last)).drop(BATCH)
