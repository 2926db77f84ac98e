"""Per-agent daily load from call lines as they land, without counting a
redelivered segment twice.

The set of seen segment keys is the stream's state, kept as a table: each
micro-batch picks the earliest copy of every key inside the batch, drops keys
stored by earlier batches (anti-join on the key), and stores the rest under
its batch id and date.  A replayed batch overwrites its own folder and only reads the
keys of earlier batches, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylytics.functions.text import not_blank
from staylytics.plans import calls as P
from staylytics.sources.tables import read_stored
from staylytics.streaming.runner import BATCH, commit_batch, committed_batches, landing_stream, run_until_done, write_batch

SEEN_FIELDS = ["anslogin", "talktime"]
SEEN_SCHEMA = f"segstart_utc string, callid int, anslogin string, talktime int, {BATCH} long, date string"


def agent_daily_load(segments: DataFrame) -> DataFrame:
    return segments.where(not_blank("anslogin")).groupBy(
        "anslogin", F.substring("segstart_utc", 1, 10).alias("date")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("talktime"), F.lit(0)).cast("long").alias("talk_seconds"))


def run_agent_load(spark: SparkSession, landing: str, schema, state: str, checkpoint: str,
                   files_per_batch: int = 50) -> DataFrame:
    """Consume landed call files; returns the per-agent daily totals."""

    def handle(df: DataFrame, batch_id: int) -> None:
        batch = P.segments(P.parse_call_lines(df), SEEN_FIELDS).select(*P.KEY, *SEEN_FIELDS).withColumn("date", F.substring("segstart_utc", 1, 10)).persist()
        first, last = batch.agg(F.min("date"), F.max("date")).first()
        seen = read_stored(spark, state, SEEN_SCHEMA)
        if seen is not None:
            # A key tells its date, so only folders of the batch's dates can hold it.
            seen = seen.where((F.col(BATCH) < batch_id) & (F.col("date").isNull() | F.col("date").between(first, last)))
            new = batch.join(seen.select(*P.KEY), P.KEY, "left_anti")
        else:
            new = batch
        write_batch(new, state, batch_id, ["date"])
        batch.unpersist()

    run_until_done(landing_stream(spark, landing, schema, files_per_batch), checkpoint, handle)
    return agent_daily_load(spark.read.schema(SEEN_SCHEMA).parquet(state))


def stored_segments(spark: SparkSession, target: str) -> DataFrame | None:
    """The segment table that ``run_call_ingest`` keeps, or None before its first batch is committed.

    A batch that is being written, or whose writing was stopped, is not part of it."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    schema = P.segment_table_schema()
    stored = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(target)
    return stored.where(F.col(BATCH).isin(batches)).select(schema.names)


def run_call_ingest(spark: SparkSession, landing: str, schema, target: str, checkpoint: str,
                    files_per_batch: int = 50) -> DataFrame | None:
    """Load call files as they land into the time-partitioned segment table at
    ``target``, insert-if-absent, and return the table.

    Each batch has a folder of its own and counts once it is committed.  A
    batch that was stopped half-way is written anew in its place; one that was
    committed is not written again.  Late rows go to the partition of their own
    segment time; no row is dropped for lateness.  Batches are numbered by
    ``checkpoint``, so a table goes with the checkpoint it was begun with."""
    if committed_batches(spark, target) and read_stored(spark, f"{checkpoint}/metadata", "id string") is None:
        raise ValueError(f"{target} holds batches of another checkpoint than {checkpoint}")

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id not in committed_batches(spark, target):
            new = P.rows_to_insert(df, stored_segments(spark, target))
            write_batch(new.repartition(*P.PARTITIONS), target, batch_id, P.PARTITIONS)
            commit_batch(spark, target, batch_id)

    run_until_done(landing_stream(spark, landing, schema, files_per_batch), checkpoint, handle)
    return stored_segments(spark, target)
