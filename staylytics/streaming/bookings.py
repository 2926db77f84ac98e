"""Booking streams: the request outbox and per-landing-hour line counts.

The outbox job is stateless: each landed line is parsed, checked and turned
into its request on its own, valid lines to the outbox and rejects, with
their reasons, to a rejects table.  The counts job is a streaming
aggregation keyed by landing hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.plans import bookings as P
from staylytics.streaming.runner import landing_stream, read_latest, run_until_done, write_batch


def conversion_batch(lines: DataFrame, base_url: str) -> tuple[DataFrame, DataFrame]:
    """(outbox rows, reject rows) of a batch of landed booking lines."""
    checked = P.required_check(P.parse_booking_docs(lines, keep_doc=True))
    outbox = P.replay_requests(P.conversions(checked), base_url)
    return outbox, P.rejects(checked)


def run_conversion_stream(spark: SparkSession, landing: str, schema, outbox: str, rejects: str, checkpoint: str,
                          base_url: str, files_per_batch: int = 50) -> None:
    """Append each batch's requests and rejects to their tables, once per batch."""

    def handle(df: DataFrame, batch_id: int) -> None:
        out, rej = conversion_batch(df, base_url)
        write_batch(out, outbox, batch_id)
        write_batch(rej, rejects, batch_id)

    run_until_done(landing_stream(spark, landing, schema, files_per_batch), checkpoint, handle)


def landing_hour_counts(lines: DataFrame) -> DataFrame:
    checked = P.required_check(P.parse_booking_docs(lines))
    amount = F.when(F.col("is_valid"), F.col("net_amount").try_cast("decimal(18,2)"))
    g = checked.groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
        F.sum(amount).alias("_amt"),
    )
    return g.select("landing_hour", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"),
                    F.coalesce("_amt", F.lit(0).cast("decimal(28,2)")).alias("net_amount"))


def run_landing_hour_counts(spark: SparkSession, landing: str, schema, output: str, checkpoint: str,
                            files_per_batch: int = 50) -> DataFrame:
    agg = landing_hour_counts(landing_stream(spark, landing, schema, files_per_batch))
    run_until_done(agg, checkpoint, lambda df, bid: write_batch(df, output, bid), output_mode="complete")
    return read_latest(spark, output)
