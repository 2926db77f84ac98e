"""Hourly hit, confirmation and revenue counts kept current as hits land.

A stateful streaming aggregation keyed by the hit's own hour: late hits
update the hour they belong to, and no watermark drops them.  The state is
one row per hour, so it stays small however many hits arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.time import hour_of
from staylytics.functions.web import CONFIRMATION_PAGE
from staylytics.streaming.runner import landing_stream, read_latest, run_until_done, write_batch

MONEY = "decimal(18,2)"


def hourly_hits(hits: DataFrame) -> DataFrame:
    """Hits, confirmations and confirmation revenue per hour of hit time."""
    conf = F.col("page_type") == F.lit(CONFIRMATION_PAGE)
    price = F.coalesce(F.col("price_eur").try_cast(MONEY), F.lit(0).cast(MONEY))
    return hits.groupBy(hour_of("hit_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(conf, 1)).alias("confirmations"),
        F.sum(F.when(conf, price).otherwise(F.lit(0).cast(MONEY))).alias("revenue"),
    )


def run_hourly_hits(spark: SparkSession, landing: str, schema, output: str, checkpoint: str,
                    files_per_batch: int = 4) -> DataFrame:
    """Consume landed hit files incrementally; after each micro-batch the full
    hourly table is written as a new version.  Returns the latest version."""
    agg = hourly_hits(landing_stream(spark, landing, schema, files_per_batch))
    run_until_done(agg, checkpoint, lambda df, bid: write_batch(df, output, bid), output_mode="complete")
    return read_latest(spark, output)
