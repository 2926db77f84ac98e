"""Cross-source views and learned scores over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.jobs import bookings as B
from staylytics.jobs import feeds as R
from staylytics.jobs import web as W
from staylytics.plans import bookings as PB
from staylytics.plans import feeds as PF
from staylytics.plans import models as M
from staylytics.workspace import run_folder

MONEY_SUM = "decimal(28,2)"


def hotel_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per hotel and day with web sessions and orders, new bookings
    and revenue, and reviews with their average rating.

    The three sources are aggregated inputs stacked into one table and
    grouped once, instead of being chained through full outer joins."""
    sess = W.web_sessions_by_hotel(spark, root).where(F.col("hotel_code") != "").select(
        "hotel_code", F.col("partition_date").alias("date"), F.lit(1).alias("s"), F.col("order_hotel").alias("o"),
        F.lit(0).alias("b"), F.lit(None).cast(MONEY_SUM).alias("rev"), F.lit(0).alias("r"),
        F.lit(None).cast("double").alias("rating"))
    cur = B._current(spark, root, ["hotel_id", "status", "created_date", "net_amount"]).where(F.col("status") == "R")
    book = cur.select(F.col("hotel_id").alias("hotel_code"), F.substring("created_date", 1, 10).alias("date"),
                      F.lit(0).alias("s"), F.lit(0).alias("o"), F.lit(1).alias("b"),
                      F.col("net_amount").try_cast("decimal(18,2)").cast(MONEY_SUM).alias("rev"),
                      F.lit(0).alias("r"), F.lit(None).cast("double").alias("rating"))
    rev = R.review_period_filter(spark, root).select(
        F.col("property_id").alias("hotel_code"), F.col("published_date").alias("date"), F.lit(0).alias("s"),
        F.lit(0).alias("o"), F.lit(0).alias("b"), F.lit(None).cast(MONEY_SUM).alias("rev"), F.lit(1).alias("r"),
        "rating")
    allrows = sess.unionByName(book).unionByName(rev)
    return allrows.groupBy("hotel_code", "date").agg(
        F.sum("s").cast("long").alias("sessions"), F.sum("o").cast("long").alias("orders"),
        F.sum("b").cast("long").alias("bookings"),
        F.coalesce(F.sum("rev"), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
        F.sum("r").cast("long").alias("reviews"), F.avg("rating").alias("avg_rating"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once, so that the stages of a model fit don't compute it again."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def booking_cancel_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability per current booking from its first valid version."""
    checked = PB.required_check(B.booking_doc_parse(spark, root))
    return M.cancel_propensity(_stored(M.booking_features(checked), "booking-features"))


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating of every rated distinct review from its text."""
    return M.review_rating_model(_stored(PF.distinct_reviews(R.review_records(spark, root)), "reviews"))


