"""Feeds: advertising report documents (a header list plus positional rows)
and review feed documents (record lists), flattened into tables.

Documents are parsed with ``from_json`` and flattened with ``posexplode`` /
``inline``; a cell is looked up by its own document's header position, so
reports whose headers come in different orders still land in named columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.text import NUMBER_TEXT
from staylytics.operators.relational import filter_entity_period, latest_by, preview
from staylytics.sinks.csv import csv_field, write_report_csv

REPORT_SCHEMA = "struct<reportData: struct<columnHeaders: array<string>, rows: array<array<string>>>>"
# Report columns, by header name.
REPORT_COLUMNS = ["date", "campaign", "lineItem", "impressions", "clicks", "cost", "conversions"]

REVIEW_MEMBERS = ["id", "publishedDate", "rating", "language", "title", "text", "source", "author_country"]
REVIEW_DOC_SCHEMA = ("struct<property: string, `from`: string, `to`: string, reviews: array<struct<"
                     + ", ".join(f"{m}: string" for m in REVIEW_MEMBERS) + ">>>")
# Rating at or above which a review counts as high.
HIGH_RATING = 8.0


def report_rows(reports: DataFrame, columns: Sequence[str] = REPORT_COLUMNS, keep: Sequence[str] = ("report_id", "report_date")) -> DataFrame:
    """One row per report row; each named column takes the cell at that
    name's header position (NULL when missing or beyond a short row).
    JSON numbers come back in their shortest text form."""
    parsed = reports.select(*keep, F.from_json("doc", REPORT_SCHEMA).alias("_j"))
    flat = parsed.select(*keep, F.col("_j.reportData.columnHeaders").alias("_h"),
                         F.posexplode("_j.reportData.rows").alias("row_index", "_r"))

    def cell(name: str):
        pos = F.array_position(F.col("_h"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_r"), pos))

    return flat.select(*keep, F.col("row_index").cast("int"), *[cell(c).alias(c) for c in columns])


def campaign_daily_metrics(rows: DataFrame) -> DataFrame:
    """Impressions, clicks, cost and conversions per (date, campaign); a
    repeated report row (same report and row index) counts once."""
    once = rows.dropDuplicates(["report_id", "row_index"])
    g = once.groupBy("date", "campaign").agg(
        F.sum(F.col("impressions").try_cast("bigint")).alias("impressions"),
        F.sum(F.col("clicks").try_cast("bigint")).alias("clicks"),
        F.sum(F.col("cost").try_cast("decimal(18,2)")).alias("cost"),
        F.sum(F.col("conversions").try_cast("bigint")).alias("conversions"),
    )
    return g.withColumn("ctr", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")))


def write_reports(reports: DataFrame, path: str) -> None:
    """One CSV per report: a header row, then its rows, columns in the report's own header order."""
    parsed = reports.select("report_id", F.from_json("doc", REPORT_SCHEMA).alias("_j")) \
        .dropDuplicates(["report_id"])
    headers = parsed.select("report_id", F.lit(-1).alias("row_index"),
                            F.concat_ws(",", F.transform("_j.reportData.columnHeaders", csv_field)).alias("value"))
    body = parsed.select("report_id", F.posexplode("_j.reportData.rows").alias("row_index", "_r"),
                         F.size("_j.reportData.columnHeaders").alias("_n"))
    lines = body.select("report_id", "row_index", F.concat_ws(",", F.transform(
        F.sequence(F.lit(1), F.col("_n")), lambda i: csv_field(F.try_element_at(F.col("_r"), i)))).alias("value"))
    write_report_csv(headers.unionByName(lines), path)


def review_records(docs: DataFrame) -> DataFrame:
    """One row per review per fetch."""
    parsed = docs.select("fetch_id", "property_id", "fetched_at", F.from_json("doc", REVIEW_DOC_SCHEMA).alias("_j"))
    e = parsed.select("fetch_id", "property_id", "fetched_at", F.explode("_j.reviews").alias("r"))
    rating = F.col("r.rating")
    return e.select(
        "fetch_id", "property_id", "fetched_at",
        F.col("r.id").alias("review_id"),
        F.col("r.publishedDate").alias("published_at"),
        F.substring("r.publishedDate", 1, 10).alias("published_date"),
        F.when(rating.rlike(NUMBER_TEXT), rating.try_cast("double")).alias("rating"),
        F.col("r.language").alias("language"), F.col("r.title").alias("title"), F.col("r.text").alias("text"),
        F.col("r.source").alias("source"),
    )


DISTINCT_REVIEW_FIELDS = ["property_id", "published_date", "rating", "language", "title", "text", "fetch_id"]


def distinct_reviews(records: DataFrame) -> DataFrame:
    """One row per review id, from the fetch with the greatest (fetched_at, fetch_id)."""
    return latest_by(records, ["review_id"], ["fetched_at", "fetch_id"], DISTINCT_REVIEW_FIELDS)


def review_period(reviews: DataFrame, ids: Sequence[str], start: str, end: str) -> DataFrame:
    return filter_entity_period(reviews, "property_id", ids, "published_date", start, end).select(
        "review_id", "property_id", "published_date", "rating", "language")


def review_preview(records: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("published_at").desc(), F.col("review_id").asc(), F.col("fetch_id").asc()]
    return preview(records, order, n).select(F.col("position").cast("int"), "fetch_id", "review_id", "published_at", "rating")


def rating_by_property(reviews: DataFrame) -> DataFrame:
    g = reviews.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating") >= HIGH_RATING, 1)).alias("_high"),
    )
    return g.select("property_id", "reviews", "rated", "avg_rating",
                    F.when(F.col("rated") > 0, F.col("_high") / F.col("rated")).alias("high_share"))
