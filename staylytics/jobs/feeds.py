"""Advertising report and review feed jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.plans import feeds as P
from staylytics.sources.tables import read_table
from staylytics.workspace import run_folder

# Properties and publication dates of the default review selection.
REVIEW_PROPERTIES = ["1042", "1100"]
REVIEW_START, REVIEW_END = "2024-06-08", "2024-06-14"


def ad_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Report rows with cells placed by their document's header names."""
    reports = read_table(spark, root, "report_docs")
    P.write_reports(reports, run_folder(spark, "ad-reports"))
    return P.report_rows(reports)


def ad_campaign_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks, cost, conversions and click-through rate per campaign."""
    return P.campaign_daily_metrics(P.report_rows(read_table(spark, root, "report_docs")))


def review_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per review per fetch."""
    return P.review_records(read_table(spark, root, "review_docs"))


def _distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_reviews(review_records(spark, root))


def review_period_filter(spark: SparkSession, root: str, ids: list[str] | None = None,
                         start: str = REVIEW_START, end: str = REVIEW_END) -> DataFrame:
    """Distinct reviews of selected properties published in a date range."""
    return P.review_period(_distinct_reviews(spark, root), ids or REVIEW_PROPERTIES, start, end)


def review_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five newest review rows, in a deterministic order."""
    return P.review_preview(review_records(spark, root))


def review_rating_by_property(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews, rated reviews, average rating and high-rating share per property."""
    return P.rating_by_property(_distinct_reviews(spark, root))


REPORT_ROWS_CTE = """
r AS (
  SELECT report_id, report_date, CAST(json_extract(doc, '$.reportData.columnHeaders') AS VARCHAR[]) AS h,
    json_extract(doc, '$.reportData.rows') AS rows FROM report_docs),
e AS (
  SELECT report_id, report_date, h, CAST(i - 1 AS INTEGER) AS row_index, json_extract(rows, '$[' || (i - 1) || ']') AS row
  FROM r, generate_series(1, CAST(json_array_length(rows) AS BIGINT)) t(i))
"""


def _report_cell(name: str) -> str:
    return (f"CASE WHEN list_position(h, '{name}') IS NOT NULL THEN "
            f"json_extract_string(row, '$[' || (list_position(h, '{name}') - 1) || ']') END AS {name}")


AD_REPORT_TABLE_SQL = "WITH " + REPORT_ROWS_CTE + " SELECT report_id, report_date, row_index, " + \
    ", ".join(_report_cell(c) for c in P.REPORT_COLUMNS) + " FROM e"

REVIEW_RECORDS_CTE = """
rv AS (
  SELECT fetch_id, property_id, fetched_at, unnest(from_json(json_extract(doc, '$.reviews'),
    '[{"id":"VARCHAR","publishedDate":"VARCHAR","rating":"JSON","language":"VARCHAR","title":"VARCHAR","text":"VARCHAR","source":"VARCHAR"}]')) AS r
  FROM review_docs),
rec AS (
  SELECT fetch_id, property_id, fetched_at, r.id AS review_id, r.publishedDate AS published_at,
    substr(r.publishedDate, 1, 10) AS published_date,
    CASE WHEN json_type(r.rating) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(r.rating AS DOUBLE) END AS rating,
    r.language AS language, r.title AS title, r.text AS text, r.source AS source
  FROM rv),
dr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM rec) WHERE rn = 1)
"""

REVIEW_RECORDS_SQL = "WITH " + REVIEW_RECORDS_CTE + " SELECT * FROM rec"

REVIEW_PERIOD_FILTER_SQL = "WITH " + REVIEW_RECORDS_CTE + """
SELECT review_id, property_id, published_date, rating, language FROM dr
WHERE property_id IN ('1042', '1100') AND published_date BETWEEN '2024-06-08' AND '2024-06-14'
"""

REVIEW_RATING_BY_PROPERTY_SQL = "WITH " + REVIEW_RECORDS_CTE + """
SELECT property_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
  CASE WHEN count(rating) > 0 THEN count(CASE WHEN rating >= 8 THEN 1 END) / count(rating) END AS high_share
FROM dr GROUP BY property_id
"""

REVIEW_PREVIEW_SQL = "WITH " + REVIEW_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY published_at DESC, review_id ASC, fetch_id ASC) AS INTEGER) AS position,
  fetch_id, review_id, published_at, rating
FROM rec ORDER BY published_at DESC, review_id ASC, fetch_id ASC LIMIT 5
"""

AD_CAMPAIGN_DAILY_METRICS_SQL = "WITH " + REPORT_ROWS_CTE + """,
t AS (SELECT report_id, report_date, row_index, """ + ", ".join(_report_cell(c) for c in P.REPORT_COLUMNS) + """ FROM e),
once AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY report_id, row_index) AS rn FROM t) WHERE rn = 1)
SELECT date, campaign, sum(TRY_CAST(impressions AS BIGINT)) AS impressions, sum(TRY_CAST(clicks AS BIGINT)) AS clicks,
  sum(TRY_CAST(cost AS DECIMAL(18,2))) AS cost, sum(TRY_CAST(conversions AS BIGINT)) AS conversions,
  CASE WHEN sum(TRY_CAST(impressions AS BIGINT)) <> 0
       THEN sum(TRY_CAST(clicks AS BIGINT)) / sum(TRY_CAST(impressions AS BIGINT)) END AS ctr
FROM once GROUP BY date, campaign
"""
