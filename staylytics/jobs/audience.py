"""Customer, consent and audience jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.jobs.bookings import BOOKING_PARSE_CTES, booking_current_state
from staylytics.jobs.calls import SEGMENTS_CTE
from staylytics.operators.components import bipartite_components
from staylytics.plans import audience as P
from staylytics.plans.calls import booking_references, parse_call_lines, segments
from staylytics.sinks.csv import read_export_csv, write_export_csv
from staylytics.sources.keylist import read_key_list
from staylytics.sources.tables import read_table
from staylytics.workspace import run_folder

# Snapshot dates the audience jobs use by default.
EXPORT_DATE = "2024-06-28"
PREVIOUS_DATE = "2024-06-14"


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_snapshot")


def _consent(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consent_ids")


def audience_export(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Consenting customers of one snapshot date with packed affinities and the export date."""
    return P.audience_export(_snapshot(spark, root), _consent(spark, root), date)


def audience_export_for_list(spark: SparkSession, root: str, consent_file: str, date: str = EXPORT_DATE) -> DataFrame:
    """The audience export for a consent list delivered as a headerless CSV file of customer ids."""
    snapshot = _snapshot(spark, root)
    return P.audience_export(snapshot, read_key_list(spark, consent_file, snapshot, P.KEY), date)


def write_audience_export(spark: SparkSession, root: str, consent_file: str, folder: str, date: str = EXPORT_DATE) -> DataFrame:
    """Write the export for a delivered consent list to ``folder``, replacing what is there, and read it back."""
    export = audience_export_for_list(spark, root, consent_file, date)
    write_export_csv(export, folder)
    return read_export_csv(spark, folder, export.schema)


def audience_export_distinct(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Consenting customers of one snapshot date, once each, with their consent count."""
    day = _snapshot(spark, root).where(F.col("partition_date") == date)
    return P.consenting_customers(day, _consent(spark, root)).select(
        "customer_id", "consent_rows", "rwd_tier", "con_email_optin")


def affinity_pack(spark: SparkSession, root: str) -> DataFrame:
    """Hotel affinities 2 to 5 of each snapshot row packed into one text value."""
    return P.pack_affinities(_snapshot(spark, root)).select(
        "customer_id", "partition_date", F.col(P.PACKED).alias("packed"))


def consent_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customers, consenting customers, share and e-mail opt-ins per snapshot date."""
    return P.consent_coverage(_snapshot(spark, root), _consent(spark, root))


def consent_unknown_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consent ids that match no customer on any snapshot date."""
    return P.consent_unknown_ids(_snapshot(spark, root), _consent(spark, root))


def audience_segment_counts(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Consenting customers by loyalty tier and lifecycle stage, with average spend."""
    return P.segment_counts(_snapshot(spark, root), _consent(spark, root), date)


def affinity_hotel_reach(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Per hotel: customers naming it among their affinities, first choices and consenting ones."""
    return P.affinity_hotel_reach(_snapshot(spark, root), _consent(spark, root), date)


def snapshot_changes(spark: SparkSession, root: str, old: str = PREVIOUS_DATE, new: str = EXPORT_DATE) -> DataFrame:
    """added / removed / changed / same per customer between two snapshot dates."""
    return P.snapshot_changes(_snapshot(spark, root), old, new)


def customer_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned loyalty and consent history built by merging every snapshot
    date in ascending order into a stored history table."""
    folder = run_folder(spark, "snapshot-history")
    P.store_snapshots(_snapshot(spark, root), folder)
    return P.stored_history(spark, folder)


def customer_web_activity(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Web hits, sessions, confirmations and last visit per known customer."""
    return P.customer_web_activity(read_table(spark, root, "web_hits"), _snapshot(spark, root), date)


def customer_profile(spark: SparkSession, root: str, date: str = EXPORT_DATE) -> DataFrame:
    """Loyalty, consent, bookings, web visits and calls of every customer of one snapshot date."""
    lines = parse_call_lines(read_table(spark, root, "call_lines"))
    return P.customer_profile(_snapshot(spark, root), _consent(spark, root), booking_current_state(spark, root),
                              read_table(spark, root, "web_hits"), booking_references(segments(lines, ["asai_uui"])), date)


def customer_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Cookies and customer ids that co-occur on hits, grouped by connected components."""
    hits = read_table(spark, root, "web_hits")
    ref = F.trim(F.col("customer_ref"))
    edges = hits.where(F.col("cookie").isNotNull() & ref.rlike(r"^[+-]?[0-9]+$")).select(
        "cookie", ref.try_cast("bigint").alias("customer")).where(F.col("customer").isNotNull())
    cookies, customers = bipartite_components(edges, "cookie", "customer")
    nodes = cookies.select(F.lit("cookie").alias("node_type"), F.col("cookie").alias("node_id"), F.col("label").alias("group_id")) \
        .unionByName(customers.select(F.lit("customer").alias("node_type"), F.col("customer").cast("string").alias("node_id"),
                                      F.col("label").alias("group_id")))
    sizes = nodes.groupBy("group_id").agg(
        F.count(F.when(F.col("node_type") == "cookie", 1)).alias("group_cookies"),
        F.count(F.when(F.col("node_type") == "customer", 1)).alias("group_customers"))
    return nodes.join(sizes, "group_id").select("node_type", "node_id", "group_id", "group_cookies", "group_customers")


# --- reference SQL -----------------------------------------------------------

AUDIENCE_EXPORT_SQL = """
SELECT s.customer_id, golden_id, crm_id, con_email_optin, con_phone_optin, con_country, con_language, rwd_tier, rwd_points,
  rwd_joined, clc_stage, clc_last_stay, beh_stays_12m, beh_spend_12m, beh_channel, dem_age, dem_gender,
  dem_hotel_affinity_1, dem_hotel_affinity_2, dem_hotel_affinity_3, dem_hotel_affinity_4, dem_hotel_affinity_5,
  coalesce(dem_hotel_affinity_2, '*') || '|' || coalesce(dem_hotel_affinity_3, '*') || '|' ||
  coalesce(dem_hotel_affinity_4, '*') || '|' || coalesce(dem_hotel_affinity_5, '*') AS hotel_affinities_2_5,
  saturation_capacity, room_propensity, child_age_1, child_age_2,
  arrival_propensity_01, arrival_propensity_02, arrival_propensity_03, arrival_propensity_04, arrival_propensity_05,
  arrival_propensity_06, arrival_propensity_07, arrival_propensity_08, arrival_propensity_09, arrival_propensity_10,
  arrival_propensity_11, arrival_propensity_12, '2024-06-28' AS export_date
FROM customer_snapshot s JOIN consent_ids c ON s.customer_id = c.customer_id
WHERE s.partition_date = '2024-06-28'
"""

AUDIENCE_EXPORT_DISTINCT_SQL = """
SELECT s.customer_id, c.n AS consent_rows, rwd_tier, con_email_optin
FROM customer_snapshot s JOIN (SELECT customer_id, count(*) AS n FROM consent_ids GROUP BY 1) c ON s.customer_id = c.customer_id
WHERE s.partition_date = '2024-06-28'
"""

AFFINITY_PACK_SQL = """
SELECT customer_id, partition_date,
  coalesce(dem_hotel_affinity_2, '*') || '|' || coalesce(dem_hotel_affinity_3, '*') || '|' ||
  coalesce(dem_hotel_affinity_4, '*') || '|' || coalesce(dem_hotel_affinity_5, '*') AS packed
FROM customer_snapshot
"""

CONSENT_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM consent_ids)
SELECT partition_date, count(DISTINCT s.customer_id) AS customers, count(DISTINCT c.customer_id) AS consenting,
  count(DISTINCT c.customer_id) / count(DISTINCT s.customer_id) AS share,
  count(DISTINCT CASE WHEN c.customer_id IS NOT NULL AND con_email_optin = 1 THEN s.customer_id END) AS email_optin
FROM customer_snapshot s LEFT JOIN c ON s.customer_id = c.customer_id GROUP BY partition_date
"""

CONSENT_UNKNOWN_IDS_SQL = """
SELECT customer_id, count(*) AS copies FROM consent_ids
WHERE customer_id NOT IN (SELECT customer_id FROM customer_snapshot) GROUP BY customer_id
"""

AUDIENCE_SEGMENT_COUNTS_SQL = """
SELECT rwd_tier, clc_stage, count(*) AS customers, avg(beh_spend_12m) AS avg_spend,
  count(CASE WHEN rwd_tier IN ('GOLD', 'PLATINUM') THEN 1 END) AS gold_or_better
FROM customer_snapshot WHERE partition_date = '2024-06-28' AND customer_id IN (SELECT customer_id FROM consent_ids)
GROUP BY rwd_tier, clc_stage
"""

AFFINITY_HOTEL_REACH_SQL = """
WITH a AS (
  SELECT customer_id, 1 AS pos, dem_hotel_affinity_1 AS h FROM customer_snapshot WHERE partition_date = '2024-06-28'
  UNION ALL SELECT customer_id, 2, dem_hotel_affinity_2 FROM customer_snapshot WHERE partition_date = '2024-06-28'
  UNION ALL SELECT customer_id, 3, dem_hotel_affinity_3 FROM customer_snapshot WHERE partition_date = '2024-06-28'
  UNION ALL SELECT customer_id, 4, dem_hotel_affinity_4 FROM customer_snapshot WHERE partition_date = '2024-06-28'
  UNION ALL SELECT customer_id, 5, dem_hotel_affinity_5 FROM customer_snapshot WHERE partition_date = '2024-06-28'
)
SELECT h AS hotel_code, count(DISTINCT customer_id) AS customers,
  count(DISTINCT CASE WHEN pos = 1 THEN customer_id END) AS top_affinity,
  count(DISTINCT CASE WHEN customer_id IN (SELECT customer_id FROM consent_ids) THEN customer_id END) AS consenting
FROM a WHERE coalesce(h, '') <> '' GROUP BY h
"""

CUSTOMER_WEB_ACTIVITY_SQL = """
WITH k AS (
  SELECT TRY_CAST(trim(customer_ref) AS BIGINT) AS customer_id, session_id, page_type, hit_time
  FROM web_hits WHERE regexp_full_match(trim(customer_ref), '[+-]?[0-9]+'))
SELECT k.customer_id, count(*) AS hits, count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS sessions,
  count(CASE WHEN page_type = 'reserva | funnel-confirmacion' THEN 1 END) AS confirmations, max(hit_time) AS last_hit,
  any_value(s.rwd_tier) AS rwd_tier
FROM k JOIN customer_snapshot s ON s.customer_id = k.customer_id AND s.partition_date = '2024-06-28'
GROUP BY k.customer_id
"""

CUSTOMER_PROFILE_SQL = "WITH " + BOOKING_PARSE_CTES + ", " + SEGMENTS_CTE.replace("parsed", "call_rows") + r""",
booked AS (
  SELECT TRY_CAST(trim(customer_id, ' ') AS BIGINT) AS customer_id, locator, status, TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount
  FROM cur WHERE regexp_full_match(trim(customer_id, ' '), '[0-9]+')),
visits AS (
  SELECT TRY_CAST(trim(customer_ref, ' ') AS BIGINT) AS customer_id, nullif(session_id, '') AS session_id, hit_time
  FROM web_hits WHERE regexp_full_match(trim(customer_ref, ' '), '[0-9]+')),
spoken AS (
  SELECT customer_id, callid FROM seg JOIN booked ON locator = nullif(regexp_extract(asai_uui, 'LOC=([0-9]{12})', 1), ''))
SELECT s.customer_id, rwd_tier, clc_stage, (s.customer_id IN (SELECT customer_id FROM consent_ids))::INTEGER AS consents,
  (SELECT count(*) FROM booked b WHERE b.customer_id = s.customer_id AND status = 'R') AS bookings,
  (SELECT count(*) FROM booked b WHERE b.customer_id = s.customer_id AND status = 'C') AS cancelled,
  (SELECT coalesce(sum(net_amount), 0) FROM booked b WHERE b.customer_id = s.customer_id AND status = 'R') AS revenue,
  (SELECT count(*) FROM visits v WHERE v.customer_id = s.customer_id) AS hits,
  (SELECT count(DISTINCT session_id) FROM visits v WHERE v.customer_id = s.customer_id) AS sessions,
  (SELECT max(hit_time) FROM visits v WHERE v.customer_id = s.customer_id) AS last_hit,
  (SELECT count(DISTINCT callid) FROM spoken c WHERE c.customer_id = s.customer_id) AS calls
FROM customer_snapshot s WHERE partition_date = '2024-06-28'
"""

# The export as it reads back from its file, where '' and NULL are both nothing.
_TEXTS = ["golden_id", "crm_id", "con_country", "con_language", "rwd_tier", "rwd_joined", "clc_stage", "clc_last_stay", "beh_channel",
          "dem_gender", *P.AFFINITIES]
AUDIENCE_EXPORT_WRITE_SQL = f"""
SELECT * REPLACE ({', '.join(f"nullif({c}, '') AS {c}" for c in _TEXTS)}) FROM ({AUDIENCE_EXPORT_SQL})
"""
