"""Web traffic jobs over a folder of tables: each takes (spark, root) and
returns the job's result as a DataFrame.

Reference SQL (DuckDB dialect, over views named like the tables) states what
several of them return; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.sinks.csv import read_daily_csv, write_daily_csv
from staylytics.workspace import run_folder
from staylytics.plans import web as P
from staylytics.plans import web_audit as A
from staylytics.sources.partitions import scan_date_range
from staylytics.sources.tables import read_table


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_hits")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rewrite_rules")


def web_hit_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalized hits: typed counts and prices, flags, preferred hotel
    attributes, star category and rewritten medium and source."""
    return P.normalize_hits(_hits(spark, root), _rules(spark, root))


def web_hit_facts(spark: SparkSession, root: str) -> DataFrame:
    """Funnel flags, known user, gated revenue, paid-search attribution and lead days per hit."""
    return P.hit_facts(web_hit_normalize(spark, root))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag session and daily partition."""
    return P.sessions(web_hit_facts(spark, root), by_hotel=False)


def web_sessions_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag session, hotel and daily partition."""
    return P.sessions(web_hit_facts(spark, root), by_hotel=True)


def web_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic report without hotel."""
    return P.traffic_report(_hits(spark, root), _rules(spark, root), by_hotel=False)


def web_traffic_report_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic report per hotel (the flagship report)."""
    return P.traffic_report(_hits(spark, root), _rules(spark, root), by_hotel=True)


def web_traffic_report_merged(spark: SparkSession, root: str) -> DataFrame:
    """Traffic report whose rows are unique per visible dimensions."""
    return P.traffic_rollup(web_sessions(spark, root), by_hotel=False, split_by_revenue=False)


def _days(hits: DataFrame) -> list[str]:
    return [r[0] for r in hits.select("partition_date").distinct().collect()]


def _write_reports(hits: DataFrame, rules: DataFrame, folder: str, days: list[str]) -> DataFrame:
    """Write both reports of ``days`` below ``folder``, and return all that is stored there."""
    stored = []
    for grain, report in zip(("all", "hotel"), P.traffic_reports(hits, rules)):
        write_daily_csv(report, f"{folder}/{grain}", days)
        stored.append(read_daily_csv(hits.sparkSession, f"{folder}/{grain}", report.schema))
    return P.tag_grains(*stored)


def web_traffic_backfill(spark: SparkSession, root: str, start: str = "2024-06-10", end: str | None = "2024-06-03") -> DataFrame:
    """Write both reports of an inclusive range of daily partitions, given in
    either order, and read them back; only the partitions in the range are read."""
    hits = scan_date_range(_hits(spark, root), start, end)
    return _write_reports(hits, _rules(spark, root), run_folder(spark, "traffic-backfill"), _days(hits))


def web_traffic_report_write(spark: SparkSession, root: str, rerun_day: str = "2024-06-10") -> DataFrame:
    """Write both daily reports of all days as CSV folders, run one day again and read everything back."""
    folder = run_folder(spark, "traffic-reports")
    hits, rules = _hits(spark, root), _rules(spark, root)
    _write_reports(hits, rules, folder, _days(hits))
    return _write_reports(hits.where(F.col("partition_date") == rerun_day), rules, folder, [rerun_day])


def order_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Web orders and revenue by the first and the last medium of the visitor's journey."""
    return P.touch_attribution(web_hit_normalize(spark, root))


# --- reference SQL -----------------------------------------------------------

# Normalized hits, hit facts and both session grains as DuckDB common table
# expressions over the views web_hits and rewrite_rules.
HIT_FACTS_CTES = r"""
rules_m AS (SELECT search_string, replace_string FROM rewrite_rules WHERE field = 'CAMPAIGN_MEDIUM'),
rules_s AS (SELECT search_string, replace_string FROM rewrite_rules WHERE field = 'CAMPAIGN_SOURCE'),
norm AS (
  SELECT h.partition_date, h.hit_time, h.cookie, h.customer_ref, h.session_id, h.device,
    h.user_country AS country, h.url, h.page_type, h.hotel_code,
    CASE WHEN h.logged_in = 'true' THEN 1 ELSE 0 END AS logged_in,
    CASE WHEN h.tablet = 'true' THEN 1 ELSE 0 END AS tablet,
    CASE WHEN coalesce(h.nights, '') = '' THEN 0 ELSE TRY_CAST(h.nights AS INTEGER) END AS nights,
    CASE WHEN coalesce(h.rooms, '') = '' THEN 0 ELSE TRY_CAST(h.rooms AS INTEGER) END AS rooms,
    CASE WHEN coalesce(h.adults, '') = '' THEN 0 ELSE TRY_CAST(h.adults AS INTEGER) END AS adults,
    CASE WHEN coalesce(h.children, '') = '' THEN 0 ELSE TRY_CAST(h.children AS INTEGER) END AS children,
    h.check_in, h.check_out,
    CASE WHEN coalesce(h.price_eur, '') = '' THEN 0 ELSE TRY_CAST(h.price_eur AS DECIMAL(18,2)) END AS price_eur,
    CASE WHEN coalesce(h.price_usd, '') = '' THEN 0 ELSE TRY_CAST(h.price_usd AS DECIMAL(18,2)) END AS price_usd,
    CASE WHEN coalesce(h.price_gbp, '') = '' THEN 0 ELSE TRY_CAST(h.price_gbp AS DECIMAL(18,2)) END AS price_gbp,
    coalesce(nullif(h.hotel_name_product, ''), h.hotel_name_normalized) AS hotel_name,
    coalesce(nullif(h.hotel_city_en, ''), h.hotel_city) AS hotel_city,
    coalesce(nullif(h.hotel_country_en, ''), h.hotel_country) AS hotel_country,
    CASE WHEN coalesce(h.hotel_category_label, '') <> '' THEN h.hotel_category_label
         WHEN coalesce(h.hotel_category_raw, '') = '' THEN ''
         ELSE list_extract(['Una_estrella', 'Dos_estrellas', 'Tres_estrellas', 'Cuatro_estrellas', 'Cinco_estrellas'], h.stars)
              || if(h.stars = 5 AND h.hotel_category_raw LIKE '%gran_lujo%', '_gran_lujo', '')
    END AS hotel_category,
    h.conversion_id,
    coalesce(m.replace_string, h.utm_medium) AS medium,
    coalesce(s.replace_string, h.utm_source) AS source,
    h.utm_campaign AS campaign, h.utm_content AS content
  FROM (SELECT *, length(regexp_replace(hotel_category_raw, '[^*]', '', 'g')) AS stars FROM web_hits) h
  LEFT JOIN rules_m m ON h.utm_medium = m.search_string
  LEFT JOIN rules_s s ON h.utm_source = s.search_string
),
norm_p AS (
  SELECT *,
    CASE WHEN url IS NULL OR regexp_matches(url, '[ |]') THEN NULL
         WHEN regexp_matches(regexp_extract(url, '^[^#]*\?([^#]*)', 1), '(^|&)esl-k=')
           THEN regexp_extract(regexp_extract(url, '^[^#]*\?([^#]*)', 1), '(^|&)esl-k=([^&]*)', 2)
    END AS p
  FROM norm
),
facts AS (
  SELECT partition_date, strftime(hit_time, '%Y-%m-%d') AS date,
    CAST(hour(hit_time) AS VARCHAR) || ':' || CAST(minute(hit_time) AS VARCHAR) AS hour,
    hotel_code, session_id,
    CASE WHEN page_type = 'reserva | funnel-tarifas' THEN 1 ELSE 0 END AS search_hotel,
    CASE WHEN page_type = 'reserva | funnel-confirmacion' THEN 1 ELSE 0 END AS order_hotel,
    device, country,
    CASE WHEN coalesce(customer_ref, '') <> '' THEN 1 ELSE 0 END AS known_user,
    CASE WHEN page_type = 'reserva | funnel-confirmacion' THEN price_eur ELSE CAST(0 AS DECIMAL(18,2)) END AS revenue,
    CASE WHEN coalesce(p, '') <> '' THEN 'sem' ELSE medium END AS medium,
    campaign,
    CASE WHEN coalesce(p, '') <> '' THEN substr(p, 1, 10) ELSE source END AS source,
    CASE WHEN page_type = 'reserva | funnel-tarifas' THEN
      CASE WHEN regexp_full_match(check_in, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN date_diff('day', CAST(hit_time AS DATE), TRY_CAST(check_in AS DATE)) END
      ELSE 0 END AS checkin_days,
    CASE WHEN page_type = 'reserva | funnel-tarifas' THEN
      CASE WHEN regexp_full_match(check_out, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN date_diff('day', CAST(hit_time AS DATE), TRY_CAST(check_out AS DATE)) END
      ELSE 0 END AS checkout_days
  FROM norm_p
  WHERE session_id <> ''
),
sess_raw AS (
  SELECT partition_date, session_id, max(date) AS date, max(hour) AS hour, max(search_hotel) AS search_hotel,
    max(order_hotel) AS order_hotel, max(device) AS device, max(country) AS country, max(known_user) AS known_user,
    max(revenue) AS revenue, max(medium) AS medium, max(campaign) AS campaign, max(source) AS source,
    max(checkin_days) AS ci, max(checkout_days) AS co
  FROM facts GROUP BY partition_date, session_id
),
hsess_raw AS (
  SELECT partition_date, hotel_code, session_id, max(date) AS date, max(hour) AS hour, max(search_hotel) AS search_hotel,
    max(order_hotel) AS order_hotel, max(device) AS device, max(country) AS country, max(known_user) AS known_user,
    max(revenue) AS revenue, max(medium) AS medium, max(campaign) AS campaign, max(source) AS source,
    max(checkin_days) AS ci, max(checkout_days) AS co
  FROM facts WHERE hotel_code IS NOT NULL GROUP BY partition_date, hotel_code, session_id
),
sess AS (
  SELECT * EXCLUDE (ci, co),
    CASE WHEN ci IS NULL OR ci <= 0 THEN '0' WHEN ci <= 7 THEN '7' WHEN ci <= 14 THEN '14' WHEN ci <= 21 THEN '21'
         WHEN ci <= 30 THEN '30' WHEN ci <= 60 THEN '60' WHEN ci <= 90 THEN '90' ELSE '+90' END AS checkin_bucket,
    CASE WHEN co IS NULL OR co <= 0 THEN '0' WHEN co <= 7 THEN '7' WHEN co <= 14 THEN '14' WHEN co <= 21 THEN '21'
         WHEN co <= 30 THEN '30' WHEN co <= 60 THEN '60' WHEN co <= 90 THEN '90' ELSE '+90' END AS checkout_bucket
  FROM sess_raw
),
hsess AS (
  SELECT * EXCLUDE (ci, co),
    CASE WHEN ci IS NULL OR ci <= 0 THEN '0' WHEN ci <= 7 THEN '7' WHEN ci <= 14 THEN '14' WHEN ci <= 21 THEN '21'
         WHEN ci <= 30 THEN '30' WHEN ci <= 60 THEN '60' WHEN ci <= 90 THEN '90' ELSE '+90' END AS checkin_bucket,
    CASE WHEN co IS NULL OR co <= 0 THEN '0' WHEN co <= 7 THEN '7' WHEN co <= 14 THEN '14' WHEN co <= 21 THEN '21'
         WHEN co <= 30 THEN '30' WHEN co <= 60 THEN '60' WHEN co <= 90 THEN '90' ELSE '+90' END AS checkout_bucket
  FROM hsess_raw
)
"""

WEB_HIT_NORMALIZE_SQL = "WITH " + HIT_FACTS_CTES + " SELECT * FROM norm"
WEB_HIT_FACTS_SQL = "WITH " + HIT_FACTS_CTES + " SELECT * FROM facts"
WEB_SESSIONS_SQL = "WITH " + HIT_FACTS_CTES + " SELECT * FROM sess"
WEB_SESSIONS_BY_HOTEL_SQL = "WITH " + HIT_FACTS_CTES + " SELECT * FROM hsess"

WEB_TRAFFIC_REPORT_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT partition_date, date, hour, count(*) AS sessions, sum(search_hotel) AS searches, sum(order_hotel) AS orders,
  sum(revenue) AS revenue, device, country, known_user, medium, campaign, source, checkin_bucket, checkout_bucket
FROM sess
GROUP BY partition_date, date, hour, device, country, known_user, revenue, medium, campaign, source, checkin_bucket, checkout_bucket
"""

WEB_TRAFFIC_REPORT_BY_HOTEL_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT partition_date, date, hour, hotel_code, count(*) AS sessions, sum(search_hotel) AS searches, sum(order_hotel) AS orders,
  sum(revenue) AS revenue, device, country, known_user, medium, campaign, source, checkin_bucket, checkout_bucket
FROM hsess
GROUP BY partition_date, date, hour, hotel_code, device, country, known_user, revenue, medium, campaign, source, checkin_bucket, checkout_bucket
"""

WEB_TRAFFIC_REPORT_MERGED_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT partition_date, date, hour, device, country, known_user, medium, campaign, source, checkin_bucket, checkout_bucket,
  count(*) AS sessions, sum(search_hotel) AS searches, sum(order_hotel) AS orders, sum(revenue) AS revenue
FROM sess
GROUP BY partition_date, date, hour, device, country, known_user, medium, campaign, source, checkin_bucket, checkout_bucket
"""

WEB_TRAFFIC_BACKFILL_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT 'all' AS grain, partition_date, date, hour, CAST(NULL AS VARCHAR) AS hotel_code, count(*) AS sessions,
  sum(search_hotel) AS searches, sum(order_hotel) AS orders, sum(revenue) AS revenue, device, country, known_user,
  medium, campaign, source, checkin_bucket, checkout_bucket
FROM sess WHERE partition_date BETWEEN '2024-06-03' AND '2024-06-10'
GROUP BY partition_date, date, hour, device, country, known_user, revenue, medium, campaign, source, checkin_bucket, checkout_bucket
UNION ALL
SELECT 'hotel' AS grain, partition_date, date, hour, hotel_code, count(*) AS sessions,
  sum(search_hotel) AS searches, sum(order_hotel) AS orders, sum(revenue) AS revenue, device, country, known_user,
  medium, campaign, source, checkin_bucket, checkout_bucket
FROM hsess WHERE partition_date BETWEEN '2024-06-03' AND '2024-06-10'
GROUP BY partition_date, date, hour, hotel_code, device, country, known_user, revenue, medium, campaign, source, checkin_bucket, checkout_bucket
"""


# --- audits and funnel views -------------------------------------------------


def campaign_tag_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """How the rewrite rules map each campaign (medium, source) pair seen in the hits."""
    return A.campaign_tag_rewrite(_hits(spark, root), _rules(spark, root))


def hotel_star_category(spark: SparkSession, root: str) -> DataFrame:
    """Category label per distinct (explicit label, raw stars) pair."""
    return A.hotel_star_category(_hits(spark, root))


def paid_search_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Paid-search parameter, forced medium and source per distinct URL."""
    return A.paid_search_attribution(_hits(spark, root))


def daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily hits, visitors, known customers and sessions by hit date."""
    return A.daily_unique_visitors(_hits(spark, root))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitor cookies per hit date and hotel."""
    return A.approx_daily_unique_visitors(_hits(spark, root))


def approx_top_searched_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 hotels by rate-search hits."""
    return A.approx_top_searched_hotels(_hits(spark, root))


def session_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tag session and partition: hits, pages, hotels, first and last hit, duration."""
    return A.session_activity_stats(_hits(spark, root))


def session_page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Page-type transitions between consecutive hits within tag sessions."""
    return A.session_page_transitions(_hits(spark, root))


def cookie_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from cookies by a 30-minute inactivity gap."""
    return A.cookie_gap_sessions(_hits(spark, root))


def late_hit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per daily partition: hits of that day, earlier days and later days."""
    return A.late_hit_audit(_hits(spark, root))


def repeated_hit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per daily partition: exact repeated hit rows (double-fired tags)."""
    return A.repeated_hit_audit(_hits(spark, root))


def hotel_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Search and order sessions, conversion rate and revenue per hotel and day."""
    return A.hotel_funnel_conversion(web_sessions_by_hotel(spark, root))


def channel_revenue_by_medium(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders and revenue per attributed medium and source."""
    return A.channel_revenue_by_medium(web_sessions(spark, root))


def rewrite_rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated or conflicting campaign rewrite rules."""
    return A.rewrite_rule_conflicts(_rules(spark, root))


CAMPAIGN_TAG_REWRITE_SQL = """
WITH pairs AS (SELECT utm_medium, utm_source, count(*) AS hits FROM web_hits GROUP BY ALL),
m AS (SELECT DISTINCT search_string, replace_string FROM rewrite_rules WHERE field = 'CAMPAIGN_MEDIUM'),
s AS (SELECT DISTINCT search_string, replace_string FROM rewrite_rules WHERE field = 'CAMPAIGN_SOURCE')
SELECT DISTINCT p.utm_medium, p.utm_source, coalesce(m.replace_string, p.utm_medium) AS medium,
  coalesce(s.replace_string, p.utm_source) AS source, p.hits
FROM pairs p LEFT JOIN m ON p.utm_medium = m.search_string LEFT JOIN s ON p.utm_source = s.search_string
"""

HOTEL_STAR_CATEGORY_SQL = """
SELECT hotel_category_label, hotel_category_raw,
  CASE WHEN coalesce(hotel_category_label, '') <> '' THEN hotel_category_label
       WHEN coalesce(hotel_category_raw, '') = '' THEN ''
       ELSE list_extract(['Una_estrella', 'Dos_estrellas', 'Tres_estrellas', 'Cuatro_estrellas', 'Cinco_estrellas'], stars)
            || if(stars = 5 AND hotel_category_raw LIKE '%gran_lujo%', '_gran_lujo', '')
  END AS category,
  count(*) AS hits
FROM (SELECT *, length(regexp_replace(hotel_category_raw, '[^*]', '', 'g')) AS stars FROM web_hits)
GROUP BY hotel_category_label, hotel_category_raw, stars
"""

PAID_SEARCH_ATTRIBUTION_SQL = r"""
WITH u AS (SELECT url, count(*) AS hits FROM web_hits WHERE url IS NOT NULL GROUP BY url),
p AS (
  SELECT url, hits,
    CASE WHEN regexp_matches(url, '[ |]') THEN NULL
         WHEN regexp_matches(regexp_extract(url, '^[^#]*\?([^#]*)', 1), '(^|&)esl-k=')
           THEN regexp_extract(regexp_extract(url, '^[^#]*\?([^#]*)', 1), '(^|&)esl-k=([^&]*)', 2)
    END AS esl_k
  FROM u)
SELECT url, esl_k, CASE WHEN coalesce(esl_k, '') <> '' THEN 1 ELSE 0 END AS is_paid,
  CASE WHEN coalesce(esl_k, '') <> '' THEN substr(esl_k, 1, 10) END AS paid_source, hits
FROM p
"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT strftime(hit_time, '%Y-%m-%d') AS date, count(*) AS hits, count(DISTINCT cookie) AS visitors,
  count(DISTINCT CASE WHEN customer_ref <> '' THEN customer_ref END) AS customers,
  count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS sessions
FROM web_hits GROUP BY 1
"""

SESSION_ACTIVITY_STATS_SQL = """
SELECT partition_date, session_id, count(*) AS hits, count(DISTINCT page_type) AS pages,
  min(hit_time) AS first_hit, max(hit_time) AS last_hit,
  date_diff('second', min(hit_time), max(hit_time)) AS duration_seconds,
  count(DISTINCT hotel_code) AS hotels
FROM web_hits WHERE session_id <> '' GROUP BY partition_date, session_id
"""

SESSION_PAGE_TRANSITIONS_SQL = """
WITH seq AS (
  SELECT partition_date, session_id, page_type AS to_page,
    lag(page_type) OVER w AS from_page, row_number() OVER w AS rn
  FROM web_hits WHERE session_id <> ''
  WINDOW w AS (PARTITION BY partition_date, session_id ORDER BY hit_time ASC, page_type ASC NULLS FIRST)
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT (partition_date, session_id)) AS sessions
FROM seq WHERE rn > 1 GROUP BY from_page, to_page
"""

COOKIE_GAP_SESSIONS_SQL = """
WITH m AS (
  SELECT cookie, hit_time, session_id,
    CASE WHEN lag(hit_time) OVER (PARTITION BY cookie ORDER BY hit_time) IS NULL
           OR hit_time - lag(hit_time) OVER (PARTITION BY cookie ORDER BY hit_time) > INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS st
  FROM web_hits WHERE cookie IS NOT NULL
), n AS (
  SELECT *, sum(st) OVER (PARTITION BY cookie ORDER BY hit_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM m
)
SELECT cookie, min(hit_time) AS session_start, max(hit_time) AS session_end, count(*) AS hits,
  count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS tag_sessions
FROM n GROUP BY cookie, sno
"""

LATE_HIT_AUDIT_SQL = """
SELECT partition_date, count(*) AS hits,
  count(CASE WHEN CAST(hit_time AS DATE) = pd THEN 1 END) AS same_day,
  count(CASE WHEN CAST(hit_time AS DATE) < pd THEN 1 END) AS earlier_day,
  count(CASE WHEN CAST(hit_time AS DATE) > pd THEN 1 END) AS later_day
FROM (SELECT *, CASE WHEN regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(partition_date AS DATE) END AS pd FROM web_hits)
GROUP BY partition_date
"""

REPEATED_HIT_AUDIT_SQL = """
SELECT partition_date, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS repeats,
  count(CASE WHEN c > 1 THEN 1 END) AS repeated_groups
FROM (SELECT *, count(*) AS c FROM web_hits GROUP BY ALL) GROUP BY partition_date
"""

HOTEL_FUNNEL_CONVERSION_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT partition_date, hotel_code, count(*) AS sessions,
  count(CASE WHEN search_hotel = 1 THEN 1 END) AS search_sessions,
  count(CASE WHEN order_hotel = 1 THEN 1 END) AS order_sessions,
  CASE WHEN count(CASE WHEN search_hotel = 1 THEN 1 END) > 0
       THEN count(CASE WHEN order_hotel = 1 THEN 1 END) / count(CASE WHEN search_hotel = 1 THEN 1 END) END AS conversion_rate,
  coalesce(sum(revenue), 0) AS revenue
FROM hsess GROUP BY partition_date, hotel_code
"""

CHANNEL_REVENUE_BY_MEDIUM_SQL = "WITH " + HIT_FACTS_CTES + """
SELECT medium, source, count(*) AS sessions, sum(order_hotel) AS orders, coalesce(sum(revenue), 0) AS revenue,
  CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS revenue_per_session
FROM sess GROUP BY medium, source
"""

REWRITE_RULE_CONFLICTS_SQL = """
SELECT field, search_string, count(*) AS rules,
  count(DISTINCT replace_string) + max(CASE WHEN replace_string IS NULL THEN 1 ELSE 0 END) AS replacements,
  count(DISTINCT replace_string) + max(CASE WHEN replace_string IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM rewrite_rules GROUP BY field, search_string HAVING count(*) > 1
"""

ORDER_TOUCH_ATTRIBUTION_SQL = "WITH " + HIT_FACTS_CTES + """,
touched AS (
  SELECT cookie, hit_time, page_type, conversion_id, coalesce(price_eur, 0) AS price,
    nullif(CASE WHEN coalesce(p, '') <> '' THEN 'sem' ELSE medium END, '') AS medium
  FROM norm_p WHERE cookie IS NOT NULL),
orders AS (
  SELECT * FROM touched WHERE page_type = 'reserva | funnel-confirmacion' AND conversion_id <> ''
  QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY hit_time, cookie, price DESC) = 1),
credited AS (
  SELECT o.conversion_id, any_value(o.price) AS price,
    arg_min(t.medium, (t.hit_time, -t.place)) AS first_medium, arg_max(t.medium, (t.hit_time, t.place)) AS last_medium
  FROM orders o LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY medium) AS place FROM touched WHERE medium IS NOT NULL) t
    ON o.cookie = t.cookie AND t.hit_time <= o.hit_time
  GROUP BY o.conversion_id)
SELECT medium, sum(f) AS first_orders, sum(f * price) AS first_revenue, sum(1 - f) AS last_orders, sum((1 - f) * price) AS last_revenue
FROM (SELECT first_medium AS medium, 1 AS f, price FROM credited UNION ALL SELECT last_medium, 0, price FROM credited)
GROUP BY medium
"""
