"""Web hit audits and funnel views: rule effects, URL attribution, visitor
counts, tag-session statistics, page transitions, cookie sessions, late and
repeated hits, hotel conversion and channel revenue.

Every view is a grouped aggregation with map-side partial aggregation, so a
hot hotel or cookie is combined inside each task before the shuffle.  The
sequence views (transitions, cookie sessions) sort rows within their key and
spill to disk when a key is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions import web as W
from staylytics.functions.time import micros_between
from staylytics.functions.text import not_blank, texts_digest, to_iso_date
from staylytics.operators.relational import rule_slice, sized_broadcast
from staylytics.operators.sequences import consecutive_pairs, gap_sessions
from staylytics.plans.web import MEDIUM_RULE, SOURCE_RULE

# Inactivity that closes a cookie session, in seconds (strictly more closes it).
SESSION_GAP_SECONDS = 30 * 60


def campaign_tag_rewrite(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Each (utm_medium, utm_source) pair seen in the hits with every rewritten
    pair the rules give it.  The hits are first reduced to one row per pair,
    so the rule joins touch distinct pairs only."""
    pairs = hits.groupBy("utm_medium", "utm_source").agg(F.count(F.lit(1)).alias("hits"))
    m = sized_broadcast(rule_slice(rules, MEDIUM_RULE).distinct())
    s = sized_broadcast(rule_slice(rules, SOURCE_RULE).distinct()).select(
        F.col("_search").alias("_s_search"), F.col("_replace").alias("_s_replace"))
    j = (pairs.join(m, pairs["utm_medium"] == m["_search"], "left")
              .join(s, pairs["utm_source"] == s["_s_search"], "left"))
    return j.select(
        "utm_medium", "utm_source",
        F.coalesce("_replace", "utm_medium").alias("medium"),
        F.coalesce("_s_replace", "utm_source").alias("source"),
        "hits",
    ).distinct()


def hotel_star_category(hits: DataFrame) -> DataFrame:
    """Category label per distinct (explicit label, raw stars) pair."""
    g = hits.groupBy("hotel_category_label", "hotel_category_raw").agg(F.count(F.lit(1)).alias("hits"))
    return g.select("hotel_category_label", "hotel_category_raw",
                    W.star_category("hotel_category_label", "hotel_category_raw").alias("category"), "hits")


def paid_search_attribution(hits: DataFrame) -> DataFrame:
    """Per distinct URL: the paid-search parameter, whether it forces the paid
    medium and the source it sets."""
    g = hits.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    p = W.url_param("url", W.PAID_SEARCH_PARAM)
    paid = p.isNotNull() & (p != F.lit(""))
    return g.select(
        "url", p.alias("esl_k"),
        F.when(paid, 1).otherwise(0).alias("is_paid"),
        F.when(paid, F.substring(p, 1, W.PAID_SOURCE_LENGTH)).alias("paid_source"),
        "hits",
    )


def daily_unique_visitors(hits: DataFrame) -> DataFrame:
    """Exact hits, visitors, known customers and tag sessions per hit date."""
    return hits.groupBy(W.event_date("hit_time").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("cookie").alias("visitors"),
        F.countDistinct(F.when(not_blank("customer_ref"), F.col("customer_ref"))).alias("customers"),
        F.countDistinct(F.when(not_blank("session_id"), F.col("session_id"))).alias("sessions"),
    )


def approx_daily_unique_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per (hit date, hotel); hits exact.

    Each group keeps a fixed-size sketch, so memory does not grow with the
    number of visitors, and sketches merge map-side before the shuffle."""
    return hits.where(F.col("hotel_code").isNotNull()).groupBy(
        W.event_date("hit_time").alias("date"), "hotel_code"
    ).agg(
        F.approx_count_distinct("cookie", rsd).alias("approx_visitors"),
        F.count(F.lit(1)).alias("hits"),
    )


def approx_top_searched_hotels(hits: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` hotels by rate-search hits.

    Hotels are a bounded key domain, so the per-hotel count is one map-side
    combined aggregation whose result has one row per hotel; the top-k is then
    taken without a global sort.  The counts are exact, which is within any
    heavy-hitter error bound."""
    counts = hits.where((F.col("page_type") == F.lit(W.RATE_SEARCH_PAGE)) & not_blank("hotel_code")) \
        .groupBy("hotel_code").agg(F.count(F.lit(1)).alias("approx_hits"))
    top = counts.orderBy(F.desc("approx_hits"), F.asc("hotel_code")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("approx_hits"), F.asc("hotel_code"))).cast("int").alias("rank"),
        "hotel_code", "approx_hits",
    )


def session_activity_stats(hits: DataFrame) -> DataFrame:
    """Hit count, distinct pages and hotels, first and last hit and duration per tag session."""
    g = hits.where(F.col("session_id") != F.lit("")).groupBy("partition_date", "session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("page_type").alias("pages"),
        F.min("hit_time").alias("first_hit"),
        F.max("hit_time").alias("last_hit"),
        F.countDistinct("hotel_code").alias("hotels"),
    )
    return g.select("partition_date", "session_id", "hits", "pages", "first_hit", "last_hit",
                    F.floor(micros_between(F.col("first_hit"), F.col("last_hit")) / 1_000_000).cast("long").alias("duration_seconds"), "hotels")


def session_page_transitions(hits: DataFrame) -> DataFrame:
    """Counts of page-type transitions between consecutive hits of a tag session
    (ordered by time, ties by page type with NULL first); a huge session is
    ordered one hour bucket at a time."""
    pairs = consecutive_pairs(hits.where(F.col("session_id") != F.lit("")), ["partition_date", "session_id"],
                              "hit_time", "page_type")
    per_session = pairs.groupBy("from_value", "to_value", "partition_date", "session_id").agg(F.sum("n").alias("_n"))
    return per_session.groupBy(F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page")).agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))


def cookie_gap_sessions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions rebuilt per cookie by an inactivity gap, across partitions.

    A hit more than ``gap_seconds`` after the cookie's previous hit starts a
    new session; repeated rows share an instant and never split one.  Hits
    are dealt out by cookie and gap-sized time bucket, so a hot cookie is
    spread over many tasks."""
    labelled = gap_sessions(hits.where(F.col("cookie").isNotNull()).select("cookie", "hit_time", "session_id"),
                            "cookie", "hit_time", gap_seconds)
    return labelled.groupBy("cookie", "_session_start").agg(
        F.min("hit_time").alias("session_start"),
        F.max("hit_time").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct(F.when(not_blank("session_id"), F.col("session_id"))).alias("tag_sessions"),
    ).drop("_session_start")


def late_hit_audit(hits: DataFrame) -> DataFrame:
    """Per daily partition: hits of that day, of an earlier day and of a later day."""
    hit_day = F.to_date("hit_time")
    part_day = to_iso_date("partition_date")
    return hits.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(hit_day == part_day, 1)).alias("same_day"),
        F.count(F.when(hit_day < part_day, 1)).alias("earlier_day"),
        F.count(F.when(hit_day > part_day, 1)).alias("later_day"),
    )


def repeated_hit_audit(hits: DataFrame) -> DataFrame:
    """Per daily partition: rows, distinct rows, repeats and repeated groups.

    Rows are compared on every column (NULLs equal).  The texts of a row are
    compared by their common digest, so no URL or user agent is shuffled;
    partial aggregation removes repeats inside each task first."""
    texts = [name for name, kind in hits.dtypes if kind == "string" and name != "partition_date"]
    others = [name for name in hits.columns if name not in texts]
    per_row = hits.groupBy(*others, texts_digest(*texts).alias("_texts")).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy("partition_date").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_c") - F.count(F.lit(1))).alias("repeats"),
        F.count(F.when(F.col("_c") > 1, 1)).alias("repeated_groups"),
    )


def hotel_funnel_conversion(hotel_sessions: DataFrame) -> DataFrame:
    """Search and order sessions, conversion rate and revenue per hotel and day."""
    g = hotel_sessions.groupBy("partition_date", "hotel_code").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("search_hotel") == 1, 1)).alias("search_sessions"),
        F.count(F.when(F.col("order_hotel") == 1, 1)).alias("order_sessions"),
        F.sum("revenue").alias("_rev"),
    )
    return g.select(
        "partition_date", "hotel_code", "sessions", "search_sessions", "order_sessions",
        F.when(F.col("search_sessions") > 0, F.col("order_sessions") / F.col("search_sessions")).alias("conversion_rate"),
        F.coalesce("_rev", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
    )


def channel_revenue_by_medium(sess: DataFrame) -> DataFrame:
    """Sessions, orders and revenue per attributed (medium, source) over all days."""
    g = sess.groupBy("medium", "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("order_hotel").alias("orders"),
        F.sum("revenue").alias("_rev"),
    )
    rev = F.coalesce("_rev", F.lit(0).cast("decimal(28,2)"))
    return g.select("medium", "source", "sessions", "orders", rev.alias("revenue"),
                    (rev.cast("double") / F.col("sessions")).alias("revenue_per_session"))


def rewrite_rule_conflicts(rules: DataFrame) -> DataFrame:
    """(field, search_string) pairs with more than one rule; NULL replacement
    counts as one distinct value."""
    g = rules.groupBy("field", "search_string").agg(
        F.count(F.lit(1)).alias("rules"),
        (F.countDistinct("replace_string") + F.max(F.when(F.col("replace_string").isNull(), 1).otherwise(0))).cast("long").alias("replacements"),
    ).where(F.col("rules") > 1)
    return g.select("field", "search_string", "rules", "replacements", (F.col("replacements") > 1).alias("conflict"))
