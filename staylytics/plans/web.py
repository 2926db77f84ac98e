"""Web traffic: raw tag hits -> normalized hits -> hit facts -> sessions ->
daily traffic reports, with and without hotel.

Each daily partition is processed on its own: ``partition_date`` is carried
through every step and is a key of both aggregations, so one scan of a range
of days equals the union of daily runs, and a session id that spans two
partitions counts in both.  The plan is one scan of the hit table (only the
columns the report needs reach the Parquet reader), two broadcast rule joins
and two aggregation shuffles: sessions on (partition_date[, hotel], session),
then the report on its dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions import web as W
from staylytics.functions.text import first_nonblank, not_blank, nullif_blank
from staylytics.operators.relational import lookup_replace
from staylytics.operators.sequences import latest_before

MONEY = "decimal(18,2)"

# Output columns of the normalized hit table, in order.
NORMALIZED_COLUMNS = [
    "partition_date", "hit_time", "cookie", "customer_ref", "session_id", "device", "country", "url",
    "page_type", "hotel_code", "logged_in", "tablet", "nights", "rooms", "adults", "children",
    "check_in", "check_out", "price_eur", "price_usd", "price_gbp", "hotel_name", "hotel_city",
    "hotel_country", "hotel_category", "conversion_id", "medium", "source", "campaign", "content",
]

FACT_COLUMNS = [
    "partition_date", "date", "hour", "hotel_code", "session_id", "search_hotel", "order_hotel",
    "device", "country", "known_user", "revenue", "medium", "campaign", "source",
    "checkin_days", "checkout_days",
]

# Session attributes: each is its own maximum over the session's hits.
SESSION_MAX_COLUMNS = [
    "date", "hour", "search_hotel", "order_hotel", "device", "country", "known_user", "revenue",
    "medium", "campaign", "source",
]

REPORT_DIMENSIONS = ["date", "hour", "device", "country", "known_user", "medium", "campaign", "source",
                     "checkin_bucket", "checkout_bucket"]

# Rule fields that rewrite the campaign medium and source.
MEDIUM_RULE = "CAMPAIGN_MEDIUM"
SOURCE_RULE = "CAMPAIGN_SOURCE"


def normalize_hits(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw hits to normalized hits; no row is dropped.

    Counts and prices are typed (blank -> 0, unparsable -> NULL), text flags
    become 0/1, hotel attributes take the preferred value unless blank, the
    star category is derived, and medium and source are rewritten by the
    rules of their field."""
    typed = raw.select(
        "partition_date", "hit_time", "cookie", "customer_ref", "session_id", "device",
        F.col("user_country").alias("country"), "url", "page_type", "hotel_code",
        W.text_flag("logged_in").alias("logged_in"),
        W.text_flag("tablet").alias("tablet"),
        *[W.zero_if_blank(c, "int").alias(c) for c in ("nights", "rooms", "adults", "children")],
        "check_in", "check_out",
        *[W.zero_if_blank(c, MONEY).alias(c) for c in ("price_eur", "price_usd", "price_gbp")],
        first_nonblank("hotel_name_product", "hotel_name_normalized").alias("hotel_name"),
        first_nonblank("hotel_city_en", "hotel_city").alias("hotel_city"),
        first_nonblank("hotel_country_en", "hotel_country").alias("hotel_country"),
        W.star_category("hotel_category_label", "hotel_category_raw").alias("hotel_category"),
        "conversion_id", "utm_medium", "utm_source",
        F.col("utm_campaign").alias("campaign"), F.col("utm_content").alias("content"),
    )
    rewritten = lookup_replace(typed, rules, {"medium": ("utm_medium", MEDIUM_RULE),
                                              "source": ("utm_source", SOURCE_RULE)})
    return rewritten.select(*NORMALIZED_COLUMNS)


def hit_facts(hits: DataFrame) -> DataFrame:
    """Normalized hits with a session id to funnel, attribution and lead-time facts."""
    search = F.col("page_type") == F.lit(W.RATE_SEARCH_PAGE)
    order = F.col("page_type") == F.lit(W.CONFIRMATION_PAGE)
    medium, source = W.paid_search("url", "medium", "source")
    return hits.where(F.col("session_id") != F.lit("")).select(
        "partition_date",
        W.event_date("hit_time").alias("date"),
        W.minute_label("hit_time").alias("hour"),
        "hotel_code", "session_id",
        W.page_flag("page_type", W.RATE_SEARCH_PAGE).alias("search_hotel"),
        W.page_flag("page_type", W.CONFIRMATION_PAGE).alias("order_hotel"),
        "device", "country",
        W.presence_flag("customer_ref").alias("known_user"),
        W.gated(order, "price_eur", MONEY).alias("revenue"),
        medium.alias("medium"), "campaign", source.alias("source"),
        W.gated(search, W.lead_days("check_in", "hit_time")).alias("checkin_days"),
        W.gated(search, W.lead_days("check_out", "hit_time")).alias("checkout_days"),
    )


def sessions(facts: DataFrame, by_hotel: bool = False) -> DataFrame:
    """One row per (partition_date[, hotel_code], session_id).

    Every attribute is an independent maximum (values of different columns
    may come from different hits); lead times are bucketed after the maximum.
    The hotel grain keeps '' and padded codes as distinct hotels and drops
    only NULL."""
    keys = ["partition_date", "hotel_code", "session_id"] if by_hotel else ["partition_date", "session_id"]
    src = facts.where(F.col("hotel_code").isNotNull()) if by_hotel else facts
    agg = src.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in SESSION_MAX_COLUMNS],
        F.max("checkin_days").alias("_checkin"),
        F.max("checkout_days").alias("_checkout"),
    )
    return agg.select(
        *keys, *SESSION_MAX_COLUMNS,
        W.lead_bucket("_checkin").alias("checkin_bucket"),
        W.lead_bucket("_checkout").alias("checkout_bucket"),
    )


def traffic_rollup(sess: DataFrame, by_hotel: bool = False, split_by_revenue: bool = True) -> DataFrame:
    """Sessions, searches, orders and revenue per report dimensions.

    With ``split_by_revenue`` the session revenue is a grouping value that is
    not shown, so two rows may agree on every visible column; without it the
    rows are unique per visible dimensions."""
    hotel = ["hotel_code"] if by_hotel else []
    keys = ["partition_date", *hotel, *REPORT_DIMENSIONS]
    grouping = keys + (["_session_revenue"] if split_by_revenue else [])
    src = sess.withColumn("_session_revenue", F.col("revenue"))
    agg = src.groupBy(*grouping).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("search_hotel").alias("searches"),
        F.sum("order_hotel").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    if not split_by_revenue:
        return agg.select(*keys, "sessions", "searches", "orders", "revenue")
    return agg.select(
        "partition_date", "date", "hour", *hotel, "sessions", "searches", "orders", "revenue",
        "device", "country", "known_user", "medium", "campaign", "source", "checkin_bucket", "checkout_bucket",
    )


def traffic_report(raw: DataFrame, rules: DataFrame, by_hotel: bool = True) -> DataFrame:
    """Raw hits to the daily traffic report of one grain."""
    facts = hit_facts(normalize_hits(raw, rules))
    return traffic_rollup(sessions(facts, by_hotel), by_hotel)


def traffic_reports(raw: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both report grains from one fact plan (no hotel, by hotel)."""
    facts = hit_facts(normalize_hits(raw, rules))
    return traffic_rollup(sessions(facts, False), False), traffic_rollup(sessions(facts, True), True)


BACKFILL_COLUMNS = [
    "grain", "partition_date", "date", "hour", "hotel_code", "sessions", "searches", "orders", "revenue",
    "device", "country", "known_user", "medium", "campaign", "source", "checkin_bucket", "checkout_bucket",
]


def tag_grains(all_report: DataFrame, hotel_report: DataFrame) -> DataFrame:
    """Both grains in one table: ``grain`` is 'all' (hotel_code NULL) or 'hotel'."""
    a = all_report.withColumn("grain", F.lit("all")).withColumn("hotel_code", F.lit(None).cast("string"))
    h = hotel_report.withColumn("grain", F.lit("hotel"))
    return a.select(*BACKFILL_COLUMNS).unionByName(h.select(*BACKFILL_COLUMNS))


def touch_attribution(hits: DataFrame) -> DataFrame:
    """Orders and revenue by the first and by the last medium of the visitor's journey.

    ``hits`` are normalized.  An order is a conversion id on confirmation hits,
    at its earliest hit; its touches are the visitor's hits with a medium up to
    then, across sessions and days.  Orders without one count under NULL."""
    medium, _ = W.paid_search("url", "medium", "source")
    seen = hits.where(F.col("cookie").isNotNull())
    touches = seen.select("cookie", "hit_time", nullif_blank(medium).alias("medium")).where(F.col("medium").isNotNull()) \
        .groupBy("cookie", "hit_time").agg(F.max("medium").alias("medium"))
    price = F.coalesce("price_eur", F.lit(0).cast(MONEY))
    orders = seen.where((F.col("page_type") == W.CONFIRMATION_PAGE) & not_blank("conversion_id")).groupBy("conversion_id").agg(
        F.min(F.struct("hit_time", "cookie", (-price).alias("debit"))).alias("_o")
    ).select("_o.cookie", "_o.hit_time", (-F.col("_o.debit")).alias("revenue"))
    first = touches.groupBy("cookie").agg(F.min(F.struct("hit_time", "medium")).alias("_first"))
    last = latest_before(orders.select("cookie", "hit_time").distinct(), touches, "cookie", "hit_time", "medium")
    credited = orders.join(last, ["cookie", "hit_time"], "left").join(first, "cookie", "left").select("revenue", F.explode(F.array(
        F.struct(F.lit(1).alias("first"), F.when(F.col("_first.hit_time") <= F.col("hit_time"), F.col("_first.medium")).alias("medium")),
        F.struct(F.lit(0).alias("first"), F.col("medium")))).alias("_t")).select("revenue", "_t.*")

    def total(first: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("first") == first, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")

    return credited.groupBy("medium").agg(
        F.count(F.when(F.col("first") == 1, 1)).alias("first_orders"), total(1).alias("first_revenue"),
        F.count(F.when(F.col("first") == 0, 1)).alias("last_orders"), total(0).alias("last_revenue"))
