"""Web traffic jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylytics.jobs import web as J
from staylytics.operators.sequences import gap_sessions, latest_before
from tests.oracle import assert_same

CASES = [
    ("web_hit_normalize", J.web_hit_normalize, J.WEB_HIT_NORMALIZE_SQL),
    ("web_hit_facts", J.web_hit_facts, J.WEB_HIT_FACTS_SQL),
    ("web_sessions", J.web_sessions, J.WEB_SESSIONS_SQL),
    ("web_sessions_by_hotel", J.web_sessions_by_hotel, J.WEB_SESSIONS_BY_HOTEL_SQL),
    ("web_traffic_report", J.web_traffic_report, J.WEB_TRAFFIC_REPORT_SQL),
    ("web_traffic_report_by_hotel", J.web_traffic_report_by_hotel, J.WEB_TRAFFIC_REPORT_BY_HOTEL_SQL),
    ("web_traffic_report_merged", J.web_traffic_report_merged, J.WEB_TRAFFIC_REPORT_MERGED_SQL),
    ("web_traffic_backfill", J.web_traffic_backfill, J.WEB_TRAFFIC_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


AUDITS = [
    ("order_touch_attribution", J.order_touch_attribution, J.ORDER_TOUCH_ATTRIBUTION_SQL),
    ("campaign_tag_rewrite", J.campaign_tag_rewrite, J.CAMPAIGN_TAG_REWRITE_SQL),
    ("hotel_star_category", J.hotel_star_category, J.HOTEL_STAR_CATEGORY_SQL),
    ("paid_search_attribution", J.paid_search_attribution, J.PAID_SEARCH_ATTRIBUTION_SQL),
    ("daily_unique_visitors", J.daily_unique_visitors, J.DAILY_UNIQUE_VISITORS_SQL),
    ("session_activity_stats", J.session_activity_stats, J.SESSION_ACTIVITY_STATS_SQL),
    ("session_page_transitions", J.session_page_transitions, J.SESSION_PAGE_TRANSITIONS_SQL),
    ("cookie_gap_sessions", J.cookie_gap_sessions, J.COOKIE_GAP_SESSIONS_SQL),
    ("late_hit_audit", J.late_hit_audit, J.LATE_HIT_AUDIT_SQL),
    ("repeated_hit_audit", J.repeated_hit_audit, J.REPEATED_HIT_AUDIT_SQL),
    ("hotel_funnel_conversion", J.hotel_funnel_conversion, J.HOTEL_FUNNEL_CONVERSION_SQL),
    ("channel_revenue_by_medium", J.channel_revenue_by_medium, J.CHANNEL_REVENUE_BY_MEDIUM_SQL),
    ("rewrite_rule_conflicts", J.rewrite_rule_conflicts, J.REWRITE_RULE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", AUDITS, ids=[c[0] for c in AUDITS])
def test_audit_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_approx_visitors_within_bound(spark, sf001):
    approx = J.approx_daily_unique_visitors(spark, sf001)
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet").where(F.col("hotel_code").isNotNull())
    exact = hits.groupBy(F.to_date("hit_time").cast("string").alias("date"), "hotel_code").agg(
        F.countDistinct("cookie").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(exact, ["date", "hotel_code"], "full_outer").collect()
    assert j
    for r in j:
        assert r["hits"] == r["n"]
        assert abs(r["approx_visitors"] - r["exact"]) <= 0.05 * r["exact"] + 2


def test_top_searched_hotels_bound(spark, sf001):
    top = J.approx_top_searched_hotels(spark, sf001).orderBy("rank").collect()
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet")
    counts = dict(hits.where((F.col("page_type") == "reserva | funnel-tarifas") & (F.col("hotel_code") != ""))
                  .groupBy("hotel_code").count().collect())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    returned = {r["hotel_code"] for r in top}
    for r in top:
        assert abs(r["approx_hits"] - counts[r["hotel_code"]]) <= 0.01 * n
        assert counts[r["hotel_code"]] >= c20 - 0.02 * n
    for h, c in counts.items():
        if c >= c20 + 0.02 * n:
            assert h in returned


def test_sequences_match_plain_windows_on_odd_rows(spark, data_dir):
    """The bucketed sequence operators equal a plain per-key window on the
    table with nulls, repeated rows and repeated keys."""
    from pyspark.sql import Window
    from staylytics.plans import web_audit as A

    hits = spark.read.parquet(f"{data_dir}/odd/web_hits.parquet")
    w = Window.partitionBy("cookie").orderBy("hit_time")
    gap = F.timestamp_diff("MICROSECOND", F.lag("hit_time").over(w), F.col("hit_time"))
    plain = hits.where(F.col("cookie").isNotNull()).withColumn(
        "_s", F.when(F.lag("hit_time").over(w).isNull() | (gap > 1800 * 1_000_000), 1).otherwise(0)) \
        .withColumn("_n", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("cookie", "_n").agg(F.min("hit_time").alias("session_start"), F.max("hit_time").alias("session_end"),
                                     F.count(F.lit(1)).alias("hits"),
                                     F.countDistinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("tag_sessions")) \
        .drop("_n")
    got = A.cookie_gap_sessions(hits)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.select(*got.columns).collect()))

    ws = Window.partitionBy("partition_date", "session_id").orderBy(F.col("hit_time"), F.col("page_type").asc_nulls_first())
    seq = hits.where(F.col("session_id") != "").select(
        "partition_date", "session_id", F.lag("page_type").over(ws).alias("from_page"),
        F.col("page_type").alias("to_page"), F.row_number().over(ws).alias("rn")).where("rn > 1")
    plain_t = seq.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("partition_date", "session_id").alias("sessions"))
    got_t = A.session_page_transitions(hits)
    assert sorted(map(tuple, got_t.collect()), key=str) == sorted(map(tuple, plain_t.select(*got_t.columns).collect()), key=str)


def test_gap_sessions_of_odd_rows(spark):
    # Seconds since 1970 of each row, with the second at which its session starts; 1800 seconds apart is no gap yet.
    sessions = [("a", [-3601]), ("a", [-1800, -1, 0, 0, 1799, 3599, 5399]), ("a", [7200, 9000, 10_800]), ("a", [12_601]), ("a", [999_999]),
                ("b", [1799, 1800]), ("", [5, 5])]
    want = [(key, second, seconds[0] * 1_000_000) for key, seconds in sessions for second in seconds]
    rows = [(key, second) for key, second, _ in want] + [(None, 5), ("a", None), (None, None)]
    df = spark.createDataFrame(rows, "key string, second long").withColumn("ts", F.timestamp_seconds("second").cast("timestamp_ntz"))
    got = gap_sessions(df, "key", "ts", 1800)
    assert got.columns == ["key", "second", "ts", "_session_start"]
    assert Counter(map(tuple, got.drop("ts").collect())) == Counter(want)
    assert gap_sessions(df.where("false"), "key", "ts", 1800).count() == 0


def test_written_reports_read_back_as_reported(spark, sf0001):
    written = Counter(map(tuple, J.web_traffic_report_write(spark, sf0001).collect()))
    reports = J.P.tag_grains(J.web_traffic_report(spark, sf0001), J.web_traffic_report_by_hotel(spark, sf0001))
    assert written == Counter(map(tuple, reports.collect()))
    assert any(value == "" for row in written for value in row) and any(value is None for row in written for value in row)


def test_latest_before_carries_values_over_empty_hours(spark):
    # Minutes of one visitor's media; each moment should see the last medium at or before it.
    events = [("a", 0, "mail"), ("a", 5, None), ("a", 61, "ads"), ("a", 61, "seo"), ("a", 400, "sem"), ("b", 3, "x")]
    moments = [("a", -1), ("a", 0), ("a", 60), ("a", 61), ("a", 399), ("a", 400), ("a", 9999), ("b", 2), ("c", 5)]

    def table(rows, columns):
        at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("m") * 60).cast("timestamp_ntz")
        return spark.createDataFrame(rows, columns).withColumn("ts", at)

    found = latest_before(table(moments, "k string, m int").select("k", "ts"), table(events, "k string, m int, v string"), "k", "ts", "v")
    got = {(r["k"], r["m"]): r["v"] for r in table(moments, "k string, m int").join(found, ["k", "ts"], "left").collect()}
    assert got == {(k, m): max(((t, v) for q, t, v in events if q == k and t <= m and v), default=(0, None))[1] for k, m in moments}


def test_repeated_hits_are_told_apart_without_moving_their_texts(spark):
    from staylytics.plans.web_audit import repeated_hit_audit

    rows = [("d", 1, "a", "b"), ("d", 1, "a", "b"), ("d", 2, "a", "b"), ("d", 1, "ab", ""), ("d", 1, "", "ab"), ("d", 1, None, "ab"),
            ("d", 1, None, "ab"), ("d", 1, "ab", None), ("d", 1, "-", "1:b"), ("d", 1, None, "1:b"), (None, None, None, None), (None, None, None, None)]
    found = repeated_hit_audit(spark.createDataFrame(rows, "partition_date string, hit_time long, url string, referer string"))
    assert {tuple(r) for r in found.collect()} == {("d", 10, 8, 2, 2), (None, 2, 1, 1, 1)}
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("url#" in line for line in moved), moved
