"""Physical plans: pruned and filtered scans, broadcast rule joins, no
Python evaluation in the hot paths."""

from __future__ import annotations

import contextlib
import io

from staylytics.jobs import audience, bookings, web
from staylytics.plans.web import traffic_reports
from staylytics.sources.partitions import scan_date_range


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, sf001):
    text = plan_text(web.web_traffic_report_by_hotel(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(session_id), Not(EqualTo(session_id,)), IsNotNull(hotel_code)]" in text
    # Only the columns the report needs reach the hit scan.
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<hit_time")][0]
    assert "user_agent" not in scan and "referer" not in scan and "hotel_name_product" not in scan
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_backfill_reads_only_its_days(spark, sf001):
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet")
    rules = spark.read.parquet(f"{sf001}/rewrite_rules.parquet")
    text = plan_text(traffic_reports(scan_date_range(hits, "2024-06-10", "2024-06-03"), rules)[1])
    assert "GreaterThanOrEqual(partition_date,2024-06-03)" in text
    assert "LessThanOrEqual(partition_date,2024-06-10)" in text


def test_audience_reads_one_snapshot_date(spark, sf001):
    text = plan_text(audience.audience_export(spark, sf001))
    assert "EqualTo(partition_date,2024-06-28)" in text
    assert "EvalPython" not in text


def test_booking_requests_stay_in_the_jvm(spark, sf001):
    text = plan_text(bookings.booking_replay_requests(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cookie_sessions_shuffle_their_hits_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = [line for line in plan_text(web.cookie_gap_sessions(spark, sf001)).splitlines() if line.startswith("(")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One scan for the hits, one for the first and last instant of each cookie's time buckets.
    assert sum("Scan parquet" in node for node in nodes) == 2
    assert sum("Exchange" in node for node in nodes) == 6
