"""Results that must not depend on the session's time zone, nor on how late a file comes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staylytics.functions.time import hour_of
from staylytics.operators.components import connected_components
from staylytics.operators.sequences import gap_sessions
from staylytics.plans import bookings as P
from staylytics.plans.delivery import classify_responses
from staylytics.streaming.runner import landing_stream, run_until_done, write_batch


@pytest.fixture(params=["UTC", "Europe/Madrid", "America/Santiago"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lead_days_over_a_clock_change(spark, zone):
    df = spark.createDataFrame([("2024-09-08", "2024-09-07T00:30:00.000+00:00")], "stay string, made string")
    assert df.select(P.days_in_advance("stay", "made")).first()[0] == 0


def test_sessions_and_hours_over_a_clock_change(spark, zone):
    hits = spark.sql("SELECT 'c' AS cookie, t FROM VALUES (TIMESTAMP_NTZ'2024-03-31 02:10:00'), (TIMESTAMP_NTZ'2024-03-31 03:10:00') AS v(t)")
    assert gap_sessions(hits, "cookie", "t", 1800).select("_session_start").distinct().count() == 2
    hours = {r[0] for r in hits.select(hour_of("t")).collect()}
    assert hours == {dt.datetime(2024, 3, 31, 2), dt.datetime(2024, 3, 31, 3)}


def test_old_file_counts_after_a_restart(spark, scratch_dir):
    landing, out, ckpt = (f"{scratch_dir}/{n}" for n in ("landing", "out", "ckpt"))
    schema = spark.range(1).schema

    def run():
        run_until_done(landing_stream(spark, landing, schema), ckpt, lambda df, b: write_batch(df, out, b))
        return spark.read.parquet(out).count()

    spark.range(3).coalesce(1).write.parquet(landing)
    assert run() == 3
    before = set(os.listdir(landing))
    spark.range(5).coalesce(1).write.mode("append").parquet(landing)
    month_ago = dt.datetime.now().timestamp() - 30 * 86_400
    for name in set(os.listdir(landing)) - before:
        os.utime(f"{landing}/{name}", (month_ago, month_ago))
    assert run() == 8


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(chain, "id", "next").collect()
    assert len(found) == 301 and {r["component"] for r in found} == {0}


def test_only_one_whole_object_is_a_booking(spark):
    # Lines made up for the test.
    lines = ['{"locator":"1"}', '\t{"locator":"2"}', '{"locator":"3"} rest', '{"locator":"4"}{"a":1}', '{"a":1},{"b":2}', "[1]"]
    df = spark.createDataFrame([("h", "f", i, x) for i, x in enumerate([*lines, lines[2]])],
                               "landing_hour string, file_name string, line_no int, doc string")
    parsed = P.parse_booking_docs(df, keep_doc=True)
    assert {r["line_no"]: r["locator"] for r in parsed.collect() if r["corrupt"] is None} == {0: "1", 1: "2"}
    twice = df.unionByName(df.where("line_no = 2"))
    assert P.rejects(P.required_check(P.parse_booking_docs(twice, keep_doc=True))).where("line_no = 2").count() == 2


def test_reply_must_be_one_whole_object(spark):
    rows = [(200, '{"error":true} junk'), (200, '\n{"error":true}'), (200, '{"error":false}')]  # made up for the test
    df = spark.createDataFrame(rows, "status_code int, body string").selectExpr(
        "*", "'o' order_ref", "'valid' request_kind", "'u' request_url", "'' reason", "1L response_id", "current_timestamp() received_at")
    assert [r["outcome"] for r in classify_responses(df).collect()] == ["ok", "api_error", "ok"]
