"""Booking jobs against their reference SQL, and hand-worked cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from staylytics.jobs import bookings as J
from staylytics.plans import bookings as P
from tests.oracle import assert_same

CASES = [
    ("booking_doc_parse", J.booking_doc_parse, J.BOOKING_DOC_PARSE_SQL),
    ("booking_required_check", J.booking_required_check, J.BOOKING_REQUIRED_CHECK_SQL),
    ("booking_current_state", J.booking_current_state, J.BOOKING_CURRENT_STATE_SQL),
    ("booking_daily_revenue", J.booking_daily_revenue, J.BOOKING_DAILY_REVENUE_SQL),
    ("booking_tax_totals", J.booking_tax_totals, J.BOOKING_TAX_TOTALS_SQL),
    ("hotel_stay_nights_by_date", J.hotel_stay_nights_by_date, J.HOTEL_STAY_NIGHTS_BY_DATE_SQL),
    ("booking_lead_time_by_hotel", J.booking_lead_time_by_hotel, J.BOOKING_LEAD_TIME_BY_HOTEL_SQL),
    ("booking_cancel_requests", J.booking_cancel_requests, J.BOOKING_CANCEL_REQUESTS_SQL),
    ("delivery_outcomes", J.delivery_outcomes, J.DELIVERY_OUTCOMES_SQL),
    ("delivery_retry_queue", J.delivery_retry_queue, J.DELIVERY_RETRY_QUEUE_SQL),
    ("booking_state_merge", J.booking_state_merge, J.BOOKING_STATE_MERGE_SQL),
    ("conversion_reconciliation", J.conversion_reconciliation, J.CONVERSION_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _docs(spark, docs):
    rows = [("2024-03-10_10", "f.json", i + 1, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "landing_hour string, file_name string, line_no int, doc string")


def test_conversion_parameters_hand_worked(spark):
    doc = {"locator": "000000000001", "euroNetAmount": "100.50", "createdDate": "2024-03-10T10:00:00.000+02:00",
           "checkIn": "2024-03-10", "checkOut": "2024-03-12", "numeroNochesReserva": "2", "roomNightsReserva": "3",
           "pos": "a b*~é/", "hotelId": "1042"}
    conv = P.conversions(P.required_check(P.parse_booking_docs(_docs(spark, [json.dumps(doc)])))).first()
    assert conv["ereplay_time"] == 1710057600
    assert conv["order_daysinAdvance"] == -1
    assert conv["order_rooms"] == 1.5
    assert conv["order_checkin"] == "20240310" and conv["order_checkinWeekDay"] == "Sunday"
    assert conv["order_checkin_month"] == "03" and conv["order_checkin_year"] == "2024"
    req = P.replay_requests(P.conversions(P.required_check(P.parse_booking_docs(_docs(spark, [json.dumps(doc)])))),
                            "https://x.test/api").first()
    assert req["url"].startswith("https://x.test/api/replay.json?ref=000000000001&amount=100.50&ereplay-time=1710057600&from=com")
    assert "type=a+b%2A~%C3%A9%2F" in req["url"]
    assert "order_rooms=1.5" in req["url"]


@pytest.mark.parametrize("checkin,expected", [("2024-03-10", -1), ("2024-03-11", 0), ("2024-03-20", 9)])
def test_days_in_advance(spark, checkin, expected):
    df = spark.createDataFrame([("2024-03-10T10:00:00.000+02:00", checkin)], "c string, i string")
    assert df.select(P.days_in_advance("i", "c")).first()[0] == expected


def test_required_check_rejects(spark):
    docs = ['{"locator": "1", "createdDate": "2024-03-10T10:00:00Z"}', "not json", "[1]",
            '{"locator": "", "euroNetAmount": "1,5", "createdDate": "03/10/2024 10:00"}',
            '{"locator": "2", "euroNetAmount": "7", "createdDate": "2024-03-10T10:00:00+01:00"}', "   "]
    rows = P.required_check(P.parse_booking_docs(_docs(spark, docs))).orderBy("line_no").collect()
    assert [r["missing"] for r in rows] == [["euroNetAmount"], ["document"], ["document"],
                                            ["locator", "euroNetAmount", "createdDate"], []]
    assert [r["is_valid"] for r in rows] == [False, False, False, False, True]


def test_amend_request_encoding(spark):
    ch = spark.createDataFrame(
        [(1, "A1", "AMEND", 120.5, 1), (2, "A2", "amend", 0.0, 0), (2, "A2", "amend", 0.0, 0), (3, "A3", "refund", 1.0, 1),
         (4, "A 4", "amend", 99.0, None), (5, "A5", "amend", 12345678.0, 0)],
        "change_id long, order_ref string, action string, new_amount double, async_flag int")
    got = {r["change_id"]: r["url"] for r in P.amend_requests(ch, "https://x.test/api").collect()}
    assert got == {
        1: "https://x.test/api/valid.json?order-ref=A1&order-newamount=120.5&ea-apiasync=1",
        2: "https://x.test/api/valid.json?order-ref=A2",
        4: "https://x.test/api/valid.json?order-ref=A+4&order-newamount=99.0",
        5: "https://x.test/api/valid.json?order-ref=A5&order-newamount=12345678.0",
    }


def test_merge_by_landing_hours_equals_batch(spark, sf001, scratch_dir):
    checked = P.required_check(J.booking_doc_parse(spark, sf001))
    hours = sorted(r[0] for r in checked.select("landing_hour").distinct().collect())
    # Three groups of hours merged newest first, then one of them again.
    groups = [hours[i::3] for i in range(3)][::-1]
    path = f"{scratch_dir}/state"
    for n, group in enumerate(groups + groups[:1]):
        stored = spark.read.parquet(path) if n else None
        P.store_versions(checked.where(F.col("landing_hour").isin(group)), path, stored)
    state = P.stored_state(spark.read.parquet(path))
    got = sorted(tuple(r) for r in state.collect())
    want = sorted(tuple(r) for r in P.current_state(checked).collect())
    assert got == want


def test_members_are_read_as_written(spark):
    docs = [r'{"locator": 120.50, "status": 1e2, "hotelId": -0.0, "pos": true, "checkIn": "a: 1, \"2\" é", "grupoTasas": [{"importeTasa": 7.10}]}',
            '{"status": "R", "status": "C"}', '{"status": 01}', '{"status": 1} 2', '{"status": 1}, {"status": 2}', "[1]", "7", "null", "{}",
            '{"status": NaN}', "{'status': 1}", '{"locator": null, "nested": {"status": 5}}']
    rows = {r["line_no"]: r for r in P.parse_booking_docs(_docs(spark, docs)).collect()}
    first = rows[1]
    assert (first["locator"], first["status"], first["hotel_id"], first["pos"], first["check_in"]) == ("120.50", "1e2", "-0.0", "true", 'a: 1, "2" é')
    assert [t["importeTasa"] for t in first["taxes"]] == ["7.10"]
    assert rows[2]["status"] == "C"
    assert [i for i, r in sorted(rows.items()) if r["corrupt"] is None] == [1, 2, 9, 12]
    assert all(rows[i]["corrupt"] == docs[i - 1] and rows[i]["status"] is None for i in rows if i not in (1, 2, 9, 12))
    assert rows[12]["status"] is None


def test_merged_hours_add_up_to_the_current_state(spark, sf0001, scratch_dir):
    checked = P.required_check(J.booking_doc_parse(spark, sf0001))
    for n in range(2):  # merging every hour again changes nothing
        P.store_versions(checked, scratch_dir, spark.read.parquet(scratch_dir) if n else None)
    stored = spark.read.parquet(scratch_dir)
    assert sorted(map(str, P.stored_state(stored).collect())) == sorted(map(str, J.booking_current_state(spark, sf0001).collect()))
    hours = P.merge_report(stored, checked).orderBy("landing_hour").collect()
    total = 0
    for hour in hours:
        total += hour["added"]
        assert hour["bookings"] == total
    assert total == J.booking_current_state(spark, sf0001).count() and sum(h["versions"] for h in hours) == checked.where("is_valid").count()


def test_every_state_of_a_reconciled_order(spark):
    state = spark.createDataFrame([("unsent", "R"), ("refused", "R"), ("due", "C"), ("gone", "C"), ("open", "R"), ("no status", None)],
                                  "locator string, status string").withColumn("net_amount", F.lit(1).cast("decimal(18,2)"))
    replies = [("refused", "replay", "api_error"), ("refused", "valid", "ok"), ("due", "replay", "ok"), ("due", "cancel", "http_error"),
               ("gone", "cancel", "ok"), ("gone", "replay", "ok"), ("gone", "replay", "api_error"), ("open", "replay", "ok"),
               ("no status", "replay", "ok"), ("elsewhere", "replay", "ok")]
    found = P.reconcile(state, spark.createDataFrame(replies, "order_ref string, request_kind string, outcome string")).collect()
    assert {r["order_ref"]: (r["state"], r["sent"], r["accepted"], r["cancelled"]) for r in found} == {
        "unsent": ("unsent", 0, 0, 0), "refused": ("refused", 1, 0, 0), "due": ("cancel_due", 1, 1, 0), "gone": ("settled", 2, 1, 1),
        "open": ("settled", 1, 1, 0), "no status": ("settled", 1, 1, 0), "elsewhere": ("unknown", 1, 1, 0)}
