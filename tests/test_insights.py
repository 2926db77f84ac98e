"""Cross-source KPIs and learned scores: laws against their inputs and
held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylytics.jobs import bookings as B
from staylytics.jobs import feeds as R
from staylytics.jobs import insights as J
from staylytics.jobs import web as W


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_kpis_add_up_to_sources(spark, sf001):
    k = J.hotel_daily_kpis(spark, sf001)
    assert k.groupBy("hotel_code", "date").count().where("count > 1").count() == 0
    tot = k.agg(F.sum("sessions"), F.sum("bookings"), F.sum("reviews")).first()
    sess = W.web_sessions_by_hotel(spark, sf001).where(F.col("hotel_code") != "").count()
    book = B.booking_current_state(spark, sf001).where(F.col("status") == "R").count()
    rev = R.review_period_filter(spark, sf001).count()
    assert tuple(tot) == (sess, book, rev)


def test_cancel_propensity_quality(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = J.booking_cancel_propensity(spark, tables).collect()
    assert len(rows) == B.booking_current_state(spark, tables).count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    held = [(r["score"], r["label"]) for r in rows if r["held_out"]]
    assert held and all(r["held_out"] == (r["locator"][-1] in "05") for r in rows)
    assert sum(y for _, y in held) >= 50 and _auc(held) >= 0.62


def test_review_model_quality(spark, data_dir):
    rows = J.review_score_model(spark, f"{data_dir}/sf0.1").collect()
    held = [r for r in rows if r["held_out"]]
    assert all(0.0 <= r["predicted"] <= 10.0 for r in rows)
    mae = sum(abs(r["predicted"] - r["rating"]) for r in held) / len(held)
    assert len(held) >= 200 and mae <= 1.5
