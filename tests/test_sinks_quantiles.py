"""Daily report folders, landing-hour scans and approximate quantiles."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from staylytics.jobs import bookings as B
from staylytics.jobs import calls as C
from staylytics.operators.relational import derive_fields
from staylytics.sinks.csv import write_daily_csv
from staylytics.sinks.tables import staging_view
from staylytics.sources.landing import scan_landing_hour


def _text(folder):
    return "".join(open(f).read() for f in sorted(glob.glob(os.path.join(folder, "*.csv"))))


def test_rerun_replaces_only_its_days(spark, scratch_dir):
    root = f"{scratch_dir}/report"
    first = spark.createDataFrame([("2024-06-01", "a", 1), ("2024-06-02", "b", 2)], "partition_date string, k string, n long")
    write_daily_csv(first, root, ["2024-06-01", "2024-06-02"])
    # Rerun of 06-02 only, which now has no rows; 06-01 must stay.
    empty = first.where(F.lit(False))
    write_daily_csv(empty, root, ["2024-06-02"])
    assert "a,1" in _text(f"{root}/partition_date=2024-06-01")
    assert "b,2" not in _text(f"{root}/partition_date=2024-06-02")
    rerun = spark.createDataFrame([("2024-06-02", "c", 3)], "partition_date string, k string, n long")
    write_daily_csv(rerun, root, ["2024-06-02"])
    assert "c,3" in _text(f"{root}/partition_date=2024-06-02")
    assert "a,1" in _text(f"{root}/partition_date=2024-06-01")


def test_missing_landing_hour_is_empty(spark, scratch_dir):
    schema = "landing_hour string, file_name string, line_no int, doc string"
    spark.createDataFrame([("2024-06-05_13", "f", 1, "{}")], schema).write.parquet(f"{scratch_dir}/land/2024-06-05_13")
    pattern = scratch_dir + "/land/{hour}"
    got = scan_landing_hour(spark, pattern, "2024-06-05_13", spark.read.parquet, spark.createDataFrame([], schema).schema)
    assert got.count() == 1
    none = scan_landing_hour(spark, pattern, "2024-07-15_00", spark.read.parquet, spark.createDataFrame([], schema).schema)
    assert none.count() == 0 and none.columns == ["landing_hour", "file_name", "line_no", "doc"]


def _check_ranks(values_by_key, got, qs):
    for key, qvals in got.items():
        vals = sorted(values_by_key[key])
        n = len(vals)
        tol = max(1, 0.01 * n)
        for q, v in zip(qs, qvals):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (key, q, v)


def test_duration_percentiles_within_rank_bound(spark, sf001):
    got = {r["dispvdn"]: (r["p50"], r["p90"], r["p99"]) for r in C.call_duration_percentiles(spark, sf001).collect()}
    seg = C.call_segment_dedupe(spark, sf001).where(F.col("duration").isNotNull())
    values = {}
    for r in seg.select("dispvdn", "duration").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    _check_ranks(values, got, [0.5, 0.9, 0.99])


def test_amount_quartiles_within_rank_bound(spark, sf001):
    got = {r["hotel_id"]: (r["q25"], r["q50"], r["q75"]) for r in B.approx_booking_amount_quantiles(spark, sf001).collect()}
    st = B.booking_current_state(spark, sf001).where((F.col("status") == "R") & F.col("net_amount").isNotNull())
    values = {}
    for r in st.select("hotel_id", "net_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    _check_ranks(values, got, [0.25, 0.5, 0.75])


def test_staging_view_lasts_for_the_load(spark):
    with staging_view(spark.range(3), "landed_ids") as name:
        assert spark.sql(f"SELECT sum(id) FROM {name}").first()[0] == 3
    assert not spark.catalog.tableExists("landed_ids")


def test_derived_fields_are_null_where_an_input_is(spark):
    stays = spark.createDataFrame([(2, 3), (None, 4)], "rooms int, nights int")
    derived = derive_fields(stays, {"room_nights": "rooms * nights", "twice": F.col("nights") * 2})
    assert sorted(map(tuple, derived.select("room_nights", "twice").collect()), key=str) == [(6, 6), (None, 8)]
