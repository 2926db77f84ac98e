"""Audience and customer jobs against their reference SQL, and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylytics.jobs import audience as J
from staylytics.operators.components import bipartite_components
from staylytics.plans import audience as P
from staylytics.sinks.csv import read_export_csv, write_export_csv
from tests.oracle import assert_same

CASES = [
    ("audience_export", J.audience_export, J.AUDIENCE_EXPORT_SQL),
    ("audience_export_distinct", J.audience_export_distinct, J.AUDIENCE_EXPORT_DISTINCT_SQL),
    ("affinity_pack", J.affinity_pack, J.AFFINITY_PACK_SQL),
    ("consent_coverage", J.consent_coverage, J.CONSENT_COVERAGE_SQL),
    ("consent_unknown_ids", J.consent_unknown_ids, J.CONSENT_UNKNOWN_IDS_SQL),
    ("audience_segment_counts", J.audience_segment_counts, J.AUDIENCE_SEGMENT_COUNTS_SQL),
    ("affinity_hotel_reach", J.affinity_hotel_reach, J.AFFINITY_HOTEL_REACH_SQL),
    ("customer_web_activity", J.customer_web_activity, J.CUSTOMER_WEB_ACTIVITY_SQL),
    ("customer_profile", J.customer_profile, J.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_export_csv_writes_null_and_empty_alike(spark, scratch_dir):
    df = spark.createDataFrame([(1, "", None)], "id long, a string, b string")
    write_export_csv(df, f"{scratch_dir}/out")
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(f"{scratch_dir}/out/part-*.csv")))
    lines = text.splitlines()
    assert set(lines) == {"id;a;b", "1;;"} and lines.count("1;;") == 1


def test_consent_listed_twice_gives_two_rows(spark):
    snap = spark.createDataFrame([(1, "d", "a", None, "", "d4", "x")],
                                 "customer_id long, partition_date string, dem_hotel_affinity_1 string, "
                                 "dem_hotel_affinity_2 string, dem_hotel_affinity_3 string, dem_hotel_affinity_4 string, "
                                 "dem_hotel_affinity_5 string")
    consent = spark.createDataFrame([(1,), (1,), (9,)], "customer_id long")
    rows = P.audience_export(snap, consent, "d").collect()
    assert len(rows) == 2 and rows[0]["hotel_affinities_2_5"] == "*||d4|x"
    assert P.audience_export(snap, consent, "d", dedupe=True).count() == 1


def test_export_for_a_delivered_list(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/consent_ids.parquet").write.csv(f"{scratch_dir}/consent")
    assert_same(J.audience_export_for_list(spark, sf001, f"{scratch_dir}/consent"), sf001, J.AUDIENCE_EXPORT_SQL)


def test_snapshot_changes_by_hand(spark):
    rows = [(1, "a", 0.0, None), (1, "b", -0.0, None), (2, "a", 1.5, "x"), (2, "b", 1.5, "x"), (3, "a", None, "x"), (3, "b", 2.0, None),
            (4, "a", 1.0, "x"), (5, "b", 1.0, "x")]
    snap = spark.createDataFrame(rows, "customer_id long, partition_date string, spend double, tier string")
    assert sorted(map(tuple, P.snapshot_changes(snap, "a", "b").collect())) == [
        (1, "changed", 1), (2, "same", 0), (3, "changed", 2), (4, "removed", 0), (5, "added", 0)]


def test_history_versions_and_reapply(spark, scratch_dir):
    def day(rows):
        return spark.createDataFrame(rows, "customer_id long, rwd_tier string, rwd_points long, clc_stage string, "
                                           "con_email_optin int, con_phone_optin int")
    d1 = day([(1, "GOLD", 10, "a", 1, 0), (2, "BLUE", 1, "b", None, None)])
    d2 = day([(1, "GOLD", 10, "a", 1, 0), (3, "BLUE", 5, "c", 0, 0)])
    d3 = day([(1, "PLATINUM", 10, "a", 1, 0), (2, "BLUE", 1, "b", None, None)])
    days = {"2024-01-01": d1, "2024-01-02": d2, "2024-01-03": d3}
    for date in ("2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03", "2024-01-01"):
        P.store_snapshots(days[date].withColumn("partition_date", F.lit(date)), f"{scratch_dir}/history")
    # A merge that was stopped leaves a part without a step.
    d1.selectExpr("*", "'2024-01-04' AS valid_from", "'x' AS valid_to", "true AS is_current").write.partitionBy(
        "is_current").parquet(f"{scratch_dir}/history/versions/part=stopped")
    h = P.stored_history(spark, f"{scratch_dir}/history")
    got = sorted((r["customer_id"], r["valid_from"], r["valid_to"], r["is_current"], r["rwd_tier"]) for r in h.collect())
    assert got == [
        (1, "2024-01-01", "2024-01-03", False, "GOLD"),
        (1, "2024-01-03", None, True, "PLATINUM"),
        (2, "2024-01-01", "2024-01-02", False, "BLUE"),
        (2, "2024-01-03", None, True, "BLUE"),
        (3, "2024-01-02", "2024-01-03", False, "BLUE"),
    ]


def test_components_brute_force(spark):
    edges = [("a", 5), ("b", 5), ("b", 3), ("c", 9), ("d", 9), ("d", 7), ("e", 7), ("f", 1)]
    df = spark.createDataFrame(edges, "cookie string, customer long")
    cookies, customers = bipartite_components(df, "cookie", "customer")
    got = dict(cookies.collect())
    # Brute force: union-find over the same edges.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c, u in edges:
        parent[find(("c", c))] = find(("u", u))
    groups = {}
    for c, u in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    for c, _ in edges:
        assert got[c] == min(groups[find(("c", c))])
    assert dict(customers.collect())[7] == 3 or dict(customers.collect())[7] == 7
    assert dict(customers.collect())[9] == 7 and dict(customers.collect())[3] == 3


def test_identity_graph_counts(spark, sf0001):
    g = J.customer_identity_graph(spark, sf0001)
    rows = g.collect()
    assert len({(r["node_type"], r["node_id"]) for r in rows}) == len(rows)
    for r in rows:
        if r["node_type"] == "customer":
            assert int(r["node_id"]) >= r["group_id"]


def test_repeated_consent_ids_give_their_copies(spark):
    from staylytics.operators.relational import repeat_rows

    df = spark.createDataFrame([(1, 5), (2, 23), (3, 1)], "k long, c long")
    got = repeat_rows(df, "c", at_once=4).groupBy("k").count().collect()
    assert dict((r["k"], r["count"]) for r in got) == {1: 5, 2: 23, 3: 1}


def test_export_reads_back_unchanged(spark, scratch_dir):
    texts = [None, "", " a ", "  ", "a;b", 'say "x"', '"', '""', "a\nb", "a\r\nb", "\r", "\\", "a\\", "é😀", "\t", "null", "#c", ' "', ";\n\"q\""]
    rows = [(i, text, i / 3 * 10.0 ** (i * 7 - 60), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, a string, d double, b string")
    for _ in range(2):  # a second write replaces the first
        write_export_csv(df, f"{scratch_dir}/out")
        back = sorted(map(tuple, read_export_csv(spark, f"{scratch_dir}/out", df.schema).collect()))
        assert back == [(i, a or None, d, b or None) for i, a, d, b in rows]


def test_written_export_for_a_delivered_consent_list(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/consent_ids.parquet").write.csv(f"{scratch_dir}/consent", header=False)
    written = J.write_audience_export(spark, sf0001, f"{scratch_dir}/consent", f"{scratch_dir}/export")
    assert_same(written, sf0001, J.AUDIENCE_EXPORT_WRITE_SQL)


def test_profile_reaches_a_customer_by_number_text_and_booking(spark):
    customers = spark.createDataFrame([(7, "d", "GOLD", "new"), (8, "d", None, None), (9, "other", "x", "y")],
                                      "customer_id long, partition_date string, rwd_tier string, clc_stage string")
    bookings = spark.createDataFrame([("L1", " 007 ", "R", 10.5), ("L2", "7", "C", 1.0), ("L3", "7\n", "R", 1.0), ("L4", "+7", "R", 1.0), ("L5", "9" * 30, "R", 1.0)],
                                     "locator string, customer_id string, status string, net_amount double")
    hits = spark.createDataFrame([("7", "s", 1), ("07", "s", 3), ("7 ", "", 2), (None, "s", 9), ("x7", "s", 9)],
                                 "customer_ref string, session_id string, hit_time int")
    calls = spark.createDataFrame([("L2", 1), ("L2", 1), ("L1", 1), ("L1", 2), ("L9", 3)], "locator string, callid int")
    consent = spark.createDataFrame([(8,), (8,)], "customer_id long")
    found = sorted(map(tuple, P.customer_profile(customers, consent, bookings, hits, calls, "d").collect()))
    assert [tuple(float(v) if i == 6 else v for i, v in enumerate(row)) for row in found] == [
        (7, "GOLD", "new", 0, 1, 1, 10.5, 3, 1, 3, 2), (8, None, None, 1, 0, 0, 0.0, 0, 0, None, 0)]
