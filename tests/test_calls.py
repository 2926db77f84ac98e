"""Call-centre jobs against their reference SQL, and the hourly load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylytics.jobs import calls as J
from staylytics.plans import calls as P
from tests.oracle import assert_same

CASES = [
    ("call_line_parse", J.call_line_parse, J.CALL_LINE_PARSE_SQL),
    ("call_segment_dedupe", J.call_segment_dedupe, J.CALL_SEGMENT_DEDUPE_SQL),
    ("call_hourly_volume", J.call_hourly_volume, J.CALL_HOURLY_VOLUME_SQL),
    ("agent_handle_time", J.agent_handle_time, J.AGENT_HANDLE_TIME_SQL),
    ("vdn_abandon_rate", J.vdn_abandon_rate, J.VDN_ABANDON_RATE_SQL),
    ("call_transfer_chains", J.call_transfer_chains, J.CALL_TRANSFER_CHAINS_SQL),
    ("call_late_segments", J.call_late_segments, J.CALL_LATE_SEGMENTS_SQL),
    ("call_redelivery_audit", J.call_redelivery_audit, J.CALL_REDELIVERY_AUDIT_SQL),
    ("call_new_segments", J.call_new_segments, J.CALL_NEW_SEGMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _line(callid="7", start_utc="2024-05-03 04:59:59", talk="10", anslogin="A1", extra=None):
    fields = [""] * 89
    fields[0] = callid
    fields[7] = start_utc
    fields[9] = start_utc
    fields[10] = talk
    fields[62] = anslogin
    for i, v in (extra or {}).items():
        fields[i] = v
    return "|".join(fields) + "|"


def test_hive_text_semantics(spark):
    # Field 19 is SMALLINT, field 68 CHAR(2), field 1 INT, field 17 CHAR(20).
    line = _line(extra={1: "", 18: "70000", 67: "abc", 16: "", 2: r"\N"})
    df = spark.createDataFrame([("h", "f", 1, line), ("h", "f", 2, "1|2")],
                               "landing_hour string, file_name string, line_no int, line string")
    rows = P.parse_call_lines(df).orderBy("line_no").collect()
    r = rows[0]
    assert r["acwtime"] is None and r["dispivector"] is None and r["calling_ii"] == "ab"
    assert r["ans_attrib_id"] == "" and r["ansholdtime"] is None and r["callid"] == 7
    assert rows[1]["callid"] == 1 and rows[1]["acwtime"] == 2 and rows[1]["tba"] is None


def test_rerun_adds_nothing_and_late_rows_land_by_event_time(spark, scratch_dir):
    target = f"{scratch_dir}/segments"
    batch = spark.createDataFrame(
        [("2024-05-03_05", "f", 1, _line("1", "2024-05-03 04:59:59")),
         ("2024-05-03_05", "f", 2, _line("2", "2024-05-03 05:10:00")),
         ("2024-05-03_05", "f", 3, _line("2", "2024-05-03 05:10:00")),
         ("2024-05-03_05", "f", 4, _line("", "2024-05-03 05:20:00"))],
        "landing_hour string, file_name string, line_no int, line string")
    P.ingest_calls(batch, target)
    first = P.read_segment_table(spark, target)
    assert first.count() == 4
    assert {(r["callid"], r["hour"]) for r in first.select("callid", "hour").collect()} == {(1, "04"), (2, "05"), (None, "05")}
    P.ingest_calls(batch, target, P.read_segment_table(spark, target))
    again = P.read_segment_table(spark, target)
    # Keys already stored add nothing; the NULL-key row is inserted again.
    assert again.count() == 5
    assert again.where(F.col("callid").isNull()).count() == 2


def test_one_load_of_many_hours_equals_loading_them_in_order(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(f"2024-05-03_0{h}", "f", i, _line(callid, f"2024-05-03 0{at}:00:00"))
         for i, (h, callid, at) in enumerate([(5, "1", 4), (5, "1", 4), (6, "1", 4), (6, "2", 6), (7, "2", 6), (7, "", 6), (7, "3", 4)])],
        "landing_hour string, file_name string, line_no int, line string")
    P.ingest_calls(lines, f"{scratch_dir}/once")
    for n, hour in enumerate(["2024-05-03_05", "2024-05-03_06", "2024-05-03_07"]):
        stored = P.read_segment_table(spark, f"{scratch_dir}/hourly") if n else None
        P.ingest_calls(lines.where(F.col("landing_hour") == hour), f"{scratch_dir}/hourly", stored)
    once, hourly = (sorted(map(str, P.read_segment_table(spark, f"{scratch_dir}/{t}").collect())) for t in ("once", "hourly"))
    assert once == hourly and len(once) == 5


def test_segment_load_holds_every_key(spark, sf0001):
    loaded = J.call_segment_load(spark, sf0001)
    keys = J.call_line_parse(spark, sf0001).select(*P.KEY).distinct()
    assert loaded.select(*P.KEY).distinct().count() == keys.count()
