"""Code dictionary, advertising report and review jobs against reference SQL."""

from __future__ import annotations

import glob
import os

import pytest

from staylytics.jobs import codes as C
from staylytics.jobs import feeds as J
from staylytics.plans import codes as PC
from staylytics.plans import feeds as P
from tests.oracle import assert_same

CASES = [
    ("code_dictionary_refresh", C.code_dictionary_refresh, C.CODE_DICTIONARY_REFRESH_SQL),
    ("code_translation_pairs", C.code_translation_pairs, C.CODE_TRANSLATION_PAIRS_SQL),
    ("code_dictionary_gaps", C.code_dictionary_gaps, C.CODE_DICTIONARY_GAPS_SQL),
    ("ad_report_table", J.ad_report_table, J.AD_REPORT_TABLE_SQL),
    ("review_records", J.review_records, J.REVIEW_RECORDS_SQL),
    ("review_period_filter", J.review_period_filter, J.REVIEW_PERIOD_FILTER_SQL),
    ("review_rating_by_property", J.review_rating_by_property, J.REVIEW_RATING_BY_PROPERTY_SQL),
    ("review_preview", J.review_preview, J.REVIEW_PREVIEW_SQL),
    ("ad_campaign_daily_metrics", J.ad_campaign_daily_metrics, J.AD_CAMPAIGN_DAILY_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_report_cells_by_header_position(spark):
    docs = spark.createDataFrame([
        (1, "d", '{"reportData": {"columnHeaders": ["cost", "date", "clicks"], "rows": [[2.50, "2024-06-01", 80400], [1]]}}'),
        (2, "d", '{"reportData": {"columnHeaders": ["date"], "rows": []}}'),
    ], "report_id long, report_date string, doc string")
    rows = P.report_rows(docs).orderBy("row_index").collect()
    assert [(r["row_index"], r["date"], r["cost"], r["clicks"], r["campaign"]) for r in rows] == [
        (0, "2024-06-01", "2.5", "80400", None), (1, None, "1", None, None)]


def test_report_csv_follows_each_header(spark, scratch_dir):
    docs = spark.createDataFrame([
        (7, "d", '{"reportData": {"columnHeaders": ["cost", "date"], "rows": [[2.50, "a,b"], [1, null]]}}'),
    ], "report_id long, report_date string, doc string")
    P.write_reports(docs, f"{scratch_dir}/r")
    files = glob.glob(os.path.join(scratch_dir, "r", "report_id=7", "*.txt"))
    text = "".join(open(f).read() for f in files)
    assert text.splitlines() == ["cost,date", '2.5,"a,b"', "1,"]


def test_refreshed_dictionary_is_replaced_whole_while_it_is_read(spark, scratch_dir):
    texts = spark.createDataFrame([
        ("ERRORS", "E1", "S", "uno   "), ("ERRORS", "E1", "E", "one"), ("ERRORS", "E2", "S", "dos"),
        ("ERRORS", "E3", "S", "a"), ("ERRORS", "E3", "S", "b"), ("ERRORS", "E3", "E", "x" * 120),
        ("WARNINGS", "E1", "E", "other table"), ("WARNINGS", "E1", "S", "otra"), ("ERRORS", "E1", "e", "lower case mark")],
        "code_table string, code string, lang string, description string")
    PC.refresh_code_dictionary(spark, texts, "ERRORS", "code_dictionary_test", scratch_dir)
    reader = spark.table("code_dictionary_test")
    old = [("E1", "uno", "one"), ("E3", "a", "x" * 100), ("E3", "b", "x" * 100)]
    assert sorted(map(tuple, reader.collect())) == old
    PC.refresh_code_dictionary(spark, texts, "WARNINGS", "code_dictionary_test", scratch_dir)
    assert sorted(map(tuple, reader.collect())) == old
    assert [tuple(r) for r in spark.table("code_dictionary_test").collect()] == [("E1", "otra", "other table")]
