"""Call-centre jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.calls import CALL_FIELDS
from staylytics.jobs.bookings import booking_current_state
from staylytics.plans import calls as P
from staylytics.sources.tables import read_table
from staylytics.workspace import run_folder


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_lines")


def call_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every landed call line with its 89 typed fields (Hive text semantics)."""
    return P.parse_call_lines(_lines(spark, root))


def _segments(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    return P.segments(call_line_parse(spark, root), fields)


def call_segment_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per segment key: the earliest landed copy and the number of copies."""
    return P.segment_dedupe(call_line_parse(spark, root))


def call_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Segments, calls, answered segments, talk and queue time per UTC hour."""
    return P.hourly_volume(_segments(spark, root, ["talktime", "queuetime"]))


def agent_handle_time(spark: SparkSession, root: str) -> DataFrame:
    """Answered segments, talk, hold, after-call work and handle time per agent."""
    return P.agent_handle_time(_segments(spark, root, ["anslogin", "talktime", "origholdtime", "acwtime"]))


def vdn_abandon_rate(spark: SparkSession, root: str) -> DataFrame:
    """Segments, unanswered segments and abandon rate per dialled service number."""
    return P.vdn_abandon_rate(_segments(spark, root, ["dispvdn", "talktime", "anslogin", "ringtime"]))


def call_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 segment duration per service number."""
    return P.duration_percentiles(_segments(spark, root, ["dispvdn", "duration"]))


def call_transfer_chains(spark: SparkSession, root: str) -> DataFrame:
    """Segments, time span, total duration and distinct agents per call id."""
    return P.transfer_chains(_segments(spark, root, ["segstop_utc", "duration", "anslogin"]))


def call_late_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: lines that belong to an earlier hour than their file."""
    return P.late_segments(call_line_parse(spark, root))


def call_redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once, with deliveries and line counts."""
    return P.redelivery_audit(_lines(spark, root))


def call_new_segments(spark: SparkSession, root: str, run_id: str = "2024-06-10_12") -> DataFrame:
    """Segments of one landing hour whose key no earlier hour landed."""
    return P.new_segments(call_line_parse(spark, root), run_id)


def call_segment_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed call lines into a segment table partitioned by hour of the call, and return the table.

    A segment that an earlier landing hour delivered is not inserted again."""
    folder = run_folder(spark, "call-segments")
    P.ingest_calls(_lines(spark, root), folder)
    return P.read_segment_table(spark, folder)


def call_booking_link(spark: SparkSession, root: str) -> DataFrame:
    """Call segments linked to bookings by the locator in the call's user data."""
    return P.booking_link(_segments(spark, root, ["asai_uui", "talktime"]), booking_current_state(spark, root))


# --- reference SQL -----------------------------------------------------------


def _duck_field(i: int, name: str, ftype) -> str:
    raw = f"nullif(parts[{i + 1}], '\\N')"
    if isinstance(ftype, tuple):
        return f"rtrim(substr({raw}, 1, {ftype[1]})) AS {name}"
    dtype = {"int": "INTEGER", "smallint": "SMALLINT"}[ftype]
    return f"TRY_CAST({raw} AS {dtype}) AS {name}"


# Landed call lines split and typed, as a DuckDB common table expression.
CALL_PARSE_CTE = (
    "parsed AS (SELECT landing_hour, file_name, line_no, "
    + ", ".join(_duck_field(i, n, t) for i, (n, t) in enumerate(CALL_FIELDS))
    + " FROM (SELECT *, string_split(line, '|') AS parts FROM call_lines))"
)

# Earliest landed copy of each segment key.
SEGMENTS_CTE = CALL_PARSE_CTE + """,
seg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY segstart_utc, callid ORDER BY landing_hour, file_name, line_no) AS rn,
      count(*) OVER (PARTITION BY segstart_utc, callid) AS copies
    FROM parsed WHERE segstart_utc IS NOT NULL AND callid IS NOT NULL) WHERE rn = 1)
"""

CALL_LINE_PARSE_SQL = "WITH " + CALL_PARSE_CTE + " SELECT * FROM parsed"

CALL_SEGMENT_DEDUPE_SQL = "WITH " + SEGMENTS_CTE + """
SELECT segstart_utc, callid, landing_hour, file_name, line_no, copies, ucid, segment, duration, talktime, anslogin, dispvdn FROM seg
"""

CALL_HOURLY_VOLUME_SQL = "WITH " + SEGMENTS_CTE + """
SELECT substr(segstart_utc, 1, 13) AS hour, count(*) AS segments, count(DISTINCT callid) AS calls,
  count(CASE WHEN talktime > 0 THEN 1 END) AS answered, coalesce(sum(talktime), 0)::BIGINT AS talk_seconds,
  avg(queuetime) AS avg_queue_seconds
FROM seg GROUP BY 1
"""

AGENT_HANDLE_TIME_SQL = "WITH " + SEGMENTS_CTE + """
SELECT anslogin, count(*) AS segments, coalesce(sum(talktime), 0)::BIGINT AS talk_seconds,
  coalesce(sum(origholdtime), 0)::BIGINT AS hold_seconds, coalesce(sum(acwtime), 0)::BIGINT AS acw_seconds,
  (coalesce(sum(talktime), 0) + coalesce(sum(origholdtime), 0) + coalesce(sum(acwtime), 0)) / count(*) AS avg_handle_seconds
FROM seg WHERE coalesce(anslogin, '') <> '' GROUP BY anslogin
"""

VDN_ABANDON_RATE_SQL = "WITH " + SEGMENTS_CTE + """
SELECT dispvdn, count(*) AS segments,
  count(CASE WHEN talktime = 0 AND coalesce(anslogin, '') = '' THEN 1 END) AS unanswered,
  count(CASE WHEN talktime = 0 AND coalesce(anslogin, '') = '' THEN 1 END) / count(*) AS abandon_rate,
  avg(ringtime) AS avg_ring_seconds
FROM seg GROUP BY dispvdn
"""

CALL_TRANSFER_CHAINS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT callid, count(*) AS segments, min(segstart_utc) AS first_start, max(segstop_utc) AS last_stop,
  sum(duration)::BIGINT AS total_duration, count(DISTINCT CASE WHEN anslogin <> '' THEN anslogin END) AS agents,
  CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS transferred
FROM seg GROUP BY callid
"""

CALL_LATE_SEGMENTS_SQL = "WITH " + CALL_PARSE_CTE + """,
f AS (SELECT landing_hour,
  regexp_full_match(coalesce(segstop_utc, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(segstop_utc AS TIMESTAMP) IS NOT NULL AS ok,
  substr(segstop_utc, 1, 13) AS h
  FROM parsed)
SELECT landing_hour, count(*) AS lines,
  count(CASE WHEN ok AND h < replace(landing_hour, '_', ' ') THEN 1 END) AS late,
  count(*) - count(CASE WHEN ok AND h < replace(landing_hour, '_', ' ') THEN 1 END) - count(CASE WHEN NOT ok THEN 1 END) AS on_time,
  count(CASE WHEN NOT ok THEN 1 END) AS unparsed
FROM f GROUP BY landing_hour
"""

CALL_REDELIVERY_AUDIT_SQL = """
SELECT file_name, count(DISTINCT landing_hour) AS deliveries, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
  min(landing_hour) AS first_landing, max(landing_hour) AS last_landing
FROM call_lines GROUP BY file_name HAVING count(DISTINCT landing_hour) > 1
"""

CALL_NEW_SEGMENTS_SQL = "WITH " + CALL_PARSE_CTE + """
SELECT b.landing_hour, b.file_name, b.line_no, b.callid, b.segstart_utc, b.duration, b.anslogin
FROM parsed b
WHERE b.landing_hour = '2024-06-10_12'
  AND NOT EXISTS (SELECT 1 FROM parsed s WHERE s.landing_hour < '2024-06-10_12'
                  AND s.segstart_utc = b.segstart_utc AND s.callid = b.callid)
"""
