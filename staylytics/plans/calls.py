"""Call centre: landed segment lines -> typed segments -> one row per segment
key -> volume, agent, service-number and call-chain views; and the
rerunnable hourly load into a time-partitioned segment table.

The key of a segment is (segstart_utc, callid).  Files are redelivered and
land late, so analytics use one copy per key: the earliest landed one, picked
by a hash aggregation on the key (``min_by`` over the landing position) that
combines map-side and never sorts a whole key group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.calls import CALL_FIELDS, hour_of, time_partitions, valid_segment_time
from staylytics.functions.text import not_blank
from staylytics.operators.relational import latest_by, new_rows, sized_broadcast
from staylytics.sinks.tables import append_partitioned
from staylytics.sources.delimited import parse_delimited

POSITION = ["landing_hour", "file_name", "line_no"]
KEY = ["segstart_utc", "callid"]
PARTITIONS = ["year", "month", "day", "hour"]

DEDUPE_FIELDS = ["ucid", "segment", "duration", "talktime", "anslogin", "dispvdn"]

# A booking locator carried in the call's user data: 'LOC=' and 12 digits.
LOCATOR_IN_UUI = r"LOC=([0-9]{12})"


def parse_call_lines(lines: DataFrame) -> DataFrame:
    """Landing position plus the 89 typed fields of each landed line."""
    return parse_delimited(lines, CALL_FIELDS, "line", "|", keep=POSITION)


def segments(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per segment key with a non-NULL key: the earliest landed copy's
    position and ``fields``, plus how many parsed rows share the key."""
    keyed = parsed.where(F.col("segstart_utc").isNotNull() & F.col("callid").isNotNull())
    pick = F.min_by(F.struct(*[F.col(c) for c in [*POSITION, *fields]]), F.struct(*[F.col(c) for c in POSITION]))
    agg = keyed.groupBy(*KEY).agg(pick.alias("_v"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in [*POSITION, *fields]], "copies")


def segment_dedupe(parsed: DataFrame) -> DataFrame:
    s = segments(parsed, DEDUPE_FIELDS)
    return s.select(*KEY, *POSITION, "copies", *DEDUPE_FIELDS)


def hourly_volume(seg: DataFrame) -> DataFrame:
    return seg.groupBy(hour_of("segstart_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("callid").alias("calls"),
        F.count(F.when(F.col("talktime") > 0, 1)).alias("answered"),
        F.coalesce(F.sum("talktime"), F.lit(0)).cast("long").alias("talk_seconds"),
        F.avg("queuetime").alias("avg_queue_seconds"),
    )


def agent_handle_time(seg: DataFrame) -> DataFrame:
    g = seg.where(not_blank("anslogin")).groupBy("anslogin").agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum("talktime"), F.lit(0)).cast("long").alias("talk_seconds"),
        F.coalesce(F.sum("origholdtime"), F.lit(0)).cast("long").alias("hold_seconds"),
        F.coalesce(F.sum("acwtime"), F.lit(0)).cast("long").alias("acw_seconds"),
    )
    return g.withColumn("avg_handle_seconds",
                        (F.col("talk_seconds") + F.col("hold_seconds") + F.col("acw_seconds")) / F.col("segments"))


def vdn_abandon_rate(seg: DataFrame) -> DataFrame:
    unanswered = (F.col("talktime") == 0) & ~not_blank("anslogin")
    g = seg.groupBy("dispvdn").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count(F.when(unanswered, 1)).alias("unanswered"),
        F.avg("ringtime").alias("avg_ring_seconds"),
    )
    return g.select("dispvdn", "segments", "unanswered", (F.col("unanswered") / F.col("segments")).alias("abandon_rate"),
                    "avg_ring_seconds")


def duration_percentiles(seg: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of segment duration per service number.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most n / accuracy) and merges summaries map-side."""
    g = seg.where(F.col("duration").isNotNull()).groupBy("dispvdn").agg(
        F.count(F.lit(1)).alias("segments"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("dispvdn", "segments", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def transfer_chains(seg: DataFrame) -> DataFrame:
    g = seg.groupBy("callid").agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("segstart_utc").alias("first_start"),
        F.max("segstop_utc").alias("last_stop"),
        F.sum("duration").cast("long").alias("total_duration"),
        F.countDistinct(F.when(not_blank("anslogin"), F.col("anslogin"))).alias("agents"),
    )
    return g.withColumn("transferred", F.when(F.col("segments") > 1, 1).otherwise(0))


def late_segments(parsed: DataFrame) -> DataFrame:
    """Per landing hour: lines, lines of an earlier hour, on-time and unparsed lines."""
    landing = F.replace(F.col("landing_hour"), F.lit("_"), F.lit(" "))
    ok = valid_segment_time("segstop_utc")
    late = ok & (hour_of("segstop_utc") < landing)
    g = parsed.groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("unparsed"),
    )
    return g.select("landing_hour", "lines", "late", (F.col("lines") - F.col("late") - F.col("unparsed")).alias("on_time"),
                    "unparsed")


def redelivery_audit(lines: DataFrame) -> DataFrame:
    """Files delivered under more than one landing hour."""
    g = lines.groupBy("file_name").agg(
        F.countDistinct("landing_hour").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line").alias("distinct_lines"),
        F.min("landing_hour").alias("first_landing"),
        F.max("landing_hour").alias("last_landing"),
    )
    return g.where(F.col("deliveries") > 1)


def new_segments(parsed: DataFrame, run_id: str) -> DataFrame:
    """Rows landed in ``run_id`` whose key is not among rows landed earlier;
    a NULL key part never matches, and copies inside the hour all stay."""
    batch = parsed.where(F.col("landing_hour") == F.lit(run_id))
    landed = sized_broadcast(batch.select(*KEY).distinct())
    # Earlier rows are first reduced to the hour's keys, so the history is read but not shuffled.
    stored = parsed.where(F.col("landing_hour") < F.lit(run_id)).select(*KEY).join(landed, KEY, "left_semi")
    return new_rows(batch, stored, KEY).select(*POSITION, "callid", "segstart_utc", "duration", "anslogin")


def booking_references(seg: DataFrame) -> DataFrame:
    """Segments whose user data carries a booking locator, with the ``locator``."""
    loc = F.regexp_extract(F.col("asai_uui"), LOCATOR_IN_UUI, 1)
    return seg.withColumn("locator", F.when(loc != F.lit(""), loc)).where(F.col("locator").isNotNull())


def booking_link(seg: DataFrame, current_bookings: DataFrame) -> DataFrame:
    """Segments that carry a booking locator, per locator, with the booking's hotel."""
    g = booking_references(seg).groupBy("locator").agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("callid").alias("calls"),
        F.coalesce(F.sum("talktime"), F.lit(0)).cast("long").alias("talk_seconds"),
    )
    b = current_bookings.select("locator", "hotel_id", F.lit(1).alias("_found"))
    j = g.join(b, "locator", "left")
    return j.select("locator", "segments", "calls", "talk_seconds",
                    F.coalesce("_found", F.lit(0)).alias("booking_found"), "hotel_id")


def first_landings(parsed: DataFrame) -> DataFrame:
    """The rows that stay when several landing hours are inserted one after another.

    A key's copies of its first hour all stay, later ones do not; a NULL key
    part never matches, so such rows stay too."""
    first = parsed.groupBy(*[F.col(k).alias(f"_first_{k}") for k in KEY]).agg(F.min("landing_hour").alias("_first_hour"))
    same_key = [F.col(k) == F.col(f"_first_{k}") for k in KEY]
    return parsed.join(first, [*same_key, F.col("landing_hour") > F.col("_first_hour")], "left_anti")


def rows_to_insert(lines: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The segments of landed lines that the segment table ``target`` lacks, with their partitions.

    The lines may span any number of landing hours; see ``first_landings``.
    They are parsed and given their year/month/day/hour partitions from the
    UTC segment start.  Partitions are a function of the key, so only the
    batch's own partitions can hold a match: the stored keys are first reduced
    to those partitions by a join, then anti-joined.  The first load has no
    target."""
    batch = first_landings(parse_call_lines(lines)).drop(*POSITION).withColumns(time_partitions("segstart_utc"))
    if target is not None:
        hours = batch.select(*[F.col(p).alias(f"_{p}") for p in PARTITIONS]).distinct()
        same_hour = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in PARTITIONS]
        stored = target.select(*KEY, *PARTITIONS).join(hours, same_hour, "left_semi").select(*KEY)
        batch = new_rows(batch, stored, KEY)
    return batch


def ingest_calls(lines: DataFrame, target_path: str, target: DataFrame | None = None) -> None:
    """Insert-if-absent of landed lines into the segment table at ``target_path``, read as ``target`` if it exists.

    New rows are appended to their partitions.  One writer at a time is assumed."""
    append_partitioned(rows_to_insert(lines, target), target_path, PARTITIONS)


def segment_table_schema() -> "StructType":
    """Schema of the stored segment table: the 89 typed fields and the four
    text partitions (given explicitly so '05' is not read back as 5)."""
    from pyspark.sql.types import IntegerType, ShortType, StringType, StructField, StructType

    kinds = {"int": IntegerType(), "smallint": ShortType()}
    fields = [StructField(n, kinds.get(t, StringType()) if isinstance(t, str) else StringType()) for n, t in CALL_FIELDS]
    return StructType(fields + [StructField(p, StringType()) for p in PARTITIONS])


def read_segment_table(spark, path: str) -> DataFrame:
    return spark.read.schema(segment_table_schema()).parquet(path)
