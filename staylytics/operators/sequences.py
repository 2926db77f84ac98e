"""Ordered-sequence operators that stay safe when one key is huge.

A window partitioned by a visitor or session alone would send every row of
a hot key (a bot cookie, a runaway tag session) to one task.  These
operators first reduce rows to distinct instants, then order only inside
(key, time bucket) groups, whose size is bounded by how many distinct
instants fit in one bucket, and carry state between buckets with a window
over one row per (key, bucket), whose count is bounded by the time span,
not by the data volume.  Sessions by gap need no order inside a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.time import micros_between

EPOCH_TEXT = "1970-01-01 00:00:00"


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (zone-free)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return micros_between(F.lit(EPOCH_TEXT), c)


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``_session_start`` (microseconds) to every row: rows of one key
    ordered by time start a new session when more than ``gap_seconds`` after
    the key's previous row; rows at the same instant share a session.  Rows
    without a key or time are left out.

    Rows in one bucket as long as the gap always share a session, so only the
    first and last instant of each bucket are compared."""
    gap = gap_seconds * 1_000_000
    rows = df.withColumn("_t", micros(ts)).withColumn("_b", F.col("_t") - F.pmod("_t", F.lit(gap)))
    buckets = rows.groupBy(key, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    pause = F.col("_first") - F.lag("_last").over(by_bucket)
    starts = buckets.withColumn("_start", F.when(pause.isNull() | (pause > gap), F.col("_first")))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = starts.select(key, "_b", F.max("_start").over(so_far).alias("_session_start"))
    return rows.join(labelled, [key, "_b"], "inner").drop("_t", "_b")


def consecutive_pairs(df: DataFrame, keys: Sequence[str], ts: str, value: str, bucket_seconds: int = 3600) -> DataFrame:
    """(keys, from value, to value, n) for consecutive rows within each key,
    ordered by time and then value ascending with NULL first; repeated rows
    stay separate rows.  Returns one row per distinct pair per key with its count."""
    keys = list(keys)
    width = bucket_seconds * 1_000_000
    # Distinct (time, value) instants with their multiplicity.
    inst = df.groupBy(*keys, F.col(ts).alias("_ts"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_b", F.floor(micros("_ts") / F.lit(width)).cast("long"))
    order = [F.col("_ts").asc(), F.col("_v").asc_nulls_first()]
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = inst.withColumn("_prev", F.lag("_v").over(in_bucket)) \
        .withColumn("_first", F.row_number().over(in_bucket) == 1)
    last = inst.groupBy(*keys, "_b").agg(F.max(F.struct("_ts", "_v")).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*keys, "_b", F.lag("_last").over(by_bucket).alias("_pl"))
    joined = local.join(carry, [*keys, "_b"], "left")
    # Transition into each distinct instant from its predecessor.
    has_pred = ~F.col("_first") | F.col("_pl").isNotNull()
    pred_v = F.when(F.col("_first"), F.col("_pl._v")).otherwise(F.col("_prev"))
    into = joined.where(has_pred).select(*keys, pred_v.alias("from_value"), F.col("_v").alias("to_value"),
                                         F.lit(1).cast("long").alias("n"))
    # Repeated rows of one instant follow each other.
    repeats = inst.where(F.col("_n") > 1).select(*keys, F.col("_v").alias("from_value"), F.col("_v").alias("to_value"),
                                                 (F.col("_n") - 1).cast("long").alias("n"))
    return into.unionByName(repeats)


def latest_before(moments: DataFrame, events: DataFrame, key: str, ts: str, value: str, bucket_seconds: int = 3600) -> DataFrame:
    """(key, ts, value) for each distinct moment: the value of the key's latest event at or before it.

    Of several events at one time the greatest value counts; a moment before
    the key's first event has none.  Events with a NULL value are ignored."""
    told = events.where(F.col(value).isNotNull()).select(key, ts, F.col(value).alias("_v"), F.lit(False).alias("_asked"))
    asked = moments.select(key, ts, F.lit(None).cast("string").alias("_v"), F.lit(True).alias("_asked"))
    inst = told.unionByName(asked).groupBy(key, ts).agg(F.max("_v").alias("_v"), F.max("_asked").alias("_asked")) \
        .withColumn("_b", F.floor(micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = inst.withColumn("_last", F.last("_v", ignorenulls=True).over(in_bucket)).where("_asked")
    ends = inst.where("_v IS NOT NULL").groupBy(key, "_b").agg(F.max_by("_v", ts).alias("_end"))
    by_bucket = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = local.select(key, "_b").distinct().join(ends, [key, "_b"], "full_outer") \
        .withColumn("_carry", F.last("_end", ignorenulls=True).over(by_bucket)).select(key, "_b", "_carry")
    return local.join(carried, [key, "_b"], "left").select(key, ts, F.coalesce("_last", "_carry").alias(value))
