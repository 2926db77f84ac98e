"""Customer audiences: the consenting export of one snapshot date, consent
coverage and gaps, snapshot comparison and versioned history, segment counts
and hotel-affinity reach.

The consent list can repeat ids and be as long as the snapshot.  It is always
reduced to (customer_id, copies) before it meets the snapshot, so every join
is one-to-one on the key and a heavily repeated id cannot skew a task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.text import concat_with_placeholder, not_blank, nullif_blank
from staylytics.operators.relational import consent_join, key_counts
from staylytics.sources.partitions import scan_date_partition
from staylytics.sources.tables import read_stored

KEY = "customer_id"
AFFINITIES = [f"dem_hotel_affinity_{i}" for i in range(1, 6)]
PACKED = "hotel_affinities_2_5"
# Snapshot attributes tracked by the versioned history.
TRACKED = ["rwd_tier", "rwd_points", "clc_stage", "con_email_optin", "con_phone_optin"]
# Loyalty tiers counted as gold or better.
GOLD_TIERS = ["GOLD", "PLATINUM"]


def pack_affinities(df: DataFrame) -> DataFrame:
    """Affinities 2 to 5 joined with '|', NULL as '*' and '' kept."""
    return df.withColumn(PACKED, concat_with_placeholder(*AFFINITIES[1:]))


def export_columns(snapshot_columns: Sequence[str]) -> list[str]:
    """Snapshot columns without partition_date, with the packed affinities
    right after the last affinity, then the export date."""
    cols = [c for c in snapshot_columns if c != "partition_date"]
    at = cols.index(AFFINITIES[-1]) + 1
    return cols[:at] + [PACKED] + cols[at:] + ["export_date"]


def audience_export(snapshot: DataFrame, consent: DataFrame, date: str, dedupe: bool = False) -> DataFrame:
    """Snapshot rows of ``date`` for consenting customers, packed and stamped.

    Without ``dedupe`` an id listed n times in the consent list gives n rows."""
    day = scan_date_partition(snapshot, date)
    joined = consent_join(day, consent, KEY, dedupe=dedupe)
    out = pack_affinities(joined).withColumn("export_date", F.lit(date))
    return out.select(*export_columns(snapshot.columns))


def consenting_customers(snapshot_day: DataFrame, consent: DataFrame) -> DataFrame:
    """Snapshot rows of one day whose id is in the consent list, with how many times."""
    return snapshot_day.join(key_counts(consent.select(KEY), KEY, "consent_rows"), KEY, "inner")


def consent_coverage(snapshot: DataFrame, consent: DataFrame) -> DataFrame:
    ids = consent.select(KEY).distinct().withColumn("_c", F.lit(1))
    j = snapshot.select("partition_date", KEY, "con_email_optin").join(ids, KEY, "left")
    g = j.groupBy("partition_date").agg(
        F.countDistinct(KEY).alias("customers"),
        F.countDistinct(F.when(F.col("_c") == 1, F.col(KEY))).alias("consenting"),
        F.countDistinct(F.when((F.col("_c") == 1) & (F.col("con_email_optin") == 1), F.col(KEY))).alias("email_optin"),
    )
    return g.select("partition_date", "customers", "consenting",
                    (F.col("consenting") / F.col("customers")).alias("share"), "email_optin")


def consent_unknown_ids(snapshot: DataFrame, consent: DataFrame) -> DataFrame:
    counts = key_counts(consent.select(KEY), KEY, "copies")
    return counts.join(snapshot.select(KEY), KEY, "left_anti")


def segment_counts(snapshot: DataFrame, consent: DataFrame, date: str) -> DataFrame:
    day = scan_date_partition(snapshot, date)
    pop = day.join(consent.select(KEY), KEY, "left_semi")
    return pop.groupBy("rwd_tier", "clc_stage").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("beh_spend_12m").alias("avg_spend"),
        F.count(F.when(F.col("rwd_tier").isin(GOLD_TIERS), 1)).alias("gold_or_better"),
    )


def affinity_hotel_reach(snapshot: DataFrame, consent: DataFrame, date: str) -> DataFrame:
    """Customers naming each hotel among their five affinities, first-choice
    customers and consenting customers."""
    day = scan_date_partition(snapshot, date)
    stacked = day.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.col(c).alias("hotel_code")) for i, c in enumerate(AFFINITIES)
    ])).alias("a")).select(KEY, "a.pos", "a.hotel_code").where(not_blank("hotel_code"))
    per_customer = stacked.groupBy("hotel_code", KEY).agg(F.max(F.when(F.col("pos") == 1, 1).otherwise(0)).alias("_top"))
    ids = consent.select(KEY).distinct().withColumn("_c", F.lit(1))
    j = per_customer.join(ids, KEY, "left")
    return j.groupBy("hotel_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_top").cast("long").alias("top_affinity"),
        F.count(F.when(F.col("_c") == 1, 1)).alias("consenting"),
    )


def snapshot_changes(snapshot: DataFrame, old: str, new: str) -> DataFrame:
    """added / removed / changed / same per customer between two dates, with
    the number of differing columns (NULL-safe; 0.0 and -0.0 differ)."""
    cols = [c for c in snapshot.columns if c not in (KEY, "partition_date")]
    snapshot = snapshot.withColumns({c: F.col(c).cast("string") for c, t in snapshot.dtypes if c in cols and t in ("double", "float")})
    a = scan_date_partition(snapshot, old).select(KEY, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(1).alias("_o"))
    b = scan_date_partition(snapshot, new).select(KEY, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(1).alias("_n"))
    j = a.join(b, KEY, "full_outer")
    diffs = sum((F.when(F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), 0).otherwise(1) for c in cols), F.lit(0))
    change = (F.when(F.col("_o").isNull(), F.lit("added")).when(F.col("_n").isNull(), F.lit("removed"))
              .when(diffs > 0, F.lit("changed")).otherwise(F.lit("same")))
    return j.select(KEY, change.alias("change"),
                    F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), diffs).otherwise(0).cast("int").alias("changed_columns"))


HISTORY_COLUMNS = ["customer_id", "valid_from", "valid_to", "is_current", *TRACKED]
_HISTORY_SCHEMA = ("customer_id long, valid_from string, valid_to string, rwd_tier string, rwd_points long, clc_stage string, "
                   "con_email_optin int, con_phone_optin int, part string, is_current boolean")


def merge_day(current: DataFrame, snapshot_day: DataFrame, date: str) -> DataFrame:
    """Versions that end on ``date`` and versions open after it.

    A current version ends when its customer is absent on ``date`` or a tracked
    value changed; changed and new customers open a version from ``date``."""
    old = current.select(KEY, F.struct("valid_from", *TRACKED).alias("_old"))
    new = snapshot_day.select(KEY, F.struct(*TRACKED).alias("_new"))
    same = F.col("_old").isNotNull() & F.struct(*[F.col(f"_old.{c}") for c in TRACKED]).eqNullSafe(F.col("_new"))

    def version(valid_from, valid_to, values: str):
        return F.struct(valid_from.alias("valid_from"), valid_to.cast("string").alias("valid_to"),
                        valid_to.isNull().alias("is_current"), *[F.col(f"{values}.{c}").alias(c) for c in TRACKED])

    since = F.col("_old.valid_from")
    ended = F.when(F.col("_old").isNotNull() & ~same, version(since, F.lit(date), "_old"))
    opened = F.when(F.col("_new").isNotNull(), version(F.when(same, since).otherwise(F.lit(date)), F.lit(None), "_new"))
    versions = old.join(new, KEY, "full_outer").select(KEY, F.explode(F.array_compact(F.array(ended, opened))).alias("v"))
    return versions.select(KEY, "v.*").select(*HISTORY_COLUMNS)


def _merged(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(date, part) of every merge into a stored history, in order."""
    steps = read_stored(spark, f"{folder}/steps", "date string, part string")
    return sorted((r["date"], r["part"]) for r in steps.collect()) if steps is not None else []


def store_snapshots(snapshot: DataFrame, folder: str) -> None:
    """Merge every snapshot date later than the last merged one into the history stored in ``folder``.

    A date adds a part with the versions it ends and those open after it; older
    parts are never written again.  A part counts once its step is noted, so a
    merge that was stopped is made anew.  One writer at a time is assumed."""
    spark = snapshot.sparkSession
    steps = _merged(spark, folder)
    dates = snapshot.select("partition_date").where("partition_date IS NOT NULL").distinct()
    for date in sorted(r[0] for r in dates.collect() if not steps or r[0] > steps[-1][0]):
        current = stored_history(spark, folder).where("is_current")
        part = uuid.uuid4().hex
        merge_day(current, scan_date_partition(snapshot, date), date).write.partitionBy("is_current").parquet(
            f"{folder}/versions/part={part}")
        spark.range(1).select(F.lit(date).alias("date"), F.lit(part).alias("part")).write.mode("append").parquet(f"{folder}/steps")


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of a history kept by ``store_snapshots``; only the last part's open versions are current."""
    parts = [part for _, part in _merged(spark, folder)]
    if not parts:
        return spark.createDataFrame([], _HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
    versions = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{folder}/versions")
    counts = F.col("part").isin(parts) & (~F.col("is_current") | (F.col("part") == parts[-1]))
    return versions.where(counts).select(*HISTORY_COLUMNS)


def customer_web_activity(hits: DataFrame, snapshot: DataFrame, date: str) -> DataFrame:
    """Hits, sessions, confirmations and last visit per known customer of one snapshot date."""
    from staylytics.functions.web import CONFIRMATION_PAGE

    ref = F.trim(F.col("customer_ref"))
    known = hits.where(ref.rlike(r"^[+-]?[0-9]+$")).select(
        ref.try_cast("bigint").alias(KEY), "session_id", "page_type", "hit_time").where(F.col(KEY).isNotNull())
    g = known.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct(F.when(not_blank("session_id"), F.col("session_id"))).alias("sessions"),
        F.count(F.when(F.col("page_type") == CONFIRMATION_PAGE, 1)).alias("confirmations"),
        F.max("hit_time").alias("last_hit"),
    )
    day = scan_date_partition(snapshot, date).select(KEY, "rwd_tier")
    return g.join(day, KEY, "inner").select(KEY, "hits", "sessions", "confirmations", "last_hit", "rwd_tier")


def named_customer(text: str) -> Column:
    """The customer id that a text of digits names, surrounding spaces aside; otherwise NULL."""
    digits = F.trim(F.col(text))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def customer_profile(snapshot: DataFrame, consent: DataFrame, bookings: DataFrame, hits: DataFrame, calls: DataFrame,
                     date: str) -> DataFrame:
    """Every customer of ``date`` with consent, bookings, web visits and calls; counts are 0 without any.

    ``bookings`` is the current state per locator; ``calls`` holds call segments
    with the ``locator`` they refer to.  Each source is summed up per customer
    before it meets the snapshot, so a customer with very many rows costs one."""
    booked = bookings.select(named_customer("customer_id").alias(KEY), "locator", "status", "net_amount").where(F.col(KEY).isNotNull())
    is_open = F.col("status") == "R"
    stays = booked.groupBy(KEY).agg(F.count(F.when(is_open, 1)).alias("bookings"), F.count(F.when(F.col("status") == "C", 1)).alias("cancelled"),
                                    F.sum(F.when(is_open, F.col("net_amount"))).alias("revenue"))
    visits = hits.select(named_customer("customer_ref").alias(KEY), "session_id", "hit_time").where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct(nullif_blank("session_id")).alias("sessions"), F.max("hit_time").alias("last_hit"))
    spoken = calls.select("locator", "callid").distinct().join(booked.select("locator", KEY), "locator").groupBy(KEY).agg(
        F.countDistinct("callid").alias("calls"))
    consenting = consent.select(KEY).distinct().withColumn("consents", F.lit(1))
    joined = scan_date_partition(snapshot, date).select(KEY, "rwd_tier", "clc_stage")
    for side in (consenting, stays, visits, spoken):
        joined = joined.join(side, KEY, "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return joined.select(KEY, "rwd_tier", "clc_stage", count("consents"), count("bookings"), count("cancelled"),
                         F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                         count("hits"), count("sessions"), "last_hit", count("calls"))
