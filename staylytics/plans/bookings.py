"""Bookings: landed JSON lines -> parsed rows (corrupt lines kept) ->
required-field check -> current state per locator, conversion parameters,
request URLs, audit payloads and stay, revenue, rate and tax views.

Documents are parsed once; a scalar of any JSON type comes back as its text,
as it was written, and a malformed line becomes a row with only ``corrupt`` set.  Per-locator
state is one sorted aggregation, combined before the shuffle, with ``max_by`` over the landing position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.text import (
    DECIMAL_TEXT, form_encode, not_blank, object_members, shortest_double_text, to_int_strict, to_iso_date,
)
from staylytics.functions.time import micros_between

POSITION = ["landing_hour", "file_name", "line_no"]
MONEY = "decimal(18,2)"

# Document members read from a booking, with the column each becomes.
DOC_FIELDS = [
    ("locator", "locator"), ("status", "status"), ("hotelId", "hotel_id"), ("checkIn", "check_in"),
    ("checkOut", "check_out"), ("numeroNochesReserva", "nights"), ("roomNightsReserva", "room_nights"),
    ("totalAdultosReserva", "adults"), ("totalNinosReserva", "children"), ("createdDate", "created_date"),
    ("euroNetAmount", "net_amount"), ("customerId", "customer_id"), ("countryCode", "country_code"),
    ("cardGroup", "card_group"), ("roomTypeCode", "room_type"), ("fareCode", "fare_code"), ("pos", "pos"),
    ("descripcionFormaPago", "payment"),
]
# Members of one nightly rate line and of one tax line.
DAILY_RATE_MEMBERS = ["numeroHabitacionPertenece", "codigoServicio", "fechaServicioReservado",
                      "cantidadServicioEseDia", "precioServicioEseDia", "tarifaDiariaServicioEseDia"]
TAX_MEMBERS = ["porcentajeTasa", "importeTasa", "indicadorTasaIncluida"]
DAILY_RATES_TYPE = "array<struct<" + ",".join(f"{m}:string" for m in DAILY_RATE_MEMBERS) + ">>"
TAXES_TYPE = "array<struct<" + ",".join(f"{m}:string" for m in TAX_MEMBERS) + ">>"

# Required members, in the order a reject names them, with their columns.
REQUIRED = [("locator", "locator"), ("euroNetAmount", "net_amount"), ("createdDate", "created_date")]
CORRUPT_REASON = "document"
# ISO-8601 date-time with an offset or 'Z', optional fraction.
ISO_OFFSET_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Constant conversion parameters.
FIXED_PARAMS = [("from", "com"), ("currency", "EUR"), ("profile", "buyer"), ("prdquantity", 1)]
# Conversion parameters copied from a parsed column.
COPIED_PARAMS = [
    ("type", "pos"), ("payment", "payment"), ("uid", "customer_id"), ("prdref", "hotel_id"),
    ("prdamount", "net_amount"), ("user_country_ISO_Code", "country_code"), ("user_type", "card_group"),
    ("userRewardsType", "card_group"), ("orderType", "payment"), ("order_adults", "adults"),
    ("order_children", "children"), ("order_nights", "nights"), ("order_room_code", "room_type"),
    ("order_hotel_room", "room_type"), ("order_rate", "fare_code"),
]
DERIVED_PARAMS = ["order_checkin", "order_checkout", "order_checkin_month", "order_checkin_year",
                  "order_checkinWeekDay", "order_daysinAdvance", "order_rooms"]
PARAM_COLUMNS = ["ref", "amount", "ereplay_time", *[n for n, _ in FIXED_PARAMS], *[n for n, _ in COPIED_PARAMS],
                 *DERIVED_PARAMS]
# Request parameter names that differ from their column names.
REQUEST_NAMES = {"ereplay_time": "ereplay-time"}

REPLAY_PATH = "/replay.json"
VALID_PATH = "/valid.json"
CANCEL_PATH = "/cancel.json"


def parse_booking_docs(docs: DataFrame, keep_doc: bool = False) -> DataFrame:
    """One row per non-blank line; members as text, rate and tax lists as
    structs, and ``corrupt`` holding the line when it is not one JSON object.
    With ``keep_doc`` the line itself stays as ``doc``."""
    members = ", ".join([*[f"{k}: string" for k, _ in DOC_FIELDS], f"grupoValoracionDiaria: {DAILY_RATES_TYPE}", f"grupoTasas: {TAXES_TYPE}"])
    v, is_obj = object_members("doc", members)
    src = docs.where(~F.col("doc").rlike(r"^\s*$")).select(*POSITION, "doc", v.alias("_v"), is_obj.alias("_ok"))

    def member(name: str) -> Column:
        return F.when(F.col("_ok"), F.col(f"_v.{name}"))

    return src.select(
        *POSITION,
        *[member(k).alias(c) for k, c in DOC_FIELDS],
        member("grupoValoracionDiaria").alias("daily_rates"),
        member("grupoTasas").alias("taxes"),
        F.when(~F.col("_ok"), F.col("doc")).alias("corrupt"),
        *["doc"] * keep_doc,
    )


def required_check(parsed: DataFrame) -> DataFrame:
    """``missing`` names the required members that are blank or invalid, in
    order; a corrupt line misses 'document'; ``is_valid`` when none is missing."""
    bad = {
        "locator": ~not_blank("locator"),
        "net_amount": ~F.coalesce(F.col("net_amount").rlike(DECIMAL_TEXT), F.lit(False)),
        "created_date": ~F.coalesce(F.col("created_date").rlike(ISO_OFFSET_TIME)
                                    & F.col("created_date").try_cast("timestamp").isNotNull(), F.lit(False)),
    }
    missing = F.when(F.col("corrupt").isNotNull(), F.array(F.lit(CORRUPT_REASON))).otherwise(
        F.array_compact(F.array(*[F.when(bad[c], F.lit(name)) for name, c in REQUIRED])))
    checked = parsed.withColumn("missing", missing).withColumn("is_valid", F.size("missing") == 0)
    # A filter on the verdict must not move below the parse, where every column it needs is parsed again.
    return checked.select(F.inline(F.array(F.struct("*"))))


def rejects(checked: DataFrame) -> DataFrame:
    """Every line that cannot be sent on, with what it misses and the line itself, for correction."""
    return checked.where(~F.col("is_valid")).select(*POSITION, "missing", "doc")


def epoch_seconds(iso: Column | str) -> Column:
    """Unix seconds of an ISO-8601 instant with offset (fraction dropped)."""
    c = F.col(iso) if isinstance(iso, str) else iso
    return F.unix_seconds(c.try_cast("timestamp"))


def wall_clock(iso: Column | str) -> Column:
    """The local wall clock of an ISO-8601 time, offset dropped."""
    c = F.col(iso) if isinstance(iso, str) else iso
    return F.regexp_replace(c, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "").try_cast("timestamp_ntz")


def days_in_advance(checkin: Column | str, created: Column | str) -> Column:
    """Floor of days from the creation wall clock to check-in midnight (a
    same-day booking gives -1)."""
    start = wall_clock(created)
    stay = to_iso_date(checkin).cast("timestamp_ntz")
    return F.floor(micros_between(start, stay) / F.lit(86_400_000_000)).cast("long")


def current_versions(checked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per locator of the valid rows: versions, first landing hour and
    ``fields`` of the version with the greatest landing position."""
    valid = checked.where("is_valid")
    pick = F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(p) for p in POSITION]))
    g = valid.groupBy("locator").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landing_hour").alias("first_landing"),
        pick.alias("_v"),
    )
    return g.select("locator", "versions", "first_landing", *[F.col(f"_v.{f}").alias(f) for f in fields])


STATE_FIELDS = ["status", "hotel_id", "check_in", "check_out", "customer_id", "fare_code", "net_amount", "created_date"]


def _state_columns(versions: DataFrame) -> DataFrame:
    return versions.select(
        "locator", "versions", "first_landing", "status", "hotel_id", "check_in", "check_out", "customer_id",
        "fare_code", F.col("net_amount").try_cast(MONEY).alias("net_amount"),
        epoch_seconds("created_date").alias("created_epoch"),
    )


def current_state(checked: DataFrame) -> DataFrame:
    """One row per locator: the latest landed valid version wins."""
    return _state_columns(current_versions(checked, STATE_FIELDS))


def store_versions(checked: DataFrame, path: str, stored: DataFrame | None = None) -> None:
    """Merge checked rows of any landing hours into the booking table at ``path``, read as ``stored`` if it exists.

    The table holds, per landed file and locator, the count of valid versions
    and the last of them.  A file that is already merged is skipped, so merging
    an hour again changes nothing, while a file that joins its hour late is
    still merged.  Hours may come in any order.  One writer at a time is assumed."""
    file = ["landing_hour", "file_name"]
    if stored is not None:
        checked = checked.join(stored.select(*file).distinct(), file, "left_anti")
    last = F.max_by(F.struct(*STATE_FIELDS), "line_no").alias("last")
    merged = checked.where("is_valid").groupBy(*file, "locator").agg(F.count(F.lit(1)).alias("versions"), last)
    merged.select(*file, "locator", "versions", "last.*").write.mode("append").parquet(path)


def stored_state(stored: DataFrame) -> DataFrame:
    """Current state per locator of a table kept by ``store_versions``."""
    last = F.max_by(F.struct(*STATE_FIELDS), F.struct("landing_hour", "file_name")).alias("last")
    return _state_columns(stored.groupBy("locator").agg(
        F.sum("versions").alias("versions"), F.min("landing_hour").alias("first_landing"), last,
    ).select("locator", "versions", "first_landing", "last.*"))


def merge_report(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """What each landing hour brought to a table kept by ``store_versions``, and what stood in it afterwards.

    Hours merge in ascending order, so an hour's last version of a locator is
    the table's.  Each hour adds its change to the totals before it; ``hours``
    names those without valid rows too."""
    last = F.max_by(F.struct("status", F.col("net_amount").try_cast(MONEY).alias("amount")), "file_name").alias("_last")
    merged = stored.groupBy("landing_hour", "locator").agg(F.sum("versions").alias("versions"), last)
    is_open = F.coalesce(F.col("_last.status") == "R", F.lit(False))
    now = merged.withColumns({"_open": is_open.cast("int"), "_amount": F.when(is_open, F.col("_last.amount"))})
    before = Window.partitionBy("locator").orderBy("landing_hour")

    def change(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) - F.coalesce(F.lag(name).over(before), F.lit(0))

    steps = now.select("landing_hour", "versions", F.lag("versions").over(before).isNull().cast("int").alias("_new"),
                       change("_open").alias("_open"), change("_amount").alias("_amount"))
    brought = steps.groupBy("landing_hour").agg(
        F.sum("versions").alias("versions"), F.sum("_new").alias("added"), F.sum(1 - F.col("_new")).alias("updated"),
        F.sum("_open").alias("_open"), F.sum("_amount").alias("_amount"))
    so_far = Window.orderBy("landing_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def standing(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("versions", "added", "updated")]
    return hours.select("landing_hour").distinct().join(brought, "landing_hour", "left").select(
        "landing_hour", *counts, standing("added").alias("bookings"), standing("_open").alias("open_bookings"),
        standing("_amount").cast("decimal(28,2)").alias("open_amount"))


def reconcile(state: DataFrame, replies: DataFrame) -> DataFrame:
    """Current bookings and the conversion API's classified replies, matched from both sides.

    An order is 'unknown' here, 'unsent', 'refused' whenever sent, 'cancel_due'
    when cancelled here only, or else 'settled'."""
    is_replay, is_ok = F.col("request_kind") == "replay", F.col("outcome") == "ok"
    answered = replies.groupBy("order_ref").agg(
        F.count(F.when(is_replay, 1)).alias("sent"), F.count(F.when(is_replay & is_ok, 1)).alias("accepted"),
        F.count(F.when((F.col("request_kind") == "cancel") & is_ok, 1)).alias("cancelled"))
    booked = state.select(F.col("locator").alias("order_ref"), "status", "net_amount", F.lit(True).alias("_booked"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("sent", "accepted", "cancelled")}
    verdict = (F.when(F.col("_booked").isNull(), "unknown").when(F.col("sent") == 0, "unsent").when(F.col("accepted") == 0, "refused")
               .when((F.col("status") == "C") & (F.col("cancelled") == 0), "cancel_due").otherwise("settled"))
    return booked.join(answered, "order_ref", "full_outer").withColumns(counts).select(
        "order_ref", "status", "net_amount", *counts, verdict.alias("state"))


def conversions(checked: DataFrame) -> DataFrame:
    """The conversion parameters of every valid row (no status filter, no de-duplication)."""
    valid = checked.where("is_valid")
    checkin = to_iso_date("check_in")
    checkout = to_iso_date("check_out")
    return valid.select(
        *POSITION,
        F.col("locator").alias("ref"),
        F.col("net_amount").alias("amount"),
        epoch_seconds("created_date").alias("ereplay_time"),
        *[F.lit(v).alias(n) for n, v in FIXED_PARAMS],
        *[F.col(c).alias(n) for n, c in COPIED_PARAMS],
        F.when(checkin.isNotNull(), F.replace(F.col("check_in"), F.lit("-"), F.lit(""))).alias("order_checkin"),
        F.when(checkout.isNotNull(), F.replace(F.col("check_out"), F.lit("-"), F.lit(""))).alias("order_checkout"),
        F.when(checkin.isNotNull(), F.substring("check_in", 6, 2)).alias("order_checkin_month"),
        F.when(checkin.isNotNull(), F.substring("check_in", 1, 4)).alias("order_checkin_year"),
        F.date_format(checkin, "EEEE").alias("order_checkinWeekDay"),
        days_in_advance("check_in", "created_date").alias("order_daysinAdvance"),
        F.try_divide(to_int_strict("room_nights"), to_int_strict("nights")).cast("double").alias("order_rooms"),
    )


def param_text(name: str, c: Column) -> Column:
    """A parameter value as request text: doubles in shortest form, others as text."""
    if name == "order_rooms":
        return shortest_double_text(c)
    return c.cast("string")


def query_pairs(names: Sequence[str]) -> list[Column]:
    """'name=value' for each non-NULL parameter column, form-encoded."""
    return [
        F.when(F.col(n).isNotNull(),
               F.concat(F.lit(REQUEST_NAMES.get(n, n) + "="), form_encode(param_text(n, F.col(n)))))
        for n in names
    ]


def replay_requests(conv: DataFrame, base_url: str) -> DataFrame:
    """New-order request URL per mapped booking, with its number of parameters."""
    pairs = query_pairs(PARAM_COLUMNS)
    return conv.select(
        *POSITION, "ref",
        F.concat(F.lit(base_url + REPLAY_PATH + "?"), F.concat_ws("&", *pairs)).alias("url"),
        F.size(F.array_compact(F.array(*pairs))).cast("int").alias("params"),
    )


def payload_json(conv: DataFrame) -> DataFrame:
    """The parameters as one JSON object; NULL parameters are left out."""
    return conv.select(*POSITION, F.to_json(F.struct(*PARAM_COLUMNS)).alias("payload"))


def change_rows(changes: DataFrame, action: str) -> DataFrame:
    """Distinct change rows of one action, compared without case."""
    return changes.where(F.lower("action") == F.lit(action)).dropDuplicates(["change_id"])


def amend_requests(changes: DataFrame, base_url: str) -> DataFrame:
    """Order confirmation requests, with a new amount or asynchronous flag only when set and non-zero."""
    ch = change_rows(changes, "amend")
    amount = F.when(F.col("new_amount").isNotNull() & (F.col("new_amount") != 0),
                    F.concat(F.lit("&order-newamount="), form_encode(shortest_double_text(F.col("new_amount")))))
    asynch = F.when(F.col("async_flag").isNotNull() & (F.col("async_flag") != 0),
                    F.concat(F.lit("&ea-apiasync="), form_encode(F.col("async_flag").cast("string"))))
    url = F.concat(F.lit(base_url + VALID_PATH + "?order-ref="), form_encode("order_ref"),
                   F.coalesce(amount, F.lit("")), F.coalesce(asynch, F.lit("")))
    return ch.select("change_id", "order_ref", url.alias("url"))


def cancel_requests(changes: DataFrame, base_url: str) -> DataFrame:
    """Cancellation requests carrying only the order reference."""
    ch = change_rows(changes, "cancel")
    return ch.select("change_id", "order_ref",
                     F.concat(F.lit(base_url + CANCEL_PATH + "?order-ref="), form_encode("order_ref")).alias("url"))


def nightly_rates(cur: DataFrame) -> DataFrame:
    """One typed row per nightly rate line of each current booking."""
    e = cur.select("locator", "hotel_id", "status", F.explode("daily_rates").alias("r"))
    return e.select(
        "locator", "hotel_id", "status",
        to_int_strict("r.numeroHabitacionPertenece").alias("room_number"),
        to_iso_date("r.fechaServicioReservado").alias("service_date"),
        to_int_strict("r.cantidadServicioEseDia").alias("quantity"),
        F.col("r.precioServicioEseDia").try_cast(MONEY).alias("price"),
        F.col("r.codigoServicio").alias("service_code"),
        F.col("r.tarifaDiariaServicioEseDia").alias("rate_code"),
    )


def stay_nights(cur: DataFrame) -> DataFrame:
    """Bookings and guests per hotel and night of stay, for booked (status 'R') stays."""
    ci, co = to_iso_date("check_in"), to_iso_date("check_out")
    guests = F.coalesce(to_int_strict("adults"), F.lit(0)) + F.coalesce(to_int_strict("children"), F.lit(0))
    b = cur.where((F.col("status") == "R") & ci.isNotNull() & co.isNotNull() & (ci < co)).select(
        "hotel_id", guests.alias("g"),
        F.explode(F.sequence(ci, F.date_sub(co, 1))).alias("stay_date"))
    return b.groupBy("hotel_id", "stay_date").agg(F.count(F.lit(1)).alias("bookings"),
                                                  F.sum("g").cast("long").alias("guests"))


def lead_time_by_hotel(cur: DataFrame) -> DataFrame:
    lead = days_in_advance("check_in", "created_date")
    b = cur.select("hotel_id", lead.alias("lead")).where(F.col("lead").isNotNull())
    return b.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead").alias("avg_lead"),
        F.min("lead").alias("min_lead"), F.max("lead").alias("max_lead"),
        F.count(F.when(F.col("lead") > 60, 1)).alias("over_60"),
    )


def daily_revenue(state: DataFrame) -> DataFrame:
    b = state.where(F.col("status") == "R")
    return b.groupBy(F.substring("created_date", 1, 10).alias("created_day"), "hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(F.col("net_amount").try_cast(MONEY)).alias("revenue"))


def tax_totals(cur: DataFrame) -> DataFrame:
    e = cur.select("locator", "hotel_id", F.explode("taxes").alias("t"))
    g = e.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("tax_lines"),
        F.sum(F.col("t.importeTasa").try_cast(MONEY)).alias("_amt"),
        F.count(F.when(F.col("t.indicadorTasaIncluida") == "S", 1)).alias("included_lines"),
        F.countDistinct("locator").alias("bookings"),
    )
    return g.select("hotel_id", "tax_lines", F.coalesce("_amt", F.lit(0).cast("decimal(28,2)")).alias("tax_amount"),
                    "included_lines", "bookings")


def amount_quantiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of net amount per hotel over booked (status 'R') bookings."""
    b = state.where((F.col("status") == "R") & F.col("net_amount").isNotNull())
    g = b.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"),
                                  F.percentile_approx("net_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("hotel_id", "bookings", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
