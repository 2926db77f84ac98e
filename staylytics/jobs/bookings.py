"""Booking and conversion-API jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.plans import bookings as P
from staylytics.plans import delivery as D
from staylytics.sources.tables import read_table
from staylytics.workspace import run_folder

# Base address of the conversion API requests.
CONVERSION_API = "https://conversions.example.test/api"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "booking_docs")


def booking_doc_parse(spark: SparkSession, root: str) -> DataFrame:
    """Landed booking lines parsed into text members and nested rate and tax lists."""
    return P.parse_booking_docs(_docs(spark, root))


def _checked(spark: SparkSession, root: str) -> DataFrame:
    return P.required_check(booking_doc_parse(spark, root))


def booking_required_check(spark: SparkSession, root: str) -> DataFrame:
    """Which required members each parsed booking misses, and whether it is valid."""
    return _checked(spark, root).select(*P.POSITION, "locator", "missing", "is_valid")


def booking_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Store the lines of the booking feed that cannot be sent on, and return the stored table."""
    folder = run_folder(spark, "booking-rejects")
    P.rejects(P.required_check(P.parse_booking_docs(_docs(spark, root), keep_doc=True))).write.parquet(folder)
    return spark.read.parquet(folder).select(*P.POSITION, "doc", "missing")


def booking_landing_hour_scan(spark: SparkSession, root: str, run_id: str = "2024-06-05_13") -> DataFrame:
    """Every booking line landed in one hour; an hour with no lines is empty."""
    from staylytics.sources.landing import landed_rows

    return landed_rows(_docs(spark, root), run_id)


def booking_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state per locator: the latest landed valid version wins."""
    return P.current_state(_checked(spark, root))


def booking_state_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landing hour into a stored booking table and return the current state it holds."""
    folder = run_folder(spark, "booking-state")
    P.store_versions(_checked(spark, root), folder)
    return P.stored_state(spark.read.parquet(folder))


def booking_state_merge(spark: SparkSession, root: str, first_run_before: str = "2024-06-15_00") -> DataFrame:
    """Merge the feed into a stored booking table in two runs, and report what each landing hour brought.

    The first run merges the hours before ``first_run_before``; the second is
    given all hours and goes on where the first ended."""
    folder = run_folder(spark, "booking-merge")
    checked = _checked(spark, root)
    P.store_versions(checked.where(F.col("landing_hour") < first_run_before), folder)
    P.store_versions(checked, folder, spark.read.parquet(folder))
    return P.merge_report(spark.read.parquet(folder), _docs(spark, root))


def conversion_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which current bookings the conversion API never got, refused, or still has to cancel."""
    return P.reconcile(booking_current_state(spark, root), D.classify_responses(read_table(spark, root, "api_responses")))


def _current(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    return P.current_versions(_checked(spark, root), fields)


def booking_nightly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Typed nightly rate lines of current bookings."""
    return P.nightly_rates(_current(spark, root, ["hotel_id", "status", "daily_rates"]))


def hotel_stay_nights_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Booked stays expanded into nights: bookings and guests per hotel and night."""
    return P.stay_nights(_current(spark, root, ["hotel_id", "status", "check_in", "check_out", "adults", "children"]))


def booking_lead_time_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Days booked ahead per hotel: average, extremes and share over 60 days."""
    return P.lead_time_by_hotel(_current(spark, root, ["hotel_id", "check_in", "created_date"]))


def booking_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net booked revenue and bookings per hotel and creation day."""
    return P.daily_revenue(_current(spark, root, ["hotel_id", "status", "created_date", "net_amount"]))


def booking_tax_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tax lines, tax amount and included lines of current bookings per hotel."""
    return P.tax_totals(_current(spark, root, ["hotel_id", "taxes"]))


def approx_booking_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of net amount per hotel over booked bookings."""
    return P.amount_quantiles(booking_current_state(spark, root))


def booking_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversion parameters of every valid booking line."""
    return P.conversions(_checked(spark, root))


def booking_replay_requests(spark: SparkSession, root: str, base_url: str = CONVERSION_API) -> DataFrame:
    """New-order request URL of every mapped booking."""
    return P.replay_requests(booking_conversions(spark, root), base_url)


def booking_payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Audit-log JSON of every mapped booking's parameters."""
    return P.payload_json(booking_conversions(spark, root))


def booking_amend_requests(spark: SparkSession, root: str, base_url: str = CONVERSION_API) -> DataFrame:
    """Amendment request URLs from amend changes."""
    return P.amend_requests(read_table(spark, root, "booking_changes"), base_url)


def booking_cancel_requests(spark: SparkSession, root: str, base_url: str = CONVERSION_API) -> DataFrame:
    """Cancellation request URLs from cancel changes."""
    return P.cancel_requests(read_table(spark, root, "booking_changes"), base_url)


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Success, transport error or API error, with a message, per API response."""
    return D.classify_responses(read_table(spark, root, "api_responses")).select(
        "response_id", "order_ref", "outcome", "message")


def delivery_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest API response failed, with attempt counts."""
    return D.retry_queue(D.classify_responses(read_table(spark, root, "api_responses")))


def order_hit_booking_match(spark: SparkSession, root: str) -> DataFrame:
    """Web confirmation hits matched to current bookings by locator."""
    from staylytics.functions.text import not_blank
    from staylytics.functions.web import CONFIRMATION_PAGE

    hits = read_table(spark, root, "web_hits")
    conf = hits.where((F.col("page_type") == CONFIRMATION_PAGE) & not_blank("conversion_id"))
    # Pre-aggregate per (id, hotel) so the booking join sees few rows per id.
    per_hotel = conf.groupBy("conversion_id", "hotel_code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("hit_time").alias("_first"))
    state = booking_current_state(spark, root).select(
        F.col("locator").alias("conversion_id"), F.col("status").alias("booking_status"),
        F.col("hotel_id").alias("booking_hotel"), F.lit(1).alias("_found"))
    j = per_hotel.join(state, "conversion_id", "left")
    g = j.groupBy("conversion_id").agg(
        F.sum("_n").alias("confirm_hits"), F.min("_first").alias("first_hit"),
        F.max("_found").alias("_found"), F.max("booking_status").alias("booking_status"),
        F.max("booking_hotel").alias("booking_hotel"),
        F.max(F.when(F.col("hotel_code") == F.col("booking_hotel"), 1).otherwise(0)).alias("_same"),
    )
    return g.select("conversion_id", "confirm_hits", "first_hit",
                    F.coalesce("_found", F.lit(0)).alias("booking_found"), "booking_status", "booking_hotel",
                    F.when(F.col("_found") == 1, F.col("_same")).alias("same_hotel"))


# --- reference SQL -----------------------------------------------------------

# Parsed booking lines and their required-member check, as DuckDB common table expressions.
BOOKING_PARSE_CTES = r"""
src AS (
  SELECT landing_hour, file_name, line_no, doc,
    CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS ok
  FROM booking_docs WHERE NOT regexp_full_match(doc, '\s*')
),
parsed AS (
  SELECT landing_hour, file_name, line_no,
    CASE WHEN ok THEN json_extract_string(doc, '$.locator') END AS locator,
    CASE WHEN ok THEN json_extract_string(doc, '$.status') END AS status,
    CASE WHEN ok THEN json_extract_string(doc, '$.hotelId') END AS hotel_id,
    CASE WHEN ok THEN json_extract_string(doc, '$.checkIn') END AS check_in,
    CASE WHEN ok THEN json_extract_string(doc, '$.checkOut') END AS check_out,
    CASE WHEN ok THEN json_extract_string(doc, '$.numeroNochesReserva') END AS nights,
    CASE WHEN ok THEN json_extract_string(doc, '$.roomNightsReserva') END AS room_nights,
    CASE WHEN ok THEN json_extract_string(doc, '$.totalAdultosReserva') END AS adults,
    CASE WHEN ok THEN json_extract_string(doc, '$.totalNinosReserva') END AS children,
    CASE WHEN ok THEN json_extract_string(doc, '$.createdDate') END AS created_date,
    CASE WHEN ok THEN json_extract_string(doc, '$.euroNetAmount') END AS net_amount,
    CASE WHEN ok THEN json_extract_string(doc, '$.customerId') END AS customer_id,
    CASE WHEN ok THEN json_extract_string(doc, '$.countryCode') END AS country_code,
    CASE WHEN ok THEN json_extract_string(doc, '$.cardGroup') END AS card_group,
    CASE WHEN ok THEN json_extract_string(doc, '$.roomTypeCode') END AS room_type,
    CASE WHEN ok THEN json_extract_string(doc, '$.fareCode') END AS fare_code,
    CASE WHEN ok THEN json_extract_string(doc, '$.pos') END AS pos,
    CASE WHEN ok THEN json_extract_string(doc, '$.descripcionFormaPago') END AS payment,
    CASE WHEN ok THEN from_json(json_extract(doc, '$.grupoValoracionDiaria'),
      '[{"numeroHabitacionPertenece":"VARCHAR","codigoServicio":"VARCHAR","fechaServicioReservado":"VARCHAR","cantidadServicioEseDia":"VARCHAR","precioServicioEseDia":"VARCHAR","tarifaDiariaServicioEseDia":"VARCHAR"}]') END AS daily_rates,
    CASE WHEN ok THEN from_json(json_extract(doc, '$.grupoTasas'),
      '[{"porcentajeTasa":"VARCHAR","importeTasa":"VARCHAR","indicadorTasaIncluida":"VARCHAR"}]') END AS taxes,
    CASE WHEN NOT ok THEN doc END AS corrupt
  FROM src
),
checked AS (
  SELECT *,
    CASE WHEN corrupt IS NOT NULL THEN ['document']
         ELSE list_filter([
           CASE WHEN coalesce(locator, '') = '' THEN 'locator' END,
           CASE WHEN NOT coalesce(regexp_full_match(net_amount, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'euroNetAmount' END,
           CASE WHEN NOT coalesce(regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                                  AND TRY_CAST(created_date AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'createdDate' END
         ], lambda x: x IS NOT NULL) END AS missing
  FROM parsed
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY locator ORDER BY landing_hour DESC, file_name DESC, line_no DESC) AS rn,
      count(*) OVER (PARTITION BY locator) AS versions,
      min(landing_hour) OVER (PARTITION BY locator) AS first_landing
    FROM checked WHERE len(missing) = 0) WHERE rn = 1
)
"""

BOOKING_DOC_PARSE_SQL = "WITH " + BOOKING_PARSE_CTES + " SELECT * FROM parsed"

BOOKING_REQUIRED_CHECK_SQL = "WITH " + BOOKING_PARSE_CTES + """
SELECT landing_hour, file_name, line_no, locator, missing, len(missing) = 0 AS is_valid FROM checked
"""

BOOKING_CURRENT_STATE_SQL = "WITH " + BOOKING_PARSE_CTES + """
SELECT locator, versions, first_landing, status, hotel_id, check_in, check_out, customer_id, fare_code,
  TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount, floor(epoch(TRY_CAST(created_date AS TIMESTAMPTZ)))::BIGINT AS created_epoch
FROM cur
"""

BOOKING_DAILY_REVENUE_SQL = "WITH " + BOOKING_PARSE_CTES + """
SELECT substr(created_date, 1, 10) AS created_day, hotel_id, count(*) AS bookings,
  sum(TRY_CAST(net_amount AS DECIMAL(18,2))) AS revenue
FROM cur WHERE status = 'R' GROUP BY 1, 2
"""

BOOKING_TAX_TOTALS_SQL = "WITH " + BOOKING_PARSE_CTES + """
SELECT hotel_id, count(*) AS tax_lines, coalesce(sum(TRY_CAST(t.importeTasa AS DECIMAL(18,2))), 0) AS tax_amount,
  count(CASE WHEN t.indicadorTasaIncluida = 'S' THEN 1 END) AS included_lines, count(DISTINCT locator) AS bookings
FROM (SELECT hotel_id, locator, unnest(taxes) AS t FROM cur) GROUP BY hotel_id
"""

HOTEL_STAY_NIGHTS_BY_DATE_SQL = "WITH " + BOOKING_PARSE_CTES + """,
b AS (SELECT hotel_id,
        coalesce(CASE WHEN regexp_full_match(adults, '[+-]?[0-9]+') THEN TRY_CAST(adults AS INTEGER) END, 0)
        + coalesce(CASE WHEN regexp_full_match(children, '[+-]?[0-9]+') THEN TRY_CAST(children AS INTEGER) END, 0) AS g,
        TRY_CAST(check_in AS DATE) AS ci, TRY_CAST(check_out AS DATE) AS co
      FROM cur WHERE status = 'R' AND regexp_full_match(check_in, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(check_out, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT hotel_id, CAST(d AS DATE) AS stay_date, count(*) AS bookings, sum(g)::BIGINT AS guests
FROM (SELECT hotel_id, g, unnest(generate_series(ci, co - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM b
      WHERE ci IS NOT NULL AND co IS NOT NULL AND ci < co)
GROUP BY 1, 2
"""

BOOKING_LEAD_TIME_BY_HOTEL_SQL = "WITH " + BOOKING_PARSE_CTES + r""",
b AS (SELECT hotel_id,
        CAST(floor(date_diff('microsecond',
          TRY_CAST(regexp_replace(created_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP),
          CAST(TRY_CAST(check_in AS DATE) AS TIMESTAMP)) / 86400000000.0) AS BIGINT) AS lead
      FROM cur WHERE regexp_full_match(check_in, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT hotel_id, count(*) AS bookings, avg(lead) AS avg_lead, min(lead) AS min_lead, max(lead) AS max_lead,
  count(CASE WHEN lead > 60 THEN 1 END) AS over_60
FROM b WHERE lead IS NOT NULL GROUP BY hotel_id
"""

BOOKING_CANCEL_REQUESTS_SQL = """
SELECT DISTINCT change_id, order_ref,
  'https://conversions.example.test/api/cancel.json?order-ref=' || replace(url_encode(order_ref), '%7E', '~') AS url
FROM booking_changes WHERE lower(action) = 'cancel'
"""

# Outcome of each API response, as a DuckDB common table expression.
RESPONSE_OUTCOME_CTE = """
c AS (
  SELECT *, CASE WHEN status_code <> 200 THEN 'http_error'
      WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND (
        CASE WHEN NOT json_valid(body) THEN false ELSE CASE json_type(body, '$.error')
          WHEN 'BOOLEAN' THEN json_extract(body, '$.error')::BOOLEAN
          WHEN 'VARCHAR' THEN length(json_extract_string(body, '$.error')) > 0
          WHEN 'ARRAY' THEN json_array_length(body, '$.error') > 0
          WHEN 'OBJECT' THEN json_extract(body, '$.error')::VARCHAR <> '{}'
          WHEN 'NULL' THEN false
          WHEN 'BIGINT' THEN json_extract(body, '$.error')::DOUBLE <> 0
          WHEN 'UBIGINT' THEN json_extract(body, '$.error')::DOUBLE <> 0
          WHEN 'DOUBLE' THEN json_extract(body, '$.error')::DOUBLE <> 0
          ELSE false END END) THEN 'api_error'
      ELSE 'ok' END AS outcome
  FROM api_responses)
"""

DELIVERY_RETRY_QUEUE_SQL = "WITH " + RESPONSE_OUTCOME_CTE + """
SELECT order_ref, count(*) AS attempts,
  arg_max(outcome, (received_at, response_id)) AS last_outcome,
  arg_max(status_code, (received_at, response_id)) AS last_status,
  arg_max(request_kind, (received_at, response_id)) AS last_kind
FROM c GROUP BY order_ref HAVING arg_max(outcome, (received_at, response_id)) <> 'ok'
"""

DELIVERY_OUTCOMES_SQL = "WITH " + RESPONSE_OUTCOME_CTE + """
SELECT response_id, order_ref, outcome,
  CASE WHEN outcome = 'http_error' THEN request_url || ' ' || coalesce(reason, '')
       WHEN outcome = 'api_error' THEN CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error_msg') END END AS message
FROM c
"""

BOOKING_STATE_MERGE_SQL = "WITH " + BOOKING_PARSE_CTES + """,
hours AS (SELECT DISTINCT landing_hour AS h FROM booking_docs),
valid AS (SELECT *, min(landing_hour) OVER (PARTITION BY locator) AS first_landing FROM checked WHERE len(missing) = 0),
brought AS (
  SELECT landing_hour AS h, count(*) AS versions, count(DISTINCT CASE WHEN first_landing = landing_hour THEN locator END) AS added,
    count(DISTINCT CASE WHEN first_landing < landing_hour THEN locator END) AS updated
  FROM valid GROUP BY 1),
standing AS (
  SELECT h, locator, arg_max(struct_pack(status := status, amount := TRY_CAST(net_amount AS DECIMAL(18,2))),
                             (landing_hour, file_name, line_no)) AS last
  FROM hours JOIN valid ON landing_hour <= h GROUP BY ALL)
SELECT h AS landing_hour, coalesce(any_value(versions), 0) AS versions, coalesce(any_value(added), 0) AS added,
  coalesce(any_value(updated), 0) AS updated, count(locator) AS bookings, count(CASE WHEN last.status = 'R' THEN 1 END) AS open_bookings,
  coalesce(sum(CASE WHEN last.status = 'R' THEN last.amount END), 0) AS open_amount
FROM hours LEFT JOIN brought USING (h) LEFT JOIN standing USING (h) GROUP BY h
"""

CONVERSION_RECONCILIATION_SQL = "WITH " + BOOKING_PARSE_CTES + ", " + RESPONSE_OUTCOME_CTE + """,
counted AS (
  SELECT order_ref, count(*) FILTER (request_kind = 'replay') AS sent,
    count(*) FILTER (request_kind = 'replay' AND outcome = 'ok') AS accepted,
    count(*) FILTER (request_kind = 'cancel' AND outcome = 'ok') AS cancelled
  FROM c GROUP BY order_ref),
both_sides AS (
  SELECT coalesce(locator, order_ref) AS order_ref, locator, status, TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount,
    coalesce(sent, 0) AS sent, coalesce(accepted, 0) AS accepted, coalesce(cancelled, 0) AS cancelled
  FROM cur FULL JOIN counted ON locator = order_ref)
SELECT * EXCLUDE (locator), CASE WHEN locator IS NULL THEN 'unknown' WHEN sent = 0 THEN 'unsent' WHEN accepted = 0 THEN 'refused'
  WHEN status = 'C' AND cancelled = 0 THEN 'cancel_due' ELSE 'settled' END AS state
FROM both_sides
"""
