"""Conversion API delivery: send each outbox request once through an
injected transport, record the replies, classify them and queue failed
orders for another attempt.

Sending is a side effect inside a lazy plan, so ``deliver_requests`` writes
the responses once and returns the table read back; any later action reads
the stored replies instead of sending again.  Delivery is at least once: a
task retried by Spark may resend its batch, so the order reference is given
to the transport as an idempotency key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.text import json_object

OK = "ok"
HTTP_ERROR = "http_error"
API_ERROR = "api_error"

RESPONSE_SCHEMA = ("request_key string, order_ref string, request_kind string, request_url string, "
                   "status_code int, reason string, body string")

# transport(method, url, idempotency_key) -> (status_code, reason, body)
Transport = Callable[[str, str, str], tuple[int, str, str]]


def deliver_requests(outbox: DataFrame, transport: Transport, path: str, method: str = "GET") -> DataFrame:
    """Send every outbox row (request_key, order_ref, request_kind, url) once
    and store (…, status_code, reason, body) at ``path``.  Rows are sent from
    the executors in Arrow batches; nothing passes through the driver."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            replies = [transport(method, u, k) for u, k in zip(b["url"], b["order_ref"])]
            yield pd.DataFrame({
                "request_key": b["request_key"], "order_ref": b["order_ref"],
                "request_kind": b["request_kind"], "request_url": b["url"],
                "status_code": [int(r[0]) for r in replies],
                "reason": [r[1] for r in replies], "body": [r[2] for r in replies],
            })

    outbox.select("request_key", "order_ref", "request_kind", "url") \
        .mapInPandas(send, RESPONSE_SCHEMA).write.mode("errorifexists").parquet(path)
    return outbox.sparkSession.read.parquet(path)


def _truthy(v) -> F.Column:
    """JSON truthiness of a VARIANT value: true, a non-zero number, or a
    non-empty string, array or object."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .when(t == "VOID", F.lit(False))
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Outcome ('ok', 'http_error', 'api_error') and message of each reply."""
    body, is_obj = json_object("body")
    err = F.try_variant_get(body, "$.error", "variant")
    api_err = is_obj & F.coalesce(_truthy(err), F.lit(False))
    outcome = (F.when(F.col("status_code") != 200, F.lit(HTTP_ERROR))
               .when(api_err, F.lit(API_ERROR)).otherwise(F.lit(OK)))
    message = (F.when(F.col("status_code") != 200,
                      F.concat(F.col("request_url"), F.lit(" "), F.coalesce("reason", F.lit(""))))
               .when(api_err, F.try_variant_get(body, "$.error_msg", "string")))
    return responses.withColumn("outcome", outcome).withColumn("message", message)


def retry_queue(classified: DataFrame) -> DataFrame:
    """Orders whose latest reply (by received time, then response id) failed."""
    last = F.max_by(F.struct("outcome", "status_code", "request_kind"), F.struct("received_at", "response_id"))
    g = classified.groupBy("order_ref").agg(F.count(F.lit(1)).alias("attempts"), last.alias("_l"))
    return g.select("order_ref", "attempts", F.col("_l.outcome").alias("last_outcome"),
                    F.col("_l.status_code").alias("last_status"), F.col("_l.request_kind").alias("last_kind")) \
        .where(F.col("last_outcome") != OK)
