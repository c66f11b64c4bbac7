"""Parse stored REST responses.

A response table has one row per attempt: ``response_id``, ``call_id`` (one extraction),
``endpoint``, ``page`` (1-based, or 0 if the call is not paginated), ``attempt`` (1-based),
``status_code``, ``content_type``, ``body`` and ``fetched_at``. :mod:`tillhouse.sources.rest`
produces these tables. Parsing is separate from fetching so it can be rerun without calling the API.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_unlimited import to_compact_json, encodable, loads
from tillhouse.functions.json_values import elements, is_object, get_field
from tillhouse.operators.shaping import with_expensive_column
from tillhouse.sources.json_text import with_parsed_json

MAX_ATTEMPTS = 3
FIRST_ERROR_STATUS = 400
UNPAGED = 0

_LOSSY_NUMBER_PATTERN = r"[\[,:]\s*+-?+(?:[0-9.]++[eE]|[0-9.]{16})"
_PAYLOAD_SUMMARY_SCHEMA = "keys array<string>, first string"


def parse_attempts(responses_df: DataFrame) -> DataFrame:
    """Return the attempts within the retry limit, with a parsed ``payload`` for successful ones.

    An attempt succeeds if its status is below 400 and its body is valid JSON, regardless of content
    type.
    """
    attempts_df = responses_df.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
    body = F.when(F.col("status_code") < FIRST_ERROR_STATUS, F.col("body"))
    return with_parsed_json(attempts_df.withColumn("body", body), "body", "payload")


def select_final_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate attempts by ``call_id`` and ``page``, and add the parsed ``payload``.

    Keeps the first successful attempt, or the last attempt if none succeeded.
    """
    attempts_df = parse_attempts(responses_df).withColumn(
        "succeeded", F.col("payload").isNotNull()
    )
    success_order = F.when(F.col("succeeded"), F.col("attempt")).asc_nulls_last()
    request_window = Window.partitionBy("call_id", "page")
    row_num = F.row_number().over(
        request_window.orderBy(success_order, F.desc("attempt"), "response_id")
    )
    return attempts_df.withColumn("place", row_num).filter("place = 1").drop("place")


def summarize_retries(responses_df: DataFrame) -> DataFrame:
    """Return each request's outcome and total backoff: 1 second before attempt 2, then doubling."""
    wait_seconds = (
        (F.pow(2, F.col("attempt") - 1) - 1).cast("int").alias("wait_seconds")
    )
    return select_final_responses(responses_df).select(
        "call_id",
        "page",
        "response_id",
        "endpoint",
        "attempt",
        "status_code",
        "succeeded",
        wait_seconds,
    )


def parse_unpaged_calls(
    responses_df: DataFrame, endpoint: str, data_key: str | None = None
) -> DataFrame:
    """Return one row per unpaginated call to ``endpoint``, with its ``records`` or a ``problem``.

    Records come from ``data_key`` if the body has that key, otherwise from the whole body. An array
    yields one record per element, an object yields a single record, and anything else is reported
    in ``problem``.
    """
    calls_df = select_final_responses(_filter_unpaged(responses_df, endpoint))
    payload = F.col("payload")
    if data_key is not None:
        calls_df = with_expensive_column(
            calls_df, "payload", F.coalesce(get_field(payload, data_key), payload)
        )
    records = F.when(is_object(payload), F.array(payload)).otherwise(elements(payload))
    error = F.when(~F.col("succeeded"), "no answer").when(
        records.isNull(), "scalar payload"
    )
    result_cols = records.alias("records"), error.alias("problem")
    return calls_df.select("call_id", "endpoint", "fetched_at", *result_cols)


def get_failed_calls(calls_df: DataFrame) -> DataFrame:
    """Return the ``call_id`` and ``problem`` of each failed call."""
    return calls_df.filter("problem IS NOT NULL").select("call_id", "problem")


def explode_records(calls_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``records`` into one row per ``record``, with a 1-based ``position`` and lineage."""
    # With a bare column, Spark would infer a filter on the array size and evaluate the column twice.
    indexed_records = F.posexplode(F.coalesce("records", F.array()))
    exploded_df = calls_df.select("*", indexed_records.alias("i", "record"))
    return exploded_df.select(
        "call_id",
        *passthrough_cols,
        (F.col("i") + 1).alias("position"),
        F.col("endpoint").alias("source_endpoint"),
        F.col("fetched_at").alias("extraction_timestamp"),
        "record",
    )


def get_object_bodies(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the ``call_id`` and ``body`` of successful unpaginated calls with a JSON object body."""
    calls_df = select_final_responses(_filter_unpaged(responses_df, endpoint))
    return calls_df.filter(F.col("succeeded") & _body_starts_with("{")).select(
        "call_id", "body"
    )


def profile_payloads(responses_df: DataFrame) -> DataFrame:
    """Return each response's size and, for status 200, its structure and keys or first record."""
    response_size = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    is_http_ok = F.col("status_code") == 200
    bodies_df = responses_df.withColumn("response_size", response_size)
    bodies_df = bodies_df.withColumn("body", F.when(is_http_ok, F.col("body")))
    is_valid = F.col("payload").isNotNull()
    is_list = is_valid & _body_starts_with("[")
    is_dict = is_valid & _body_starts_with("{")
    structure = F.when(is_list, "list").when(is_dict, "dict")

    # `get_json_object` preserves key order, but would strip the quotes from a bare string.
    first_element = F.try_variant_get("payload", "$[0]", "variant")
    sample = F.when(F.col("body").rlike(r'\A\s*+\[\s*+["n]'), F.to_json(first_element))
    sample = sample.otherwise(F.get_json_object("body", "$[0]"))
    keys = F.array_distinct(F.json_object_keys("body"))
    # It also round-trips numbers through doubles and, like `json_object_keys`, rejects huge inputs.
    is_lossy = (
        F.col("body").rlike(_LOSSY_NUMBER_PATTERN)
        | F.json_array_length("body").isNull()
    )
    needs_fallback = F.when(is_list, is_lossy).when(
        is_dict, F.col("object_keys").isNull()
    )
    fallback_summary = F.arrow_udf(_outline_refused, _PAYLOAD_SUMMARY_SCHEMA)(
        F.when(needs_fallback, F.col("body"))
    )
    parsed_df = with_parsed_json(bodies_df, "body", "payload").withColumn(
        "object_keys", F.when(is_dict, keys)
    )
    return parsed_df.select(
        "response_id",
        "endpoint",
        "status_code",
        "content_type",
        "response_size",
        structure.when(is_http_ok & ~is_valid, "non-json").alias("data_structure"),
        F.coalesce("object_keys", fallback_summary["keys"]).alias("object_keys"),
        F.coalesce(fallback_summary["first"], F.when(is_list, sample)).alias(
            "sample_record"
        ),
    )


def _outline_refused(bodies: pa.Array) -> pa.Array:
    """Return each object's keys, or each array's first element as losslessly serialized JSON."""

    def summarize(value: list | dict) -> dict:
        if isinstance(value, dict):
            return {"keys": list(map(encodable, value))}
        return {"first": to_compact_json(value[0]) if value else None}

    summaries = [body and summarize(loads(body, dict)) for body in bodies.to_pylist()]
    return pa.array(
        summaries, pa.struct({"keys": pa.list_(pa.string()), "first": pa.string()})
    )


def _filter_unpaged(responses_df: DataFrame, endpoint: str) -> DataFrame:
    return responses_df.filter(
        (F.col("endpoint") == endpoint) & (F.col("page") == UNPAGED)
    )


def _body_starts_with(bracket: str) -> Column:
    return F.col("body").rlike(rf"\A\s*+\{bracket}")
