"""Parse paginated REST responses and determine where each call ends.

A sequential client reads pages until one meets a stop condition. With all responses in a table, a
call ends at its lowest-numbered page that meets such a condition, so each page can be evaluated
independently and no call has to be processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.functions.json_values import elements, get_field, cast_variant
from tillhouse.operators.skew import join_dimension
from tillhouse.sources.replies import select_final_responses, explode_records

# Response envelope keys for the records and the pagination metadata, in order of precedence.
RECORD_KEYS = ("data", "results")
PAGINATION_KEYS = ("pagination", "meta")


def parse_pages(responses_df: DataFrame) -> DataFrame:
    """Return one row per requested page, with ``succeeded``, ``records`` and ``total_pages``."""
    payload = F.col("payload")
    records = F.coalesce(*(get_field(payload, key) for key in RECORD_KEYS), payload)
    pagination = F.coalesce(*(get_field(payload, key) for key in PAGINATION_KEYS))
    total_pages = F.nullif(
        cast_variant(get_field(pagination, "total_pages"), LongType()), F.lit(0)
    )
    return select_final_responses(responses_df.filter("page >= 1")).select(
        "call_id",
        "page",
        "endpoint",
        "fetched_at",
        "succeeded",
        elements(records).alias("records"),
        total_pages.alias("total_pages"),
    )


def get_pagination_status(
    pages_df: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return each call's ``last_page`` to extract records from, and whether it is ``complete``.

    A call is complete at an empty page, or after a page that reaches its own ``total_pages`` or
    ``max_pages``. Otherwise it is truncated before its first failed or missing page, and
    ``next_requested`` indicates whether that page was requested.
    """
    page = F.col("page").cast("bigint")
    has_records = F.coalesce(F.array_size("records") > 0, F.lit(False))
    page_limit = F.least("total_pages", F.lit(max_pages or None).cast("bigint"))
    is_final = F.col("succeeded") & (
        ~has_records | F.coalesce(page >= page_limit, F.lit(False))
    )
    page_flags_df = pages_df.select(
        "call_id",
        page.alias("page"),
        has_records.alias("has_records"),
        is_final.alias("complete"),
    )

    # To detect gaps, each page emits a row for itself, for page 1 and for the next page.
    expected_pages_df = page_flags_df.withColumn(
        "number", F.explode(F.array(F.lit(1), page, page + 1))
    )
    is_same_page = F.col("number") == F.col("page")
    page_status_df = expected_pages_df.groupBy("call_id", "number").agg(
        F.bool_or(is_same_page).alias("requested"),
        F.bool_or(is_same_page & F.col("has_records")).alias("has_records"),
        F.bool_or(is_same_page & F.col("complete")).alias("complete"),
    )
    terminal_pages_df = page_status_df.filter("complete OR NOT has_records")
    last_page = F.when(F.col("has_records"), F.col("number")).otherwise(
        F.col("number") - 1
    )
    return terminal_pages_df.groupBy("call_id").agg(
        F.min(last_page).alias("last_page"),
        F.min_by("complete", "number").alias("complete"),
        F.min_by("requested", "number").alias("next_requested"),
    )


def get_failed_paged_calls(status_df: DataFrame) -> DataFrame:
    """Return the calls that are incomplete or have no records, with the reason in ``problem``."""
    error = F.when(~F.col("complete"), "broke off").when(
        F.col("last_page") == 0, "no records"
    )
    return status_df.filter(error.isNotNull()).select(
        "call_id", "last_page", error.alias("problem")
    )


def extract_paged_records(pages_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Explode the records from :func:`parse_pages` up to each call's last page.

    Each row includes its ``page`` and the call's ``complete`` flag.
    """
    limits_df = status_df.select("call_id", "last_page", "complete")
    joined_df = join_dimension(pages_df, limits_df, ["call_id"], salt_by=["page"])
    return explode_records(joined_df.filter("page <= last_page"), "page", "complete")
