"""Job specs and source schemas for the retailer's standard loads."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from tillhouse.functions.parsing import ISO_DATE_FORMAT
from tillhouse.plans.layout import PRODUCTS, SALES, USERS

Spec = Mapping[str, Any]

# Raw record schemas as sent by upstream producers. Dates are unparsed strings.
USER_RECORD_SCHEMA = (
    "user_id bigint, name string, email string, age int, gender string, location string, "
    "registration_date string, last_active string"
)
PRODUCT_RECORD_SCHEMA = (
    "product_id string, name string, category string, price decimal(12,2), description string, "
    "brand string, created_date string, updated_date string"
)
SALE_RECORD_SCHEMA = (
    "sale_id string, user_id bigint, product_id string, quantity int, unit_price decimal(12,2), "
    "total_amount decimal(12,2), sale_date string, store_location string, payment_method string"
)

# Feed schemas extend the parsed records with optional columns and lineage columns.
_LINEAGE_SCHEMA = "source_file string, extraction_timestamp timestamp_ntz"
USER_FEED_SCHEMA = f"{USER_RECORD_SCHEMA}, referral_code string, {_LINEAGE_SCHEMA}"
PRODUCT_FEED_SCHEMA = f"{PRODUCT_RECORD_SCHEMA}, {_LINEAGE_SCHEMA}"
SALES_FEED_SCHEMA = f"{SALE_RECORD_SCHEMA}, promo_code string, {_LINEAGE_SCHEMA}"
STORE_FILE_FEED_SCHEMA = f"file_path string, {SALE_RECORD_SCHEMA}, {_LINEAGE_SCHEMA}"

ADULT_AGE_FILTER = {"age": {"min": 18, "max": 100}}
EXCLUDE_REFUNDS_FILTER = {"total_amount": {"min": 0}}
KEEP_ALL_COLUMNS = {"missing_threshold": 1.0}


def build_date_conversion_spec(*column_names: str) -> Spec:
    """Build the transform spec section that parses yyyy-MM-dd string columns."""
    return {
        "type_mapping": dict.fromkeys(
            column_names, {"type": "datetime", "format": ISO_DATE_FORMAT}
        )
    }


def build_products_api_source(responses_table: str) -> Spec:
    """Build the job spec source section that reads products from stored API responses."""
    return {
        "type": "api",
        "endpoint": "products",
        "replies": responses_table,
        "schema": PRODUCT_RECORD_SCHEMA,
    }


def users_job(source: Spec) -> Spec:
    """Build a job spec that overwrites the users table with each adult's latest complete row."""
    return _build_validated_load_job(
        source, USERS, "replace", {"filters": ADULT_AGE_FILTER}
    )


def products_job(source: Spec) -> Spec:
    """Build a job spec that appends the first complete row of each new product."""
    return _build_validated_load_job(source, PRODUCTS, "append", {})


def sales_job(source: Spec) -> Spec:
    """Build a job spec that appends the first complete row of each new sale.

    Refunds and sales that reference an unknown user or product are excluded.
    """
    return _build_validated_load_job(
        source, SALES, "append", {"filters": EXCLUDE_REFUNDS_FILTER}
    )


def build_upsert_job(
    source: Spec, table: str, update_columns: list[str] | None = None
) -> Spec:
    """Build a job spec that upserts the latest version of each row into ``table``.

    An update may clear a value, so rows with nulls are kept and invalid optional values are set to
    null. Foreign keys are not enforced, as an update may arrive before its user or product.
    """
    return {
        **_build_validated_load_job(
            source, table, "upsert", {"cleaning": {"handle_missing": "keep"}}
        ),
        "constraints": {"keep": "latest", "null_invalid": True, "foreign_keys": {}},
        "update_columns": update_columns,
    }


def _build_validated_load_job(
    source: Spec, table: str, strategy: str, transformations: Spec
) -> Spec:
    return {
        **source,
        "transformations": transformations,
        "table_name": table,
        "load_strategy": strategy,
        "constraints": {},
    }
