"""Streaming jobs that load the raw tables.

Duplicates can arrive arbitrarily late, so no watermark could bound a state store here. Instead, the
target table serves as the state, and each batch is checked against it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import Field, TableConstraints
from tillhouse.operators.skew import flag_first_per_key
from tillhouse.plans.admission import LoadValidator
from tillhouse.plans.layout import PRODUCTS, SALES, TABLES, create_tables
from tillhouse.storage.maintenance import merge_into_partitions
from tillhouse.storage.scratch import temporary_stages
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.runner import process_available

# A stream's schema is fixed, so it cannot drop sparse columns. It rejects incomplete rows instead.
SALE_RULES = TableConstraints(
    fields=[
        dataclasses.replace(field, required=True) for field in TABLES[SALES].fields
    ],
    key=TABLES[SALES].key,
    minimums={"total_amount": 0},
)
PRODUCT_RULES = dataclasses.replace(TABLES[PRODUCTS], keep="latest", null_invalid=True)

STORE_SALES = "raw_data.store_sales"
# Each till assigns sale IDs independently, so this table has no unique key.
STORE_SALE_RULES = TableConstraints(
    fields=[Field("file_path", "string"), *TABLES[SALES].fields],
    minimums={"total_amount": 0},
)


def ingest_sales(feed: Feed, warehouse: Warehouse) -> None:
    """Append the first valid row for each sale, rejecting later duplicates and corrections."""
    create_tables(warehouse, SALES)
    validator = LoadValidator(warehouse, SALES, SALE_RULES, new_keys_only=True)
    _validate_and_load(
        validator, feed, "sales_ingest", partial(warehouse.append, SALES)
    )


def ingest_store_files(feed: Feed, warehouse: Warehouse) -> None:
    """Append complete sales rows from store files with their source path, excluding refunds."""
    warehouse.create(STORE_SALES, STORE_SALE_RULES.schema)
    validator = LoadValidator(warehouse, STORE_SALES, STORE_SALE_RULES)
    _validate_and_load(
        validator, feed, "store_files", partial(warehouse.append, STORE_SALES)
    )


def upsert_products(feed: Feed, warehouse: Warehouse) -> None:
    """Upsert the latest version of each product, regardless of arrival order."""
    rules = PRODUCT_RULES
    warehouse.create(PRODUCTS, rules.schema, hash_of="product_id")

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        # No hot keys: each key has at most two rows, the stored version and the batch's latest.
        flagged = flag_first_per_key(
            versions, rules.key, rules.preference, hot=(), flag="is_latest"
        )
        return flagged.filter("is_latest").drop("is_latest")

    def upsert_batch(updates: DataFrame, load_id: str) -> None:
        merge_into_partitions(
            warehouse, PRODUCTS, updates, get_latest_versions, load_id
        )

    _validate_and_load(
        LoadValidator(warehouse, PRODUCTS, rules), feed, "product_upsert", upsert_batch
    )


def _validate_and_load(
    validator: LoadValidator,
    feed: Feed,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    warehouse = validator.warehouse

    def load_batch(batch: DataFrame, load_id: str) -> None:
        if warehouse.has_load(validator.table, load_id):
            return
        with temporary_stages(warehouse.spark) as stager:
            # Drop exact duplicates first, as they are not worth recording as rejects.
            rows = stager(batch.distinct()) if validator.rules.key else batch
            write_batch(validator.admit(rows, stager, load_id).accepted, load_id)

    process_available(feed, warehouse, stream_name, load_batch)
