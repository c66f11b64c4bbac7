"""Streaming jobs that incrementally update the daily mart and store totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.shaping import union_all
from tillhouse.plans.dashboards import combine_store_totals, compute_store_totals
from tillhouse.plans.layout import DAILY_MART, PRODUCTS, SALES, create_tables
from tillhouse.plans.marts import daily_mart, store_mart
from tillhouse.plans.standard_jobs import SALE_RECORD_SCHEMA
from tillhouse.session import to_struct_type, utc_now
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.runner import process_available

COUNTED_SALES = "reports.counted_sales"
STORE_TOTALS = "reports.store_totals"


def maintain_daily_mart(sales: Feed, warehouse: Warehouse) -> None:
    """Append incoming sales and recompute the daily mart for the affected dates.

    Distinct counts and top rankings are not additive, so each affected date, however old, is
    recomputed from all its stored sales. Only the month partitions containing those dates are read.
    Assumes that the sales are already validated and that this job is the sales table's only writer.
    """
    create_tables(warehouse, SALES, DAILY_MART)

    def refresh_mart(batch: DataFrame, load_id: str) -> None:
        affected_dates = (
            warehouse.append(SALES, batch, load_id).select("sale_date").distinct()
        )
        stored_sales = warehouse.read(SALES, warehouse.parts(SALES, affected_dates))
        # Safe to broadcast: there is at most one row per calendar date.
        affected_sales = stored_sales.join(
            F.broadcast(affected_dates), "sale_date", "left_semi"
        )
        mart_rows = daily_mart(warehouse.read(PRODUCTS), affected_sales)
        store_mart(warehouse, DAILY_MART, mart_rows, utc_now(), load_id)

    process_available(sales, warehouse, "daily_mart", refresh_mart)


def maintain_store_totals(feed: Feed, warehouse: Warehouse) -> None:
    """Update sales, revenue and average order value per store, counting duplicate rows once.

    Previously counted rows are partitioned by sale month. Duplicates share a sale date, so each
    batch is deduplicated against only its own month partitions before being added to the totals.
    """
    schema = to_struct_type(SALE_RECORD_SCHEMA)
    warehouse.create(COUNTED_SALES, schema, month_of="sale_date")
    warehouse.create(
        STORE_TOTALS, compute_store_totals(warehouse.read(COUNTED_SALES)).schema
    )

    def update_totals(batch: DataFrame, load_id: str) -> None:
        batch = batch.select(*schema.names).filter(all_not_null(schema.names))
        counted_sales = warehouse.read(
            COUNTED_SALES, warehouse.parts(COUNTED_SALES, batch)
        )
        new_sales = batch.distinct().join(counted_sales, schema.names, "left_anti")
        appended_sales = warehouse.append(COUNTED_SALES, new_sales, load_id)
        partial_totals = union_all(
            [warehouse.read(STORE_TOTALS), compute_store_totals(appended_sales)]
        )
        warehouse.rewrite(
            STORE_TOTALS, combine_store_totals(partial_totals), load_id=load_id
        )

    process_available(feed, warehouse, "store_totals", update_totals)
