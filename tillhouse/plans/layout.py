"""Definitions and constraints for the warehouse's eight tables across three schemas."""

from __future__ import annotations

from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.operators.constraints import Field, TableConstraints
from tillhouse.storage.warehouse import Warehouse

USERS = "raw_data.users"
PRODUCTS = "raw_data.products"
SALES = "raw_data.sales"
USER_MART = "processed_data.user_analytics"
PRODUCT_MART = "processed_data.product_analytics"
DAILY_MART = "processed_data.sales_analytics"
JOB_LOGS = "analytics.etl_job_logs"
QUALITY_METRICS = "analytics.data_quality_metrics"

PRICE_TYPE = "decimal(12,2)"
METRIC_TYPE = "decimal(24,4)"

_UTC_NOW_EXPR = "convert_timezone('UTC', localtimestamp())"
_LINEAGE_FIELDS = (
    Field("source_file", "string", max_length=255),
    Field("extraction_timestamp", "timestamp_ntz", default=_UTC_NOW_EXPR),
)
_PROCESSING_DATE_FIELD = Field(
    "processing_date", "timestamp_ntz", default=_UTC_NOW_EXPR
)

TABLES = {
    USERS: TableConstraints(
        key=["user_id"],
        keep="latest",
        fields=[
            Field("user_id", "bigint", required=True),
            Field("name", "string", required=True, max_length=255),
            Field("email", "string", required=True, max_length=255),
            Field("age", "int"),
            Field("gender", "string", max_length=10),
            Field("location", "string", max_length=255),
            Field("registration_date", "date"),
            Field("last_active", "date"),
            *_LINEAGE_FIELDS,
        ],
    ),
    PRODUCTS: TableConstraints(
        key=["product_id"],
        fields=[
            Field("product_id", "string", required=True, max_length=50),
            Field("name", "string", required=True, max_length=255),
            Field("category", "string", max_length=100),
            Field("price", PRICE_TYPE, max_whole_digits=8),
            Field("description", "string"),
            Field("brand", "string", max_length=100),
            Field("created_date", "date"),
            Field("updated_date", "date"),
            *_LINEAGE_FIELDS,
        ],
    ),
    SALES: TableConstraints(
        key=["sale_id"],
        foreign_keys={"user_id": USERS, "product_id": PRODUCTS},
        fields=[
            Field("sale_id", "string", required=True, max_length=50),
            Field("user_id", "bigint", required=True),
            Field("product_id", "string", required=True, max_length=50),
            Field("quantity", "int", required=True),
            Field("unit_price", PRICE_TYPE, required=True, max_whole_digits=8),
            Field("total_amount", PRICE_TYPE, required=True, max_whole_digits=8),
            Field("sale_date", "date", required=True),
            Field("store_location", "string", max_length=255),
            Field("payment_method", "string", max_length=50),
            *_LINEAGE_FIELDS,
        ],
    ),
    USER_MART: TableConstraints(
        key=["user_id"],
        fields=[
            Field("user_id", "bigint", required=True),
            Field("name", "string", required=True),
            Field("age_group", "string"),
            Field("location", "string"),
            Field("total_purchases", "bigint", default="0"),
            Field("total_spent", MONEY_TYPE, default="0"),
            Field("avg_purchase_value", MONEY_TYPE, default="0"),
            Field("favorite_category", "string"),
            Field("customer_lifetime_days", "int"),
            Field("last_purchase_date", "date"),
            Field("first_purchase_date", "date"),
            Field("is_active", "boolean", default="true"),
            _PROCESSING_DATE_FIELD,
        ],
    ),
    PRODUCT_MART: TableConstraints(
        key=["product_id"],
        fields=[
            Field("product_id", "string", required=True),
            Field("name", "string", required=True),
            Field("category", "string"),
            Field("brand", "string"),
            Field("total_sales", "bigint", default="0"),
            Field("total_revenue", MONEY_TYPE, default="0"),
            Field("avg_price", MONEY_TYPE),
            Field("unique_customers", "bigint", default="0"),
            Field("top_locations", "array<string>"),
            _PROCESSING_DATE_FIELD,
        ],
    ),
    DAILY_MART: TableConstraints(
        key=["date"],
        fields=[
            Field("date", "date", required=True),
            Field("total_sales", "bigint", default="0"),
            Field("total_revenue", MONEY_TYPE, default="0"),
            Field("avg_order_value", MONEY_TYPE, default="0"),
            Field("unique_customers", "bigint", default="0"),
            Field("unique_products", "bigint", default="0"),
            Field("top_category", "string"),
            Field("top_location", "string"),
            _PROCESSING_DATE_FIELD,
        ],
    ),
    JOB_LOGS: TableConstraints(
        fields=[
            Field("run_id", "bigint", required=True),
            Field("job_name", "string", required=True),
            Field("job_type", "string", required=True),
            Field("start_time", "timestamp_ntz", required=True),
            Field("end_time", "timestamp_ntz"),
            Field("status", "string", required=True),
            Field("records_processed", "bigint", default="0"),
            Field("records_loaded", "bigint", default="0"),
            Field("error_message", "string"),
            Field("metadata", "string"),
            Field("created_at", "timestamp_ntz", default=_UTC_NOW_EXPR),
        ],
    ),
    QUALITY_METRICS: TableConstraints(
        fields=[
            Field("table_name", "string", required=True),
            Field("metric_name", "string", required=True),
            Field("metric_value", METRIC_TYPE),
            Field("threshold_value", METRIC_TYPE),
            Field("status", "string", required=True),
            Field("measured_at", "timestamp_ntz", default=_UTC_NOW_EXPR),
            Field("details", "string"),
        ],
    ),
}

# Tables with unbounded growth are partitioned by month on the given column.
MONTH_COLUMNS = {SALES: "sale_date"}
# Every load does key lookups against these tables, so their files are sorted by key.
SORT_COLUMNS = {SALES: "sale_id"}


def create_tables(warehouse: Warehouse, *tables: str) -> None:
    """Create the given tables (all eight by default) if they do not exist."""
    for table in tables or TABLES:
        month_column = MONTH_COLUMNS.get(table)
        sort_column = SORT_COLUMNS.get(table)
        warehouse.create(
            table, TABLES[table].schema, month_column, sorted_by=sort_column
        )


def get_rejects_table(table: str) -> str:
    """Return the name of the table that stores rows rejected from ``table``."""
    return f"{table}_rejects"
