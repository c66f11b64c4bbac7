"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.loads`."""

from tillhouse.queries.shared_sql import (
    COMPLETE_API_PRODUCTS,
    PRODUCT_COLUMNS,
    SNAPSHOT_COLUMNS,
    cleaned_feed_sql,
    comma_join,
    deduplicate_by_key_sql,
    parse_date_sql,
    typed_date_columns_sql,
)

_USERS, _PRODUCTS, _SALES = SNAPSHOT_COLUMNS.values()


def new_sales_sql(users_table: str, products_table: str) -> str:
    """Return SQL for the new sales to append, validated against the user and product tables."""
    return f"""
        FROM (SELECT {typed_date_columns_sql(_SALES)} FROM {cleaned_feed_sql("sales_feed")})
        WHERE total_amount >= 0 AND sale_date IS NOT NULL
          AND user_id IN (SELECT user_id FROM {users_table})
          AND product_id IN (SELECT product_id FROM {products_table})
          AND sale_id NOT IN (SELECT sale_id FROM wh_sales)
        {deduplicate_by_key_sql(_SALES, "ASC")}
    """


def _merged(
    table: str, feed: str, required: list[str], update_columns: list[str] | None = None
) -> str:
    columns = SNAPSHOT_COLUMNS[table]
    key = columns[0]
    update_exprs = [
        f"{'changes' if name in (update_columns or columns) else table}.{name}"
        for name in columns
    ]
    return f"""
        WITH changes AS (
            FROM (SELECT {typed_date_columns_sql(columns)} FROM {feed})
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required)}
            {deduplicate_by_key_sql(columns, "DESC")}
        )
        SELECT *, 'kept' AS action FROM {table} ANTI JOIN changes USING ({key})
        UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN {table} USING ({key})
        UNION ALL SELECT {comma_join(update_exprs)}, 'updated' FROM {table} JOIN changes USING ({key})
    """


USERS_CSV_LOAD = f"""
    FROM (SELECT {typed_date_columns_sql(_USERS)} FROM {cleaned_feed_sql("user_feed")})
    WHERE age BETWEEN 18 AND 100 AND registration_date IS NOT NULL AND last_active IS NOT NULL
    {deduplicate_by_key_sql(_USERS, "DESC")}
"""

PRODUCTS_CSV_LOAD = f"""
    FROM wh_products UNION ALL
    FROM (SELECT {typed_date_columns_sql(_PRODUCTS)} FROM {cleaned_feed_sql("product_feed")})
    WHERE created_date IS NOT NULL AND updated_date IS NOT NULL
      AND product_id NOT IN (SELECT product_id FROM wh_products)
    {deduplicate_by_key_sql(_PRODUCTS, "ASC")}
"""

SALES_CSV_LOAD = new_sales_sql("wh_users", "wh_products")

SALES_LOAD_REJECTS = f"""
    WITH screened AS (
        SELECT *, list_filter([
                   if(sale_date IS NULL, 'sale_date:invalid', NULL),
                   if(user_id IN (SELECT user_id FROM wh_users), NULL, 'user_id:unknown'),
                   if(product_id IN (SELECT product_id FROM wh_products),
                      NULL, 'product_id:unknown'),
                   if(sale_id IN (SELECT sale_id FROM wh_sales), 'sale_id:already_stored', NULL)
               ], lambda reason: reason IS NOT NULL) AS reasons
        FROM (SELECT {typed_date_columns_sql(_SALES)} FROM {cleaned_feed_sql("sales_feed")})
        WHERE total_amount >= 0
    )
    SELECT reason, count(*) AS row_count, sum(total_amount)::DECIMAL(18,2) AS amount
    FROM (SELECT unnest(reasons) AS reason, total_amount FROM screened
          UNION ALL
          SELECT 'sale_id:repeated', total_amount FROM screened WHERE reasons = []
          QUALIFY row_number() OVER (PARTITION BY sale_id
                                     ORDER BY extraction_timestamp, {comma_join(_SALES)}) > 1)
    GROUP BY reason
"""

PRODUCTS_API_LOAD = f"""
    FROM (SELECT call_id, {typed_date_columns_sql(PRODUCT_COLUMNS)}, source_endpoint, extraction_timestamp
          FROM {COMPLETE_API_PRODUCTS})
    WHERE created_date IS NOT NULL AND updated_date IS NOT NULL
"""

PRODUCTS_UPSERT = _merged("wh_products", "product_feed", ["product_id", "name"])

USERS_PARTIAL_UPSERT = _merged(
    "wh_users", "user_feed", ["user_id", "name", "email"], ["location", "last_active"]
)

SALES_CORRECTIONS_UPSERT = _merged(
    "wh_sales", "sales_feed", required=_SALES[: _SALES.index("store_location")]
)

CONFORM_TO_WAREHOUSE = f"""
    SELECT sale_id, source_file, day AS sale_date, len(reasons) = 0 AS accepted, reasons
    FROM (SELECT *, list_filter([
              CASE WHEN sale_id IS NULL THEN 'sale_id:missing' END,
              CASE WHEN length(sale_id) > 50 THEN 'sale_id:too_long' END,
              CASE WHEN user_id IS NULL THEN 'user_id:missing' END,
              CASE WHEN product_id IS NULL THEN 'product_id:missing' END,
              CASE WHEN length(product_id) > 50 THEN 'product_id:too_long' END,
              CASE WHEN quantity IS NULL THEN 'quantity:missing' END,
              CASE WHEN unit_price IS NULL THEN 'unit_price:missing' END,
              CASE WHEN abs(unit_price) >= 100000000 THEN 'unit_price:overflow' END,
              CASE WHEN total_amount IS NULL THEN 'total_amount:missing' END,
              CASE WHEN abs(total_amount) >= 100000000 THEN 'total_amount:overflow' END,
              CASE WHEN sale_date IS NULL THEN 'sale_date:missing' END,
              CASE WHEN sale_date IS NOT NULL AND day IS NULL THEN 'sale_date:invalid' END,
              CASE WHEN length(store_location) > 255 THEN 'store_location:too_long' END,
              CASE WHEN length(payment_method) > 50 THEN 'payment_method:too_long' END,
              CASE WHEN length(source_file) > 255 THEN 'source_file:too_long' END
          ], lambda reason: reason IS NOT NULL) AS reasons
          FROM (SELECT *, {parse_date_sql("sale_date")} AS day FROM sales_feed))
"""
