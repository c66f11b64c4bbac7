"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.cleaning`."""

from tillhouse.queries.shared_sql import (
    FEED_COLUMNS,
    LINEAGE_COLUMNS,
    cleaned_feed_sql,
    comma_join,
    parse_date_sql,
    union,
)

DROP_RESENT_SALES = f"""
    SELECT {comma_join(FEED_COLUMNS["sales_feed"])},
           first(source_file ORDER BY extraction_timestamp, source_file) AS source_file,
           min(extraction_timestamp) AS extraction_timestamp,
           count(*) AS copies, count(DISTINCT source_file) AS file_count
    FROM sales_feed GROUP BY ALL
"""

DROP_SPARSE_COLUMNS = union(f"""
    SELECT '{feed}' AS table_name, column_name, distinct_rows, distinct_rows - filled AS null_count,
           2 * filled >= distinct_rows AS kept, (SELECT count(*) FROM {cleaned_feed_sql(feed)}) AS rows_left
    FROM (SELECT unnest({columns + LINEAGE_COLUMNS}) AS column_name, count(*) AS distinct_rows,
                 unnest([{comma_join([f"count({column})" for column in columns + LINEAGE_COLUMNS])}]) AS filled
          FROM (SELECT DISTINCT * FROM {feed}))
    """ for feed, columns in FEED_COLUMNS.items())


def _median_sql(column: str) -> str:
    lower = f"quantile_disc({column}, 0.5)"
    upper = f"quantile_disc({column}, -0.5)"
    return f"({lower}::DECIMAL(18,2) + {upper}) * 0.5 AS median_{column}"


FILL_MEDIAN = f"""
    WITH sales AS (SELECT DISTINCT * FROM sales_feed)
    SELECT sale_id, source_file,
           coalesce(s.quantity, median_quantity)::DECIMAL(11,1) AS quantity,
           coalesce(s.unit_price, median_unit_price)::DECIMAL(13,3) AS unit_price,
           coalesce(s.total_amount, median_total_amount)::DECIMAL(13,3) AS total_amount,
           (s.quantity IS NULL AND median_quantity IS NOT NULL)::INT
           + (s.unit_price IS NULL AND median_unit_price IS NOT NULL)::INT
           + (s.total_amount IS NULL AND median_total_amount IS NOT NULL)::INT AS filled_count
    FROM sales s,
         (SELECT {_median_sql("quantity")}, {_median_sql("unit_price")}, {_median_sql("total_amount")}
          FROM sales)
"""


def _fill_mode_sql(column: str) -> str:
    non_null_sql = f"SELECT {column} FROM users WHERE {column} IS NOT NULL"
    ranked_sql = f"{non_null_sql} GROUP BY {column} ORDER BY count(*) DESC, {column}"
    return f"coalesce({column}, ({ranked_sql} LIMIT 1)) AS {column}"


_USER_STRING_COLUMNS = [
    column for column in FEED_COLUMNS["user_feed"] if column not in ("user_id", "age")
]

FILL_MODE = f"""
    WITH users AS (SELECT DISTINCT * FROM user_feed)
    SELECT * REPLACE ({comma_join([_fill_mode_sql(column) for column in _USER_STRING_COLUMNS])}) FROM users
"""


def _timestamp_or_text_sql(column: str) -> str:
    is_parseable = (
        f"(SELECT count({column}) = count({parse_date_sql(column)}) FROM user_feed)"
    )
    return f"""CASE WHEN {is_parseable} THEN ({parse_date_sql(column)})::TIMESTAMP END AS {column}_ts,
               CASE WHEN NOT {is_parseable} THEN {column} END AS {column}_text"""


CONVERT_DATES = f"""
    SELECT user_id, source_file,
           {_timestamp_or_text_sql("registration_date")}, {_timestamp_or_text_sql("last_active")}
    FROM user_feed
"""

_CONVERSIONS = {
    "total_amount": ("bigint", "try_cast(trunc(total_amount) AS BIGINT)"),
    "unit_price": ("int", "try_cast(trunc(unit_price) AS INTEGER)"),
    "quantity": ("smallint", "try_cast(quantity AS SMALLINT)"),
    "user_id": ("string", "user_id"),
    "product_id": (
        "bigint",
        "try_cast(regexp_extract(product_id, '^-?[0-9]+$') AS BIGINT)",
    ),
}

CONVERT_TYPES = union(f"""
    SELECT '{column}' AS column_name, '{target_type}' AS target_type,
           count({column}) - count(result) AS failed_values, failed_values = 0 AS converted,
           if(converted, count(DISTINCT result), count(DISTINCT {column})) AS distinct_values,
           if(converted AND target_type <> 'string', sum(result), NULL)::DECIMAL(38,0) AS value_sum
    FROM (SELECT {column}, {cast_expr} AS result FROM sales_feed)
    """ for column, (target_type, cast_expr) in _CONVERSIONS.items())
