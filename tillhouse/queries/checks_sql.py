"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.checks`."""

from tillhouse.queries.shared_sql import (
    FEED_COLUMNS,
    SNAPSHOT_COLUMNS,
    comma_join,
    money_sql,
    union,
)

_GENDERS = "('f', 'm', 'x')"
_PAYMENT_METHODS = "('card', 'wallet', 'cash', 'transfer', 'voucher')"
_RULES = (
    ("user_feed", "user_id", "not_null", "user_id IS NULL"),
    ("user_feed", "email", "not_null", "email IS NULL"),
    ("user_feed", "age", "not_null", "age IS NULL"),
    ("user_feed", "age", "range", "age NOT BETWEEN 18 AND 100"),
    ("user_feed", "gender", "allowed_values", f"(gender IN {_GENDERS}) IS NOT TRUE"),
    ("sales_feed", "sale_id", "not_null", "sale_id IS NULL"),
    ("sales_feed", "total_amount", "not_null", "total_amount IS NULL"),
    ("sales_feed", "source_file", "not_null", "source_file IS NULL"),
    ("sales_feed", "quantity", "range", "quantity NOT BETWEEN 1 AND 100"),
    ("sales_feed", "total_amount", "range", "total_amount NOT BETWEEN 0 AND 10000"),
    (
        "sales_feed",
        "payment_method",
        "allowed_values",
        f"payment_method IN {_PAYMENT_METHODS} IS NOT TRUE",
    ),
)

VALIDATE_RULES = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, failed = 0 AS passed,
           failed AS failed_count, 100 * failed / nullif(total, 0) AS failed_percentage
    FROM (SELECT count(*) FILTER ({failure_condition}) AS failed, count(*) AS total FROM {table})
    """ for table, column, rule, failure_condition in _RULES)

DISALLOWED_VALUES = f"""
    SELECT 'gender' AS column_name, gender AS value, count(*) AS row_count FROM user_feed
    WHERE gender IS NULL OR gender NOT IN {_GENDERS} GROUP BY gender
    UNION ALL
    SELECT 'payment_method', payment_method, count(*) FROM sales_feed
    WHERE payment_method NOT IN {_PAYMENT_METHODS} GROUP BY payment_method
"""

_TABLES_BY_KEY = {
    "user_id": ("wh_users", "user_feed"),
    "email": ("wh_users", "user_feed"),
    "product_id": ("wh_products", "product_feed"),
    "sale_id": ("wh_sales", "sales_feed"),
}

UNIQUE_KEY_CHECK = union(f"""
    SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, coalesce(stored, 0) AS stored_rows,
           coalesce(incoming, 0) AS batch_rows, coalesce(versions, 0) AS batch_versions
    FROM (SELECT {key}, count(*) AS stored FROM {table} GROUP BY 1)
    FULL JOIN (SELECT {key}, count(*) AS incoming,
                      count(DISTINCT ({comma_join(FEED_COLUMNS[feed])})) AS versions
               FROM {feed} GROUP BY 1) USING ({key})
    WHERE {key} IS NOT NULL AND stored_rows + batch_rows > 1
    """ for key, (table, feed) in _TABLES_BY_KEY.items())

FOREIGN_KEY_CHECK = union(f"""
    SELECT '{key}' AS column_name, {key}::VARCHAR AS missing_value, count(*) AS row_count,
           {money_sql("sum(total_amount)")} AS amount,
           ({key} IN (SELECT {key} FROM {_TABLES_BY_KEY[key][1]})) IS TRUE AS in_feed
    FROM sales_feed ANTI JOIN {_TABLES_BY_KEY[key][0]} USING ({key})
    WHERE {key} IS NOT NULL GROUP BY {key}
    """ for key in ("user_id", "product_id"))

_PROFILES = union(f"""
    SELECT '{table}' AS table_name, list_position({columns}, column_name) AS position,
           true AS table_exists, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           row_count - filled[position] AS null_count, row_count, {len(columns)} AS column_count
    FROM (DESCRIBE {table}),
         (SELECT count(*) AS row_count, [{comma_join([f"count({column})" for column in columns])}] AS filled
          FROM {table})
    """ for table, columns in SNAPSHOT_COLUMNS.items())

TABLE_PROFILE = (
    f"{_PROFILES} UNION ALL SELECT 'wh_returns', 0, false, NULL, NULL, NULL, NULL, NULL"
)
