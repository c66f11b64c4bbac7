"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.tables`."""

from tillhouse.queries.shared_sql import (
    FEED_COLUMNS,
    LINEAGE_COLUMNS,
    comma_join,
    union,
)

TYPED_TABLE_CREATE = union(f"""
    SELECT '{feed}' AS table_name, column_name,
           list_position({columns + LINEAGE_COLUMNS}, column_name) AS position, column_type AS sql_type,
           CASE WHEN column_type = 'VARCHAR' THEN greatest(coalesce(longest[position], 255), 1)::INT
           END AS max_length,
           position = 1 AS is_primary_key
    FROM (DESCRIBE {feed}),
         (SELECT [{comma_join([f"max(length({name}::VARCHAR))" for name in columns + LINEAGE_COLUMNS])}]
                     AS longest
          FROM {feed})
    """ for feed, columns in FEED_COLUMNS.items())

DATABASE_LOAD = "FROM wh_sales"

TABLE_BACKUP = "SELECT 'users_backup_20240701_023000' AS backup_name, * FROM wh_users"

SALES_RETENTION_ARCHIVE = """
    SELECT sale_id, if(extraction_timestamp < TIMESTAMP '2024-06-01', 'archive', 'live') AS kept_in,
           sale_date, total_amount, extraction_timestamp
    FROM wh_sales
"""
