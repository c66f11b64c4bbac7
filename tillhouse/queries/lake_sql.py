"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.lake`."""

from tillhouse.functions.csv_text import MISSING_TOKENS
from tillhouse.queries.shared_sql import SNAPSHOT_COLUMNS, comma_join, union

_PRODUCT_STRING_COLUMNS = (
    "product_id",
    "name",
    "category",
    "description",
    "brand",
    "source_file",
)
_MISSING_TO_NULL_EXPRS = [
    f"if({column} IN {MISSING_TOKENS}, NULL, {column}) AS {column}"
    for column in _PRODUCT_STRING_COLUMNS
]

CSV_EXPORT = f"SELECT * REPLACE ({comma_join(_MISSING_TO_NULL_EXPRS)}) FROM wh_products"

PARQUET_EXPORT = "FROM sales_feed"

JSONL_EXPORT = """
    SELECT * REPLACE (epoch_ms(registration_date) AS registration_date,
                      epoch_ms(last_active) AS last_active,
                      epoch_ms(date_trunc('millisecond', extraction_timestamp))
                          AS extraction_timestamp),
           10 AS key_count
    FROM wh_users
"""

LAKE_DATED_BACKUP = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           'backups/{table}/2024/07/01/{table}_20240701_023000.csv' AS backup_key,
           count(*) AS row_count, count(value) AS filled_count,
           count(DISTINCT value) AS distinct_count
    FROM (SELECT nullif({column}::VARCHAR, '') AS value FROM {table})
    """ for table, columns in SNAPSHOT_COLUMNS.items() for column in columns)

LAKE_INVENTORY = """
    SELECT object_key, size_bytes, last_modified, trim(etag, '"') AS etag,
           coalesce(storage_class, 'STANDARD') AS storage_class
    FROM lake_objects WHERE starts_with(object_key, 'data/raw/')
"""

LAKE_ARCHIVE_MOVES = """
    SELECT raw.object_key, replace(raw.object_key, 'data/raw/', 'archive/') AS archive_key,
           CASE WHEN archived.etag IS NULL THEN 'move' WHEN archived.etag = raw.etag THEN 'delete'
                ELSE 'overwrite' END AS action,
           raw.size_bytes, raw.last_modified
    FROM lake_objects raw
    LEFT JOIN lake_objects archived
        ON archived.object_key = replace(raw.object_key, 'data/raw/', 'archive/')
    WHERE starts_with(raw.object_key, 'data/raw/') AND raw.last_modified < TIMESTAMP '2025-03-02'
"""
