"""DuckDB SQL batch equivalents of the queries in :mod:`tillhouse.queries.streams`."""

from tillhouse.queries.marts_sql import SALES_ANALYTICS
from tillhouse.queries.shared_sql import (
    LINEAGE_COLUMNS,
    PRODUCT_COLUMNS,
    SALE_COLUMNS,
    comma_join,
    rounded_mean_sql,
    money_sql,
    deduplicate_by_key_sql,
    parse_date_sql,
    typed_date_columns_sql,
)

STREAM_SALES_INGEST = f"""
    FROM (SELECT {typed_date_columns_sql(SALE_COLUMNS + LINEAGE_COLUMNS)} FROM sales_feed)
    WHERE COLUMNS(*) IS NOT NULL AND total_amount >= 0
    {deduplicate_by_key_sql(SALE_COLUMNS + LINEAGE_COLUMNS, "ASC")}
"""

STREAM_PRODUCT_UPSERT = f"""
    FROM (SELECT {typed_date_columns_sql(PRODUCT_COLUMNS + LINEAGE_COLUMNS)} FROM product_feed)
    WHERE product_id IS NOT NULL AND name IS NOT NULL
    {deduplicate_by_key_sql(PRODUCT_COLUMNS + LINEAGE_COLUMNS, "DESC")}
"""

STREAM_DAILY_MART = SALES_ANALYTICS

STREAM_STORE_DASHBOARD = f"""
    SELECT store_location, count(*) AS sale_count, {money_sql("sum(total_amount)")} AS revenue,
           {rounded_mean_sql("sum(total_amount)", "count(*)")} AS avg_order_value
    FROM (SELECT DISTINCT {comma_join(SALE_COLUMNS)} FROM sales_feed)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY store_location
"""

STREAM_FILE_QUALITY = f"""
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (total_amount IS NULL OR total_amount <= 0) AS invalid_amounts,
           count(*) FILTER (sale_id IS NULL OR user_id IS NULL OR product_id IS NULL)
               AS missing_keys,
           count(*) - count({parse_date_sql("sale_date")}) AS invalid_dates,
           if(invalid_amounts = 0, 'pass', 'fail') AS status
    FROM sales_feed GROUP BY source_file
"""

STREAM_STEP_MONITOR = """
    WITH entries AS (SELECT DISTINCT * FROM step_log)
    SELECT started.run_id, started.entry_no, started.job_name, started.step,
           started.logged_at AS started_at, ended.logged_at AS ended_at,
           coalesce(ended.status, 'open') AS outcome,
           epoch_us(ended.logged_at) - epoch_us(started.logged_at) AS duration_us
    FROM entries started LEFT JOIN entries ended
        ON ended.run_id = started.run_id AND ended.entry_no = started.entry_no::BIGINT + 1
       AND ended.job_name = started.job_name AND ended.step = started.step
       AND ended.status IN ('success', 'error')
    WHERE started.status = 'started'
"""
