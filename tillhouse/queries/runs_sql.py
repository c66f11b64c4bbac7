"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.runs`."""

from tillhouse.queries.loads_sql import PRODUCTS_CSV_LOAD, USERS_CSV_LOAD, new_sales_sql
from tillhouse.queries.shared_sql import (
    COMPLETE_API_PRODUCTS,
    FEED_COLUMNS,
    cleaned_feed_sql,
    is_column_retained_sql,
    json_field_sql,
    retained_column_count_sql,
    money_sql,
    union,
    unpaged_records_sql,
)

_JOB_FEEDS = {
    "users_etl": "user_feed",
    "products_etl": "product_feed",
    "sales_etl": "sales_feed",
}
_FEED_FILTERS = {
    "user_feed": f"age BETWEEN 18 AND 100 OR NOT {is_column_retained_sql('user_feed', 'age')}",
    "product_feed": "true",
    "sales_feed": f"total_amount >= 0 OR NOT {is_column_retained_sql('sales_feed', 'total_amount')}",
}

FULL_RELOAD_RUN = union(f"""
    SELECT '{job}' AS job_name, {position} AS position, true AS succeeded,
           (SELECT count(*) FROM {feed}) AS rows_extracted, count(*) AS rows_loaded,
           {retained_column_count_sql(feed)} AS columns_loaded,
           if({is_column_retained_sql(feed, FEED_COLUMNS[feed][0])}, count(DISTINCT {FEED_COLUMNS[feed][0]}), 0)
               AS distinct_ids
    FROM {cleaned_feed_sql(feed)} WHERE {_FEED_FILTERS[feed]}
    """ for position, (job, feed) in enumerate(_JOB_FEEDS.items(), start=1))

CSV_AND_API_RUN = f"""
    SELECT coalesce(job, 'total') AS job_name, sum(extracted)::BIGINT AS rows_extracted,
           sum(loaded)::BIGINT AS rows_loaded, 'success' AS status
    FROM (SELECT 'users_job' AS job, (SELECT count(*) FROM user_feed) AS extracted,
                 count(*) AS loaded
          FROM {cleaned_feed_sql("user_feed")} WHERE {_FEED_FILTERS["user_feed"]}
          UNION ALL
          SELECT 'products_job', (SELECT count(*) FROM {unpaged_records_sql("products")}), count(*)
          FROM {COMPLETE_API_PRODUCTS})
    GROUP BY ROLLUP (job)
"""

JOB_LIST_RESTART = f"""
    WITH sizes AS (
        SELECT (SELECT count(*) FROM {cleaned_feed_sql("user_feed")}) AS users,
               (SELECT count(*) FROM {cleaned_feed_sql("product_feed")}) AS products,
               (SELECT count(*) FROM {cleaned_feed_sql("sales_feed")}) AS sales
    )
    SELECT 1 AS attempt, 'users_etl' AS job_name, 'success' AS outcome, users AS rows_loaded,
           users AS table_rows, 'partial_success' AS run_status FROM sizes
    UNION ALL SELECT 1, 'products_etl', 'failed', 0, 0, 'partial_success'
    UNION ALL SELECT 2, 'users_etl', 'skipped', 0, users, 'success' FROM sizes
    UNION ALL SELECT 2, 'products_etl', 'success', products, products, 'success' FROM sizes
    UNION ALL SELECT 2, 'sales_etl', 'success', sales, sales, 'success' FROM sizes
"""

DAILY_WAREHOUSE_REFRESH = f"""
    WITH users AS ({USERS_CSV_LOAD}),
         products AS ({PRODUCTS_CSV_LOAD}),
         sales AS (FROM wh_sales UNION ALL {new_sales_sql("users", "products")})
    SELECT 'sales' AS table_name, count(*) AS row_count, count(*) AS sale_count,
           {money_sql("sum(total_amount)")} AS revenue FROM sales
    UNION ALL SELECT 'users', count(*), NULL, NULL FROM users
    UNION ALL SELECT 'products', count(*), NULL, NULL FROM products
    UNION ALL
    SELECT 'user_analytics', (SELECT count(*) FROM users), count(*), {money_sql("sum(total_amount)")}
    FROM sales SEMI JOIN users USING (user_id)
    UNION ALL
    SELECT 'product_analytics', (SELECT count(*) FROM products), count(*),
           {money_sql("sum(total_amount)")}
    FROM sales SEMI JOIN products USING (product_id)
    UNION ALL
    SELECT 'sales_analytics', count(DISTINCT sale_date), count(*), {money_sql("sum(total_amount)")}
    FROM sales
"""

QUALITY_GATE = """
    SELECT metric_name, table_name, value::DECIMAL(24,4) AS metric_value,
           threshold::DECIMAL(24,4) AS threshold_value,
           if(if(threshold = 1, value >= 1, value <= 0), 'pass', 'fail') AS status
    FROM (SELECT 'total_users', 'raw_data.users', count(*), 1 FROM wh_users
          UNION ALL SELECT 'total_products', 'raw_data.products', count(*), 1 FROM wh_products
          UNION ALL SELECT 'total_sales', 'raw_data.sales', count(*), 1 FROM wh_sales
          UNION ALL SELECT 'invalid_sale_amounts', 'raw_data.sales', count(*), 0 FROM wh_sales
                    WHERE total_amount IS NULL OR total_amount <= 0
         ) AS metrics(metric_name, table_name, value, threshold)
"""

RUN_AUDIT = f"""
    SELECT run_id, run_name, start_time, end_time,
           CASE passed_jobs WHEN total_jobs THEN 'success' WHEN 0 THEN 'failed'
                            ELSE 'partial_success' END AS status,
           total_jobs, passed_jobs, total_steps, records_processed, records_loaded
    FROM (SELECT run_id, arg_min(run_name, entry_no) AS run_name,
                 min(logged_at) AS start_time, max(logged_at) AS end_time,
                 count(DISTINCT job_name) AS total_jobs,
                 count(DISTINCT job_name)
                     FILTER (step IN ('csv_job', 'api_job') AND status = 'success') AS passed_jobs,
                 count(*) AS total_steps,
                 coalesce(sum({json_field_sql("parsed", "$.rows_extracted", "BIGINT")}), 0)::BIGINT
                     AS records_processed,
                 coalesce(sum({json_field_sql("parsed", "$.rows_loaded", "BIGINT")}), 0)::BIGINT
                     AS records_loaded
          FROM (SELECT DISTINCT *, try_cast(details AS JSON) AS parsed FROM step_log)
          GROUP BY run_id)
"""

RUN_STEP_SUMMARY = """
    SELECT run_name, count(DISTINCT run_id) AS run_count, count(*) AS total_steps,
           count(*) FILTER (status = 'success') AS successful_steps,
           count(*) FILTER (status = 'error') AS failed_steps,
           min(logged_at) AS start_time, max(logged_at) AS end_time
    FROM (SELECT DISTINCT * FROM step_log) GROUP BY run_name
"""

LOAD_SUMMARY = """
    SELECT run_id, count(*) AS total_loads,
           sum(if(operation = 'execute_query', 0, rows_count))::BIGINT AS total_rows_loaded,
           list_sort(list_distinct(list(if(operation = 'execute_query', NULL, table_name))))
               AS tables_loaded,
           list_sort(list_distinct(list(operation))) AS operations
    FROM (SELECT DISTINCT * FROM load_log) GROUP BY run_id
"""
