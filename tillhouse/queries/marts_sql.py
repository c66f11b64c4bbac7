"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.marts`."""

from tillhouse.queries.shared_sql import AGE_GROUP, rounded_mean_sql, money_sql

USER_ANALYTICS = f"""
    SELECT u.user_id, name, {AGE_GROUP} AS age_group, location,
           count(sale_id) AS total_purchases,
           {money_sql("sum(total_amount)")} AS total_spent,
           {money_sql(rounded_mean_sql("sum(total_amount)", "count(sale_id)"))} AS avg_purchase_value,
           (SELECT category FROM wh_sales own JOIN wh_products USING (product_id)
            WHERE own.user_id = u.user_id
            GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS favorite_category,
           CASE WHEN last_active IS NOT NULL
                THEN (DATE '2024-07-01' - registration_date)::INT END AS customer_lifetime_days,
           max(sale_date) AS last_purchase_date,
           min(sale_date) AS first_purchase_date,
           coalesce(last_active >= DATE '2024-06-01', false) AS is_active
    FROM wh_users u LEFT JOIN wh_sales s ON s.user_id = u.user_id
    GROUP BY u.user_id, name, age, location, registration_date, last_active
"""

PRODUCT_ANALYTICS = f"""
    SELECT product_id, name, category, brand,
           count(sale_id) AS total_sales,
           {money_sql("sum(total_amount)")} AS total_revenue,
           price::DECIMAL(18,2) AS avg_price,
           count(DISTINCT user_id) AS unique_customers,
           list_sort(list_distinct(list(store_location))) AS top_locations
    FROM wh_products LEFT JOIN wh_sales USING (product_id)
    GROUP BY product_id, name, category, brand, price
"""

SALES_ANALYTICS = f"""
    SELECT sale_date AS date,
           count(*) AS total_sales,
           {money_sql("sum(total_amount)")} AS total_revenue,
           {rounded_mean_sql("sum(total_amount)", "count(*)")} AS avg_order_value,
           count(DISTINCT user_id) AS unique_customers,
           count(DISTINCT product_id) AS unique_products,
           (SELECT category FROM wh_sales own JOIN wh_products USING (product_id)
            WHERE own.sale_date = s.sale_date
            GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category,
           (SELECT store_location FROM wh_sales own WHERE own.sale_date = s.sale_date
            GROUP BY store_location ORDER BY count(*) DESC, store_location LIMIT 1) AS top_location
    FROM wh_sales s GROUP BY sale_date
"""

MART_REFRESH_AFTER_ARCHIVE = f"""
    SELECT sale_date AS date, count(*) AS total_sales,
           {money_sql("sum(total_amount)")} AS total_revenue,
           count(DISTINCT user_id) AS unique_customers, processing_date
    FROM (SELECT *, TIMESTAMP '2024-06-01' AS processing_date FROM wh_sales
          WHERE extraction_timestamp IS NULL OR extraction_timestamp < TIMESTAMP '2024-06-01'
          UNION ALL
          SELECT *, TIMESTAMP '2024-07-01' FROM wh_sales WHERE sale_date >= DATE '2024-01-01')
    GROUP BY sale_date, processing_date
    QUALIFY processing_date = max(processing_date) OVER (PARTITION BY sale_date)
"""

SALES_WIDE_TABLE = f"""
    SELECT sale_id, sale_date, user_id, product_id, total_amount, store_location,
           location AS user_location, age_group, category, brand, price AS list_price
    FROM wh_sales
    LEFT JOIN (SELECT user_id, location, {AGE_GROUP} AS age_group FROM wh_users) USING (user_id)
    LEFT JOIN wh_products USING (product_id)
"""

PARAMETER_QUERY = f"""
    SELECT location, contains(name, 'O''') AS name_matches, count(*) AS sale_count,
           count(DISTINCT user_id) AS customers, {money_sql("sum(total_amount)")} AS revenue
    FROM wh_sales JOIN wh_users USING (user_id)
    WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND total_amount >= 20
    GROUP BY location, name_matches
"""


def _drift_sql(
    mart: str, from_clause: str, key: str, stored_condition: str = "true"
) -> str:
    return f"""
        SELECT '{mart}' AS mart_name, {key}::VARCHAR AS key_value,
               if({stored_condition}, count(sale_id) FILTER (is_early), NULL) AS stored_sales,
               if({stored_condition}, {money_sql("sum(total_amount) FILTER (is_early)")}, NULL)
                   AS stored_revenue,
               count(sale_id) AS current_sales, {money_sql("sum(total_amount)")} AS current_revenue
        FROM {from_clause} GROUP BY {key} HAVING bool_or(NOT is_early)
    """


MART_DRIFT_REPORT = f"""
    WITH sales AS (
        SELECT *, coalesce(extraction_timestamp < '2024-06-01', true) AS is_early FROM wh_sales
    )
    {_drift_sql("user_analytics", "wh_users LEFT JOIN sales USING (user_id)", "user_id")}
    UNION ALL
    {_drift_sql("product_analytics", "wh_products LEFT JOIN sales USING (product_id)", "product_id")}
    UNION ALL
    {_drift_sql("sales_analytics", "sales", "sale_date", "bool_or(is_early)")}
"""
