"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.reports`."""

from tillhouse.queries.shared_sql import (
    cleaned_feed_sql,
    rounded_mean_sql,
    parse_date_sql,
)

_CLEANED_FEED_CTES = f"""
    users AS {cleaned_feed_sql("user_feed", lineage=False)},
    products AS {cleaned_feed_sql("product_feed", lineage=False)},
    sales AS {cleaned_feed_sql("sales_feed", lineage=False)}
"""
_AVG_ORDER_VALUE = rounded_mean_sql("sum(total_amount)", "count(*)")


def _histogram_sql(table: str, integer_expr: str, num_bins: int) -> str:
    return f"""(
        SELECT bin, count(value) AS row_count
        FROM range(1, {num_bins + 1}) AS every_bin(bin) LEFT JOIN (
            SELECT value, if(low = high, {num_bins // 2 + 1},
                least((value - low) * {num_bins} // nullif(high - low, 0) + 1, {num_bins})) AS bin
            FROM (SELECT value, min(value) OVER () AS low, max(value) OVER () AS high
                  FROM (SELECT ({integer_expr})::BIGINT AS value FROM {table}))
        ) USING (bin) GROUP BY bin
    )"""


WEB_DASHBOARD_DATA = f"""
    WITH {_CLEANED_FEED_CTES}
    SELECT section, label, value::DECIMAL(18,2) AS value FROM (
        SELECT 'metrics', 'total_revenue', coalesce(sum(total_amount), 0) FROM sales
        UNION ALL SELECT 'metrics', 'total_sales', coalesce(sum(total_amount), 0) FROM sales
        UNION ALL SELECT 'metrics', 'avg_order_value', {_AVG_ORDER_VALUE} FROM sales
        UNION ALL SELECT 'metrics', 'total_users', count(*) FROM users
        UNION ALL SELECT 'metrics', 'unique_locations', count(DISTINCT location) FROM users
        UNION ALL SELECT 'metrics', 'total_products', count(*) FROM products
        UNION ALL SELECT 'metrics', 'product_categories', count(DISTINCT category) FROM products
        UNION ALL SELECT 'sales_timeline', sale_date, sum(total_amount) FROM sales
                  WHERE {parse_date_sql("sale_date")} IS NOT NULL GROUP BY sale_date
        UNION ALL (SELECT 'top_products', product_id, sum(total_amount) AS revenue FROM sales
                   GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 5)
        UNION ALL SELECT 'age_groups', label, count(age)
                  FROM (VALUES ('18-24', 1, 25), ('25-34', 26, 35), ('35-44', 36, 45),
                               ('45+', 46, 100)) AS bands(label, youngest, oldest)
                  LEFT JOIN users ON age BETWEEN youngest AND oldest GROUP BY label
        UNION ALL SELECT 'locations', location, count(*) FROM users GROUP BY location
    ) AS figures(section, label, value)
"""

OVERVIEW_DASHBOARD_DATA = f"""
    WITH {_CLEANED_FEED_CTES}, counts(panel, label, row_count) AS (
        SELECT 'record_counts', 'Users', count(*) FROM users
        UNION ALL SELECT 'record_counts', 'Products', count(*) FROM products
        UNION ALL SELECT 'record_counts', 'Sales', count(*) FROM sales
        UNION ALL SELECT 'age_histogram', bin::VARCHAR, row_count
                  FROM {_histogram_sql("users", "age", 8)}
        UNION ALL SELECT 'categories', category, count(*) FROM products GROUP BY category
        UNION ALL SELECT 'payment_methods', payment_method, count(*) FROM sales
                  GROUP BY payment_method
    )
    SELECT panel, label, row_count,
           ((2000 * row_count + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4,1) AS share_percent
    FROM (SELECT *, (sum(row_count) OVER (PARTITION BY panel))::BIGINT AS total FROM counts)
"""

DETAIL_DASHBOARD_DATA = f"""
    WITH {_CLEANED_FEED_CTES}, rankings(panel, label, value) AS (
        SELECT 'store_revenue', store_location, sum(total_amount) FROM sales GROUP BY store_location
        UNION ALL SELECT 'store_avg_order', store_location, {_AVG_ORDER_VALUE} FROM sales
                  GROUP BY store_location
        UNION ALL SELECT 'user_locations', location, count(*) FROM users GROUP BY location
    )
    SELECT panel, label,
           (row_number() OVER (PARTITION BY panel ORDER BY value DESC, label))::INT AS position,
           value::DECIMAL(18,2) AS value
    FROM rankings
    UNION ALL
    SELECT 'price_histogram', bin::VARCHAR, bin::INT, row_count::DECIMAL(18,2)
    FROM {_histogram_sql("products", "price * 100", 10)}
"""

RECENT_SALES = f"""
    SELECT (row_number() OVER (ORDER BY date DESC, sale_id, user_id, product_id, amount, location,
                                        payment_method))::INT AS position, *
    FROM (SELECT sale_id, user_id, product_id, total_amount AS amount,
                 {parse_date_sql("sale_date")} AS date, store_location AS location, payment_method
          FROM {cleaned_feed_sql("sales_feed", lineage=False)})
    WHERE date IS NOT NULL QUALIFY position <= 10
"""

FIRST_ROWS_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY date DESC, load_position))::INT AS position, *
    FROM (SELECT sale_id, user_id, product_id, total_amount AS amount, sale_date AS date,
                 store_location AS location,
                 (row_number() OVER (ORDER BY extraction_timestamp, sale_id))::INT AS load_position
          FROM wh_sales QUALIFY load_position <= 10)
"""
