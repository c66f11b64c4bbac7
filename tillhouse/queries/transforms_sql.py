"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.transforms`."""

from tillhouse.queries.shared_sql import (
    cleaned_feed_sql,
    is_column_retained_sql,
    retained_column_count_sql,
    rounded_mean_sql,
    union,
)

FILTER_BY_SPEC = """
    FROM sales_feed
    WHERE total_amount BETWEEN 10 AND 500 AND quantity = 1
      AND (payment_method IS NULL OR payment_method IN ('card', 'wallet'))
      AND (store_location IS NULL OR store_location NOT IN ('Webshop', 'Training till'))
"""

CATEGORY_DOMAINS = union(f"""
    SELECT '{col_name}' AS column_name, {col_name} AS value,
           (row_number() OVER (ORDER BY {col_name}) - 1)::INT AS code,
           count(*) AS rows_before, count(*) FILTER (total_amount >= 500) AS rows_after
    FROM sales_feed WHERE {col_name} IS NOT NULL GROUP BY {col_name}
    """ for col_name in ("store_location", "payment_method"))

DERIVED_FEATURES = f"""
    SELECT sale_id, source_file,
           (quantity::DECIMAL(20,0) * unit_price)::DECIMAL(23,2) AS gross,
           (total_amount - gross)::DECIMAL(24,2) AS gap,
           {rounded_mean_sql("(total_amount * sign(quantity))", "abs(quantity::BIGINT)")}
               ::DECIMAL(12,2) AS paid_per_unit,
           coalesce(gap <> 0, false) OR coalesce(quantity >= 20, false) AS needs_review
    FROM sales_feed
"""

DATE_FEATURES = """
    SELECT sale_id,
           year(sale_date)::INT AS sold_year,
           month(sale_date)::INT AS sold_month,
           day(sale_date)::INT AS sold_day,
           isodow(sale_date)::INT - 1 AS sold_weekday,
           year(extraction_timestamp)::INT AS extracted_year,
           month(extraction_timestamp)::INT AS extracted_month,
           day(extraction_timestamp)::INT AS extracted_day,
           isodow(extraction_timestamp)::INT - 1 AS extracted_weekday
    FROM wh_sales
"""

ONE_HOT_PAYMENT = """
    SELECT sale_id, payment_method,
           list_transform(methods, lambda method: method IS NOT DISTINCT FROM payment_method)
               AS indicators,
           'pay_' || payment_method AS true_indicator
    FROM wh_sales, (SELECT list_sort(list_distinct(list(payment_method))) AS methods FROM wh_sales)
"""

GROUP_AGGREGATE = """
    SELECT store_location, payment_method,
           coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total_amount_sum,
           sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS total_amount_mean,
           min(total_amount) AS total_amount_min, max(total_amount) AS total_amount_max,
           count(total_amount) AS total_amount_count, count(*) AS total_amount_size,
           coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
           count(DISTINCT user_id) AS user_id_nunique
    FROM sales_feed WHERE store_location IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY store_location, payment_method
"""

GROUP_SPREAD = """
    SELECT user_id, n AS total_amount_count, middle::DECIMAL(13,3) AS total_amount_median,
           variance AS total_amount_var, sqrt(variance) AS total_amount_std,
           sqrt(variance / n) AS total_amount_sem,
           CASE WHEN n < 3 THEN NULL WHEN variance = 0 OR abs(skew) < 1e-6 THEN 0 ELSE skew END
               AS total_amount_skew
    FROM (SELECT user_id, count(total_amount) AS n,
                 (quantile_disc(total_amount, 0.5) + quantile_disc(total_amount, -0.5)) * 0.5
                     AS middle,
                 CASE WHEN n < 2 THEN NULL WHEN min(total_amount) = max(total_amount) THEN 0
                      ELSE sum(gap ** 2) / (n - 1) END AS variance,
                 avg(gap ** 3) / nullif(avg(gap ** 2), 0) ** 1.5
                     * sqrt(n * (n - 1)) / nullif(n - 2, 0) AS skew
          FROM (SELECT *, total_amount - avg(total_amount) OVER (PARTITION BY user_id) AS gap
                FROM sales_feed WHERE user_id IS NOT NULL)
          GROUP BY user_id)
"""


def _first_and_last_sql(col_name: str) -> str:
    ordered_non_null = f"({col_name} ORDER BY extraction_timestamp, {col_name}) FILTER ({col_name} IS NOT NULL)"
    return f"first{ordered_non_null} AS {col_name}_first, last{ordered_non_null} AS {col_name}_last"


GROUP_FIRST_LAST = f"""
    SELECT user_id, {_first_and_last_sql("location")}, {_first_and_last_sql("email")},
           bool_or(coalesce(age >= 18, false)) AS adult_any,
           bool_and(coalesce(age >= 18, false)) AS adult_all
    FROM user_feed WHERE user_id IS NOT NULL GROUP BY user_id
"""

TRANSFORM_CHAIN = f"""
    SELECT store_location, year(extraction_timestamp)::INT AS loaded_year,
           month(extraction_timestamp)::INT AS loaded_month,
           count(*) AS sale_id_count, sum(quantity)::BIGINT AS quantity_sum,
           sum(quantity::DECIMAL(20,0) * unit_price) AS gross_sum,
           sum(total_amount)::DECIMAL(22,2) AS total_amount_sum,
           count(DISTINCT user_id) AS user_id_nunique
    FROM {cleaned_feed_sql("sales_feed")}
    WHERE total_amount >= 0 AND (promo_code = 'STAFF' OR NOT {is_column_retained_sql("sales_feed", "promo_code")})
    GROUP BY store_location, loaded_year, loaded_month
"""

TRANSFORM_STEP_SHAPES = f"""
    WITH sizes AS (
        SELECT (SELECT count(*) FROM user_feed) AS raw, count(*) AS clean,
               count(*) FILTER (age BETWEEN 18 AND 100) AS adults,
               count(DISTINCT location) FILTER (age BETWEEN 18 AND 100) AS towns,
               {retained_column_count_sql("user_feed")} AS width
        FROM {cleaned_feed_sql("user_feed")}
    )
    SELECT 1 AS step_no, 'clean_data' AS operation, raw AS input_rows, 11 AS input_columns,
           clean AS output_rows, width AS output_columns FROM sizes
    UNION ALL SELECT 2, 'standardize_columns', clean, width, clean, width FROM sizes
    UNION ALL SELECT 3, 'convert_data_types', clean, width, clean, width FROM sizes
    UNION ALL SELECT 4, 'filter_data', clean, width, adults, width FROM sizes
    UNION ALL SELECT 5, 'create_features', adults, width, adults, width + 4 FROM sizes
    UNION ALL SELECT 6, 'aggregate_data', adults, width + 4, towns, 3 FROM sizes
"""
