"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

LINEAGE_COLUMNS = ["source_file", "extraction_timestamp"]
USER_COLUMNS = (
    "user_id name email age gender location registration_date last_active".split()
)
PRODUCT_COLUMNS = (
    "product_id name category price description brand created_date updated_date".split()
)
SALE_COLUMNS = (
    "sale_id user_id product_id quantity unit_price total_amount sale_date store_location "
    "payment_method"
).split()
FEED_COLUMNS = {
    "user_feed": [*USER_COLUMNS, "referral_code"],
    "product_feed": PRODUCT_COLUMNS,
    "sales_feed": [*SALE_COLUMNS, "promo_code"],
}
SNAPSHOT_COLUMNS = {
    "wh_users": USER_COLUMNS + LINEAGE_COLUMNS,
    "wh_products": PRODUCT_COLUMNS + LINEAGE_COLUMNS,
    "wh_sales": SALE_COLUMNS + LINEAGE_COLUMNS,
}
NUMERIC_COLUMN_TYPES = {
    "user_id": "BIGINT",
    "age": "INTEGER",
    "quantity": "INTEGER",
    "price": "DECIMAL(12,2)",
    "unit_price": "DECIMAL(12,2)",
    "total_amount": "DECIMAL(12,2)",
}
COMPATIBLE_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DECIMAL(12,2)": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
DATE_COLUMNS = {
    "registration_date",
    "last_active",
    "created_date",
    "updated_date",
    "sale_date",
}

AGE_GROUP = """CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                    WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END"""


def comma_join(exprs: Sequence[str]) -> str:
    return ", ".join(exprs)


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def money_sql(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(18,2)"


def rounded_mean_sql(total: str, count: str) -> str:
    """Return SQL for a mean rounded to the cent, with ties rounded away from zero.

    Uses integer arithmetic because DuckDB divides decimals as floats.
    """
    cents = f"(2 * abs({total} * 100)::HUGEINT + {count}) // nullif(2 * {count}, 0)"
    return f"((sign({total}) * ({cents}))::BIGINT * 0.01)::DECIMAL(18,2)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END"


def typed_date_columns_sql(columns: Sequence[str]) -> str:
    return comma_join(
        [
            f"{parse_date_sql(name)} AS {name}" if name in DATE_COLUMNS else name
            for name in columns
        ]
    )


def cleaned_feed_sql(feed: str, lineage: bool = True) -> str:
    """Return SQL that deduplicates a feed and drops rows containing nulls.

    Columns that are more than 50% null are excluded from the null check.
    """
    columns = FEED_COLUMNS[feed] + (LINEAGE_COLUMNS if lineage else [])
    non_null_or_sparse = " AND ".join(
        f"({name} IS NOT NULL OR 2 * count({name}) OVER () < count(*) OVER ())"
        for name in columns
    )
    return f"(FROM (SELECT DISTINCT {comma_join(columns)} FROM {feed}) QUALIFY {non_null_or_sparse})"


def is_column_retained_sql(feed: str, column: str) -> str:
    """Return SQL that checks whether cleaning retains a feed column (at most 50% null)."""
    return (
        f"(SELECT 2 * count({column}) >= count(*) FROM (SELECT DISTINCT * FROM {feed}))"
    )


def retained_column_count_sql(feed: str) -> str:
    count_expr = " + ".join(
        f"(2 * count({name}) >= count(*))::INT"
        for name in FEED_COLUMNS[feed] + LINEAGE_COLUMNS
    )
    return f"(SELECT {count_expr} FROM (SELECT DISTINCT * FROM {feed}))"


def deduplicate_by_key_sql(columns: Sequence[str], direction: str) -> str:
    """Return a QUALIFY clause that deduplicates on the first column.

    Keeps the first row ordered by extraction time in ``direction``, breaking ties on all columns.
    """
    order_by = f"extraction_timestamp {direction}, {comma_join(columns)}"
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {columns[0]} ORDER BY {order_by}) = 1"
    )


def json_field_sql(record: str, path: str, sql_type: str = "VARCHAR") -> str:
    """Return SQL that casts a JSON field to ``sql_type``, or null on type mismatch or overflow."""
    is_compatible_type = (
        f"json_type({record}, '{path}') IN ({COMPATIBLE_JSON_TYPES[sql_type]})"
    )
    return f"CASE WHEN {is_compatible_type} THEN try_cast(({record} ->> '{path}') AS {sql_type}) END"


def json_fields_sql(record: str, fields: Sequence[str]) -> str:
    exprs = (
        json_field_sql(record, f"$.{name}", NUMERIC_COLUMN_TYPES.get(name, "VARCHAR"))
        for name in fields
    )
    return comma_join([f"{expr} AS {name}" for expr, name in zip(exprs, fields)])


SUCCESSFUL_RESPONSES = """(
    SELECT *, try_cast(body AS JSON) AS payload FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND status_code < 400 AND json_valid(body)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY call_id, page)
)"""


def unpaged_records_sql(endpoint: str, payload: str = "payload") -> str:
    """Return SQL that explodes an endpoint's successful, unpaginated responses into records."""
    return f"""(
        SELECT call_id, endpoint, fetched_at, unnest(records) AS record,
               generate_subscripts(records, 1)::INT AS position
        FROM (SELECT *, CASE json_type({payload}) WHEN 'ARRAY' THEN json_extract({payload}, '$[*]')
                                                  WHEN 'OBJECT' THEN [{payload}] END AS records
              FROM {SUCCESSFUL_RESPONSES} WHERE endpoint = '{endpoint}' AND page = 0)
    )"""


COMPLETE_API_PRODUCTS = f"""(
    FROM (SELECT DISTINCT call_id, {json_fields_sql("record", PRODUCT_COLUMNS)},
                 endpoint AS source_endpoint, fetched_at AS extraction_timestamp
          FROM {unpaged_records_sql("products")})
    WHERE COLUMNS(*) IS NOT NULL
)"""
