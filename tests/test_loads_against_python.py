"""Compare loads that have no SQL equivalent against row-by-row Python reference implementations."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests import plain_csv
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_tuples, get_dataset_dir, connect_duckdb, rows
from tillhouse.operators.casting import convert_types, split_invalid_rows
from tillhouse.queries import api_sql, files_sql, loads, runs, streams

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
SALE_COLUMNS = ", ".join(plain_csv.SALE_PARSERS)


def query_duckdb(statement, data_dir=None):
    return (
        connect_duckdb(data_dir or get_dataset_dir("sf0.01")).sql(statement).fetchall()
    )


def in_utc(text):
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(TIMESTAMP_PATTERN, text)[0])
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def dated(sale):
    return (*sale[:6], plain_csv.day(sale[6] or ""), *sale[7:])


@pytest.fixture(scope="module")
def store_sales():
    """Return the stores' CSV sales and JSON sales, with the file path as each row's first field."""
    csv_files = query_duckdb(
        "SELECT file_path, content FROM landing_files WHERE lower(file_format) = 'csv'"
    )
    csv_sales = [
        (row[0], *row[3:12]) for row in plain_csv.csv_files_scan(dict(csv_files))
    ]
    json_query = f"SELECT file_path, {SALE_COLUMNS} FROM ({files_sql.JSONL_FILES_SCAN}) WHERE NOT is_corrupt"
    return csv_sales, query_duckdb(json_query)


def test_timestamps_are_normalized_to_utc(frame):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T01:00:00.123456789+05:30": datetime(
            2023, 12, 31, 19, 30, 0, 123456
        ),
    }
    invalid_values = [
        "2024-02-30T10:00:00Z",
        "2024-03-08T24:00:00Z",
        "2024-03-08T10:00:00+18:01",
    ]
    df = frame("at string", *([text] for text in expected))
    assert rows(convert_types(df, {"at": "datetime"})) == sorted(zip(expected.values()))
    valid_df, rejected_df = split_invalid_rows(
        df.union(frame("at string", *zip(invalid_values))), {"at": "datetime"}
    )
    assert (
        valid_df.count() == 3
        and rows(rejected_df, "reasons") == [(["at:invalid"],)] * 3
    )


def test_sales_history_load_matches_reference(spark):
    file_contents, raw_rows = defaultdict(str), set()
    blocks = query_duckdb(
        "SELECT file_path, content FROM export_blocks ORDER BY block_no, block_id"
    )
    for path, content in blocks:
        file_contents[path] += content
    for path, content in file_contents.items():
        header, records = plain_csv.parse(content) or ([], [])
        for record in (dict(zip(header, record)) for record in records):
            raw_rows.add(
                (
                    *map(record.get, [*plain_csv.SALE_PARSERS, "sold_at"]),
                    path.rpartition("/")[2],
                )
            )
    parsers = [*plain_csv.SALE_PARSERS.values(), in_utc, str]
    typed_rows = (
        dated([f(v) for f, v in zip(parsers, row)])
        for row in raw_rows
        if None not in row
    )
    expected = [row for row in typed_rows if None not in row and row[5] >= 0]
    assert_same_tuples(
        rows(loads.sales_history_load(spark, get_dataset_dir("sf0.01"))), expected
    )


def test_stream_store_files_matches_reference(spark, store_sales):
    typed_rows = (
        (path, *dated(sale)) for sales in store_sales for path, *sale in sales
    )
    expected = [row for row in typed_rows if None not in row[:8] and row[6] >= 0]
    assert_same_tuples(
        rows(streams.stream_store_files(spark, get_dataset_dir("sf0.01"))), expected
    )


def test_sales_channels_run_matches_reference(spark, store_sales):
    csv_sales, json_sales = ([row[1:] for row in sales] for sales in store_sales)
    api_sales = query_duckdb(f"SELECT {SALE_COLUMNS} FROM ({api_sql.API_PAGED_SCAN})")
    loaded_sale_ids, user_ids, product_ids = (
        {row[0] for row in query_duckdb(f"FROM wh_{table}")}
        for table in ("sales", "users", "products")
    )
    expected = []
    for job, sales in dict(
        store_csv=csv_sales, store_json=json_sales, sales_api=api_sales
    ).items():
        steps = {
            "extract": sales,
            "clean_data": {sale for sale in sales if None not in sale},
        }
        steps["convert_data_types"] = [
            sale for sale in map(dated, steps["clean_data"]) if sale[6]
        ]
        steps["filter_data"] = [
            sale for sale in steps["convert_data_types"] if sale[5] >= 0
        ]
        steps["load_data"] = []
        for sale in sorted(steps["filter_data"]):
            if (
                sale[0] not in loaded_sale_ids
                and sale[1] in user_ids
                and sale[2] in product_ids
            ):
                loaded_sale_ids.add(sale[0])
                steps["load_data"].append(sale)
        for input_rows, (step, output_rows) in zip(
            [sales, *steps.values()], steps.items()
        ):
            expected.append(
                (
                    job,
                    step,
                    len(input_rows),
                    len(output_rows),
                    sum(s[5] or 0 for s in output_rows),
                )
            )
    assert_same_tuples(
        rows(runs.sales_channels_run(spark, get_dataset_dir("sf0.01"))), expected
    )


@pytest.mark.parametrize("odd", [False, True], ids=["usual", "odd"])
def test_user_load_enforces_unique_id_and_email(spark, tmp_path, odd):
    data_dir = write_edge_case_tables(tmp_path) if odd else get_dataset_dir("sf0.01")
    complete_users = query_duckdb(
        """FROM (SELECT DISTINCT * EXCLUDE (referral_code) FROM user_feed)
           WHERE COLUMNS(*) IS NOT NULL AND age BETWEEN 18 AND 100""",
        data_dir,
    )
    typed_users = (
        (*user[:6], *map(plain_csv.day, user[6:8]), *user[8:])
        for user in complete_users
    )
    candidates = sorted(user for user in typed_users if None not in user)
    seen_ids, seen_emails, expected = set(), set(), []
    for user in sorted(candidates, key=lambda user: user[9], reverse=True):
        if user[0] in seen_ids or user[2] in seen_emails:
            expected.append(
                (*user, "user_id:repeated" if user[0] in seen_ids else "email:repeated")
            )
        else:
            seen_ids.add(user[0])
            seen_emails.add(user[2])
            expected.append((*user, "loaded"))
    assert_same_tuples(rows(loads.users_unique_email_load(spark, data_dir)), expected)
