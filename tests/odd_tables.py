"""Small input tables of edge-case rows. All data is synthetic and intentionally malformed."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_dataset_dir

EDGE_CASE_STRINGS = [
    "Tarn",
    "tarn",
    "Tarn ",
    "",
    " ",
    "NA",
    "null",
    "O'Dell",
    "café",
    "cafe\u0301",
    "\uffee",
    "\U0001f994",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "a.b`c",
    "#first",
]
DATE_STRINGS = [
    "2024-03-10",
    "2024-03-10",
    "2024-02-29",
    "2024-07-01",
    "2023-12-31",
    "0001-01-01",
    "9999-12-31",
    "2023-02-29",
    "0000-01-01",
    "2024-3-10",
    " 2024-03-10",
    "2024-03-10\n",
    "",
]
DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 3, 10),
    date(2024, 5, 31),
    date(2024, 6, 1),
]
# In New York time, the first falls in the DST gap and the second in the DST overlap.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 6, 1),
    datetime(2024, 5, 31, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 59, 59, 999500),
]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.01 -0.01 10 19.99 20 500 500.01 -1.9 100000000".split()
]
AGES = [-1, 0, 17, 18, 24, 25, 35, 45, 55, 100, 101]
PAYMENT_METHODS = ["card", "Card", "card ", "wallet", "cash", ""]

HEADER = (
    "Sale ID,User ID,Product ID,Quantity,Unit Price ($),Total Amount ($),Sale Date,"
    "Store Location,Payment Method"
)
SALE_LINES = "".join(
    f"S{n},{n},P1,1,2.50,2.50,2024-08-0{n},Tarn,cash\n" for n in range(1, 10)
)
CSV_FILES = [
    f"{HEADER}\n{SALE_LINES}{SALE_LINES}",
    f"\ufeff\r\n{HEADER}\r\n\r\n" + SALE_LINES.replace("\n", "\r\n"),
    f'{HEADER}\nS1,007,P1,1,1.005,-0.004,2024-02-29,"Tarn, ""Upper""\nEnd",a"b\n'
    + "S2,+1,P1,1,1,1,x,T,c",
    f"{HEADER}\nS3,1,P1,2147483648,1e3,.5,2024-02-30, Tarn ,NA\n"
    + "S4,1,P1,1,1,-1,2024-01-01,T,c\nS5,2",
    f'{HEADER},Till Note\nS1,9223372036854775808,P1,1,9999999999.995,1,2024-01-01,"",cash,x\ry\n""',
    "sale_id,Sale-ID,#,Straße \u00a0,İ\nS1,S2,1,2.5,x\n",
    HEADER,
    f'{HEADER}\nS1,"never closed',
    f'{HEADER}\nS1,"1"2',
    f"{HEADER}\n,,,,,,,,,\n",
    "a,b,a\n1,2,3\n",
    "\n\r\n",
    "",
    None,
]
JSON_LINES = "\n".join(
    [
        '{"sale_id": "S\\u00e9", "user_id": 1, "quantity": 2, "unit_price": 1.005, "other": [1]}\r',
        '{"sale_id": 5, "user_id": "1", "quantity": 1.0, "unit_price": 1e2, "total_amount": 1e10}',
        '{"quantity": 2147483648, "user_id": 9223372036854775808, "Sale_Date": "x"}',
        " \t\r",
        '{"sale_id": "S1"} trailing',
        '[{"sale_id": "S1"}]',
        '{"sale_id": "cut',
        "{'sale_id': 'S1'}",
        "null",
        "{}",
        "",
    ]
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables. About a third of each feed's rows are duplicates of a single row."""
    rng = random.Random(seed)

    def pick(choices, null_rate=0.05):
        return None if rng.random() < null_rate else rng.choice(choices)

    def make_lineage(null_rate):
        return pick(["a.csv", "B.csv", "f" * 256], null_rate), pick(
            TIMESTAMPS, null_rate
        )

    def make_user(user_id, dates, required_null_rate):
        emails = [
            f"u{rng.randrange(150)}@x.test",
            f" U{rng.randrange(150)}@X.test",
            " ",
            "É",
        ]
        contact = pick(EDGE_CASE_STRINGS, required_null_rate), pick(
            emails[:2] * 6 + emails, required_null_rate
        )
        attributes = pick(AGES), pick(["f", "m", "x", "F", ""]), pick(EDGE_CASE_STRINGS)
        return user_id, *contact, *attributes, pick(dates[:5]), pick(dates)

    def make_product(product_id, dates, required_null_rate):
        attributes = (
            pick(EDGE_CASE_STRINGS[:4], 0.2),
            pick(AMOUNTS),
            pick(EDGE_CASE_STRINGS),
            pick(EDGE_CASE_STRINGS),
        )
        return (
            product_id,
            pick(EDGE_CASE_STRINGS, required_null_rate),
            *attributes,
            pick(dates[:7]),
            pick(dates),
        )

    def make_sale(sale_id, dates, required_null_rate):
        foreign_keys = pick([1] * 15 + list(range(45)), required_null_rate), pick(
            product_ids, required_null_rate
        )
        quantities = [1, 1, 0, -3, 20, 40_000]
        amounts = [
            pick(choices, required_null_rate)
            for choices in (quantities, AMOUNTS, AMOUNTS)
        ]
        return (
            sale_id,
            *foreign_keys,
            *amounts,
            pick(dates, required_null_rate),
            pick(EDGE_CASE_STRINGS, 0.1),
            pick(PAYMENT_METHODS),
        )

    def make_promo_code():
        # With an odd seed, the null rate is low enough that cleaning does not drop the column.
        return pick(["STAFF", "X"], 0.3 if seed % 2 else 0.8)

    def with_duplicates(rows):
        return rows + rows[::7] + rows[:1] * (len(rows) // 2)

    product_ids = [f"P{n}" for n in range(25)] + ["p1", "P" * 51]
    sale_ids = ["S1"] * 100 + [f"S{n}" for n in range(100, 400)]
    files = [
        (f"in/{n}/till {n % 9}.csv", "cSv", text) for n, text in enumerate(CSV_FILES)
    ]
    files += [
        ("in/a.json", "JSON", JSON_LINES),
        ("in/b.json", "json", None),
        ("c", "xml", "<a/>"),
    ]
    tables = {
        "wh_users": [(*make_user(n, DATES, 0), *make_lineage(0.1)) for n in range(40)],
        "wh_products": [
            (*make_product(key, DATES, 0), *make_lineage(0.1))
            for key in product_ids[:20]
        ],
        "wh_sales": [
            (*make_sale(f"S{n}", DATES, 0), *make_lineage(0.1)) for n in range(2, 150)
        ],
        "user_feed": with_duplicates(
            [
                (
                    *make_user(pick(range(90)), DATE_STRINGS, 0.05),
                    pick(EDGE_CASE_STRINGS, 0.7),
                    *make_lineage(0),
                )
                for _ in range(150)
            ]
        ),
        "product_feed": with_duplicates(
            [
                (*make_product(pick(product_ids), DATE_STRINGS, 0.05), *make_lineage(0))
                for _ in range(150)
            ]
        ),
        "sales_feed": with_duplicates(
            [
                (
                    *make_sale(pick(sale_ids), DATE_STRINGS, 0.03),
                    make_promo_code(),
                    *make_lineage(0),
                )
                for _ in range(600)
            ]
        ),
        "landing_files": [(*file, TIMESTAMPS[0]) for file in files],
        "api_responses": _api_response_rows(),
        "lake_objects": _object_listing_rows(),
        "step_log": with_duplicates(list(_steps(rng))),
        "load_log": with_duplicates(list(_load_log_rows(rng))),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return str(output_dir)


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as the input table ``name``, using its schema from the standard test dataset."""
    schema = pq.read_schema(f"{get_dataset_dir('sf0.001')}/{name}.parquet")
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(table, output_dir / f"{name}.parquet")


def _api_response_rows() -> list[tuple]:
    product = {
        "product_id": "P1",
        "name": "n",
        "category": "",
        "price": 1.005,
        "description": "d",
    }
    product |= {
        "brand": "b",
        "created_date": "2024-02-29",
        "updated_date": "2024-03-01",
    }
    products = [
        product,
        product,
        product | {"price": "1"},
        product | {"updated_date": "soon"},
        7,
    ]
    user = {
        "user_id": 1,
        "age": "9",
        "address": {"town": 5, "zone": {"code": 1, "rural": 0}},
    }
    users = [
        user | {"tags": ["a", 1, None]},
        {"address": {}, "tags": []},
        {"address": []},
        "{}",
    ]
    profile = {
        "a.b": 1,
        "a": {"b": "later", "c": {}},
        "A": [{"z": "é", "y": None}],
        "": None,
    }
    page = [{"sale_id": "S1", "quantity": 1}, None]

    def make_page(total_pages, data_key="data", metadata_key="pagination"):
        return {data_key: page, metadata_key: {"total_pages": total_pages}}

    calls = [
        (
            "products",
            {0: [(503, products), (200, "[{"), (200, products), (200, [product])]},
        ),
        ("products", {0: [(301, product)]}),
        (
            "products",
            {
                0: [
                    (None, None),
                    (404, products),
                    (200, "404 Not Found"),
                    (200, products),
                ]
            },
        ),
        ("products", {0: [(200, "null"), (200, products)]}),
        ("users", {0: [(200, {"users": users})]}),
        ("users", {0: [(200, {"users": user})]}),
        ("users", {0: [(200, user | {"users": None})]}),
        ("users", {0: [(200, ["first", user])]}),
        ("profile", {0: [(200, ""), (200, profile)]}),
        ("profile", {0: [(200, [None, profile])]}),
        (
            "sales",
            {
                1: [(200, make_page(2))],
                2: [(500, ""), (200, make_page(2))],
                3: [(200, page)],
            },
        ),
        (
            "sales",
            {
                1: [(200, make_page(0, "results", "meta"))],
                2: [(200, [])],
                3: [(200, page)],
            },
        ),
        (
            "sales",
            {1: [(200, page)], 2: [(200, make_page("2"))], 4: [(200, make_page(4))]},
        ),
        ("sales", {1: [(200, page)], 2: [(500, page)] * 3, 3: [(200, [])]}),
        ("sales", {1: [(200, {"data": None, "results": page})]}),
        (
            "sales",
            {1: [(200, make_page(1, metadata_key="meta") | {"pagination": None})]},
        ),
        ("sales", {1: [(200, make_page(-1))], 2: [(200, page)]}),
        ("sales", {2: [(200, make_page(2))]}),
    ]
    responses = (
        (call_id, endpoint, page_no, attempt, status, "text/html")
        + (
            body if isinstance(body, str | None) else json.dumps(body),
            TIMESTAMPS[attempt - 1],
        )
        for call_id, (endpoint, pages) in enumerate(calls)
        for page_no, attempts in pages.items()
        for attempt, (status, body) in enumerate(attempts, start=1)
    )
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _object_listing_rows() -> list[tuple]:
    cutoff = datetime(2025, 3, 2)
    before_cutoff = cutoff - timedelta(microseconds=1)
    objects = [
        ("data/raw/", before_cutoff, '"e"'),
        ("data/raw/_at_cutoff", cutoff, '""e"f""'),
        ("data/raw/copied", before_cutoff, "same"),
        ("archive/copied", before_cutoff, "same"),
        ("data/raw/changed", before_cutoff, "new"),
        ("archive/changed", before_cutoff, "NEW"),
        ("data/raw/data/raw/twice", before_cutoff, "one"),
        ("data/raw/archive/twice", before_cutoff, "two"),
        ("Data/Raw/other", before_cutoff, "e"),
        ("data/raw_old/other", before_cutoff, "e"),
    ]
    return [
        (key, len(key), mtime, etag, None if mtime == before_cutoff else "COLD")
        for key, mtime, etag in objects
    ]


def _steps(rng: random.Random):
    details = [
        '{"rows_extracted": 5000000000, "rows_loaded": 1}',
        '{"rows_loaded": "7", "rows_extracted": 1.5, "inner": {"rows_loaded": 9}}',
        '{"rows_loaded": 3',
        "[1]",
        None,
    ]
    for run_id, entry_no in (
        (run, entry) for run in range(12) for entry in range(3 * run + 1)
    ):
        if rng.random() < 0.9:
            names = rng.choice(["nightly", "Nightly"]), rng.choice("aaab")
            step = rng.choice(["load_data", "load_data", "csv_job", "api_job"])
            status = rng.choice(
                ["started", "started", "success", "success", "error", "Success"]
            )
            yield run_id, entry_no, rng.choice(
                TIMESTAMPS
            ), *names, step, status, rng.choice(details)


def _load_log_rows(rng: random.Random):
    for run_id, entry_no in (
        (run, entry) for run in range(12) for entry in range(run % 4 + 1)
    ):
        operation = rng.choice(["execute_query", "load_dataframe", "backup_table"])
        row_count = rng.choice([0, 7, 2**40])
        yield run_id, entry_no, TIMESTAMPS[0], operation, rng.choice(
            EDGE_CASE_STRINGS
        ), row_count, None
