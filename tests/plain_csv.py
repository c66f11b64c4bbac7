"""Pure-Python reference implementations of the CSV queries, using a character-level parser."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tillhouse.functions.csv_text import MISSING_TOKENS

Files = dict[str, str | None]


def parse(content: str | None) -> tuple[list[str], list[list[str | None]]] | None:
    """Parse CSV content into its header and records, or return None if it is unreadable."""
    text = (content or "").removeprefix("\ufeff")
    records, fields, pos = [], [], 0

    def newline_length() -> int:
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    def at_field_end() -> bool:
        return pos == len(text) or text[pos] == "," or newline_length() > 0

    while pos < len(text) or fields:
        if not fields and newline_length():
            pos += newline_length()
            continue
        value = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                value += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
            if not at_field_end():
                return None
        while not at_field_end():
            value += text[pos]
            pos += 1
        fields.append(value)
        if text.startswith(",", pos):
            pos += 1
        else:
            pos += newline_length()
            records.append(fields)
            fields = []

    if not records:
        return None
    header, *data = records
    if len(set(header)) < len(header) or any(
        len(record) > len(header) for record in data
    ):
        return None
    padded = (record + [""] * (len(header) - len(record)) for record in data)
    return header, [
        [None if v in MISSING_TOKENS else v for v in record] for record in padded
    ]


def snake(name: str) -> str:
    return "".join(
        c.lower() if c.isascii() and c.isalnum() else "_" for c in name
    ).strip("_")


def integer(text: str | None, bits: int = 64) -> int | None:
    limit = 2 ** (bits - 1)
    is_valid = text and re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
    return int(text) if is_valid else None


def is_number(text: str) -> bool:
    return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text))


def price(text: str | None) -> Decimal | None:
    if text is None or not is_number(text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return value if abs(value) < 10**10 else None


def day(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def infer_type(values: list[str | None]) -> str:
    non_null = [value for value in values if value is not None]
    if non_null and all(integer(value) is not None for value in non_null):
        return "bigint"
    return "double" if non_null and all(map(is_number, non_null)) else "string"


def _identity(text: str | None) -> str | None:
    return text


SALE_PARSERS = {
    "sale_id": _identity,
    "user_id": integer,
    "product_id": _identity,
    "quantity": lambda text: integer(text, 32),
    "unit_price": price,
    "total_amount": price,
    "sale_date": _identity,
    "store_location": _identity,
    "payment_method": _identity,
}


def _parse_readable_files(files: Files):
    return ((path, *parsed) for path, text in files.items() if (parsed := parse(text)))


def csv_files_scan(files: Files) -> list[tuple]:
    result = []
    for path, header, records in _parse_readable_files(files):
        for record_no, record in enumerate(records, start=1):
            by_name = dict(reversed(list(zip(map(snake, header), record))))
            sale = (parser(by_name.get(name)) for name, parser in SALE_PARSERS.items())
            result.append(
                (path, record_no, path.split("/")[-1], *sale, by_name.get("till_note"))
            )
    return result


def csv_file_profile(files: Files) -> list[tuple]:
    result = []
    for path, text in files.items():
        size = None if text is None else len(text.encode())
        if parsed := parse(text):
            header, records = parsed
            types = [
                infer_type([record[i] for record in records[:5]])
                for i in range(len(header))
            ]
            result.append((path, size, True, len(records), len(header), header, types))
        else:
            result.append((path, size, False, None, None, None, None))
    return result


def csv_type_inference(files: Files) -> list[tuple]:
    columns_by_name = defaultdict(list)
    for _, header, records in _parse_readable_files(files):
        for index, name in enumerate(header):
            columns_by_name[name].append([record[index] for record in records])
    result = []
    for name, columns in columns_by_name.items():
        values = [value for column in columns for value in column]
        null_count = values.count(None)
        non_numeric_files = sum(
            any(v is not None and not is_number(v) for v in c) for c in columns
        )
        result.append(
            (
                name,
                len(columns),
                len(values) - null_count,
                null_count,
                infer_type(values),
                non_numeric_files,
            )
        )
    return result


def standardize_headers(files: Files) -> list[tuple]:
    counts, collisions = Counter(), Counter()
    for _, header, _ in _parse_readable_files(files):
        standardized = list(map(snake, header))
        counts.update(header)
        collisions.update(
            n for n in header if not snake(n) or standardized.count(snake(n)) > 1
        )
    return [
        (
            name,
            snake(name),
            name.lower().strip(),
            name.upper().strip(),
            count,
            collisions[name],
        )
        for name, count in counts.items()
    ]


def store_files_load(files: Files) -> list[tuple]:
    distinct_records = {
        (
            path.split("/")[-1],
            frozenset(pair for pair in zip(header, record) if pair[1]),
        )
        for path, header, records in _parse_readable_files(files)
        for record in records
    }
    non_null_counts = Counter(
        name for _, cells in distinct_records for name, _ in cells
    )
    retained_columns = [
        name
        for name, count in non_null_counts.items()
        if 2 * count >= len(distinct_records)
    ]
    result = []
    for source_file, cells in distinct_records:
        raw_values = {
            snake(name): value for name, value in cells if name in retained_columns
        }
        if len(raw_values) == len(retained_columns):
            sale = {
                name: parser(raw_values[name])
                for name, parser in (SALE_PARSERS | {"sale_date": day}).items()
            }
            if None not in sale.values() and sale["total_amount"] >= 0:
                result.append((*sale.values(), source_file))
    return result
