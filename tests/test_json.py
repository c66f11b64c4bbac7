"""Tests for JSON parsing, field extraction and flattening. Malformed inputs are synthetic."""

import json
from decimal import Decimal

from tests.support import rows, values
from tillhouse.operators.shaping import flatten_structs
from tillhouse.session import to_struct_type
from tillhouse.sources import json_leaves, json_text, landing, replies

VALID_JSON = [
    "1",
    " null\r\n",
    '"a"',
    "[]",
    '{"a":1,"a":2}',
    "-0.0e+5",
    '"\\ud83e\\udd94"',
    "[[[[]]]]",
]
INVALID_JSON = [
    "",
    " ",
    "01",
    "1.",
    "+1",
    "NaN",
    "Infinity",
    "tru",
    "'a'",
    '"a\tb"',
    "[1,]",
    "{a:1}",
    "1,2",
    "1]",
    "1] x",
    "404 Not Found",
    "{}{}",
    "[1]]",
    "\ufeff1",
    "1 // note",
    '"\\x"',
    "[",
    "1,",
]


def records(frame, *texts):
    return json_text.with_parsed_json(
        frame("text string", *([t] for t in texts)), "text", "record"
    )


def test_accepts_only_a_single_standard_json_value(frame):
    parsed_df = records(frame, *VALID_JSON, *INVALID_JSON, None).filter(
        "record IS NOT NULL"
    )
    assert values(parsed_df, "text") == sorted(VALID_JSON)


def test_duplicate_keys_keep_last_value_at_every_nesting_level(frame):
    text = '{"n": 1, "n": 2, "m": 1, "m": "x", "inner": {"s": "a", "s": "b"}, "N": 3}'
    schema = to_struct_type("n int, m int, inner struct<s: string>")
    assert rows(
        json_text.extract_record_fields(records(frame, text).drop("text"), schema)
    ) == [(2, None, ("b",))]


def test_type_mismatches_become_null(frame):
    literals = ["1", "1.0", '"1"', "true", "[1]", "{}", "null", "-2.675", "3000000000"]
    texts = [f'{{"i": {v}, "d": {v}, "s": {v}, "b": {v}}}' for v in literals]
    schema = to_struct_type("i int, d decimal(6,2), s string, b boolean")
    result_df = (
        json_text.extract_record_fields(records(frame, *texts), schema)
        .drop("text")
        .dropna("all")
    )
    assert rows(result_df) == [
        (None, None, None, True),
        (None, None, "1", None),
        (None, Decimal("-2.68"), None, None),
        (None, Decimal(1), None, None),
        (1, Decimal(1), None, None),
    ]


def test_schema_inference_merges_fields_from_all_records(frame):
    texts = [
        '{"id": 1, "geo": {"lat": 1.5}, "mixed": 1}',
        '{"id": 2, "mixed": "x", "t": [], "e": {}}',
    ]
    result_df = flatten_structs(
        json_text.extract_record_fields(records(frame, *texts, "5").drop("text"))
    )
    assert sorted(result_df.columns) == ["e", "geo.lat", "id", "mixed", "t"]
    assert rows(result_df, "id", "`geo.lat`", "mixed", "t") == [
        (None, None, None, None),
        (1, Decimal("1.5"), "1", None),
        (2, None, "x", []),
    ]


def test_reads_json_lines_from_directory_and_preserves_corrupt_records(spark, tmp_path):
    (tmp_path / "day 1.json").write_text('{"n": 1}\r\n\n{"n":\n{"n": 3}', newline="")
    unnumbered_df = json_text.read_lines(spark, [str(tmp_path)])
    numbered_df = json_text.split_into_lines(landing.read_files(spark, [tmp_path]))
    for lines_df in (unnumbered_df, numbered_df):
        parsed_df = json_text.extract_record_fields(
            json_text.parse_lines(lines_df), to_struct_type("n int")
        )
        assert rows(parsed_df, "is_corrupt", "n") == [
            (False, 1),
            (False, 3),
            (True, None),
        ]
        assert values(parsed_df.filter("is_corrupt"), "line") == ['{"n":']
        assert parsed_df.first().file_path.endswith("/day 1.json")
    assert values(parsed_df, "line_no") == [1, 3, 4]


def test_lists_files_with_unsupported_formats(frame):
    formats = {"a": "CSV", "b": "Xml", "c": "parquet"}
    files_df = frame("file_path string, file_format string", *formats.items())
    assert rows(landing.get_unsupported_files(files_df)) == [("b", "Xml")]


def test_leaves_preserve_number_literals_and_key_order(frame):
    text = '{"a": {"b": 1}, "a.b": 1.50, "list": [ {"z": 1e3, "\\u00e9": "\\n"} ], "none": {}}'
    leaves_df = json_leaves.leaves(
        frame("id int, body string", (1, text)), "id", "body"
    )
    assert rows(leaves_df) == [
        (1, "a.b", "number", "1.50"),
        (1, "list", "list", '[{"z":1e3,"é":"\\n"}]'),
    ]


def test_extracts_leaves_from_deeply_nested_json(frame):
    text = '{"k":' * 30_000 + "true" + "}" * 30_000
    leaves_df = json_leaves.leaves(
        frame("id int, body string", (1, text)), "id", "body"
    )
    assert rows(leaves_df) == [(1, ".".join("k" * 30_000), "boolean", "true")]


def test_pivot_leaves_creates_one_column_per_path(frame):
    bodies = [{"a": {"b": 1}, "A": {"B": 2}}, {"id": "own", "c d": None}]
    json_df = frame("id int, body string", *enumerate(map(json.dumps, bodies)))
    pivoted_df = json_leaves.pivot_leaves(
        json_leaves.leaves(json_df, "id", "body"), "id"
    )
    assert pivoted_df.columns == ["id", "A.B", "a.b_2", "c d", "id_2"]
    assert rows(pivoted_df) == [(0, "2", "1", None, None), (1, None, None, None, "own")]


def test_parses_valid_json_regardless_of_size_or_depth(frame):
    nested = "[" * 30_000 + "]" * 30_000
    oversized_fields = [
        f'"s": "{"x" * 20_000_001}"',
        f'"{"k" * 50_001}": 1',
        f'"d": {nested}',
        f'"f": 0.{"1" * 2000}',
    ]
    valid = [f'{{{field}, "n": {n}}}' for n, field in enumerate(oversized_fields)]
    invalid = [
        nested[:-1],
        f"{nested} 1",
        nested.replace("[]", "[NaN]"),
        nested.replace("[]", "[}"),
    ]
    parsed_df = (
        records(frame, *valid, *invalid).drop("text").filter("record IS NOT NULL")
    )
    assert values(
        json_text.extract_record_fields(parsed_df, to_struct_type("n int")), "n"
    ) == [0, 1, 2, 3]


def test_payload_profile_preserves_number_literals_and_handles_long_and_duplicate_keys(
    frame,
):
    long_key = "k" * 50_001
    bodies = [
        '[{"a": 12345678901234567.89}]',
        "[1e400, 2]",
        f'{{"b": 1, "{long_key}": 2, "b": 3}}',
    ]
    schema = "response_id int, body string, endpoint string, status_code int, content_type string"
    responses_df = frame(
        schema, *((*id_and_body, "e", 200, None) for id_and_body in enumerate(bodies))
    )
    assert rows(
        replies.profile_payloads(responses_df),
        "response_id",
        "sample_record",
        "object_keys",
    ) == [
        (0, '{"a":12345678901234567.89}', None),
        (1, "1e400", None),
        (2, None, ["b", long_key]),
    ]


def test_pivot_leaves_handles_large_number_of_paths(frame):
    body = json.dumps({f"k{n:05}": n for n in range(10_001)})
    leaves_df = json_leaves.leaves(
        frame("id int, body string", (1, body)), "id", "body"
    )
    assert rows(json_leaves.pivot_leaves(leaves_df, "id")) == [
        (1, *map(str, range(10_001)))
    ]
