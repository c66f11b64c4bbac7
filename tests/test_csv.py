"""Tests for strict parsing of CSV content and for reading CSV files of any size."""

import itertools
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import plain_csv
from tests.odd_tables import write_edge_case_tables, write_table
from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.errors import DataError
from tillhouse.queries import files, loads
from tillhouse.session import to_struct_type
from tillhouse.sources import csv_blocks, csv_drops, csv_files, csv_profiles, landing
from tillhouse.sources.csv_files import open_csv_files, read_csv_files
from tillhouse.storage.scratch import stage

QUERIES = [
    files.csv_files_scan,
    files.csv_file_profile,
    files.csv_type_inference,
    files.standardize_headers,
    loads.store_files_load,
]


@pytest.mark.parametrize("odd", [False, True], ids=["usual", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_implementation(spark, tmp_path, query, odd):
    data_dir = write_edge_case_tables(tmp_path) if odd else get_dataset_dir("sf0.01")
    landing_files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    contents = {
        f["file_path"]: f["content"]
        for f in landing_files
        if f["file_format"].lower() == "csv"
    }
    expected = getattr(plain_csv, query.__name__)(contents)
    assert expected
    assert_same_tuples(rows(query(spark, data_dir)), expected)


def assert_matches_reference_parser(frame, texts):
    inspected_df = csv_drops.inspect_files(
        frame("id int, content string", *enumerate(texts))
    )
    actual = {
        row.id: (row.header, [])
        for row in csv_drops.filter_readable(inspected_df).collect()
    }
    for file_id, _, fields in rows(csv_drops.records(inspected_df, "id")):
        header, records = actual[file_id]
        records.append(
            [value or None for value in fields] + [None] * (len(header) - len(fields))
        )
    for file_id, text in enumerate(texts):
        assert actual.get(file_id) == plain_csv.parse(text), repr(text)


def test_all_short_inputs_match_reference_parser(frame):
    short_inputs = (itertools.product('a,"\r\n', repeat=length) for length in range(7))
    assert_matches_reference_parser(
        frame, ["".join(text) for text in itertools.chain(*short_inputs)]
    )


CSV_FRAGMENTS = st.sampled_from(
    ["a", "b", " ", ",", ",", "\n", "\r\n", '"x,\n"', '""', "\\", "\ufeff", "\u2028"]
)


@given(
    st.lists(
        st.lists(CSV_FRAGMENTS, max_size=25).map("".join), min_size=100, max_size=100
    )
)
def test_longer_inputs_match_reference_parser(frame, bodies):
    assert_matches_reference_parser(
        frame, bodies + [f"w,x,y,z\n{body}" for body in bodies]
    )


def test_long_fields_and_files_do_not_overflow_the_stack(frame):
    content = 'a,b\n"' + 'x""\n' * 200_000 + '",1\n' + "1,2\n" * 200_000
    inspected_df = csv_drops.inspect_files(frame("content string", [content]))
    assert csv_drops.records(inspected_df).count() == 200_001


def test_unreadable_files_are_reported_with_reason(spark, tmp_path):
    contents = dict(
        good=b"a\n1", twice=b"a,a", ragged=b"a\n1,2", empty=b"", bytes=b"\xff"
    )
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    paths = [tmp_path / f"{name}.csv" for name in [*contents, "absent"]]
    inspected_df = csv_drops.inspect_files(landing.read_files(spark, paths))
    problems = {
        path.split("/")[-1]: reason
        for path, reason in rows(csv_drops.get_unreadable_files(inspected_df))
    }
    assert problems == {
        "twice.csv": "repeated header name",
        "ragged.csv": "broken quote or overlong record",
        "empty.csv": "no content",
        "bytes.csv": "no content",
        "absent.csv": "no content",
    }
    records_df = csv_drops.read_records(inspected_df, to_struct_type("a int"))
    assert rows(records_df, "source_file", "record_no", "a") == [("good.csv", 1, 1)]


def test_scan_fails_if_no_file_is_readable(spark, tmp_path):
    write_table(
        tmp_path, "landing_files", [("a.csv", "csv", '"', datetime(2024, 1, 1))]
    )
    with pytest.raises(DataError, match="readable"):
        files.csv_files_scan(spark, tmp_path)


@pytest.mark.parametrize(
    ("handle_missing", "expected"),
    [
        ("drop", [("1",), ("2",), ("3",)]),
        ("keep", [("1", "x"), ("2", None), ("3", None)]),
        ("fill", [("1", "x"), ("2", "x"), ("3", "x")]),
    ],
)
def test_records_with_different_headers_are_cleaned_together(
    frame, handle_missing, expected
):
    contents = {
        "a/f": "id,note\n1,x\n",
        "b/f": "note,id\nx,1\nNA,2\n",
        "c/f": "id\n2\n3\n",
    }
    files_df = frame("file_path string, content string", *contents.items())
    records_df = csv_drops.read_schemaless_records(csv_drops.stage_csv_files(files_df))
    cleaned_df = csv_drops.clean_named_values(records_df, handle_missing=handle_missing)
    assert rows(cleaned_df.drop("source_file")) == expected


def test_profile_samples_first_five_records(frame):
    files_df = frame(
        "file_path string, content string", ("f", "n\n1\n2\n3\n4\n5\nsix\n")
    )
    profile = csv_profiles.profile_files(csv_drops.inspect_files(files_df)).first()
    assert profile.sample == [["1"], ["2"], ["3"], ["4"], ["5"]]
    assert (profile.total_rows, profile.column_types) == (6, ["bigint"])


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "a+b [1].csv").write_text(
        'id,price,note\n1,2.5,"say ""hi"",\nthen go"\n2,NA,\n'
    )
    (tmp_path / "turned.csv").write_text(
        "note,id,price,day\r\n7,3,4,2024-02-29\r\n", newline=""
    )
    return tmp_path


def test_columns_are_matched_by_name_and_types_inferred(spark, exports):
    df = read_csv_files(spark, [exports, exports / "absent.csv"])
    assert dict(df.dtypes) == {
        "id": "bigint",
        "price": "double",
        "note": "string",
        "day": "string",
        "source_file": "string",
    }
    assert rows(df, "id", "price", "note", "day", "source_file") == [
        (1, 2.5, 'say "hi",\nthen go', None, "a+b [1].csv"),
        (2, None, None, None, "a+b [1].csv"),
        (3, 4.0, "7", "2024-02-29", "turned.csv"),
    ]


def test_file_with_extra_fields_is_skipped_entirely(spark, exports, caplog):
    (exports / "ragged.csv").write_text("id,price,note\n8,1,fine\n9,1,234.50,shifted\n")
    assert rows(read_csv_files(spark, [exports]), "id") == [(1,), (2,), (3,)]
    assert "ragged.csv" in caplog.text
    with pytest.raises(DataError):
        read_csv_files(spark, [exports / "ragged.csv"])


def test_explicit_schema_selects_and_casts_columns(spark, exports):
    df = read_csv_files(
        spark, [f"{exports}/t*.csv"], "day date, price decimal(6,2), other int"
    )
    assert rows(df) == [(date(2024, 2, 29), Decimal(4), None, "turned.csv")]


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;x,y\n")
    assert rows(read_csv_files(spark, [tmp_path], sep=";")) == [(1, "x,y", "a.csv")]


def test_reading_fails_if_every_path_is_missing(spark, tmp_path):
    with pytest.raises(DataError):
        read_csv_files(spark, [tmp_path / "absent.csv"])


def parse_files_by_name(csv):
    """Map file names to (header, records) in the reference format, or to None if unreadable."""
    parsed_by_path = {
        row.file_path: None if row.problem else (row.header, [])
        for row in csv.files.collect()
    }
    for path, fields in rows(
        csv.records(csv.files, "file_path"), "file_path", "fields"
    ):
        header, records = parsed_by_path[path]
        padded = fields + [""] * (len(header) - len(fields))
        records.append(
            [None if value in plain_csv.MISSING_TOKENS else value for value in padded]
        )
    return {
        path.rpartition("/")[2]: sort_parsed_records(parsed)
        for path, parsed in parsed_by_path.items()
    }


def sort_parsed_records(parsed):
    return parsed and (parsed[0], sorted(parsed[1], key=repr))


def test_parses_chunks_with_arbitrary_boundaries(frame):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        ",",
        "\n",
        "\n",
        "\r\n",
        '"x,\n"',
        ',"\n""\n"\n',
        '""',
        '"',
        "\ufeff",
        "😀",
    ]
    texts = [
        "".join(text) for n in range(6) for text in itertools.product('a,"\n', repeat=n)
    ]
    for _ in range(2000):
        header = rng.choice(["", "w,x,y,z\n", '\ufeff"w\n",x,y,z\r\n'])
        texts.append(header + "".join(rng.choices(fragments, k=rng.randrange(14))))
    chunks = []
    for file_id, text in enumerate(texts):
        split_points = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(9)))
        bounds = itertools.pairwise([0, *split_points, len(text)])
        chunks += [
            (str(file_id), 3 * n - 5, text[start:end])
            for n, (start, end) in enumerate(bounds)
        ]
    rng.shuffle(chunks)
    chunks_df = frame(
        "file_path string, chunk_no bigint, content string", *chunks
    ).coalesce(4)
    expected = {
        str(file_id): sort_parsed_records(plain_csv.parse(text))
        for file_id, text in enumerate(texts)
    }
    assert parse_files_by_name(csv_blocks.parse_chunks(chunks_df, stage)) == expected


def test_files_in_storage_match_reference_parser(spark, tmp_path):
    landing_files = pq.read_table(
        f"{get_dataset_dir('sf0.01')}/landing_files.parquet"
    ).to_pylist()
    contents = {f"{n}.csv": f["content"] or "" for n, f in enumerate(landing_files)}
    # The defects in these files are synthetic, added for this test.
    contents |= {
        "open quote.csv": 'id,note\n1,ok\n2,"open\n3,x\n4,y',
        "twice.csv": "id,id\n1,2\n",
        "blank name.csv": ",id,note\n0,1,a\n",
        "_hidden.csv": "id,note\n1,a",
        "late surplus.csv": "id,note\n1,a,,LOST\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content, newline="")
    expected = {
        name: sort_parsed_records(plain_csv.parse(content))
        for name, content in contents.items()
    }
    assert parse_files_by_name(open_csv_files(spark, [tmp_path])) == expected


def test_file_with_quoted_newlines_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 3000)
    (tmp_path / "a.csv").write_text(
        ",note\n" + "".join(f'{n},"x\n{n},y\n"\n' for n in range(9000))
    )
    df = read_csv_files(spark, [tmp_path])
    assert df.columns == ["unnamed", "note", "source_file"]
    assert df.rdd.getNumPartitions() > 4
    assert rows(df) == [(n, f"x\n{n},y\n", "a.csv") for n in range(9000)]


def walk_plan(plan):
    yield plan
    for n in range(plan.children().size()):
        yield from walk_plan(plan.children().apply(n))


def get_sort_row_counts(df):
    """Execute ``df`` and yield the input row count of each Sort node in its physical plan."""
    df.collect()
    for node in walk_plan(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Sort":
            metrics = (
                descendant.metrics().get("numOutputRows")
                for descendant in walk_plan(node)
            )
            yield next(
                (metric.get().value() for metric in metrics if metric.isDefined()), 0
            )


def test_file_validation_checks_all_records_without_sorting_them(frame, configure):
    configure("spark.sql.adaptive.enabled", "false")
    sort_row_counts = []

    def stage_spy(df):
        sort_row_counts.extend(get_sort_row_counts(df))
        return stage(df)

    body = "1,x\n" * 1000
    # The malformed records in the middle of the last chunks are synthetic, added for this test.
    injected_records = {"sound": "2,y\n", "overlong": "2,y,z\n", "broken": '2,"y"z\n'}
    chunks = [
        (name, chunk_no, content)
        for name, record in injected_records.items()
        for chunk_no, content in enumerate(
            ["\n\n", f"\nid,note\n{body}", body + record + body]
        )
    ]
    chunks_df = frame("file_path string, chunk_no bigint, content string", *chunks)
    assert parse_files_by_name(csv_blocks.parse_chunks(chunks_df, stage_spy)) == {
        "sound": (["id", "note"], [["1", "x"]] * 3000 + [["2", "y"]]),
        "overlong": None,
        "broken": None,
    }
    assert 0 < max(sort_row_counts) <= 3 * len(chunks)
