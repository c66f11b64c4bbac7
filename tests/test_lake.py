"""Tests for data lake datasets, backups and object listings."""

import json
import os
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import plain_csv
from tests.support import assert_same_tuples, get_dataset_dir, rows, values
from tillhouse.plans import lake_archive
from tillhouse.sources.listing import build_inventory, list_files_recursively
from tillhouse.sources.tables import read_table
from tillhouse.storage import lake

LISTING_SCHEMA = (
    "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, "
    "storage_class string"
)
OLD = datetime(2025, 1, 1)
RUN_TIME = datetime(2025, 4, 1)
EDGE_CASE_TEXT = (
    st.text('a ,"\\\r\n\t#\x00\ufeff\u2028\U0001f994', max_size=6) | st.none()
)


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60, max_size=60))
def test_backup_round_trips_edge_case_strings(spark, frame, tmp_path, text_rows):
    df = frame("a string, b string", *text_rows, ("NA", "null"))
    key = lake.write_backup(df, str(tmp_path), "t", RUN_TIME)
    expected = [tuple(text or None for text in row) for row in rows(df)]
    assert_same_tuples(
        rows(lake.read_backup(spark, str(tmp_path), key, df.schema)), expected
    )


def test_single_column_csv_preserves_null_rows(spark, frame, tmp_path):
    df = frame("a string", ["x"], [None], [" "])
    lake.write_dataset(df, str(tmp_path / "t"))
    assert rows(
        lake.read_dataset(spark, str(tmp_path / "t"), "csv", df.schema)
    ) == rows(df)


def test_writes_standard_csv(frame, tmp_path):
    fields = [' say "hi" ', "a,b\\", "two\r\nlines"]
    lake.write_dataset(
        frame("a string, b string, c string", fields), str(tmp_path / "t"), "CSV"
    )
    (part_file,) = (tmp_path / "t").glob("*.csv")
    assert plain_csv.parse(part_file.read_bytes().decode()) == (
        ["a", "b", "c"],
        [fields],
    )


def test_json_output_uses_explicit_nulls_and_epoch_millis(frame, tmp_path):
    row = (None, date(1970, 1, 2), datetime(1969, 12, 31, 23, 59, 59, 999500))
    lake.write_dataset(
        frame("n int, day date, at timestamp_ntz", row), str(tmp_path / "t"), "Json"
    )
    (part_file,) = (tmp_path / "t").glob("*.json")
    assert json.loads(part_file.read_text()) == {"n": None, "day": 86_400_000, "at": -1}


def test_failed_export_preserves_existing_dataset(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.write_dataset(spark.range(3), path, "parquet")
    with pytest.raises(PySparkException):
        lake.write_dataset(
            spark.range(3).filter("assert_true(id < 2) IS NULL"), path, "parquet"
        )
    assert lake.read_dataset(spark, path, "parquet").count() == 3


def test_rejects_unsupported_formats(spark, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        lake.write_dataset(spark.range(1), str(tmp_path), "xml")
    with pytest.raises(ValueError, match="orc"):
        lake.read_dataset(spark, str(tmp_path), "orc")


def test_backup_overwrites_only_backup_with_same_timestamp(spark, tmp_path):
    root = str(tmp_path)
    schema = spark.range(0).schema
    earlier_key = lake.write_backup(spark.range(1), root, "t", OLD)
    lake.write_backup(spark.range(2), root, "t", RUN_TIME)
    later_key = lake.write_backup(spark.range(3), root, "t", RUN_TIME)
    assert later_key == "backups/t/2025/04/01/t_20250401_000000.csv"
    assert lake.read_backup(spark, root, earlier_key, schema).count() == 1
    assert lake.read_backup(spark, root, later_key, schema).count() == 3


def test_inventory_filters_by_prefix_or_exact_key(frame):
    listing_df = frame(
        LISTING_SCHEMA, ("a_/x", 1, OLD, '"e"', None), ("ab/x", 1, OLD, "e", "COLD")
    )
    assert rows(build_inventory(listing_df, "a_")) == [
        ("a_/x", 1, OLD, "e", "STANDARD")
    ]
    assert values(build_inventory(listing_df, key="ab/x"), "storage_class") == ["COLD"]
    assert build_inventory(listing_df, key="ab").isEmpty()


def test_recursive_listing_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {"_marker": 0, "a/.hidden": 1, "a/b/café 1.csv": 5}
    for key, size in sizes.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * size)
        os.utime(tmp_path / key, (86_400, 86_400))
    expected = [(key, size, datetime(1970, 1, 2)) for key, size in sizes.items()]
    assert rows(list_files_recursively(spark, str(tmp_path))) == expected
    assert list_files_recursively(spark, str(tmp_path / "absent")).isEmpty()


def test_archiving_is_idempotent_and_lossless(spark):
    listing_df = read_table(spark, get_dataset_dir("sf0.01"), "lake_objects")
    moves_df = lake_archive.plan_archive_moves(listing_df, RUN_TIME)
    updated_df = lake_archive.apply_moves_to_listing(listing_df, moves_df, RUN_TIME)
    assert lake_archive.plan_archive_moves(updated_df, RUN_TIME).isEmpty()
    assert set(rows(moves_df, "archive_key", "etag")) <= set(
        rows(updated_df, "object_key", "etag")
    )
    assert (
        updated_df.count()
        == listing_df.count() - moves_df.filter("action <> 'move'").count()
    )


def test_objects_with_colliding_archive_keys_are_archived_in_one_run(frame):
    etags = {"data/raw/archive/x": "one", "data/raw/data/raw/x": "two"}
    listing_df = frame(
        LISTING_SCHEMA, *((key, 1, OLD, etag, None) for key, etag in etags.items())
    )
    moves_df = lake_archive.plan_archive_moves(listing_df, RUN_TIME)
    updated_df = lake_archive.apply_moves_to_listing(listing_df, moves_df, RUN_TIME)
    first, (suffixed_key, etag) = rows(updated_df, "object_key", "etag")
    assert first == ("archive/archive/x", "two")
    assert suffixed_key.startswith("archive/archive/x~") and etag == "one"
    assert lake_archive.plan_archive_moves(updated_df, RUN_TIME).isEmpty()
