"""Tests for relational database loads, using an embedded in-process database."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import rows, values
from tillhouse.errors import DataError, TableExistsError
from tillhouse.storage.database import Database

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 1)


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


def test_edge_case_values_round_trip(database, frame):
    df = frame(
        'id bigint, `a "b"` string, long string, amount decimal(12,2), at timestamp_ntz, on date',
        (1, "\U0001f994" * 3, "x" * 40_000, Decimal("-0.01"), DST_GAP_TIMESTAMP, None),
        (2, " a ", "", None, None, date(2024, 2, 29)),
        (3, None, None, Decimal("9999999999.99"), None, date(1999, 1, 1)),
    )
    assert database.load("t", df) == 3
    for partition_column in (None, "id", "on"):
        assert rows(database.read("t", partition_column)) == rows(df)


def test_load_deduplicates_rows_from_retried_tasks(database, frame, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.load("t", frame("id int", [1], [2]))
    assert values(database.read("t"), "id") == [1, 2]


def test_upsert_and_backup(database, frame):
    schema = "id string, a string, b int"
    database.upsert("t", frame(schema, ("k1", "old", 1), ("k2", "old", 2)), ["id"])
    backup_table = database.back_up("t", "before")
    database.upsert(
        "t", frame(schema, ("k2", None, 9), ("k3", "new", 3)), ["id"], ["a"]
    )
    assert rows(database.read("t")) == [
        ("k1", "old", 1),
        ("k2", None, 2),
        ("k3", "new", 3),
    ]
    assert rows(database.read(backup_table)) == [("k1", "old", 1), ("k2", "old", 2)]
    with pytest.raises(TableExistsError):
        database.back_up("t", "before")
    with pytest.raises(DataError):
        database.upsert("t", frame(schema, ("k1", "x", 1), ("k1", "y", 1)), ["id"])
