"""Tests for writing, upserting, backing up, archiving and querying warehouse tables."""

import re
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import rows, values
from tillhouse.errors import DataError, TableExistsError, TableNotFoundError
from tillhouse.operators.constraints import Field, TableConstraints, conform_to_schema
from tillhouse.plans.layout import SALES, create_tables
from tillhouse.plans.run_log import read_loads
from tillhouse.plans.sql import publish_views, run_query
from tillhouse.plans.table_profiles import sample_rows
from tillhouse.storage import maintenance, scratch
from tillhouse.storage.warehouse import Warehouse

DATED_SCHEMA = "id int, day date"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 15) for month in range(1, 5))


def test_append_matches_columns_by_name(warehouse, frame):
    warehouse.append("s.t", frame("a bigint, b string", (1, "x")))
    warehouse.append("s.t", frame("b string, a int", ("y", 2)))
    warehouse.append("s.t", frame("a int", [3]))
    assert rows(warehouse.read("s.t")) == [(1, "x"), (2, "y"), (3, None)]


def test_load_modes(warehouse, frame):
    maintenance.load(warehouse, "t", frame("a int", [1]), "fail")
    maintenance.load(warehouse, "t", frame("b string", ["x"]), "replace")
    with pytest.raises(TableExistsError):
        maintenance.load(warehouse, "t", frame("a int", [2]), "fail")
    assert warehouse.read("t").first().asDict() == {"b": "x"}


@pytest.mark.parametrize(
    "write", [Warehouse.append, Warehouse.replace, Warehouse.rewrite]
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.append("t", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('made up'), id) AS id"
    )
    with pytest.raises(PySparkException):
        write(warehouse, "t", failing_df)
    assert values(warehouse.read("t"), "id") == [0, 1, 2]


def test_append_with_same_load_id_is_idempotent_across_sessions(spark, warehouse):
    warehouse.append("t", spark.range(2), "monday")
    other_warehouse = Warehouse(spark.newSession(), warehouse.root)
    assert values(other_warehouse.append("t", spark.range(5), "monday"), "id") == [0, 1]
    assert values(other_warehouse.read("t"), "id") == [0, 1]


def test_replace_load_overwrites_previous_attempt(spark, warehouse):
    warehouse.replace_load("t", spark.range(1), "monday")
    warehouse.replace_load("t", spark.range(10, 12), "tuesday")
    warehouse.replace_load("t", spark.range(20, 21), "tuesday")
    assert values(warehouse.read("t"), "id") == [0, 20]


def test_replace_accepts_query_on_same_table(spark, warehouse):
    warehouse.append("t", spark.range(3))
    original_df = warehouse.read("t")
    warehouse.replace("t", original_df.filter("id > 0"))
    assert (original_df.count(), warehouse.read("t").count()) == (3, 2)


def test_attached_files_are_not_modified(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "source"))
    source_files = sorted((tmp_path / "source").iterdir())
    warehouse.attach("t", str(tmp_path / "source"))
    warehouse.append("t", spark.range(2, 3))
    maintenance.compact(warehouse, "t")
    assert (values(warehouse.read("t"), "id"), len(warehouse.folders("t"))) == (
        [0, 1, 2],
        1,
    )
    assert sorted((tmp_path / "source").iterdir()) == source_files


def test_read_requires_only_latest_manifest(spark, warehouse, tmp_path):
    for row_count in range(1, 4):
        warehouse.replace("s.t", spark.range(row_count))
    (tmp_path / "warehouse/s/t/listings/00000001.json").unlink()
    assert (warehouse.tables(), warehouse.read("s.t").count()) == (["s.t"], 3)


def test_unknown_or_invalid_table_name_raises(warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="table name"):
        warehouse.exists("../elsewhere")


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(warehouse, frame):
    schema = "id int, a string, b string"
    warehouse.append(
        "t", frame(schema, (1, "a", "b"), (2, "a", "b"), (None, "old", "b"))
    )
    source_df = frame(
        schema, (2, None, "new"), (3, "c", "d"), (None, "x", "y"), (None, "x", "y")
    )
    assert rows(maintenance.upsert(warehouse, "t", source_df, ["id"], ["a"])) == [
        (None, "old", "b", "kept"),
        (None, "x", "y", "inserted"),
        (None, "x", "y", "inserted"),
        (1, "a", "b", "kept"),
        (2, None, "b", "updated"),
        (3, "c", "d", "inserted"),
    ]
    assert warehouse.read("t").columns == ["id", "a", "b"]


def test_upsert_creates_missing_table_and_is_idempotent(warehouse, frame):
    source_df = frame("a int, `b.c` int, x int", (1, 1, 5), (1, 2, 6))
    for _ in range(2):
        maintenance.upsert(warehouse, "t", source_df, ["a", "b.c"])
    maintenance.upsert(warehouse, "t", source_df.drop("x"), ["a", "b.c"])
    assert rows(warehouse.read("t")) == rows(source_df)


def test_upsert_rejects_duplicate_keys_and_empty_key_list(warehouse, frame):
    with pytest.raises(DataError, match="repeats"):
        maintenance.upsert(warehouse, "t", frame("id int", [1], [1]), ["id"])
    with pytest.raises(ValueError, match="key"):
        maintenance.upsert(warehouse, "t", frame("id int", [1]), [])


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(warehouse, frame):
    warehouse.create("t", DATED_SCHEMA, month_of="day")
    warehouse.append(
        "t", frame(DATED_SCHEMA, (1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None))
    )
    dirs_before = set(warehouse.folders("t"))
    merged_df = maintenance.upsert(
        warehouse, "t", frame(DATED_SCHEMA, (1, MARCH), (5, APRIL)), ["id"]
    )
    expected = [(1, MARCH), (2, FEBRUARY), (3, MARCH), (4, None), (5, APRIL)]
    assert rows(warehouse.read("t")) == rows(merged_df, "id", "day") == expected
    untouched = {
        path.rpartition("=")[2] for path in dirs_before & set(warehouse.folders("t"))
    }
    assert untouched == {"2024-02-01", "undated"}


@pytest.mark.parametrize(
    ("changes", "searched", "untouched"),
    [
        ([(1, MARCH), (2, None), (5, JANUARY)], set(), set()),
        ([(1, MARCH)], {"2024-01-01", "undated"}, {"undated"}),
        ([(3, JANUARY), (None, APRIL)], {"2024-03-01", "undated"}, {"2024-03-01"}),
        (
            [],
            {"2024-01-01", "2024-03-01", "undated"},
            {"2024-01-01", "2024-03-01", "undated"},
        ),
    ],
)
def test_upsert_key_lookup_scans_only_partitions_without_incoming_rows(
    warehouse, frame, monkeypatch, changes, searched, untouched
):
    existing_rows = [(None, MARCH), (1, JANUARY), (1, JANUARY), (2, MARCH), (3, None)]
    warehouse.create("t", DATED_SCHEMA, month_of="day")
    warehouse.append("t", frame(DATED_SCHEMA, *existing_rows))
    dirs_before = set(warehouse.folders("t"))
    scanned_files = []
    original_parts = warehouse.parts

    def spy_parts(table, df):
        scanned_files.extend(df.inputFiles())
        return original_parts(table, df)

    def extract_partitions(paths):
        return {
            month for path in paths for month in re.findall("stored_part=([^/]+)", path)
        }

    monkeypatch.setattr(warehouse, "parts", spy_parts)
    merged_df = maintenance.upsert(
        warehouse, "t", warehouse.stage(frame(DATED_SCHEMA, *changes)), ["id"]
    )
    assert extract_partitions(scanned_files) == searched
    assert extract_partitions(dirs_before & set(warehouse.folders("t"))) == untouched

    updated_days = {key: day for key, day in changes if key in (1, 2, 3)}
    expected = [
        (key, updated_days[key], "updated")
        for key, _ in existing_rows
        if key in updated_days
    ]
    expected += [
        (key, day, "kept") for key, day in existing_rows if key not in updated_days
    ]
    expected += [
        (key, day, "inserted") for key, day in changes if key not in updated_days
    ]
    assert rows(merged_df) == rows(frame(f"{DATED_SCHEMA}, action string", *expected))
    assert rows(warehouse.read("t")) == rows(merged_df, "id", "day")


def test_backup_suffix_defaults_to_timestamp(spark, warehouse):
    warehouse.append("s.t", spark.range(2))
    assert re.fullmatch(
        r"s\.t_backup_\d{8}_\d{6}", maintenance.back_up(warehouse, "s.t")
    )
    assert maintenance.back_up(warehouse, "s.t", "old") == "s.t_backup_old"
    with pytest.raises(TableExistsError):
        maintenance.back_up(warehouse, "s.t", "old")


@pytest.fixture(params=[None, "at"], ids=["whole", "by month"])
def archive(request, warehouse, frame):
    cutoff = datetime(2024, 6, 1)
    df = frame(
        "id int, at timestamp_ntz", (1, datetime(2024, 5, 31)), (2, cutoff), (3, None)
    )
    warehouse.create("live", df.schema, request.param)
    warehouse.append("live", df)
    return lambda: maintenance.archive_rows(
        warehouse, "live", "old", ["id"], "at", cutoff
    )


def test_archive_recovers_from_failure_between_copy_and_delete(
    warehouse, archive, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "rewrite")
        archive()
    assert values(warehouse.read("live"), "id") == [1, 2, 3]
    assert values(warehouse.read("old"), "id") == [1]
    assert (archive(), archive()) == (1, 0)
    assert values(warehouse.read("live"), "id") == [2, 3]
    assert values(warehouse.read("old"), "id") == [1]


def test_archive_deletes_no_rows_if_copy_is_missing(warehouse, archive, monkeypatch):
    monkeypatch.setattr(Warehouse, "append", lambda *_: None)
    with pytest.raises(DataError):
        archive()
    assert warehouse.read("live").count() == 3


def test_run_query_binds_parameters_and_logs_query(warehouse, frame):
    warehouse.append("raw.people", frame("name string", ["O'Dell"], ["Ames"], ["Zorn"]))
    statement = "SELECT name FROM people WHERE name <> :name ORDER BY name DESC"
    # Simulate a SQL injection attempt.
    result_df = run_query(
        warehouse, statement, {"name": "x' AND '1' = '2"}, ordered=True
    )
    assert [row.name for row in result_df.collect()] == ["Zorn", "O'Dell", "Ames"]
    assert rows(read_loads(warehouse), "operation", "rows_count") == [
        ("execute_query", 3)
    ]
    with pytest.raises(AnalysisException, match="name"):
        run_query(warehouse, statement)
    assert not warehouse.spark.catalog.tableExists("people")


def test_published_views_use_qualified_table_names(spark, warehouse, frame):
    warehouse.create("shop.empty", "tags array<string>")
    warehouse.create("shop.days", DATED_SCHEMA, month_of="day")
    warehouse.append("shop.days", frame(DATED_SCHEMA, (1, JANUARY), (2, MARCH)))
    maintenance.upsert(warehouse, "shop.days", frame(DATED_SCHEMA, (3, MARCH)), ["id"])
    publish_views(warehouse)
    assert rows(spark.sql("SELECT * FROM shop.days")) == [
        (1, JANUARY),
        (2, MARCH),
        (3, MARCH),
    ]
    assert spark.table("shop.empty").dtypes == [("tags", "array<string>")]


def test_sample_defaults_to_five_rows(spark, warehouse):
    warehouse.append("t", spark.range(50))
    assert sample_rows(warehouse, "t").count() == 5


def test_staging_uses_checkpoint_dir_and_cleans_up_temporary_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_df = scratch.stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.temporary_stages(spark) as stage_fn:
        assert str(checkpoint_dir) in stage_fn(spark.range(3)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert staged_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(scratch.get_scratch_root(spark).removeprefix("file:")).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)


@pytest.mark.parametrize("kind", ["double", "decimal(6,2)", "string"])
def test_lossy_numeric_casts_are_rejected(spark, warehouse, frame, kind):
    def make_price_df(price):
        return spark.sql(f"SELECT 2 AS id, CAST({price} AS {kind}) AS price")

    warehouse.append("t", frame("id int, price bigint", (1, 10)))
    with pytest.raises(Exception, match="price is bigint and cannot hold 19.99"):
        warehouse.append("t", make_price_df(19.99))
    with pytest.raises(Exception, match="price is bigint and cannot hold 19.99"):
        maintenance.upsert(warehouse, "t", make_price_df(19.99), ["id"])
    constraints = TableConstraints([Field("price", "bigint")])
    assert values(conform_to_schema(make_price_df(19.99), constraints), "reasons") == [
        ["price:invalid"]
    ]
    warehouse.append("t", make_price_df(20))
    assert rows(warehouse.read("t")) == [(1, 10), (2, 20)]


def test_qualified_names_resolve_to_latest_data_without_published_views(
    warehouse, frame
):
    statement = "SELECT * FROM one.t JOIN `two`.t ON one.t.id = two.t.id"
    warehouse.append("one.t", frame("id int", [1], [2]))
    warehouse.append("two.t", frame("id int", [1]))
    assert rows(run_query(warehouse, statement)) == [(1, 1)]
    warehouse.append("two.t", frame("id int", [2]))
    result_df = run_query(warehouse, statement)
    assert result_df.columns == ["id", "id"] and rows(result_df) == [(1, 1), (2, 2)]
    assert not warehouse.spark.catalog.tableExists("one.t")


def test_sales_files_are_sorted_by_key(spark, warehouse):
    create_tables(warehouse, SALES)
    sales_df = spark.range(2000, numPartitions=4).selectExpr(
        "md5(string(id)) AS sale_id",
        "date_add(DATE '2024-01-01', int(id % 60)) AS sale_date",
    )
    warehouse.append(SALES, sales_df)
    files = [urlparse(uri).path for uri in warehouse.read(SALES).inputFiles()]
    ids_per_file = [
        pq.ParquetFile(path).read()["sale_id"].to_pylist() for path in files
    ]
    assert sum(map(len, ids_per_file)) == 2000 and all(
        ids == sorted(ids) for ids in ids_per_file
    )
