"""Test streaming jobs with late, duplicate and out-of-order input, and with mid-batch failures."""

import json
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows, values
from tillhouse.plans import standard_jobs
from tillhouse.plans.layout import (
    DAILY_MART,
    PRODUCTS,
    SALES,
    TABLES,
    create_tables,
    get_rejects_table,
)
from tillhouse.plans.run_log import STEP_SCHEMA
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import ingest, monitors, reports
from tillhouse.streaming.feeds import create_directory_feed
from tillhouse.streaming.runner import backfill, process_available

MONDAY = datetime(2024, 7, 1)
TUESDAY = datetime(2024, 7, 2)


def make_raw_sale(sale_id, amount, extracted_at=MONDAY, day="2024-07-01", file="a.csv"):
    return (
        sale_id,
        1,
        "P1",
        1,
        Decimal(1),
        Decimal(amount),
        day,
        "Tarn",
        "cash",
        None,
        file,
        extracted_at,
    )


@pytest.fixture
def deliver(spark, warehouse, frame, tmp_path, monkeypatch):
    """Return a function that appends rows to the input directory and runs a streaming job.

    If ``fail_after`` is set, the job first fails right after writing that table and is restarted.
    """

    def append_and_run(job, schema, *new_rows, fail_after=None):
        input_dir = str(tmp_path / "inbox")
        original_write = Warehouse._write
        frame(schema, *new_rows).write.mode("append").parquet(input_dir)

        def write_then_fail(self, table, *args):
            result = original_write(self, table, *args)
            if table == fail_after:
                raise OSError("made-up outage")
            return result

        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Warehouse, "_write", write_then_fail)
                job(create_directory_feed(spark, input_dir, schema), warehouse)
        job(create_directory_feed(spark, input_dir, schema), warehouse)

    return append_and_run


def test_sales_are_appended_exactly_once(warehouse, deliver):
    job = ingest.ingest_sales, standard_jobs.SALES_FEED_SCHEMA
    deliver(
        *job,
        make_raw_sale("S1", 5),
        make_raw_sale("S1", 5),
        make_raw_sale("S2", -1),
        fail_after=SALES,
    )
    corrections = make_raw_sale("S1", 6, TUESDAY, "2023-01-01"), make_raw_sale(
        "S2", 7, TUESDAY, "2019-01-01"
    )
    deliver(*job, *corrections, fail_after=get_rejects_table(SALES))
    assert rows(warehouse.read(SALES), "sale_id", "total_amount") == [
        ("S1", 5),
        ("S2", 7),
    ]
    assert values(warehouse.read(get_rejects_table(SALES)), "reasons") == [
        ["sale_id:already_stored"],
        ["total_amount:too_small"],
    ]


def test_product_upsert_ignores_stale_versions(warehouse, deliver):
    def make_product(product_id, name, extracted_at):
        return (
            product_id,
            name,
            None,
            None,
            None,
            None,
            "2024-01-01",
            "soon",
            "a.csv",
            extracted_at,
        )

    job = ingest.upsert_products, standard_jobs.PRODUCT_FEED_SCHEMA
    deliver(*job, make_product("P1", "new", TUESDAY), make_product("P2", "b", MONDAY))
    late_rows = (
        make_product("P1", "old", MONDAY),
        make_product("P2", "a", MONDAY),
        make_product("P3", None, MONDAY),
    )
    deliver(*job, *late_rows, fail_after=PRODUCTS)
    product_rows = rows(warehouse.read(PRODUCTS), "product_id", "name", "updated_date")
    assert product_rows == [("P1", "new", None), ("P2", "a", None)]
    assert values(warehouse.read(get_rejects_table(PRODUCTS)), "reasons") == [
        ["name:missing"]
    ]


def test_late_sale_updates_only_affected_date(warehouse, deliver):
    def make_sale(sale_id, user_id, day):
        return (
            sale_id,
            user_id,
            "P1",
            1,
            Decimal(1),
            Decimal(1),
            day,
            "Tarn",
            "cash",
            "a",
            MONDAY,
        )

    affected_date = date(2020, 1, 1)
    other_date = date(2020, 1, 2)
    job = reports.maintain_daily_mart, TABLES[SALES].ddl
    create_tables(warehouse, PRODUCTS)
    deliver(
        *job,
        make_sale("S1", 1, affected_date),
        make_sale("S2", 1, other_date),
        fail_after=DAILY_MART,
    )
    unchanged_row = rows(warehouse.read(DAILY_MART))[1]
    deliver(
        *job,
        make_sale("S3", 1, affected_date),
        make_sale("S4", 2, affected_date),
        fail_after=SALES,
    )
    mart_df = warehouse.read(DAILY_MART)
    assert rows(mart_df, "date", "total_sales", "unique_customers") == [
        (affected_date, 3, 2),
        (other_date, 1, 1),
    ]
    assert rows(mart_df)[1] == unchanged_row
    assert warehouse.read(SALES).count() == 4


def test_store_totals_deduplicate_redelivered_rows(warehouse, deliver):
    job = reports.maintain_store_totals, standard_jobs.SALES_FEED_SCHEMA
    deliver(
        *job,
        make_raw_sale("S1", 5),
        make_raw_sale("S2", 1, day="?"),
        fail_after=reports.STORE_TOTALS,
    )
    second_batch = (
        make_raw_sale("S1", 5, TUESDAY),
        make_raw_sale("S2", 1, TUESDAY, "?"),
        make_raw_sale("S1", -2),
    )
    deliver(*job, *second_batch, fail_after=reports.COUNTED_SALES)
    assert rows(warehouse.read(reports.STORE_TOTALS)) == [
        ("Tarn", 3, 4, Decimal("1.33"))
    ]


def test_file_quality_metrics_accumulate_across_batches(warehouse, deliver):
    job = monitors.monitor_files, standard_jobs.SALES_FEED_SCHEMA
    deliver(*job, make_raw_sale("S1", 5), make_raw_sale(None, 5, file="b.csv"))
    assert values(warehouse.read(monitors.FILE_QUALITY), "status") == ["pass", "pass"]
    deliver(*job, make_raw_sale("S2", 0, day="?"), fail_after=monitors.FILE_QUALITY)
    assert rows(warehouse.read(monitors.FILE_QUALITY)) == [
        ("a.csv", 2, 1, 0, 1, "fail"),
        ("b.csv", 1, 0, 1, 0, "pass"),
    ]


def test_step_start_and_end_events_are_matched_in_any_order(warehouse, deliver):
    def make_log_entry(entry_no, status, logged_at):
        return 1, entry_no, logged_at, "run", "job", "load_data", status, None

    job = monitors.monitor_steps, STEP_SCHEMA
    deliver(
        *job, make_log_entry(1, "started", MONDAY), make_log_entry(4, "error", MONDAY)
    )
    assert rows(warehouse.read(monitors.STEP_STATUS), "entry_no", "outcome") == [
        (1, "open")
    ]
    second_batch = (
        make_log_entry(2, "success", TUESDAY),
        make_log_entry(3, "started", TUESDAY),
        make_log_entry(1, "started", MONDAY),
    )
    deliver(*job, *second_batch, fail_after=monitors.STEP_STATUS)
    assert rows(
        warehouse.read(monitors.STEP_STATUS), "entry_no", "outcome", "duration_us"
    ) == [
        (1, "success", 86_400_000_000),
        (3, "error", -86_400_000_000),
    ]


def test_late_file_is_read_regardless_of_modification_time(
    warehouse, deliver, tmp_path
):
    job = monitors.monitor_files, standard_jobs.SALES_FEED_SCHEMA
    deliver(*job, make_raw_sale("S1", 5))
    late_file = tmp_path / "inbox" / "delayed.parquet"
    late_file.write_bytes(next((tmp_path / "inbox").glob("*.parquet")).read_bytes())
    os.utime(late_file, (86_400, 86_400))
    deliver(*job)
    assert values(warehouse.read(monitors.FILE_QUALITY), "row_count") == [2]


def test_csv_files_are_streamed_oldest_first_with_lineage_columns(
    spark, warehouse, tmp_path
):
    header = ",".join([*TABLES[SALES].names[:-2], "promo_code"])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for day, name in enumerate(["till b.csv", "till a.csv"], start=1):
        (input_dir / name).write_text(
            f"{header}\nS1,1,P1,{day},2.50,2.50,2024-07-01,Tarn,cash,\n"
        )
        os.utime(input_dir / name, (day * 86_400, day * 86_400))
    feed = create_directory_feed(
        spark, str(input_dir), standard_jobs.SALES_FEED_SCHEMA, "csv", files_per_batch=1
    )
    ingest.ingest_sales(feed, warehouse)
    loaded_rows = rows(
        warehouse.read(SALES), "quantity", "source_file", "extraction_timestamp"
    )
    assert loaded_rows == [(1, "till b.csv", datetime(1970, 1, 2))]
    assert values(warehouse.read(get_rejects_table(SALES)), "reasons") == [
        ["sale_id:already_stored"]
    ]


def test_backfill_delivers_every_row_once_in_order(warehouse, frame):
    timestamps = [
        None,
        datetime.min,
        MONDAY,
        MONDAY,
        TUESDAY,
        datetime(9000, 1, 1),
        datetime.max,
    ]
    batches = []

    def collect_batches(stream):
        process_available(
            stream,
            warehouse,
            "job",
            lambda batch_df, _: batches.append(values(batch_df, "id")),
        )

    backfill(
        frame("id int, at timestamp_ntz", *enumerate(timestamps)), "at", collect_batches
    )
    assert batches == [[0, 1, 2, 3], [4], [5, 6]]
    assert not list(
        Path(warehouse.spark.conf.get("spark.checkpoint.dir")).glob("backfill-*")
    )


def test_small_batch_rewrites_one_partition_and_leaves_no_state_store(
    warehouse, deliver, tmp_path
):
    job = monitors.monitor_files, standard_jobs.SALES_FEED_SCHEMA
    deliver(*job, *(make_raw_sale("S1", 5, file=f"{n}.csv") for n in range(50)))
    dirs_before = set(warehouse.folders(monitors.FILE_QUALITY))
    deliver(*job, make_raw_sale("S2", 5, file="7.csv"))
    assert (
        len(dirs_before) == 8
        and len(dirs_before - set(warehouse.folders(monitors.FILE_QUALITY))) == 1
    )
    latest_manifest = max(
        tmp_path.glob("warehouse/analytics/file_quality/listings/*.json")
    )
    assert len(json.loads(latest_manifest.read_text())["loads"]) == 1
    assert not list(tmp_path.glob("warehouse/checkpoints/*/progress/state"))


def test_malformed_files_and_lines_are_quarantined_without_failing_stream(
    spark, warehouse, tmp_path
):
    columns = TABLES[SALES].names[:-2]
    sale = ["S1", 1, "P1", 1, 2.5, 2.5, "2024-07-01", "Tarn", "cash"]
    header = ",".join(columns)
    record = ",".join(map(str, sale))
    # The defects in these files are synthetic.
    file_batches = [
        {
            "ragged.csv": f"{header}\n{record.replace('Tarn', 'Tarn, North')}\n",
            "turned.CSV": f"{','.join(columns[-2::-1])}\n{','.join(map(str, sale[-2::-1]))}\n",
            "notes.xml": "<sale/>",
        },
        {
            "lines.json": f'{{"cut\n{json.dumps(dict(zip(columns, sale)))}\n{{"sale_id": "S2"}}\n'
        },
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    for batch in file_batches:
        for name, content in batch.items():
            (input_dir / name).write_text(content)
        feed = create_directory_feed(
            spark, str(input_dir), standard_jobs.STORE_FILE_FEED_SCHEMA, "mixed"
        )
        ingest.ingest_store_files(feed, warehouse)

    loaded_df = warehouse.read(ingest.STORE_SALES)
    assert rows(loaded_df, "source_file", "store_location", "payment_method") == [
        ("lines.json", "Tarn", "cash"),
        ("turned.CSV", "Tarn", None),
    ]
    assert rows(warehouse.read("streams.store_files_skipped_files")) == [
        (f"file:{input_dir}/notes.xml", "unknown format"),
        (f"file:{input_dir}/ragged.csv", "broken quote or overlong record"),
    ]
    assert values(warehouse.read("streams.store_files_corrupt_lines"), "line") == [
        '{"cut'
    ]
    assert warehouse.read(get_rejects_table(ingest.STORE_SALES)).count() == 1
