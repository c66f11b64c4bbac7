"""Tests for jobs, multi-job runs, the daily refresh and the CLI, using synthetic CSV files."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import get_dataset_dir, rows, values
from tillhouse import cli
from tillhouse.operators.constraints import conform_to_schema
from tillhouse.plans import audit, marts, quality, refresh, standard_jobs
from tillhouse.plans.jobs import PipelineRun, run_jobs
from tillhouse.plans.layout import (
    JOB_LOGS,
    PRODUCTS,
    QUALITY_METRICS,
    SALES,
    TABLES,
    USER_MART,
    USERS,
    get_rejects_table,
)
from tillhouse.plans.run_log import read_loads, read_steps, get_step_log_path
from tillhouse.queries.inputs import (
    FEEDS,
    build_feed_source_spec,
    create_sandbox_warehouse,
)
from tillhouse.session import utc_now
from tillhouse.sources.tables import read_table
from tillhouse.storage.lake import write_dataset
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.monitors import STEP_STATUS

RUN_DATE = date(2024, 7, 1)
EXPORTS = {
    "users": """User ID,Name,Email,Age,Gender,Location,Registration Date,Last Active
1,Ines,ines@x.test,31,f,Tarn,2024-01-01,2024-06-01
2,Tomo,tomo@x.test,55,m,Tarn,2023-01-01,2024-05-31
3,Kid,kid@x.test,17,x,Tarn,2024-01-01,2024-06-01
4,Vague,vague@x.test,40,x,Tarn,2024-01-01,soon
""",
    "products": """product_id,name,category,price,description,brand,created_date,updated_date
P1,Kettle,Kitchen,20.00,"Boils, fast",Acme,2024-01-01,2024-01-01
P2,Spade,Garden,9.50,Digs,Acme,2024-01-01,2024-01-01
""",
    "sales": """sale_id,user_id,product_id,quantity,unit_price,total_amount,\
sale_date,store_location,payment_method
S1,1,P1,1,20.00,20.00,2024-06-01,Tarn,card
S1,1,P1,2,20.00,40.00,2024-06-01,Tarn,card
S2,1,P2,1,9.50,9.51,2024-06-01,Tarn,cash
S3,3,P9,1,9.50,9.50,2024-06-02,Tarn,cash
S4,2,P2,-1,9.50,-9.50,2024-06-02,Tarn,cash
""",
}


@pytest.fixture
def sources(tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return {name: {"file_paths": [str(tmp_path / f"{name}.csv")]} for name in EXPORTS}


def inject_failures(monkeypatch, target, name, num_failures, predicate=lambda *_: True):
    """Patch a function to raise OSError on the first `num_failures` calls matching `predicate`."""
    original = getattr(target, name)
    failures = iter(range(num_failures))

    def flaky(*args, **kwargs):
        if predicate(*args) and next(failures, None) is not None:
            raise OSError("made-up outage")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, flaky)


def test_job_quarantines_rejected_rows_and_logs_steps(warehouse, sources):
    spec = standard_jobs.users_job(sources["users"]) | {
        "validation": {"age": {"range": (0, 40)}}
    }
    run_time = datetime(2024, 3, 10, 2, 30)
    PipelineRun(warehouse, "nightly", run_time=run_time).job("users", spec).checked()

    lineage = rows(
        warehouse.read(USERS), "user_id", "source_file", "extraction_timestamp"
    )
    assert lineage == [(1, "users.csv", run_time), (2, "users.csv", run_time)]
    ((record, reasons),) = rows(warehouse.read(get_rejects_table(USERS)))
    assert (json.loads(record)["last_active"], reasons) == (
        "soon",
        ["last_active:invalid"],
    )
    assert rows(warehouse.read(f"{USERS}_validation"), "rule", "failed_count") == [
        ("range", 1)
    ]

    steps = read_steps(warehouse).orderBy("entry_no").collect()
    assert [entry.status for entry in steps] == ["started", "success"] * 3 + ["success"]
    details = {entry.step: json.loads(entry.details) for entry in steps}
    assert list(details) == ["extract_csv", "transform_data", "load_data", "csv_job"]
    assert details["extract_csv"]["rows_extracted"] == 4
    assert (
        details["transform_data"].items()
        >= {"rows_dropped": 1, "rows_rejected": 1}.items()
    )
    assert details["load_data"]["rows_loaded"] == 2
    summary_df = audit.summarize_loads(read_loads(warehouse))
    assert rows(summary_df, "total_rows_loaded", "tables_loaded") == [(2, [USERS])]


@pytest.mark.parametrize(
    ("table", "job", "schema"),
    [
        (USERS, standard_jobs.users_job, standard_jobs.USER_FEED_SCHEMA),
        (PRODUCTS, standard_jobs.products_job, standard_jobs.PRODUCT_FEED_SCHEMA),
        (SALES, standard_jobs.sales_job, standard_jobs.SALES_FEED_SCHEMA),
    ],
    ids=["users", "products", "sales"],
)
def test_loading_feed_after_its_csv_export_is_a_no_op(
    spark, tmp_path, table, job, schema
):
    feed_df = read_table(spark, get_dataset_dir("sf0.001"), FEEDS[table])
    # CSV cannot distinguish empty strings from nulls.
    feed_df.replace("", None).write.parquet(str(tmp_path / f"{FEEDS[table]}.parquet"))
    write_dataset(feed_df, str(tmp_path / "csv"))
    warehouse = create_sandbox_warehouse(
        spark, get_dataset_dir("sf0.001"), USERS, PRODUCTS, SALES
    )
    run = PipelineRun(warehouse, "twice")

    csv_spec = job({"file_paths": [tmp_path / "csv"], "schema": schema})
    assert run.job("first", csv_spec).checked().rows_loaded > 0
    loaded_rows = rows(warehouse.read(table))
    run.job("second", job(build_feed_source_spec(tmp_path, table))).checked()
    assert rows(warehouse.read(table)) == loaded_rows


@pytest.mark.parametrize("as_text", [False, True])
def test_job_skips_and_reports_malformed_and_missing_files(
    warehouse, tmp_path, as_text
):
    (tmp_path / "good.csv").write_text("Sale ID,Rare\nS1,\nS2,\nS3,x\n")
    (tmp_path / "broken.csv").write_text('Sale ID\n"S4')
    paths = [tmp_path / name for name in ("good.csv", "broken.csv", "absent.csv")]
    spec = {"file_paths": paths, "as_text": as_text, "table_name": "t"}
    PipelineRun(warehouse, "run").job("job", spec).checked()
    assert warehouse.read("t").columns == [
        "sale_id",
        "source_file",
        "extraction_timestamp",
    ]
    assert (warehouse.read("t").count(), warehouse.read("t_skipped_files").count()) == (
        3,
        2,
    )
    assert not as_text or rows(warehouse.read("t_dropped_columns")) == [("Rare", 1)]


def test_job_without_constraints_logs_row_and_column_counts_per_step(
    warehouse, sources
):
    options = {
        "transformations": {"filters": standard_jobs.ADULT_AGE_FILTER},
        "control_total": "age",
    }
    spec = {
        **sources["users"],
        "schema": standard_jobs.USER_RECORD_SCHEMA,
        **options,
        "table_name": "t",
    }
    PipelineRun(warehouse, "run").job("job", spec).checked()
    details = (
        json.loads(text)
        for _, text in rows(read_steps(warehouse), "entry_no", "details")
    )
    step_metrics = [
        tuple(step.values())[1:] for entry in details for step in entry.get("steps", [])
    ]
    assert [(*metrics[:-1], Decimal(metrics[-1])) for metrics in step_metrics] == [
        ("extract", 4, 10, 4, 10, 143),
        ("clean_data", 4, 10, 4, 10, 143),
        ("standardize_columns", 4, 10, 4, 10, 143),
        ("filter_data", 4, 10, 3, 10, 126),
        ("load_data", 3, 10, 3, 10, 126),
    ]


def test_upserts_from_json_and_parquet_files(warehouse, frame, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"ID": 1, "v": "old"}\n{"ID": 2, "v": "old"}\n{"ID": 3'
    )
    frame("id int, v string", (2, "new")).write.parquet(str(tmp_path / "changes"))
    constraints = {"columns": "id bigint, v string", "key": ["id"]}
    target = {"table_name": "t", "load_strategy": "upsert", "constraints": constraints}
    jobs = {
        "first": {"type": "json", "file_paths": [str(tmp_path / "a.json")], **target},
        "second": {
            "type": "parquet",
            "file_paths": [str(tmp_path / "changes")],
            **target,
        },
    }
    assert run_jobs(warehouse, jobs).status == "success"
    assert rows(warehouse.read("t")) == [(1, "old"), (2, "new")]
    assert values(warehouse.read("t_corrupt"), "line") == ['{"ID": 3']


def test_run_stops_at_first_failure_and_writes_audit_log(warehouse, sources):
    jobs = {
        "users": sources["users"] | {"table_name": "a"},
        "broken": {"file_paths": ["absent.csv"], "table_name": "b"},
        "sales": sources["sales"] | {"table_name": "c"},
    }
    run = run_jobs(warehouse, jobs, "nightly")
    assert [job.outcome for job in run.jobs] == ["success", "failed"]
    assert [warehouse.exists(table) for table in "abc"] == [True, False, False]
    audit_row = warehouse.read(JOB_LOGS).first()
    assert (audit_row.job_name, audit_row.status) == ("nightly", "partial_success")
    assert (audit_row.records_processed, audit_row.records_loaded) == (4, 4)
    assert "absent.csv" in audit_row.error_message
    assert json.loads(audit_row.metadata)["job_results"] == {
        "users": True,
        "broken": False,
    }


@pytest.mark.parametrize(
    "spec",
    [
        {},
        {"table_name": "t", "load_strategy": "merge"},
        {"table_name": "t", "load_strategy": "upsert"},
        {"table_name": "t", "constraints": {}},
    ],
)
def test_invalid_spec_fails_run_without_raising(warehouse, sources, spec):
    assert run_jobs(warehouse, {"job": sources["users"] | spec}).status == "failed"


def test_run_without_jobs_succeeds(warehouse):
    assert run_jobs(warehouse, {}).status == "success"


def test_missing_columns_get_declared_defaults(frame):
    row = conform_to_schema(frame("user_id string", ["7"]), TABLES[USER_MART]).first()
    assert (row.user_id, row.total_purchases, row.total_spent, row.is_active) == (
        7,
        0,
        0,
        True,
    )
    assert abs(row.processing_date - utc_now()) < timedelta(minutes=5)
    assert row.reasons == ["name:missing"]


def test_daily_refresh_populates_all_tables_despite_transient_failure(
    warehouse, sources, monkeypatch
):
    inject_failures(
        monkeypatch, Warehouse, "append", 1, lambda _, table, *args: table == SALES
    )
    result = refresh.refresh_warehouse(warehouse, RUN_DATE, sources, retry_delay=0)
    assert (result.status, result.failed_checks) == ("success", [])
    assert set(TABLES) <= set(warehouse.tables())
    assert rows(warehouse.read(SALES), "sale_id", "quantity") == [("S1", 1), ("S2", 1)]
    assert values(warehouse.read(get_rejects_table(SALES)), "reasons") == [
        ["sale_id:repeated"],
        ["user_id:unknown", "product_id:unknown"],
    ]
    columns = (
        "user_id",
        "age_group",
        "avg_purchase_value",
        "favorite_category",
        "is_active",
    )
    assert rows(warehouse.read(USER_MART), *columns) == [
        (1, "25-34", Decimal("14.76"), "Garden", True),
        (2, "55+", 0, None, False),
    ]
    assert values(warehouse.read(QUALITY_METRICS), "status") == ["pass"] * 4
    assert rows(warehouse.read(JOB_LOGS), "records_loaded", "error_message") == [
        (6, None)
    ]


def test_restarted_refresh_skips_completed_loads_and_reports_failed_checks(
    warehouse, sources, monkeypatch
):
    checks = [quality.QualityCheck("many_sales", SALES, "count(*)", ">", 2)]
    inject_failures(
        monkeypatch, marts, "store_mart", 2, lambda _, mart, *args: mart == USER_MART
    )
    first = refresh.refresh_warehouse(
        warehouse, RUN_DATE, sources, checks, retry_delay=0
    )
    second = refresh.refresh_warehouse(
        warehouse, RUN_DATE, sources, checks, retry_delay=0
    )
    assert "quality" not in [task.name for task in first.tasks]
    assert [task.outcome for task in second.tasks] == ["skipped"] * 3 + [
        "success"
    ] * 3 + ["failed"]
    assert second.failed_checks == ["many_sales"]
    assert rows(warehouse.read(QUALITY_METRICS), "metric_value", "status") == [
        (2, "fail")
    ]
    assert values(warehouse.read(JOB_LOGS), "status") == ["partial_success"] * 2


def test_all_metrics_are_recorded_before_failure_is_raised(warehouse, frame):
    warehouse.append(USERS, frame("user_id int"))
    warehouse.append(PRODUCTS, frame("product_id int", [1]))
    warehouse.append(SALES, frame("total_amount int", [None], [0], [-1], [1]))
    with pytest.raises(quality.QualityError, match="invalid_sale_amounts, total_users"):
        quality.enforce(warehouse)
    metrics_df = warehouse.read(QUALITY_METRICS)
    assert values(metrics_df, "metric_value") == [0, 1, 3, 4]
    assert all(
        "measure" in json.loads(details) for details in values(metrics_df, "details")
    )


def test_quality_checks_pass_on_rerun_after_data_is_fixed(warehouse, frame):
    checks = [quality.QualityCheck("rows", "t", "count(*)", ">=", 1)]
    warehouse.create("t", "id int")
    with pytest.raises(quality.QualityError):
        quality.enforce(warehouse, checks, load_id="today")
    warehouse.append("t", frame("id int", [1]))
    quality.enforce(warehouse, checks, load_id="today")
    assert values(warehouse.read(QUALITY_METRICS), "status") == ["pass"]


@pytest.mark.parametrize("mart", marts.MARTS)
def test_mart_rerun_updates_only_processing_date_and_retains_keys_deleted_upstream(
    spark, mart
):
    warehouse = create_sandbox_warehouse(
        spark, get_dataset_dir("sf0.001"), USERS, PRODUCTS, SALES
    )
    morning, noon, evening = (datetime(2024, 7, 1, hour) for hour in (6, 12, 18))
    first, second = (
        marts.refresh_mart(warehouse, mart, run_time) for run_time in (morning, noon)
    )
    assert rows(second.drop("processing_date")) == rows(first.drop("processing_date"))
    assert set(values(second, "processing_date")) == {noon}
    for table in (USERS, PRODUCTS, SALES):
        warehouse.replace(table, warehouse.read(table).limit(0))
    assert rows(marts.refresh_mart(warehouse, mart, evening)) == rows(second)


def test_cli_end_to_end(warehouse, sources, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main(["--warehouse", warehouse.root, *map(str, args)])
        return exit_code, capsys.readouterr().out

    (tmp_path / "sources.json").write_text(json.dumps(sources))
    (tmp_path / "jobs.json").write_text(
        json.dumps({"job": {"type": "ftp", "table_name": "t"}})
    )
    assert run_cli("refresh", tmp_path / "sources.json", "--date", RUN_DATE)[0] == 0
    assert run_cli("run", tmp_path / "jobs.json") == (
        1,
        "job: failed, 0 of 0 rows loaded\n",
    )
    query = "SELECT name FROM user_analytics WHERE total_spent > :least"
    assert "Ines" in run_cli("query", query, "--parameters", '{"least": 5}')[1]
    assert run_cli("query", query) == (1, "")
    assert "Tomo" in run_cli("query", f"SELECT name FROM {USERS}")[1]
    assert run_cli("query", "SELECT id FROM range(150)")[1].split() == [
        "id",
        *map(str, range(150)),
    ]
    assert run_cli(
        "query", "FROM range(9)", "--rows", 2, "--output", tmp_path / "two"
    ) == (0, "")
    assert warehouse.spark.read.csv(str(tmp_path / "two"), header=True).count() == 2
    assert "registration_date" in run_cli("profile", USERS)[1]
    assert run_cli("backup", USERS)[1].startswith(f"{USERS}_backup_")
    assert run_cli("export", SALES, tmp_path / "out", "--format", "json")[0] == 0

    assert run_cli("dashboards", tmp_path / "page")[0] == 0
    assert (
        json.loads((tmp_path / "page").read_text())["metrics"]["total_revenue"] == 29.51
    )

    jdbc_url = "jdbc:derby:memory:command_line;create=true"
    assert run_cli("to-database", USERS, jdbc_url, "--key", "user_id") == (
        0,
        "2 rows loaded\n",
    )
    assert run_cli("archive", SALES) == (0, "2 rows archived\n")

    assert (
        run_cli("stream", "steps", get_step_log_path(warehouse), "--format", "json")[0]
        == 0
    )
    assert (
        values(warehouse.read(STEP_STATUS), "outcome") == ["error"] + ["success"] * 13
    )
