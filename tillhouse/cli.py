"""Command-line interface. Every command exits with status 1 on full or partial failure."""

from __future__ import annotations

import argparse
import csv
import itertools
import json
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.errors import TableExistsError, TableNotFoundError
from tillhouse.plans import dashboards, run_log, standard_jobs
from tillhouse.plans.jobs import SUCCESS, run_jobs
from tillhouse.plans.lake_archive import RETENTION_DAYS
from tillhouse.plans.layout import PRODUCTS, SALES, TABLES, USERS
from tillhouse.plans.refresh import RETRY_DELAY_SECONDS, refresh_warehouse
from tillhouse.plans.sql import publish_views, run_query
from tillhouse.plans.table_profiles import profile_tables
from tillhouse.session import build_session, utc_now
from tillhouse.storage import lake, maintenance
from tillhouse.storage.database import Database
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import temporary_stages
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import feeds, ingest, monitors, reports

# Maps each stream name to its job function and input schema.
_STREAMS = {
    "sales": (ingest.ingest_sales, standard_jobs.SALES_FEED_SCHEMA),
    "store-files": (ingest.ingest_store_files, standard_jobs.STORE_FILE_FEED_SCHEMA),
    "products": (ingest.upsert_products, standard_jobs.PRODUCT_FEED_SCHEMA),
    "daily-mart": (reports.maintain_daily_mart, TABLES[SALES].ddl),
    "store-totals": (reports.maintain_store_totals, standard_jobs.SALES_FEED_SCHEMA),
    "file-quality": (monitors.monitor_files, standard_jobs.SALES_FEED_SCHEMA),
    "steps": (monitors.monitor_steps, run_log.STEP_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            0
            if options.command(Warehouse(build_session(), options.warehouse), options)
            else 1
        )
    except (
        AnalysisException,
        TableExistsError,
        TableNotFoundError,
        ValueError,
    ) as error:
        print(run_log.format_error(error), file=sys.stderr)
        return 1


def _cmd_run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    job_specs = HadoopPath(warehouse.spark, options.jobs).read_json()
    result = run_jobs(warehouse, job_specs, options.name, options.run_key)
    for job in result.jobs:
        print(
            f"{job.name}: {job.outcome}, {job.rows_loaded} of {job.rows_extracted} rows loaded"
        )
    return result.status == SUCCESS


def _cmd_refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    sources = HadoopPath(warehouse.spark, options.sources).read_json()
    result = refresh_warehouse(
        warehouse, options.date, sources, retry_delay=options.retry_delay
    )
    for task in result.tasks:
        print(
            f"{task.name}: {run_log.format_error(task.error) if task.error else task.outcome}"
        )
    return result.status == SUCCESS


def _cmd_stream(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    job_fn, schema = _STREAMS[options.job]
    source_args = (options.inbox, schema, options.format, options.files_per_batch)
    job_fn(feeds.create_directory_feed(warehouse.spark, *source_args), warehouse)
    return True


def _cmd_dashboards(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    dashboard_feeds = dashboards.Feeds(*map(warehouse.read, (USERS, PRODUCTS, SALES)))
    dashboards.build_overview(warehouse, dashboard_feeds)
    dashboards.build_detail(warehouse, dashboard_feeds)
    panels = dashboards.build_web_dashboard(warehouse, dashboard_feeds)
    dashboards.write_web_document(panels, options.document, utc_now())
    return True


def _cmd_query(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    if options.publish_views:
        publish_views(warehouse)
    with temporary_stages(warehouse.spark) as stage_fn:
        result_df = run_query(
            warehouse, options.statement, options.parameters, True, stage_fn
        )
        return _write_output(result_df, options)


def _cmd_profile(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    profiles_df = profile_tables(warehouse, options.tables)
    return _write_output(profiles_df.orderBy("table_name", "position"), options)


def _cmd_export(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    lake.write_dataset(warehouse.read(options.table), options.location, options.format)
    return True


def _cmd_to_database(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    credentials = {"user": options.user} if options.user else {}
    if options.password_variable:
        credentials["password"] = os.environ[options.password_variable]
    database = Database(warehouse.spark, options.url, credentials)
    df = warehouse.read(options.table)
    if options.key:
        row_count = database.upsert(options.table, df, options.key)
    else:
        row_count = database.load(options.table, df, options.if_exists)
    print(f"{row_count} rows loaded")
    return True


def _cmd_archive(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    table = options.table
    cutoff = utc_now() - timedelta(days=options.days)
    row_count = maintenance.archive_rows(
        warehouse,
        table,
        f"{table}_archive",
        TABLES[table].key,
        "extraction_timestamp",
        cutoff,
    )
    print(f"{row_count} rows archived")
    return True


def _cmd_backup(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    log = run_log.RunLog(warehouse, "backup")
    for table in options.tables:
        df = warehouse.read(table)
        if options.lake:
            backup = lake.write_backup(df, options.lake, table, utc_now())
        else:
            backup = maintenance.back_up(warehouse, table)
        log.table_use("backup_table", backup, df.count(), f"of {table}")
        print(backup)
    return True


def _write_output(df: DataFrame, options: argparse.Namespace) -> bool:
    """Write ``df`` to ``--output`` if set, otherwise stream it to stdout one partition at a time."""
    df = df if options.rows is None else df.limit(options.rows)
    if options.output:
        lake.write_dataset(df, options.output, options.format)
    else:
        csv.writer(sys.stdout, "excel-tab", lineterminator="\n").writerows(
            itertools.chain([df.columns], df.toLocalIterator())
        )
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Any, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _cmd_run, "run a list of jobs")
    run.add_argument("jobs", help="JSON file that maps job names to job specs")
    run.add_argument("--name", default="etl", help="name of the run in the logs")
    run.add_argument(
        "--run-key", help="skip the jobs that finished earlier under this key"
    )

    refresh = add_command(
        "refresh", _cmd_refresh, "load the feeds, refresh the marts and check quality"
    )
    refresh.add_argument(
        "sources", help="JSON file with the sources of users, products and sales"
    )
    refresh.add_argument("--date", type=date.fromisoformat, default=utc_now().date())
    refresh.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )

    stream = add_command(
        "stream", _cmd_stream, "process the files that arrived since the last time"
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("inbox", help="folder in which the files arrive")
    stream.add_argument(
        "--format", choices=[*lake.FORMATS, feeds.MIXED_FORMAT], default="csv"
    )
    stream.add_argument("--files-per-batch", type=int)

    dashboard = add_command(
        "dashboards", _cmd_dashboards, "store the panels of all three dashboards"
    )
    dashboard.add_argument(
        "document", help="where the web dashboard's JSON document goes"
    )

    query = add_command("query", _cmd_query, "run Spark SQL on the tables")
    query.add_argument("statement")
    query.add_argument(
        "--parameters", type=json.loads, help="JSON object with values for :names"
    )
    query.add_argument(
        "--publish-views", action="store_true", help="for other SQL clients"
    )

    profile = add_command(
        "profile", _cmd_profile, "show the columns, types and nulls of tables"
    )
    profile.add_argument("tables", nargs="+")

    for report_parser in (query, profile):
        report_parser.add_argument(
            "--rows", type=int, help="only so many rows instead of all"
        )
        report_parser.add_argument(
            "--output", help="write a dataset there instead of printing"
        )
        report_parser.add_argument(
            "--format", choices=lake.FORMATS, default="csv", help="of the output"
        )

    export = add_command("export", _cmd_export, "publish a table to the lake")
    export.add_argument("table")
    export.add_argument("location")
    export.add_argument("--format", choices=lake.FORMATS, default="csv")

    database = add_command(
        "to-database", _cmd_to_database, "load a table into a JDBC database"
    )
    database.add_argument("table")
    database.add_argument("url")
    database.add_argument(
        "--if-exists", choices=maintenance.LOAD_MODES, default="append"
    )
    database.add_argument("--key", nargs="+", help="upsert on these columns")
    database.add_argument("--user")
    database.add_argument(
        "--password-variable", help="environment variable with the password"
    )

    archive = add_command(
        "archive", _cmd_archive, "move rows extracted long ago to an archive table"
    )
    archive.add_argument("table", choices=(USERS, PRODUCTS, SALES))
    archive.add_argument("--days", type=int, default=RETENTION_DAYS)

    backup = add_command("backup", _cmd_backup, "copy tables to time-stamped backups")
    backup.add_argument("tables", nargs="+")
    backup.add_argument(
        "--lake", help="write dated CSV below this folder instead of new tables"
    )
    return parser
