"""Factory operations analytics on Spark."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millwright import files
from millwright.catalogue import QUERIES
from millwright.dashboards.boards import DASHBOARDS
from millwright.dashboards.model import Selection
from millwright.operators.cleaning import SchemaError
from millwright.plans import exports, intake
from millwright.plans.changes import compare_tables
from millwright.plans.corrections import CorrectionStore
from millwright.plans.database import load_database, load_workbooks, verify_database
from millwright.plans.refresh import MixedLoadError, full_refresh, read_audit
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.plans.workorders import ORDERS, CurrentWorkorders
from millwright.reports.verification import (
    TABLE_ROW_COUNTS,
    run_reports,
    unpivot_typed_metrics,
)
from millwright.schemas import LOGS, LOGS_BY_NAME, WORKORDERS, LogSpec
from millwright.scratch import temporary_scratch
from millwright.session import build_session, tune_shuffle_partitions
from millwright.sinks.csv import write_csv
from millwright.sinks.database import SETTINGS_PREFIX, Database, DatabaseError
from millwright.sinks.warehouse import MissingTableError, Warehouse
from millwright.sources.logs import read_corrections, read_log
from millwright.sources.workbooks import read_workbooks
from millwright.streaming import live_tables
from millwright.streaming.bursts import BURSTS, RUNS, defect_bursts
from millwright.streaming.feed import Feed
from millwright.streaming.intake import workbook_intake

STREAMS = {
    "health-load": live_tables.health_load,
    "daily-production": live_tables.daily_production,
    "machine-state": live_tables.machine_state,
    "defects-on-faults": live_tables.defects_on_faults,
    "workorder-board": live_tables.workorder_board,
    "defect-bursts": defect_bursts,
    "workbook-intake": workbook_intake,
}
LIVE_TABLES = {
    table.name: table
    for table in (
        live_tables.DAILY_PRODUCTION,
        live_tables.MACHINE_STATE,
        live_tables.DEFECTS_ON_FAULTS,
        RUNS,
        BURSTS,
    )
}
MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if args.source and files.exists(spark, args.source):
        tune_shuffle_partitions(spark, files.get_size_bytes(spark, args.source))
    try:
        with temporary_scratch(spark):
            _output_result(args.command(spark, args), args)
    except (
        AnalysisException,
        DatabaseError,
        MissingTableError,
        MixedLoadError,
        OSError,
        SchemaError,
    ) as error:
        print(f"millwright: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result_df: DataFrame | None, args: Namespace) -> None:
    if result_df is None:
        return
    if args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    elif args.save_csv:
        write_csv(result_df, args.save_csv)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=120)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the four reporting tables of a warehouse, with their audits and verification reports."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.workbooks:
        summary_df = intake.refresh_from_workbooks(
            read_workbooks(spark, args.source), warehouse, args.as_of
        )
    else:
        summary_df = full_refresh(spark, args.source, args.warehouse, args.as_of)
    if args.catalog_database:
        for log in LOGS:
            warehouse.show_in_catalog(args.catalog_database, log.name)
    return summary_df


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one CSV folder per table for the dashboards, minimally cleaned unless --stored is given."""
    if args.workbooks:
        return intake.export_workbooks(read_workbooks(spark, args.source), args.folder)
    if args.stored:
        return exports.compute_control_totals(
            exports.export_cleaned_tables(
                _load_reporting_tables(spark, args), args.folder
            )
        )
    raw_logs = {log: read_log(spark, args.source, log) for log in LOGS}
    return exports.compute_control_totals(exports.export_logs(raw_logs, args.folder))


def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the four tables in a JDBC database and write rejected rows to the warehouse."""
    database = _get_database(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.workbooks:
        return load_workbooks(
            read_workbooks(spark, args.source), database, warehouse, args.as_of
        )
    is_materialized = all(
        Warehouse(spark, args.source).folders(log.name) for log in LOGS
    )
    return load_database(
        _load_reporting_tables(spark, args), database, warehouse, is_materialized
    )


def _verify_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the five verification reports on a loaded JDBC database, and publish them in the warehouse."""
    return unpivot_typed_metrics(
        verify_database(_get_database(spark, args), Warehouse(spark, args.warehouse))
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge a source folder's corrections into the tables that were refreshed from its logs."""
    warehouse = Warehouse(spark, args.warehouse)
    refreshed_as_of = read_audit(warehouse, [WORKORDERS]).first().AS_OF
    correction_store = CorrectionStore(
        warehouse,
        {log: read_log(spark, args.source, log) for log in LOGS},
        refreshed_as_of,
    )
    correction_store.merge(read_corrections(spark, args.source))
    correction_store.rewrite_tables()


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the rows that differ between two sets of reporting tables and list their ids."""
    old_tables, new_tables = (
        dict(zip(LOGS, read_reporting_tables(spark, path, *LOGS)))
        for path in (args.old, args.source)
    )
    return compare_tables(
        old_tables, new_tables, args.reported_before, Warehouse(spark, args.warehouse)
    )


def _row_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in a warehouse's four reporting tables."""
    warehouse = Warehouse(spark, args.warehouse).snapshot()
    return TABLE_ROW_COUNTS.over(
        **{log.name: warehouse.read(log.name, log.schema) for log in LOGS}
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL files over the four tables and publish each result as report_<file name>."""
    tables = {log.name: df for log, df in _load_reporting_tables(spark, args).items()}
    reports = {
        f"report_{file.stem}": file.read_text(encoding="utf-8") for file in args.files
    }
    with Warehouse(spark, args.warehouse).release("reports") as release:
        release.replace_all(run_reports(tables, reports))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish every visual of a dashboard with the selected filters applied."""
    dashboard = DASHBOARDS[args.name]
    selection = Selection(args.select, args.first_day, args.last_day, args.as_of)
    df = read_reporting_table(
        spark, args.source, dashboard.log, default_as_of=date.today()
    )
    return dashboard.refresh(df, selection, Warehouse(spark, args.warehouse))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a source folder."""
    feed = Feed(args.source, Warehouse(spark, args.warehouse), args.interval)
    if STREAMS[args.name] is live_tables.workorder_board:
        CurrentWorkorders(feed.warehouse, date.today()).start_from(
            read_log(spark, args.source, WORKORDERS)
        )
    STREAMS[args.name](feed).awaitTermination()


def _table(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show or save the current contents of a warehouse table, or list all tables if no name is given."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table is None:
        print(*warehouse.tables(), sep="\n")
        return None
    if args.table == ORDERS.name:
        return CurrentWorkorders(warehouse, args.as_of).read()
    return (
        LIVE_TABLES[args.table].read(warehouse)
        if args.table in LIVE_TABLES
        else warehouse.read(args.table)
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the paths in a warehouse that are no longer needed, for a retention job."""
    for path in Warehouse(spark, args.warehouse).superseded_paths():
        print(path)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query and show or save its result."""
    options = {name: getattr(args, name) for name in _get_query_options(args.query)}
    return args.query(spark, args.source, **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millwright", description=__doc__)
    parser.set_defaults(source=None, save_parquet=None, save_csv=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *path_args: str,
        choices: Sequence[str] = (),
        with_as_of: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument("name", choices=choices)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if with_as_of:
            help_text = "the day as of which work orders are overdue (default: as they were stored, or else today)"
            subparser.add_argument("--as-of", type=date.fromisoformat, help=help_text)
        return subparser

    workbooks_kwargs = {
        "action": "store_true",
        "help": "read uploaded workbooks instead of the raw logs",
    }
    refresh_parser = add_command(
        "refresh", _refresh, "source", "warehouse", with_as_of=True
    )
    refresh_parser.add_argument("--workbooks", **workbooks_kwargs)
    refresh_parser.add_argument(
        "--catalog-database",
        help="also list the tables in this database of Spark's catalog",
    )

    export_group = add_command(
        "export", _export, "source", "folder", with_as_of=True
    ).add_mutually_exclusive_group()
    export_group.add_argument("--workbooks", **workbooks_kwargs)
    export_group.add_argument(
        "--stored", action="store_true", help="export the fully cleaned tables"
    )

    load_parser = add_command(
        "load-database", _load_database, "source", "warehouse", with_as_of=True
    )
    load_parser.add_argument("--workbooks", **workbooks_kwargs)
    for database_parser in (
        load_parser,
        add_command("verify-database", _verify_database, "warehouse"),
    ):
        database_parser.add_argument(
            "--connection",
            type=Path,
            help="JSON file with the url, user, password and JDBC options",
        )

    add_command("correct", _correct, "source", "warehouse")
    compare_parser = add_command("compare", _compare, "old", "source", "warehouse")
    help_text = (
        "changes to rows dated before this day restate the past (default: today)"
    )
    compare_parser.add_argument(
        "--reported-before",
        type=date.fromisoformat,
        default=date.today(),
        help=help_text,
    )

    add_command("row-counts", _row_counts, "warehouse")
    add_command("sql", _sql, "source", "warehouse", with_as_of=True).add_argument(
        "files", type=Path, nargs="+"
    )
    add_command("superseded", _superseded, "warehouse")

    table_parser = add_command("table", _table, "warehouse", with_as_of=True)
    table_parser.add_argument("table", nargs="?")
    _add_output_arguments(table_parser)

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "source",
        "warehouse",
        choices=list(DASHBOARDS),
        with_as_of=True,
    )
    dashboard_parser.add_argument(
        "--select",
        nargs="*",
        default=(),
        help="shifts, priorities or lines (default: all)",
    )
    dashboard_parser.add_argument("--first-day", type=date.fromisoformat)
    dashboard_parser.add_argument("--last-day", type=date.fromisoformat)

    stream_parser = add_command(
        "stream", _stream, "source", "warehouse", choices=list(STREAMS)
    )
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute" (default: work off what has arrived, then end)',
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in QUERIES.items():
        help_text = inspect.getdoc(query)
        _add_query_arguments(
            query_subparsers.add_parser(
                name,
                help=help_text.splitlines()[0].replace("%", "%%"),
                description=help_text,
            ),
            query,
        )
    return parser


def _add_query_arguments(
    parser: ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each optional query parameter, inferring its type from the default value."""
    parser.set_defaults(query=query)
    parser.add_argument("source")
    _add_output_arguments(parser)
    converters = {date: date.fromisoformat, int: int, LogSpec: _get_log_by_name}
    for name, default in _get_query_options(query).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            type=converters.get(date if name == "as_of" else type(default), str),
            nargs="*" if isinstance(default, tuple) else None,
        )


def _add_output_arguments(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    for option in ("--save-parquet", "--save-csv"):
        output_group.add_argument(
            option,
            metavar="NEW_FOLDER",
            help="write the whole result instead of showing its start",
        )


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, object]:
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    if args.connection:
        database = Database.from_settings(
            json.loads(args.connection.read_text(encoding="utf-8"))
        )
    else:
        database = Database.from_session(spark)
    if database is None:
        raise DatabaseError(
            f"Give a url in the --connection file or in the Spark setting {SETTINGS_PREFIX}url."
        )
    return database


def _get_log_by_name(name: str) -> LogSpec:
    if name not in LOGS_BY_NAME:
        raise ValueError(name)
    return LOGS_BY_NAME[name]


def _load_reporting_tables(
    spark: SparkSession, args: Namespace
) -> dict[LogSpec, DataFrame]:
    return dict(
        zip(
            LOGS,
            read_reporting_tables(
                spark, args.source, *LOGS, as_of=args.as_of, default_as_of=date.today()
            ),
        )
    )
