"""Batch job entry points. Each writes to ``target``, or to shared scratch space if no target is given."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.audit.cells import profile_columns
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.period import AS_OF, EARLIER_AS_OF, UPDATES_AS_OF
from millwright.plans import incremental
from millwright.plans.changes import compare_tables
from millwright.plans.cleaning import stored
from millwright.plans.corrections import CorrectionStore
from millwright.plans.exports import (
    compute_control_totals,
    export_logs,
    export_cleaned_tables,
)
from millwright.plans.tables import read_reporting_tables
from millwright.plans.workorders import ORDERS, CurrentWorkorders, build_status_history
from millwright.reports.verification import TABLE_ROW_COUNTS, unpivot_typed_metrics
from millwright.schemas import (
    DEFECTS,
    HEALTH,
    LOGS,
    PRODUCTION,
    RECEIVED_AT,
    WORKORDERS,
    LogSpec,
)
from millwright.scratch import new_scratch_path
from millwright.sinks.database import Database, embedded_database
from millwright.sinks.warehouse import Warehouse
from millwright.sources.csv_files import read_csv_files
from millwright.sources.deliveries import split_by_arrival
from millwright.sources.logs import read_corrections, read_log, read_updates


def csv_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all four minimally cleaned logs as CSV and return control totals for each."""
    return compute_control_totals(_export(spark, source, target, *LOGS))


def export_machine_health(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the minimally cleaned health log as CSV and return the rows read back."""
    return _export(spark, source, target, HEALTH)[HEALTH]


def export_production_output(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the minimally cleaned production log as CSV and return the rows read back."""
    return _export(spark, source, target, PRODUCTION)[PRODUCTION]


def export_workorders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the minimally cleaned work orders as CSV and return the rows read back."""
    return _export(spark, source, target, WORKORDERS)[WORKORDERS]


def export_quality_defects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the minimally cleaned defect log as CSV and return the rows read back."""
    return _export(spark, source, target, DEFECTS)[DEFECTS]


def export_stored_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export the four fully cleaned tables as CSV and return a profile of every column as read back."""
    tables = dict(zip(LOGS, read_reporting_tables(spark, source, *LOGS, as_of=as_of)))
    exported_tables = export_cleaned_tables(
        tables, target or new_scratch_path(spark, "csv")
    )
    return union_by_name(
        prepend_literal_columns(profile_columns(df), TABLE_NAME=log.name)
        for log, df in exported_tables.items()
    )


def incremental_production_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the production log incrementally in monthly batches and return the final table."""
    warehouse = Warehouse.at(spark, target)
    incremental.load_monthly_batches(
        read_log(spark, source, PRODUCTION), PRODUCTION, warehouse
    )
    return incremental.read_loaded_rows(warehouse, PRODUCTION)


def workorder_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = UPDATES_AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Load the work order log, upsert the updates in batches by arrival time, and return the current orders."""
    orders = CurrentWorkorders(Warehouse.at(spark, target), as_of)
    orders.start_from(read_log(spark, source, WORKORDERS))
    for batch_df in split_by_arrival(read_updates(spark, source), batches):
        orders.merge(batch_df)
    ORDERS.compact(orders.warehouse, above=0)
    return orders.read()


def workorder_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the work order status history table."""
    return Warehouse.at(spark, target).replace(
        "workorder_status_history", build_status_history(read_updates(spark, source))
    )


def refresh_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    earlier_run: date = EARLIER_AS_OF,
) -> DataFrame:
    """Return the IDs whose rows changed since a refresh on ``earlier_run``, flagging historical restatements."""
    raw_logs = {log: read_log(spark, source, log) for log in LOGS}
    received_before_cutoff = F.col(RECEIVED_AT) < F.lit(earlier_run).cast(
        "timestamp_ntz"
    )
    previous_tables = {
        log: stored(df.filter(received_before_cutoff), log, earlier_run, by_value=True)
        for log, df in raw_logs.items()
    }
    current_tables = {
        log: stored(df, log, as_of, by_value=True) for log, df in raw_logs.items()
    }
    return compare_tables(
        previous_tables, current_tables, earlier_run, Warehouse.at(spark, target)
    )


def _export(
    spark: SparkSession, source: str, target: str | None, *logs: LogSpec
) -> Mapping[LogSpec, DataFrame]:
    return export_logs(
        {log: read_log(spark, source, log) for log in logs},
        target or new_scratch_path(spark, "csv"),
    )


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    configured_db = Database.from_session(spark)
    return nullcontext(configured_db) if configured_db else embedded_database(spark)
