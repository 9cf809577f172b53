"""Predefined audit queries for the raw tables in a source folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.audit import cells, plausibility, rows
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.period import FIRST_DAY, LAST_DAY
from millwright.plans.cleaning import RULES, clean_log
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.schemas import DEFECTS, HEALTH, LOGS, RECEIVED_AT, WORKORDERS, LogSpec
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import read_log


def parse_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct date string in the logs with its parsed date."""
    return cells.profile_date_formats(
        {log: read_log(spark, source, log) for log in LOGS}
    )


def standardize_text(spark: SparkSession, source: str) -> DataFrame:
    """Return each label variant in the logs with its standardized form."""
    return cells.profile_label_variants(
        {log: read_log(spark, source, log) for log in LOGS}
    )


def nullify_sentinels(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls, null sentinels and remaining values per log and column."""
    return _audit_all_logs(spark, source, cells.sentinel_counts)


def conform_schema(spark: SparkSession, source: str) -> DataFrame:
    """Find raw values that violate their column's type or length limit."""
    return _audit_all_logs(spark, source, cells.misfits)


def cleaning_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a reconciliation of raw and cleaned row counts by log and removal reason."""
    audit_df = _audit_all_logs(spark, source, rows.row_accounts)
    return Warehouse.at(spark, target).replace("cleaning_audit", audit_df)


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return null counts for the columns that still contain nulls after cleaning."""
    return _audit_all_logs(
        spark,
        source,
        lambda raw_df, log: rows.count_remaining_nulls(clean_log(raw_df, log), log),
    )


def profile_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the minimally cleaned exports against the fully cleaned tables by log and month."""
    return _audit_all_logs(spark, source, rows.export_drift)


def rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine rejected raw rows in ``<log>_rejected`` and return each row's id, operator and rejection reason."""
    logs = [log for log in LOGS if RULES[log].rejection]
    tables = {
        f"{log.name}_rejected": rows.get_rejected_rows(
            read_log(spark, source, log), log
        )
        for log in logs
    }
    with Warehouse.at(spark, target).release("rejected-rows") as release:
        written_tables = release.replace_all(tables)

    def build_rejection_report(log: LogSpec, rejected_df: DataFrame) -> DataFrame:
        columns = [
            F.col(log.id_column).alias("ROW_ID"),
            F.col("DATE").alias("RAW_DATE"),
            "OPERATOR_ID",
            RECEIVED_AT,
        ]
        return prepend_literal_columns(
            rejected_df.select("REASON", *columns), TABLE_NAME=log.name
        )

    return union_by_name(map(build_rejection_report, logs, written_tables.values()))


def repeated_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ids in the reporting tables and list the columns with conflicting values."""
    tables = zip(read_reporting_tables(spark, source, *LOGS), LOGS)
    return union_by_name(
        run_concurrently(
            spark, [partial(rows.repeated_ids, df, log) for df, log in tables]
        )
    )


def arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Return each log's distribution of arrival delays in days, to help decide when a period's metrics are final."""
    return plausibility.compute_arrival_delays(
        {log: read_log(spark, source, log) for log in LOGS}
    )


def machine_id_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find case or padding variants of a more frequent machine id, which split that machine's metrics."""
    return plausibility.find_id_variants(
        read_reporting_tables(spark, source, HEALTH, WORKORDERS, DEFECTS), "MACHINE_ID"
    )


def workorder_contradictions(spark: SparkSession, source: str) -> DataFrame:
    """Find work orders with inconsistent status and dates, returning one row per inconsistency."""
    return plausibility.find_inconsistent_workorders(
        read_reporting_table(spark, source, WORKORDERS)
    )


def health_log_gaps(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find the missing date ranges between each machine's consecutive health log entries."""
    return plausibility.find_log_gaps(
        read_reporting_table(spark, source, HEALTH), first_day, last_day
    )


def _audit_all_logs(
    spark: SparkSession, source: str, audit: Callable[[DataFrame, LogSpec], DataFrame]
) -> DataFrame:
    return union_by_name(audit(read_log(spark, source, log), log) for log in LOGS)
