"""CSV exports for dashboards, with one directory per table, named after the table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import files
from millwright.functions.measures import count_nulls
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.plans.cleaning import clean_log_minimal
from millwright.schemas import LogSpec
from millwright.session import run_concurrently
from millwright.sinks.csv import read_csv, read_header, write_csv

# Marker file for fully cleaned exports. The header alone cannot identify them if the log has no derived columns.
FULLY_CLEANED_MARKER = "_FULLY_CLEANED"
# Archive directory for previous exports, next to the table directories. Versions are numbered from 1.
HISTORY = "history"

_EXPORT_FILE_PATTERN = re.compile(
    rf"part-.*\.csv|\..*\.crc|_SUCCESS|_temporary|{FULLY_CLEANED_MARKER}"
)


def export_table(rows: DataFrame, log: LogSpec, target: str) -> DataFrame:
    """Export a table as CSV under ``target``, replacing any previous export, and return the rows read back.

    The previous export is never deleted. It is archived to ``history/<table>/<number>`` and stays readable even
    if the write fails. If the directory contains unrelated files, raise ``FileExistsError`` without modifying it.
    """
    spark = rows.sparkSession
    export_dir = files.join(target, log.name)
    unexpected_files = [
        name
        for name in files.list_names(spark, export_dir)
        if not _EXPORT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{export_dir} holds {unexpected_files[0]}, which is no part of an earlier export"
        )
    if export_exists(spark, target, log) and set(rows.inputFiles()) & set(
        spark.read.text(export_dir).inputFiles()
    ):
        raise FileExistsError(
            f"{export_dir} cannot be replaced by rows that are read from it"
        )
    if files.exists(spark, export_dir):
        history_dir = files.join(target, HISTORY, log.name)
        latest_version = max(
            (
                int(name)
                for name in files.list_names(spark, history_dir)
                if name.isdecimal()
            ),
            default=0,
        )
        files.rename(
            spark, export_dir, files.join(history_dir, str(latest_version + 1))
        )
    write_csv(rows, export_dir)
    return read_csv(spark, export_dir, rows.schema)


def export_tables(
    tables: Mapping[LogSpec, DataFrame], target: str
) -> dict[LogSpec, DataFrame]:
    """Run ``export_table`` concurrently for multiple tables."""
    spark = next(iter(tables.values())).sparkSession
    export_tasks = [
        partial(export_table, df, log, target) for log, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, export_tasks)))


def export_logs(
    raw_logs: Mapping[LogSpec, DataFrame], target: str
) -> dict[LogSpec, DataFrame]:
    """Export raw logs with minimal row-level cleaning, which keeps duplicates and needs no shuffle."""
    return export_tables(
        {log: clean_log_minimal(df, log) for log, df in raw_logs.items()}, target
    )


def export_cleaned_tables(
    tables: Mapping[LogSpec, DataFrame], target: str
) -> dict[LogSpec, DataFrame]:
    """Export fully cleaned tables with a marker file so that readers do not clean them again."""
    exported_tables = export_tables(tables, target)
    for log, df in tables.items():
        files.create_marker(
            df.sparkSession, files.join(target, log.name, FULLY_CLEANED_MARKER)
        )
    return exported_tables


def export_exists(spark: SparkSession, source: str, log: LogSpec) -> bool:
    return bool(files.glob_paths(spark, files.join(source, log.name, "part-*.csv")))


def read_export(
    spark: SparkSession, source: str, log: LogSpec
) -> tuple[DataFrame, bool]:
    """Read an export with its declared schema and return the DataFrame and whether it is fully cleaned.

    Records are never skipped: an incomplete export, hidden file, mismatched header or malformed record is an error.
    """
    export_dir = files.join(source, log.name)
    if hidden_paths := files.glob_paths(
        spark, files.join(export_dir, "{_temporary,[_.]*.csv}")
    ):
        raise OSError(
            f"{export_dir} cannot be read whole, because it holds {hidden_paths[0].getName()}"
        )
    has_marker = files.exists(spark, files.join(export_dir, FULLY_CLEANED_MARKER))
    fully_cleaned = has_marker or (
        bool(log.derived) and read_header(spark, export_dir) == log.columns
    )
    return (
        read_csv(spark, export_dir, log.schema if fully_cleaned else log.sheet_schema),
        fully_cleaned,
    )


def compute_control_totals(exported_tables: Mapping[LogSpec, DataFrame]) -> DataFrame:
    """Compute control totals for each exported table, for downstream reconciliation."""

    def compute_table_totals(log: LogSpec, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("ROWS_WRITTEN"),
            count_nulls(df.columns).alias("EMPTY_FIELDS"),
            F.count_distinct(log.date_column).alias("DAYS_COVERED"),
        )

    return union_by_name(
        prepend_literal_columns(compute_table_totals(log, df), TABLE_NAME=log.name)
        for log, df in exported_tables.items()
    )
