"""Readers for the tables used as report inputs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.period import AS_OF
from millwright.plans.cleaning import stored, with_indicators, with_stored_values
from millwright.plans.exports import export_exists, read_export
from millwright.schemas import WORKORDERS, LogSpec
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import read_log


def read_reporting_table(
    spark: SparkSession,
    source: str,
    log: LogSpec,
    as_of: date | None = None,
    default_as_of: date = AS_OF,
) -> DataFrame:
    """Read the reporting table for a log.

    ``source`` can be a refreshed warehouse (Parquet, read with column pruning and predicate pushdown),
    a CSV export (every record is kept), or a directory of raw logs (cleaned on read).
    Refresh first when running several reports, because deduplication has to read every column.

    The work order overdue flag is computed as of ``as_of``. If it is omitted, stored flags are preserved
    and orders without one are evaluated as of ``default_as_of``.
    """
    return _table(Warehouse(spark, source), log, as_of, default_as_of)


def read_reporting_tables(
    spark: SparkSession,
    source: str,
    *logs: LogSpec,
    as_of: date | None = None,
    default_as_of: date = AS_OF,
) -> list[DataFrame]:
    """Read multiple logs from one consistent snapshot, even during a refresh. See ``read_reporting_table``."""
    snapshot = Warehouse(spark, source).snapshot()
    return run_concurrently(
        spark, [partial(_table, snapshot, log, as_of, default_as_of) for log in logs]
    )


def _table(
    source: Warehouse, log: LogSpec, as_of: date | None, default_as_of: date
) -> DataFrame:
    if source.folders(log.name):
        df = source.read(log.name, log.schema)
    elif export_exists(source.spark, source.root, log):
        df, fully_cleaned = read_export(source.spark, source.root, log)
        if not fully_cleaned:
            return with_stored_values(df, log, as_of or default_as_of)
    else:
        return stored(
            read_log(source.spark, source.root, log), log, as_of or default_as_of
        )
    return with_indicators(df, log, as_of) if as_of and log is WORKORDERS else df
