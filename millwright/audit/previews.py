"""Previews of individual cleaning steps, for inspecting the effect of a rule before loading any data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import cleaning as steps
from millwright.period import AS_OF
from millwright.plans.cleaning import (
    RULES,
    filter_valid_rows,
    clean_log,
    prepare_log,
    cast_log_columns,
)
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS, LogSpec
from millwright.sources.logs import read_log


def drop_missing_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw health rows that have a machine id."""
    return filter_valid_rows(read_log(spark, source, HEALTH), HEALTH)


def reject_invalid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed production rows, excluding those where failed units exceed produced units."""
    return filter_valid_rows(
        cast_log_columns(read_log(spark, source, PRODUCTION), PRODUCTION), PRODUCTION
    )


def fill_defaults(spark: SparkSession, source: str, log: LogSpec = HEALTH) -> DataFrame:
    """Return a log's raw rows with default string values filled in."""
    return steps.fill_defaults(read_log(spark, source, log), RULES[log].defaults)


def impute_when(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed defect rows, imputing missing rework hours as zero for scrap."""
    return RULES[DEFECTS].repair(
        cast_log_columns(read_log(spark, source, DEFECTS), DEFECTS)
    )


def pass_rate_pct(spark: SparkSession, source: str) -> DataFrame:
    """Return the pass rate of each valid production row with its underlying unit counts."""
    return _preview_indicator(
        spark, source, PRODUCTION, ["UNITS_PRODUCED", "UNITS_FAILED", "PASS_RATE_PCT"]
    )


def efficiency_pct(spark: SparkSession, source: str) -> DataFrame:
    """Return the efficiency of each valid production row with its underlying unit counts."""
    return _preview_indicator(
        spark, source, PRODUCTION, ["UNITS_PLANNED", "UNITS_PRODUCED", "EFFICIENCY_PCT"]
    )


def resolution_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the resolution time of each work order row with its reported and completed dates."""
    return _preview_indicator(
        spark,
        source,
        WORKORDERS,
        ["REPORTED_DATE", "COMPLETED_DATE", "RESOLUTION_DAYS"],
    )


def overdue_flag(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return the overdue flag of each work order row with its status and due date."""
    return _preview_indicator(
        spark, source, WORKORDERS, ["STATUS", "SCHEDULED_DATE", "OVERDUE_FLAG"], as_of
    )


def severity_score(spark: SparkSession, source: str) -> DataFrame:
    """Return the severity label and score of each defect row."""
    return _preview_indicator(spark, source, DEFECTS, ["SEVERITY", "SEVERITY_SCORE"])


def dedupe_rows(spark: SparkSession, source: str, log: LogSpec = HEALTH) -> DataFrame:
    """Deduplicate a log's cleaned rows and count the raw rows merged into each one."""
    return steps.deduplicate_with_aggregates(
        prepare_log(read_log(spark, source, log), log),
        log.sheet_columns,
        RAW_ROWS=F.count("*"),
    )


def clean_machine_health(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned health rows before sentinels are converted to null."""
    return clean_log(read_log(spark, source, HEALTH), HEALTH)


def clean_production_output(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned production rows before sentinels are converted to null."""
    return clean_log(read_log(spark, source, PRODUCTION), PRODUCTION)


def clean_workorders(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the cleaned work orders before sentinels are converted to null."""
    return clean_log(read_log(spark, source, WORKORDERS), WORKORDERS, as_of)


def clean_quality_defects(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned defect rows before sentinels are converted to null."""
    return clean_log(read_log(spark, source, DEFECTS), DEFECTS)


def _preview_indicator(
    spark: SparkSession,
    source: str,
    log: LogSpec,
    columns: list[str],
    as_of: date | None = None,
) -> DataFrame:
    return prepare_log(read_log(spark, source, log), log, as_of).select(
        log.id_column, *columns
    )
