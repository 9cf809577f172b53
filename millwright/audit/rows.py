"""Row-level audits of the records removed by cleaning and the quality issues that remain afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.dates import month_start
from millwright.functions.measures import null_count, sum_or_zero
from millwright.operators.cleaning import deduplicate_with_aggregates
from millwright.operators.joins import join_aggregate, split_by_key_filter
from millwright.operators.reshape import prepend_literal_columns, aggregate_per_column
from millwright.plans.cleaning import (
    FAILED_ABOVE_PRODUCED,
    MISSING_MACHINE,
    RULES,
    clean_log_minimal,
    standardize_values,
    cast_log_columns,
)
from millwright.schemas import LogSpec
from millwright.scratch import materialize


def row_accounts(raw: DataFrame, log: LogSpec) -> DataFrame:
    """Return a one-row count of raw rows by outcome: rejected, exact duplicate, duplicate after cleaning, or kept."""
    distinct_df = deduplicate_with_aggregates(
        raw, log.sheet_columns, COPIES=F.count("*")
    )
    outcomes_df = _get_cleaning_outcomes(
        cast_log_columns(distinct_df, log),
        log,
        COPIES=F.sum("COPIES"),
        SPELLINGS=F.count("*"),
    )
    row_count = F.col("COPIES")
    reason = F.col("REASON")
    summary_df = outcomes_df.agg(
        sum_or_zero(row_count).alias("ROWS_BEFORE"),
        sum_or_zero(F.when(reason == MISSING_MACHINE.reason, row_count)).alias(
            "MISSING_KEY"
        ),
        sum_or_zero(F.when(reason == FAILED_ABOVE_PRODUCED.reason, row_count)).alias(
            "INVALID"
        ),
        sum_or_zero(F.when(reason.isNull(), row_count - F.col("SPELLINGS"))).alias(
            "EXACT_REPEATS"
        ),
        sum_or_zero(F.when(reason.isNull(), F.col("SPELLINGS") - 1)).alias(
            "RESPELLED_REPEATS"
        ),
        F.count_if(reason.isNull()).alias("ROWS_AFTER"),
    )
    return prepend_literal_columns(summary_df, TABLE_NAME=log.name)


def get_rejected_rows(raw: DataFrame, log: LogSpec) -> DataFrame:
    """Return rejected rows with their raw values and a ``REASON`` column so that data owners can correct them."""
    typed_df = cast_log_columns(raw.withColumn("RAW_ROW", F.struct(*raw.columns)), log)
    return typed_df.select("RAW_ROW.*", _rejection_reason(log).alias("REASON")).filter(
        F.isnotnull("REASON")
    )


def count_remaining_nulls(cleaned_df: DataFrame, log: LogSpec) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    counts_df = aggregate_per_column(cleaned_df, log.columns, NULL_COUNT=null_count)
    return prepend_literal_columns(
        counts_df.filter(F.col("NULL_COUNT") > 0), TABLE_NAME=log.name
    )


def repeated_ids(stored: DataFrame, log: LogSpec) -> DataFrame:
    """Find duplicate ids in a reporting table and list the columns with conflicting values.

    The input is materialized once and counted by id. Full rows are shuffled only for candidate duplicates.
    """

    def get_name_if_conflicting(column: str) -> Column:
        is_partly_null = (F.count(column) > 0) & (null_count(column) > 0)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), column)

    df = materialize(
        stored.withColumnRenamed(log.id_column, "ROW_ID"), "stored"
    ).filter(F.isnotnull("ROW_ID"))
    id_counts_df = df.groupBy("ROW_ID").agg(F.count("*").alias("ROW_COUNT"))
    duplicate_ids_df = materialize(
        id_counts_df.filter(F.col("ROW_COUNT") > 1), "shared-ids"
    )
    candidates_df, _ = split_by_key_filter(df, duplicate_ids_df, "ROW_ID")
    # Group by a struct so the aggregation does not reuse the join's partitioning, allowing Spark to split skewed keys.
    by_id = join_aggregate(candidates_df, duplicate_ids_df, "ROW_ID", "inner").groupBy(
        F.struct("ROW_ID", "ROW_COUNT").alias("ID")
    )
    conflicts_df = by_id.agg(
        F.concat_ws(",", *map(get_name_if_conflicting, log.columns[1:])).alias(
            "DIFFERING_COLUMNS"
        )
    )
    return prepend_literal_columns(
        conflicts_df.select("ID.*", "DIFFERING_COLUMNS"), TABLE_NAME=log.name
    )


def export_drift(raw: DataFrame, log: LogSpec) -> DataFrame:
    """Compare monthly row counts and control totals between the minimally cleaned export and the reporting table.

    Each reporting row maps to a known number of exported rows, so both sides are computed in one pass over the log.
    """
    outcomes_df = _get_cleaning_outcomes(
        clean_log_minimal(raw, log), log, COPIES=F.count("*")
    )
    amount = F.col(log.control_column).cast("double")
    is_valid = F.isnull("REASON")
    monthly_df = outcomes_df.groupBy(month_start(log.date_column).alias("MONTH")).agg(
        F.sum("COPIES").alias("EXPORT_ROWS"),
        F.count_if(is_valid).alias("STORED_ROWS"),
        sum_or_zero(amount * F.col("COPIES")).alias("EXPORT_TOTAL"),
        sum_or_zero(F.when(is_valid, amount)).alias("STORED_TOTAL"),
    )
    return prepend_literal_columns(monthly_df, TABLE_NAME=log.name)


def _rejection_reason(log: LogSpec) -> Column:
    rule = RULES[log].rejection
    return F.when(rule.applies(), rule.reason) if rule else F.lit(None).cast("string")


def _get_cleaning_outcomes(
    typed_df: DataFrame, log: LogSpec, **aggregates: Column
) -> DataFrame:
    """Standardize and deduplicate rows, retaining rejected rows and flagging them with a ``REASON``."""
    flagged_df = standardize_values(
        typed_df.withColumn("REASON", _rejection_reason(log)), log
    )
    return deduplicate_with_aggregates(
        flagged_df, [*log.sheet_columns, "REASON"], **aggregates
    )
