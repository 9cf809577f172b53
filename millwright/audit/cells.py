"""Cell-level audits of raw data. Cells are grouped by value first, so each distinct value is evaluated only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.measures import null_count, sum_or_zero
from millwright.functions.text import longer_than, sentinel_to_null, standard_label
from millwright.operators.cleaning import PARSERS, add_pushdown_barrier
from millwright.operators.reshape import (
    prepend_literal_columns,
    create_literal_df,
    aggregate_per_column,
    union_by_name,
)
from millwright.plans.cleaning import RULES
from millwright.schemas import DATE, DOUBLE, INT, Field, LogSpec


def profile_date_formats(raw: Mapping[LogSpec, DataFrame]) -> DataFrame:
    """Return each distinct value in the date columns with its parsed date (null if unparseable) and frequency."""
    cells_df = _unpivot_columns(
        raw, lambda log: [field.name for field in log.sheet if field.type == DATE]
    )
    value_counts_df = cells_df.groupBy("RAW_TEXT").agg(F.count("*").alias("CELL_COUNT"))
    return value_counts_df.select(
        "RAW_TEXT", parse_date(F.col("RAW_TEXT")).alias("PARSED_DATE"), "CELL_COUNT"
    )


def profile_label_variants(raw: Mapping[LogSpec, DataFrame]) -> DataFrame:
    """Return each distinct value per label column with its standardized form and frequency across all logs."""
    cells_df = _unpivot_columns(raw, lambda log: RULES[log].labels)
    value_counts_df = cells_df.groupBy("COLUMN_NAME", "RAW_TEXT").agg(
        F.count("*").alias("CELL_COUNT")
    )
    standard_text = standard_label(F.col("RAW_TEXT")).alias("STANDARD_TEXT")
    return value_counts_df.select(
        "COLUMN_NAME", "RAW_TEXT", standard_text, "CELL_COUNT"
    )


def sentinel_counts(raw: DataFrame, log: LogSpec) -> DataFrame:
    """Count the existing nulls, null sentinels and remaining values in each column."""

    def count_non_sentinels(column: str) -> Column:
        return F.count(sentinel_to_null(F.col(column)))

    counts_df = aggregate_per_column(
        raw,
        log.sheet_columns,
        NULLS_BEFORE=null_count,
        SENTINELS=lambda column: F.count(column) - count_non_sentinels(column),
        VALUES_LEFT=count_non_sentinels,
    )
    return prepend_literal_columns(counts_df, TABLE_NAME=log.name)


def misfits(raw: DataFrame, log: LogSpec) -> DataFrame:
    """Return raw values that violate their column's numeric type (``not_a_number``) or length limit (``too_long``)."""

    def get_candidate_value(field: Field) -> Column:
        text = F.col(field.name)
        return (
            F.when(longer_than(text, field.limit), text).alias(field.name)
            if field.limit
            else text
        )

    checked_fields = [
        field for field in log.sheet if field.limit or field.type in (INT, DOUBLE)
    ]
    cells_df = (
        raw.select(*map(get_candidate_value, checked_fields))
        .unpivot([], None, "COLUMN_NAME", "RAW_TEXT")
        .dropna()
    )
    value_counts_df = cells_df.groupBy("COLUMN_NAME", "RAW_TEXT").agg(
        F.count("*").alias("CELL_COUNT")
    )

    violation = F.when(F.col("COLUMN_NAME").isin(list(log.limits)), "too_long")
    for data_type in (INT, DOUBLE):
        has_type = F.col("COLUMN_NAME").isin(
            [field.name for field in checked_fields if field.type == data_type]
        )
        violation = violation.when(
            has_type & PARSERS[data_type](F.col("RAW_TEXT")).isNull(), "not_a_number"
        )
    flagged_df = value_counts_df.select(
        "COLUMN_NAME", "RAW_TEXT", violation.alias("PROBLEM"), "CELL_COUNT"
    )
    return prepend_literal_columns(
        add_pushdown_barrier(flagged_df).filter(F.isnotnull("PROBLEM")),
        TABLE_NAME=log.name,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count for each column of any table in a single pass."""
    strings_df = df.selectExpr(*[f"CAST(`{name}` AS string)" for name in df.columns])
    value_counts_df = (
        strings_df.unpivot([], None, "COLUMN_NAME", "VALUE")
        .groupBy("COLUMN_NAME", "VALUE")
        .count()
    )
    # Add a placeholder row per column so every column appears in the result even when the table is empty.
    column_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in df.columns], "COLUMN_NAME string"
    )
    by_column = union_by_name([value_counts_df, column_names_df]).groupBy("COLUMN_NAME")
    return by_column.agg(
        sum_or_zero("count").alias("ROW_COUNT"),
        sum_or_zero(F.when(F.isnull("VALUE"), F.col("count"))).alias("NULL_COUNT"),
        F.count("VALUE").alias("DISTINCT_COUNT"),
    )


def _unpivot_columns(
    raw: Mapping[LogSpec, DataFrame], get_columns: Callable[[LogSpec], Sequence[str]]
) -> DataFrame:
    unpivoted_dfs = (
        df.unpivot([], list(get_columns(log)), "COLUMN_NAME", "RAW_TEXT")
        for log, df in raw.items()
    )
    return union_by_name(unpivoted_dfs).dropna()
