"""Plausibility checks for issues that cleaning cannot fix: well-formed data that is late, inconsistent or incomplete."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.numbers import percent
from millwright.functions.text import trim
from millwright.operators.cleaning import add_pushdown_barrier
from millwright.operators.grouping import argmax_with_weight
from millwright.operators.joins import join_aggregate
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.schemas import RECEIVED_AT, LogSpec
from millwright.scratch import materialize


def compute_arrival_delays(raw_logs: Mapping[LogSpec, DataFrame]) -> DataFrame:
    """Count each log's raw rows by days from event date to arrival, with the cumulative percentage received.

    A negative delay indicates a future-dated row, usually a mistyped year. Rows without a date are excluded.
    """
    arrivals_df = union_by_name(
        prepend_literal_columns(
            df.select(log.date_column, F.to_date(RECEIVED_AT)).toDF("DATED", "ARRIVED"),
            TABLE_NAME=log.name,
        )
        for log, df in raw_logs.items()
    )
    arrival_counts_df = arrivals_df.groupBy(arrivals_df.columns).count()
    delay_days = F.datediff("ARRIVED", parse_date(F.col("DATED"))).alias("DELAY_DAYS")
    delays_df = add_pushdown_barrier(
        arrival_counts_df.select("TABLE_NAME", delay_days, "count")
    ).dropna()
    delay_counts_df = delays_df.groupBy("TABLE_NAME", "DELAY_DAYS").agg(
        F.sum("count").alias("RAW_ROWS")
    )
    # Each window partition has one row per distinct delay in days, so its size is bounded by the date range.
    table_window = Window.partitionBy("TABLE_NAME")
    cumulative_pct = percent(
        F.sum("RAW_ROWS").over(table_window.orderBy("DELAY_DAYS")),
        F.sum("RAW_ROWS").over(table_window),
    )
    return delay_counts_df.withColumn("ARRIVED_PCT", cumulative_pct)


def find_id_variants(tables: Iterable[DataFrame], column: str) -> DataFrame:
    """Find case or padding variants of each id's most frequent form, ``USUAL_ID``. Ties resolve to the smallest id."""
    by_id = union_by_name(df.select(column) for df in tables).dropna().groupBy(column)
    id_counts_df = materialize(by_id.agg(F.count("*").alias("ROW_COUNT")), "ids")
    normalized_df = id_counts_df.withColumn("PLAIN_ID", F.upper(trim(F.col(column))))
    canonical_df = normalized_df.groupBy("PLAIN_ID").agg(
        argmax_with_weight(F.col(column), F.col("ROW_COUNT")).alias("USUAL")
    )
    variants_df = join_aggregate(normalized_df, canonical_df, "PLAIN_ID").filter(
        F.col(column) != F.col("USUAL.value")
    )
    return variants_df.selectExpr(
        column,
        "ROW_COUNT",
        "USUAL.value AS USUAL_ID",
        "USUAL.weight AS USUAL_ROW_COUNT",
    )


def find_inconsistent_workorders(orders_df: DataFrame) -> DataFrame:
    """Return one row per status or date inconsistency in each work order. A null status counts as not completed."""
    is_completed = F.col("STATUS").eqNullSafe("Completed")
    checks = {
        "completed_without_date": is_completed & F.isnull("COMPLETED_DATE"),
        "dated_but_not_completed": ~is_completed & F.isnotnull("COMPLETED_DATE"),
        "completed_before_reported": F.col("COMPLETED_DATE") < F.col("REPORTED_DATE"),
        "scheduled_before_reported": F.col("SCHEDULED_DATE") < F.col("REPORTED_DATE"),
    }
    violations = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    output_columns = (
        "WO_ID",
        "MACHINE_ID",
        "STATUS",
        "REPORTED_DATE",
        "SCHEDULED_DATE",
        "COMPLETED_DATE",
    )
    return orders_df.select(*output_columns, violations.alias("PROBLEM")).filter(
        F.isnotnull("PROBLEM")
    )


def find_log_gaps(health_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Find gaps between each machine's logged dates. Uptime metrics do not account for these missing days.

    ``IN_PERIOD`` is true when both bounding dates are in the given period; other gaps often come from a mistyped year.
    """
    logged_dates_df = health_df.select("MACHINE_ID", "DATE").dropna().distinct()
    previous_date = F.lag("DATE").over(Window.partitionBy("MACHINE_ID").orderBy("DATE"))
    gaps_df = logged_dates_df.select(
        "MACHINE_ID",
        F.date_add(previous_date, 1).alias("START_DATE"),
        F.date_sub("DATE", 1).alias("END_DATE"),
        (F.datediff("DATE", previous_date) - 1).alias("DAYS_MISSING"),
        ((previous_date >= first_day) & (F.col("DATE") <= last_day)).alias("IN_PERIOD"),
    )
    return gaps_df.filter(F.col("DAYS_MISSING") > 0)
