"""Detect bursts of the same defect type on the same machine.

Spark's session windows either require a watermark or re-emit every session in every batch. Runs are stored in a
table instead, and each micro-batch merges its daily aggregates into only the runs for its machines, defect
types and months.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.measures import sum_or_zero
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.schemas import DEFECTS
from millwright.scratch import materialize
from millwright.sinks.keyed import RELEASE_NO, REMOVED, KeyedTable
from millwright.sinks.warehouse import Warehouse
from millwright.streaming.feed import Feed, deduplicate_stream

DEFECT_SOURCE_KEYS = ["MACHINE_ID", "DEFECT_TYPE"]

RUNS = KeyedTable(
    "defect_runs",
    keys=("START_DATE", *DEFECT_SOURCE_KEYS),
    schema="MACHINE_ID string, DEFECT_TYPE string, START_DATE date, END_DATE date, DEFECT_COUNT bigint, "
    "UNITS_AFFECTED bigint, MAX_SEVERITY_SCORE int",
)
BURSTS = replace(RUNS, name="defect_bursts")

_MAX_DATE_RANGES = 16


def defect_bursts(
    feed: Feed, max_gap_days: int = 2, min_defects: int = 3
) -> StreamingQuery:
    """Start a query that tracks runs of at least ``min_defects`` incidents with gaps of at most ``max_gap_days``.

    A late-arriving incident can extend or merge runs, in which case the superseded bursts are deleted.
    """
    incidents_df = feed.stored_rows(DEFECTS).select(
        "ROW_DIGEST", *DEFECT_SOURCE_KEYS, "DATE", "UNITS_AFFECTED", "SEVERITY_SCORE"
    )

    def merge_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        daily_df = materialize(_build_single_day_runs(batch_df), "defect-days")
        affected_df = (
            RUNS.read(warehouse)
            .filter(_build_date_range_filter(daily_df, max_gap_days))
            .join(daily_df, DEFECT_SOURCE_KEYS, "left_semi")
        )
        with warehouse.release(label) as release:
            changes_df = RUNS.upsert(
                release, merge_runs(affected_df, daily_df, max_gap_days)
            ).drop(RELEASE_NO)
            BURSTS.upsert(
                release, changes_df.filter(F.col("DEFECT_COUNT") >= min_defects)
            )
        for table in (RUNS, BURSTS):
            table.compact(warehouse)

    return feed.start(
        BURSTS.name,
        deduplicate_stream(incidents_df.dropna(subset=[*DEFECT_SOURCE_KEYS, "DATE"])),
        "append",
        merge_batch,
    )


def merge_runs(
    existing_df: DataFrame, new_df: DataFrame, max_gap_days: int
) -> DataFrame:
    """Merge new runs into existing ones, returning upserts for merged runs and tombstones for superseded ones."""
    combined_df = union_by_name(
        [
            prepend_literal_columns(existing_df, IS_NEW=False),
            prepend_literal_columns(new_df, IS_NEW=True),
        ]
    )
    ordered_window = Window.partitionBy(DEFECT_SOURCE_KEYS).orderBy(
        "START_DATE", "IS_NEW"
    )
    prev_max_end = F.max("END_DATE").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = combined_df.withColumn(
        REMOVED,
        F.coalesce(
            F.datediff("START_DATE", prev_max_end) <= max_gap_days, F.lit(False)
        ),
    )
    numbered_df = flagged_df.withColumn(
        "RUN_NO", F.count_if(~F.col(REMOVED)).over(ordered_window)
    )
    run_window = Window.partitionBy(*DEFECT_SOURCE_KEYS, "RUN_NO")
    merged_df = numbered_df.withColumns(
        {
            **{
                name: F.max(name).over(run_window)
                for name in ("END_DATE", "MAX_SEVERITY_SCORE")
            },
            **{
                name: F.sum(name).over(run_window)
                for name in ("DEFECT_COUNT", "UNITS_AFFECTED")
            },
            "RUN_CHANGED": F.bool_or("IS_NEW").over(run_window),
        }
    )
    is_redundant_tombstone = F.col("IS_NEW") & F.col(REMOVED)
    return merged_df.filter(F.col("RUN_CHANGED") & ~is_redundant_tombstone).select(
        *existing_df.columns, REMOVED
    )


def _build_date_range_filter(daily_df: DataFrame, max_gap_days: int) -> Column:
    """Build a filter for runs within ``max_gap_days`` of the batch's months, as ranges for Parquet data skipping."""
    months_df = daily_df.select(
        (F.year("START_DATE") * 12 + F.month("START_DATE") - 1).alias("MONTH")
    ).distinct()
    months = sorted(row.MONTH for row in months_df.collect())
    # Split the ranges only at the largest gaps between months, so outlier dates cannot bloat the predicate.
    gaps_by_size = sorted(pairwise(months), key=lambda pair: pair[0] - pair[1])
    bounds = [
        *months[:1],
        *chain.from_iterable(sorted(gaps_by_size[: _MAX_DATE_RANGES - 1])),
        *months[-1:],
    ]

    def get_month_start(month: int) -> Column:
        return F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1))

    predicate = F.lit(False)
    for first_month, last_month in zip(bounds[::2], bounds[1::2]):
        min_date = get_month_start(first_month) - max_gap_days
        max_date = F.last_day(get_month_start(last_month)) + max_gap_days
        predicate |= (F.col("END_DATE") >= min_date) & (F.col("START_DATE") <= max_date)
    return predicate


def _build_single_day_runs(incidents_df: DataFrame) -> DataFrame:
    return incidents_df.groupBy(
        *DEFECT_SOURCE_KEYS, F.col("DATE").alias("START_DATE")
    ).agg(
        F.max("DATE").alias("END_DATE"),
        F.count("*").alias("DEFECT_COUNT"),
        sum_or_zero("UNITS_AFFECTED").alias("UNITS_AFFECTED"),
        F.max("SEVERITY_SCORE").alias("MAX_SEVERITY_SCORE"),
    )
