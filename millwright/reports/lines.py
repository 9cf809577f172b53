"""Reports based on a point-in-time join between machines and their line assignments.

Health rows are pre-aggregated per machine and day or shift, and assignments are trimmed to non-overlapping periods.
This prevents join fan-out when a machine has many health entries or duplicate assignments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.measures import uptime_pct
from millwright.functions.text import sentinel_to_null, standard_label
from millwright.operators.cleaning import add_pushdown_barrier
from millwright.reports.production import (
    OEE_TARGET_PCT,
    performance_and_quality,
    with_oee,
)
from millwright.scratch import materialize

LINE_SHIFT_KEYS = ["LINE_ID", "DATE", "SHIFT"]


def line_oee(
    health_df: DataFrame,
    production_df: DataFrame,
    assignments_df: DataFrame,
    target_pct: float = OEE_TARGET_PCT,
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) for each line that has production records.

    A health row counts in full toward every line its machine was assigned to that day. Availability and OEE
    are null for lines with no health rows.
    """
    hour_sums = [F.sum(name).alias(name) for name in ("UPTIME_HOURS", "DOWNTIME_HOURS")]
    daily_df = health_df.groupBy("MACHINE_ID", "DATE").agg(
        F.count("*").alias("ENTRIES"), *hour_sums
    )
    by_line = join_line_assignments(daily_df, assignments_df).groupBy("LINE_ID")
    availability_df = by_line.agg(
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
        F.sum("ENTRIES").alias("LOG_COUNT"),
        uptime_pct().alias("AVAILABILITY_PCT"),
    )
    production_metrics_df = performance_and_quality(
        production_df.filter(F.isnotnull("LINE_ID")), "LINE_ID"
    )
    return with_oee(
        availability_df.join(production_metrics_df, "LINE_ID", "right").fillna(
            0, ["MACHINES", "LOG_COUNT"]
        ),
        target_pct,
    )


def allocate_lost_output(
    health_df: DataFrame, production_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Allocate each shift's shortfall against plan to the line's machines, pro rata by downtime in that shift.

    Returns one row per line and machine. Shortfalls with no downtime go to a null ``MACHINE_ID`` to preserve totals.
    """
    by_line_shift = production_df.dropna(
        subset=["UNITS_PLANNED", "UNITS_PRODUCED"]
    ).groupBy(LINE_SHIFT_KEYS)
    shortfall_df = by_line_shift.agg(
        (F.sum("UNITS_PLANNED") - F.sum("UNITS_PRODUCED")).alias("SHORTFALL")
    ).filter("SHORTFALL > 0")
    machine_downtime = health_df.filter("DOWNTIME_HOURS > 0").groupBy(
        "MACHINE_ID", "DATE", "SHIFT"
    )
    machine_downtime = materialize(
        join_line_assignments(
            machine_downtime.agg(F.sum("DOWNTIME_HOURS").alias("HOURS")), assignments_df
        ),
        "stops",
    )
    total_downtime_df = machine_downtime.groupBy(LINE_SHIFT_KEYS).agg(
        F.sum("HOURS").alias("ALL_HOURS")
    )
    shifts_df = materialize(
        shortfall_df.join(total_downtime_df, LINE_SHIFT_KEYS, "left"), "short-shifts"
    )

    allocations_df = shifts_df.join(machine_downtime, LINE_SHIFT_KEYS).unionByName(
        shifts_df.filter(F.isnull("ALL_HOURS")), allowMissingColumns=True
    )
    downtime_share = F.coalesce(F.col("HOURS") / F.col("ALL_HOURS"), F.lit(1.0))
    return allocations_df.groupBy("LINE_ID", "MACHINE_ID").agg(
        F.count("*").alias("SHORT_SHIFTS"),
        F.zeroifnull(F.sum("HOURS")).alias("DOWNTIME_HOURS"),
        F.sum(F.col("SHORTFALL") * downtime_share).alias("LOST_UNITS"),
    )


def join_line_assignments(df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Join each row once to every ``LINE_ID`` that its ``MACHINE_ID`` was assigned to on its ``DATE``."""
    joined_df = df.join(_trim_overlapping_assignments(assignments_df), "MACHINE_ID")
    return joined_df.filter(
        F.col("DATE").between(F.col("FIRST_DAY"), F.col("LAST_DAY"))
    ).drop("FIRST_DAY", "LAST_DAY")


def _trim_overlapping_assignments(assignments_df: DataFrame) -> DataFrame:
    """Trim each assignment to start after all earlier assignments for the same machine and line have ended."""
    normalized_df = add_pushdown_barrier(
        assignments_df.withColumn("LINE_ID", standard_label(F.col("LINE_ID")))
    )
    intervals_df = normalized_df.select(
        "MACHINE_ID",
        sentinel_to_null(F.col("LINE_ID")).alias("LINE_ID"),
        F.coalesce("VALID_FROM", F.lit(date.min.isoformat()).cast("date")).alias(
            "FIRST_DAY"
        ),
        F.coalesce("VALID_TO", F.lit(date.max.isoformat()).cast("date")).alias(
            "LAST_DAY"
        ),
    )
    deduplicated_df = (
        intervals_df.dropna()
        .groupBy("MACHINE_ID", "LINE_ID", "FIRST_DAY")
        .agg(F.max("LAST_DAY").alias("LAST_DAY"))
    )
    # With one row per start date, the window partition size is bounded by the number of calendar days.
    assignment_window = Window.partitionBy("MACHINE_ID", "LINE_ID").orderBy("FIRST_DAY")
    preceding_window = assignment_window.rowsBetween(Window.unboundedPreceding, -1)
    trimmed_df = deduplicated_df.withColumn(
        "FIRST_DAY",
        F.greatest(
            "FIRST_DAY", F.date_add(F.max("LAST_DAY").over(preceding_window), 1)
        ),
    )
    return trimmed_df.filter(F.col("FIRST_DAY") <= F.col("LAST_DAY"))
