"""Production reports by line, shift and operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.measures import failure_rate_pct, uptime_pct
from millwright.functions.numbers import percent
from millwright.operators.reshape import union_by_name

OEE_TARGET_PCT = 85
UNIT_COUNTS = ("UNITS_PLANNED", "UNITS_PRODUCED", "UNITS_FAILED")


def defects_vs_output(production: DataFrame, defects: DataFrame) -> DataFrame:
    """Compare production records with defect incidents per date, shift, line and product.

    Key matching is null-safe, so every row of both tables is counted exactly once.
    """
    group_keys = ("DATE", "SHIFT", "LINE_ID", "PRODUCT_TYPE")
    production_records = production.select(
        *group_keys, "UNITS_PRODUCED", "UNITS_FAILED", F.lit(True).alias("IS_RECORD")
    )
    defect_records = defects.select(
        *group_keys, "UNITS_AFFECTED", F.lit(True).alias("IS_DEFECT")
    )
    grouped = union_by_name([production_records, defect_records]).groupBy(*group_keys)
    return grouped.agg(
        F.count("IS_RECORD").alias("RECORDS"),
        F.count("IS_DEFECT").alias("DEFECT_COUNT"),
        *[
            F.sum(name).alias(name)
            for name in ("UNITS_PRODUCED", "UNITS_FAILED", "UNITS_AFFECTED")
        ],
    ).withColumn(
        "AFFECTED_PER_1000", F.try_divide("UNITS_AFFECTED", "UNITS_PRODUCED") * 1000
    )


def rolling_failure_rate(production: DataFrame) -> DataFrame:
    """Compute each line's rolling failure rate over seven calendar days and over the preceding seven days."""
    line_window = Window.partitionBy("LINE_ID").orderBy(F.unix_date("DATE"))
    current_week = line_window.rangeBetween(-6, 0)
    prior_week = line_window.rangeBetween(-13, -7)
    produced = F.sum("UNITS_PRODUCED")
    failed = F.sum("UNITS_FAILED")
    return _aggregate_by_line_day(production).select(
        "LINE_ID",
        "DATE",
        produced.over(current_week).alias("PRODUCED_7D"),
        failed.over(current_week).alias("FAILED_7D"),
        percent(failed.over(current_week), produced.over(current_week)).alias(
            "FAILURE_RATE_7D_PCT"
        ),
        percent(failed.over(prior_week), produced.over(prior_week)).alias(
            "PRIOR_RATE_7D_PCT"
        ),
    )


def failure_control_chart(production: DataFrame, sigmas: float = 3) -> DataFrame:
    """Build a p-chart per line, comparing each day's failure rate with the upper control limit.

    The center is the line's overall failure rate, and the limit widens on low-volume days. Records with
    no output or no valid failure count are excluded.
    """
    daily_totals = _aggregate_by_line_day(
        production.filter((F.col("UNITS_PRODUCED") > 0) & (F.col("UNITS_FAILED") >= 0))
    )
    line_window = Window.partitionBy("LINE_ID")
    failure_rates = daily_totals.select(
        "LINE_ID",
        "DATE",
        "UNITS_PRODUCED",
        (F.col("UNITS_FAILED") / F.col("UNITS_PRODUCED")).alias("FAILED_SHARE"),
        (
            F.sum("UNITS_FAILED").over(line_window)
            / F.sum("UNITS_PRODUCED").over(line_window)
        ).alias("CENTER"),
    )
    center = F.col("CENTER")
    upper_limit = center + sigmas * F.sqrt(
        center * (1 - center) / F.col("UNITS_PRODUCED")
    )
    return failure_rates.withColumns(
        {
            "UPPER_LIMIT": upper_limit,
            "OUT_OF_CONTROL": F.col("FAILED_SHARE") > upper_limit,
        }
    )


def shift_oee(
    health: DataFrame, production: DataFrame, target_pct: float = OEE_TARGET_PCT
) -> DataFrame:
    """Compute overall equipment effectiveness (availability x performance x quality) per date and shift.

    Availability is uptime, performance is units produced over units planned, and quality is the share of good units.
    Only shifts present in both tables are returned, and production records missing any unit count are excluded.
    """
    availability = health.groupBy("DATE", "SHIFT").agg(
        uptime_pct().alias("AVAILABILITY_PCT")
    )
    production_metrics = performance_and_quality(production, "DATE", "SHIFT")
    return with_oee(
        availability.join(production_metrics, ["DATE", "SHIFT"]), target_pct
    )


def performance_and_quality(production: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the OEE performance and quality factors per group, excluding records missing any unit count."""
    planned, produced, failed = map(F.sum, UNIT_COUNTS)
    grouped = production.dropna(subset=UNIT_COUNTS).groupBy(*group_keys)
    return grouped.agg(
        percent(produced, planned).alias("PERFORMANCE_PCT"),
        percent(produced - failed, produced).alias("QUALITY_PCT"),
    )


def with_oee(factors: DataFrame, target_pct: float) -> DataFrame:
    oee = (
        F.col("AVAILABILITY_PCT")
        * F.col("PERFORMANCE_PCT")
        * F.col("QUALITY_PCT")
        / 10_000
    )
    return factors.withColumns({"OEE_PCT": oee, "BELOW_TARGET": oee < target_pct})


def operator_scorecard(health: DataFrame, production: DataFrame) -> DataFrame:
    """Compute shift and machine counts, uptime, output, efficiency and failure rate per operator.

    Shifts are deduplicated across both tables. Undated and ``Unknown`` shifts are excluded from the shift count.
    """
    shift_keys = ("OPERATOR_ID", "DATE", "SHIFT")
    health_records = health.select(
        *shift_keys, "MACHINE_ID", "UPTIME_HOURS", "DOWNTIME_HOURS"
    )
    production_records = production.select(
        *shift_keys, "UNITS_PRODUCED", "UNITS_FAILED", "EFFICIENCY_PCT"
    )
    by_operator = (
        union_by_name([health_records, production_records])
        .filter(F.isnotnull("OPERATOR_ID"))
        .groupBy("OPERATOR_ID")
    )
    return by_operator.agg(
        F.count_distinct("DATE", _known_shift()).alias("SHIFTS_WORKED"),
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
        uptime_pct().alias("UPTIME_PCT"),
        F.sum("UNITS_PRODUCED").alias("UNITS_PRODUCED"),
        F.avg("EFFICIENCY_PCT").alias("AVG_EFFICIENCY_PCT"),
        failure_rate_pct().alias("FAILURE_RATE_PCT"),
    )


def _known_shift() -> Column:
    return F.when(F.col("SHIFT") != "Unknown", F.col("SHIFT"))


def _aggregate_by_line_day(production: DataFrame) -> DataFrame:
    """Aggregate to one row per line and day, so per-line window partitions are bounded by the number of days."""
    by_line_day = production.filter(
        F.isnotnull("LINE_ID") & F.isnotnull("DATE")
    ).groupBy("LINE_ID", "DATE")
    return by_line_day.agg(
        *[F.sum(name).alias(name) for name in ("UNITS_PRODUCED", "UNITS_FAILED")]
    )
