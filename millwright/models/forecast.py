"""Forecast each production line's daily output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.measures import sum_or_zero

HISTORY_WEEKS = 9
BASELINE_DAYS = 28


def forecast_line_output(
    production: DataFrame,
    start: date,
    horizon: int = 14,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return forecast and actual output for ``horizon`` days from ``start``, for each line with an earlier record.

    Output has weekly seasonality and the logs contain outliers, so the forecast is the median of the same
    weekday over ``history_weeks``, with missing days counted as 0. Days before a line's first record are
    excluded; a line with under a week of history falls back to the median of its available days.
    ``BASELINE_UNITS`` is the mean of the last four weeks, the naive baseline used to evaluate the forecast.
    """
    valid_df = production.filter(F.isnotnull("LINE_ID") & F.isnotnull("DATE"))
    daily_output = valid_df.groupBy(
        "LINE_ID", F.datediff("DATE", F.lit(start)).alias("DAY")
    ).agg(sum_or_zero("UNITS_PRODUCED").alias("UNITS"))
    # DAY is the offset from ``start``. Each line's map covers only the lookback period and the forecast horizon.
    entry = F.when(
        F.col("DAY").between(-max(7 * history_weeks, BASELINE_DAYS), horizon - 1),
        F.struct("DAY", "UNITS"),
    )
    output_by_line = daily_output.groupBy("LINE_ID").agg(
        F.greatest(F.min("DAY"), F.lit(-7 * history_weeks)).alias("FIRST_DAY"),
        F.map_from_entries(F.collect_list(entry)).alias("OUTPUT"),
    )

    def get_output(day: Column) -> Column:
        return F.coalesce(F.try_element_at("OUTPUT", day), F.lit(0))

    history_days = F.sequence("FIRST_DAY", F.lit(-1))
    same_weekdays = F.filter(history_days, lambda day: (F.col("DAY") - day) % 7 == 0)
    reference_days = F.when(F.size(same_weekdays) > 0, same_weekdays).otherwise(
        history_days
    )
    recent_output = F.transform(
        F.sequence(F.lit(-BASELINE_DAYS), F.lit(-1)), get_output
    )
    return (
        output_by_line.filter(F.col("FIRST_DAY") < 0)
        .withColumn(
            "BASELINE_UNITS",
            F.aggregate(recent_output, F.lit(0.0), lambda acc, x: acc + x)
            / BASELINE_DAYS,
        )
        .withColumn("DAY", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("PAST", F.sort_array(F.transform(reference_days, get_output)))
        .select(
            "LINE_ID",
            F.date_add(F.lit(start), "DAY").alias("DATE"),
            get_output(F.col("DAY")).alias("ACTUAL_UNITS"),
            F.greatest(_median(F.col("PAST")), F.lit(0.0)).alias("FORECAST_UNITS"),
            "BASELINE_UNITS",
        )
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and its baseline across all lines and days."""
    return forecast.agg(
        F.count("*").alias("DAYS_CHECKED"),
        F.avg(F.abs(F.col("FORECAST_UNITS") - F.col("ACTUAL_UNITS"))).alias(
            "MEAN_ABSOLUTE_ERROR"
        ),
        F.avg(F.abs(F.col("BASELINE_UNITS") - F.col("ACTUAL_UNITS"))).alias(
            "BASELINE_ERROR"
        ),
    )


def _median(sorted_values: Column) -> Column:
    count = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
