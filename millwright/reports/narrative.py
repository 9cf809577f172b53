"""Natural-language quality summaries per production line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.measures import sum_or_zero
from millwright.functions.numbers import percent
from millwright.operators.grouping import argmax_with_weight

# Z-score thresholds for reporting a period-over-period change and a daily outlier.
CHANGE_SIGMAS = 2
OUTLIER_SIGMAS = 3


def defect_narrative(defects: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Summarize each line's totals, top defect type and machine, trend, fastest-rising type and any outlier day.

    ``TREND`` compares the ``days`` days before ``as_of`` with the preceding period of equal length. It is ``rising``
    or ``falling`` only when the difference in counts is statistically significant, and ``steady`` otherwise.
    """
    line_stats = _aggregate_line_stats(defects, as_of, days)
    z_score = _poisson_z_score(F.col("RECENT"), F.col("EARLIER"))
    trend = (
        F.when(z_score > CHANGE_SIGMAS, "rising")
        .when(z_score < -CHANGE_SIGMAS, "falling")
        .otherwise("steady")
    )
    narrative = F.concat_ws(" ", *_build_sentences(days)).alias("NARRATIVE")
    return line_stats.withColumn("TREND", trend).select(
        "LINE_ID", "DEFECT_COUNT", "TREND", narrative
    )


def _aggregate_line_stats(defects: DataFrame, as_of: date, days: int) -> DataFrame:
    """Aggregate to one row per line, using grouping sets to count by day, defect type and machine in one pass."""
    age_days = F.datediff(F.lit(as_of), "DATE")
    dimensions = ("DATE", "DEFECT_TYPE", "MACHINE_ID")
    line_defects = defects.filter(F.isnotnull("LINE_ID")).withColumn("AGE", age_days)
    counts = line_defects.groupingSets(
        [["LINE_ID", name] for name in dimensions], "LINE_ID", *dimensions
    ).agg(
        (F.grouping("DATE") == 0).alias("BY_DAY"),
        F.count("*").alias("DEFECT_COUNT"),
        F.count_if(F.col("SEVERITY") == "Critical").alias("CRITICAL"),
        F.count_if(F.col("AGE").between(1, days)).alias("RECENT"),
        F.count_if(F.col("AGE").between(days + 1, 2 * days)).alias("EARLIER"),
        sum_or_zero("UNITS_AFFECTED").alias("UNITS"),
        sum_or_zero("COST_USD").alias("COST"),
    )
    defect_count = F.col("DEFECT_COUNT")
    daily_count = F.when(F.isnotnull("DATE"), defect_count)
    type_trend = F.struct(
        _poisson_z_score(F.col("RECENT"), F.col("EARLIER")).alias("SIGMAS"),
        "DEFECT_TYPE",
        "EARLIER",
        "RECENT",
    )
    total_columns = ("DEFECT_COUNT", "CRITICAL", "RECENT", "EARLIER", "UNITS", "COST")
    return counts.groupBy("LINE_ID").agg(
        *[
            F.sum(F.when(F.col("BY_DAY"), F.col(name))).alias(name)
            for name in total_columns
        ],
        *[
            argmax_with_weight(F.col(name), defect_count).alias(f"TOP_{name}")
            for name in dimensions
        ],
        F.max(F.when(F.isnotnull("DEFECT_TYPE"), type_trend)).alias("RISE"),
        F.avg(daily_count).alias("DAILY_MEAN"),
        F.stddev_pop(daily_count).alias("DAILY_SPREAD"),
    )


def _build_sentences(days: int) -> list[Column]:
    """Build one column expression per sentence. A sentence is null for lines it does not apply to."""

    def pct_of_defects(count_column: str) -> Column:
        return percent(count_column, "DEFECT_COUNT")

    def describe_top_value(name: str, template: str) -> Column:
        return F.when(
            F.isnotnull(name),
            F.format_string(
                template, f"{name}.value", pct_of_defects(f"{name}.weight")
            ),
        )

    overview_template = "%s logged %,d defect incident%s (%.0f%% critical), affecting %,d units at a cost of $%,.2f."
    plural = F.when(F.col("DEFECT_COUNT") == 1, "").otherwise("s")
    trend_template = f"The trend is %s, with %,d in the last {days} days against %,d in the {days} before."
    rise_template = "%s is on the rise, up from %,d to %,d."
    outlier_template = (
        "%s stands out with %,d incidents, where a day with defects averages %.1f."
    )
    is_outlier = F.col("TOP_DATE.weight") > F.col(
        "DAILY_MEAN"
    ) + OUTLIER_SIGMAS * F.col("DAILY_SPREAD")
    return [
        F.format_string(
            overview_template,
            "LINE_ID",
            "DEFECT_COUNT",
            plural,
            pct_of_defects("CRITICAL"),
            "UNITS",
            "COST",
        ),
        describe_top_value("TOP_DEFECT_TYPE", "The commonest defect is %s (%.0f%%)."),
        describe_top_value(
            "TOP_MACHINE_ID", "Machine %s has the most incidents (%.0f%%)."
        ),
        F.when(
            F.col("RECENT") + F.col("EARLIER") > 0,
            F.format_string(trend_template, "TREND", "RECENT", "EARLIER"),
        ),
        F.when(
            F.col("RISE.SIGMAS") > CHANGE_SIGMAS,
            F.format_string(
                rise_template, "RISE.DEFECT_TYPE", "RISE.EARLIER", "RISE.RECENT"
            ),
        ),
        F.when(
            is_outlier,
            F.format_string(
                outlier_template,
                F.col("TOP_DATE.value").cast("string"),
                "TOP_DATE.weight",
                "DAILY_MEAN",
            ),
        ),
    ]


def _poisson_z_score(recent_count: Column, prior_count: Column) -> Column:
    """Return the z-score of the difference between two Poisson counts."""
    return F.try_divide(recent_count - prior_count, F.sqrt(recent_count + prior_count))
