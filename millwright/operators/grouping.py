"""Frequency counts, argmax and exact percentiles, all partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.numbers import percent


def breakdown(rows: DataFrame, dimension: str, count_name: str) -> DataFrame:
    """Count rows per ``dimension`` value, including null, with the percentage of the total as ``SHARE_PCT``."""
    counts = rows.groupBy(dimension).agg(F.count("*").alias(count_name))
    return counts.withColumn(
        "SHARE_PCT", percent(count_name, counts.agg(F.sum(count_name)).scalar())
    )


def count_by_dimensions(
    rows: DataFrame, dimensions: Sequence[str], count_name: str
) -> DataFrame:
    """Compute ``breakdown`` for several string columns in one pass, keyed by ``DIMENSION`` and ``LABEL``."""
    unpivoted = rows.unpivot([], list(dimensions), "DIMENSION", "LABEL")
    counts = unpivoted.groupBy("DIMENSION", "LABEL").agg(F.count("*").alias(count_name))
    total_count = counts.agg(F.sum(count_name) / len(dimensions)).scalar()
    return counts.withColumn("SHARE_PCT", percent(count_name, total_count))


def argmax_with_weight(value: Column, weight: Column) -> Column:
    """Aggregate to a struct with the highest-weighted non-null ``value`` and its ``weight``.

    Ties are broken by the smallest value.
    """
    sort_key = F.struct(
        (-weight).alias("rank"), value.alias("value"), weight.alias("weight")
    )
    return F.min(F.when(value.isNotNull(), sort_key))


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    count_name: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value`` for each group.

    Intended for values with a bounded range, such as days: the window runs over a histogram, not over rows.
    """
    histogram = rows.groupBy(*keys, value).agg(F.count("*").alias(count_name))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "UP_TO": F.sum(count_name).over(window.orderBy(value)),
            "IN_GROUP": F.sum(count_name).over(window),
        }
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("UP_TO") * 100 >= F.col("IN_GROUP") * percentile, F.col(value))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum(count_name).alias(count_name), *percentile_exprs
    )
