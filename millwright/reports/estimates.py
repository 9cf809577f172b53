"""Reports based on sketches and other bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.dates import month_start

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
SKETCHED_IDS = {"MACHINES": "MACHINE_ID", "OPERATORS": "OPERATOR_ID"}
GRAINS = ["month_shift", "month", "shift", "all"]

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
CYCLE_TIME_QUANTILES = {"P50_MIN": 0.5, "P90_MIN": 0.9, "P99_MIN": 0.99}


def build_distinct_count_sketches(health_df: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of machine and operator IDs for each month and shift."""
    sketch_exprs = [
        F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
        for name, column in SKETCHED_IDS.items()
    ]
    return health_df.groupBy(month_start("DATE").alias("MONTH"), "SHIFT").agg(
        *sketch_exprs
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct machines and operators at every grain of the month and shift cube."""
    estimate_exprs = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SKETCHED_IDS
    ]
    cube_df = sketches_df.cube("MONTH", "SHIFT").agg(
        F.grouping_id().cast("int").alias("LEVEL"), *estimate_exprs
    )
    return cube_df.select(
        F.get(F.lit(GRAINS), "LEVEL").alias("GRAIN"), "MONTH", "SHIFT", *SKETCHED_IDS
    )


def estimate_cycle_time_quantiles(production_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 cycle times per product and shift."""
    quantiles = F.percentile_approx(
        "CYCLE_TIME_MIN", list(CYCLE_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_product_shift = production_df.filter(F.isnotnull("CYCLE_TIME_MIN")).groupBy(
        "PRODUCT_TYPE", "SHIFT"
    )
    quantile_exprs = [
        quantiles[index].alias(name) for index, name in enumerate(CYCLE_TIME_QUANTILES)
    ]
    return by_product_shift.agg(F.count("*").alias("RECORDS"), *quantile_exprs)


def find_frequent_defect_sources(
    defects_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find (machine, defect type) pairs with at least ``min_share`` of the incidents where both are non-null.

    At most ``1 / min_share`` pairs qualify. Partial aggregation is as cheap as a frequent-items sketch
    here and has no approximation error, so the counts are exact.
    """
    group_keys = ("MACHINE_ID", "DEFECT_TYPE")
    counts_df = (
        defects_df.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("ESTIMATED_COUNT"))
    )
    return counts_df.filter(
        F.col("ESTIMATED_COUNT") / counts_df.agg(F.sum("ESTIMATED_COUNT")).scalar()
        >= min_share
    )
