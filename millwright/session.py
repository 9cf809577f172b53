"""Spark session setup, partition sizing and concurrent job submission."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millwright import files

MAX_CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BYPASS_MERGE_THRESHOLD = "spark.shuffle.sort.bypassMergeThreshold"
# Shuffled log rows take about 5x their Parquet size.
INPUT_BYTES_PER_PARTITION = 32 * 1024**2
# In a hash table, they take about 20x their Parquet size.
INPUT_BYTES_PER_HASH_TABLE = 4 * 1024**2
MAX_SHUFFLE_PARTITIONS = 200_000

# Recommended settings for skew join handling and codegen cache reuse. They do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")


def build_session(app_name: str = "millwright") -> SparkSession:
    """Return the active session or create one. Master and memory settings are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        spark.conf.set(SHUFFLE_PARTITIONS, min(num_partitions, MAX_SHUFFLE_PARTITIONS))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for shuffling full rows that keeps rows per task bounded as the input grows.

    Up to the bypass merge threshold (200 partitions by default), Spark writes shuffle output directly to disk.
    Above it, each map task first buffers its whole input split, which uses more memory, so the count is capped at
    the threshold while partitions stay moderately sized. Data with no input files uses the session's setting.
    """
    spark = df.sparkSession
    input_bytes = files.input_size(df)
    if not input_bytes:
        return int(spark.conf.get(SHUFFLE_PARTITIONS))
    cores = spark.sparkContext.defaultParallelism
    bypass_threshold = int(
        spark.sparkContext.getConf().get(BYPASS_MERGE_THRESHOLD, "200")
    )
    can_bypass = max(cores, input_bytes / INPUT_BYTES_PER_PARTITION) <= bypass_threshold
    return min(
        max(cores, input_bytes // INPUT_BYTES_PER_HASH_TABLE),
        bypass_threshold if can_bypass else MAX_SHUFFLE_PARTITIONS,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use cores left idle by large ones.

    Results are returned in the order of ``jobs``. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
