"""Ranks, running totals and run-length encoding for sequences that may be too large for one task.

Rows are range-partitioned by their sort order. Window functions run within each partition, and one-row
partition summaries carry the results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value: str
) -> DataFrame:
    """Add a global 1-based ``POSITION``, and the ``RUNNING_TOTAL`` and ``GRAND_TOTAL`` of ``value``."""
    partitioned = _assign_range_partitions(df, order_by)
    summaries = partitioned.groupBy("SLICE").agg(
        F.count("*").alias("SIZE"), F.sum(value).alias("SUBTOTAL")
    )
    # There is one summary row per shuffle partition, which bounds both this window and the broadcast.
    global_window = Window.orderBy("SLICE")
    offsets = summaries.select(
        "SLICE",
        F.zeroifnull(
            F.sum("SIZE").over(global_window.rowsBetween(*_PRECEDING_FRAME))
        ).alias("POSITION"),
        F.zeroifnull(
            F.sum("SUBTOTAL").over(global_window.rowsBetween(*_PRECEDING_FRAME))
        ).alias("RUNNING_TOTAL"),
        F.sum("SUBTOTAL")
        .over(global_window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("GRAND_TOTAL"),
    )
    local_window = (
        Window.partitionBy("SLICE").orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_columns = {
        "POSITION": F.col("POSITION") + F.row_number().over(local_window),
        "RUNNING_TOTAL": F.col("RUNNING_TOTAL")
        + F.zeroifnull(F.sum(value).over(local_window)),
    }
    return (
        partitioned.join(F.broadcast(offsets), "SLICE")
        .withColumns(running_columns)
        .drop("SLICE")
    )


def collapse_runs(
    df: DataFrame, key: str, time: str, tie_break: str, value: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value`` (null-safe) into one row per run.

    Returns the key and value with ``RUN_NO`` (1-based per key), ``RUN_SIZE``, ``RUN_START`` (its earliest time)
    and ``RUN_END`` (the start of the key's next run, or null for the last run). Keys must not be null.
    """
    partitioned = _assign_range_partitions(
        df.select(key, time, tie_break, value), [key, time, tie_break]
    )
    local_window = Window.partitionBy("SLICE", key).orderBy(time, tie_break)
    value_struct = F.struct(value)
    changes = partitioned.withColumn(
        "CHANGES", ~value_struct.eqNullSafe(F.lag(value_struct).over(local_window))
    )
    local_runs = (
        changes.withColumn(
            "PIECE_NO",
            F.count_if("CHANGES").over(local_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy("SLICE", key, "PIECE_NO", value)
        .agg(F.count("*").alias("RUN_SIZE"), F.min(time).alias("RUN_START"))
        .withColumn(
            "RUN_END",
            F.lead("RUN_START").over(
                Window.partitionBy("SLICE", key).orderBy("PIECE_NO")
            ),
        )
    )
    summaries = local_runs.groupBy("SLICE", key).agg(
        F.count("*").alias("PIECES"),
        F.min("RUN_START").alias("SLICE_START"),
        F.min_by(value_struct, "PIECE_NO").alias("FIRST_VALUE"),
        F.max_by(value_struct, "PIECE_NO").alias("LAST_VALUE"),
    )
    key_window = Window.partitionBy(key).orderBy("SLICE")
    continues_run = F.col("FIRST_VALUE").eqNullSafe(
        F.lag("LAST_VALUE").over(key_window)
    )
    offsets = summaries.withColumn(
        "NEW_RUNS", F.col("PIECES") - continues_run.cast("int")
    ).select(
        "SLICE",
        key,
        (
            F.sum("NEW_RUNS").over(key_window.rowsBetween(*_CUMULATIVE_FRAME))
            - F.col("PIECES")
        ).alias("RUNS_BEFORE"),
        F.lead("SLICE_START").over(key_window).alias("NEXT_START"),
    )
    return (
        local_runs.join(offsets, ["SLICE", key])
        .groupBy(key, (F.col("RUNS_BEFORE") + F.col("PIECE_NO")).alias("RUN_NO"), value)
        .agg(
            F.sum("RUN_SIZE").alias("RUN_SIZE"),
            F.min("RUN_START").alias("RUN_START"),
            F.max_by(F.coalesce("RUN_END", "NEXT_START"), "SLICE").alias("RUN_END"),
        )
    )


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``SLICE``.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("SLICE", F.spark_partition_id()),
        "slices",
    )
