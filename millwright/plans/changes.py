"""Change detection between two snapshots of the reporting tables, such as two refreshes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.joins import split_by_key_filter
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.schemas import LogSpec
from millwright.scratch import materialize, temporary_scratch
from millwright.session import estimate_partition_count, run_concurrently
from millwright.sinks.warehouse import Release, Warehouse

CHANGED_IDS = "changed_ids"


def compare_tables(
    old: Mapping[LogSpec, DataFrame],
    new: Mapping[LogSpec, DataFrame],
    reported_before: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish the snapshot diff as ``<log>_added`` and ``<log>_removed``, and return the changed IDs.

    Rows are compared on all columns with null-safe equality, and duplicates are counted individually. An ID is
    flagged as ``RESTATES`` if any of its added or removed rows is dated before ``reported_before``.
    """
    with temporary_scratch(warehouse.spark), warehouse.release("changes") as release:
        comparisons = [
            partial(_diff_table, old[log], new[log], log, reported_before, release)
            for log in new
        ]
        return release.replace(
            CHANGED_IDS, union_by_name(run_concurrently(warehouse.spark, comparisons))
        )


def _diff_table(
    old: DataFrame,
    new: DataFrame,
    log: LogSpec,
    reported_before: date,
    release: Release,
) -> DataFrame:
    """Write one log's added and removed rows and return its changed IDs.

    Both sides are grouped by all columns, so an ID with many rows does not become a hot key. This takes one
    shuffle, which Spark skips if both sides are already partitioned that way.
    """
    combined = union_by_name(
        [
            prepend_literal_columns(old, IS_NEW=False),
            prepend_literal_columns(new, IS_NEW=True),
        ]
    )
    grouped = combined.repartition(
        estimate_partition_count(combined), *log.columns
    ).groupBy(*log.columns)
    row_counts = grouped.agg(
        F.count_if(~F.col("IS_NEW")).alias("ROWS_OLD"),
        F.count_if("IS_NEW").alias("ROWS_NEW"),
    )
    delta = F.col("ROWS_NEW") - F.col("ROWS_OLD")
    delta_columns = {
        "ROWS_ADDED": F.greatest(delta, F.lit(0)),
        "ROWS_REMOVED": F.greatest(-delta, F.lit(0)),
    }
    row_counts = materialize(row_counts, "compared").withColumns(delta_columns)

    def repeat_rows(count_col: str) -> DataFrame:
        return row_counts.select(
            *log.columns,
            F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int"))),
        ).drop("col")

    release.replace_all(
        {
            f"{log.name}_added": repeat_rows("ROWS_ADDED"),
            f"{log.name}_removed": repeat_rows("ROWS_REMOVED"),
        }
    )

    count_columns = ["ROWS_OLD", "ROWS_NEW", *delta_columns]
    is_restatement = (
        F.count_if((delta != 0) & (F.col(log.date_column) < reported_before)) > 0
    )
    candidates, _ = split_by_key_filter(
        row_counts, row_counts.filter(delta != 0), log.id_column
    )
    grouped_by_id = candidates.groupBy(F.col(log.id_column).alias("ROW_ID"))
    id_counts = grouped_by_id.agg(
        *[F.sum(name).alias(name) for name in count_columns],
        is_restatement.alias("RESTATES"),
    )
    change_type = (
        F.when(F.col("ROWS_OLD") == 0, "added")
        .when(F.col("ROWS_NEW") == 0, "removed")
        .otherwise("changed")
    )
    summary = id_counts.select(
        "ROW_ID", change_type.alias("CHANGE_TYPE"), *count_columns, "RESTATES"
    )
    return prepend_literal_columns(
        summary.filter("ROWS_ADDED + ROWS_REMOVED > 0"), TABLE_NAME=log.name
    )
