"""Incremental loading of new and late-arriving rows into a reporting table.

The table stores a digest of each cleaned row. The digest distinguishes duplicates from new rows, even when
different cleaned rows end up with identical stored values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.measures import checksum
from millwright.operators.cleaning import (
    deduplicate_with_aggregates,
    add_pushdown_barrier,
    nullify_sentinels,
    row_digest,
)
from millwright.plans.cleaning import prepare_log
from millwright.plans.refresh import require_not_refreshed
from millwright.schemas import RECEIVED_AT, LogSpec
from millwright.scratch import materialize, temporary_scratch
from millwright.sinks.warehouse import Warehouse


def load_monthly_batches(raw_df: DataFrame, log: LogSpec, warehouse: Warehouse) -> None:
    """Load raw rows into the log's table in one batch per calendar month of arrival, oldest first.

    Each batch is committed atomically with its completion label. The label includes a checksum of the rows,
    so later runs skip only identical batches. Only one row per month is collected to the driver.
    """
    require_not_refreshed(warehouse, log)
    batched_df = raw_df.withColumn("DELIVERY", _month(F.to_date(RECEIVED_AT)))
    checksums = sorted(
        batched_df.groupBy("DELIVERY").agg(checksum(log.sheet_columns)).collect()
    )
    labels = {
        month: f"{log.name}-{month}-{batch_checksum}"
        for month, batch_checksum in checksums
    }
    committed_labels = warehouse.labels()
    pending_months = [
        month for month, label in labels.items() if label not in committed_labels
    ]
    if not pending_months:
        return
    with temporary_scratch(warehouse.spark):
        cleaned_df = _clean_per_batch(
            batched_df.filter(F.col("DELIVERY").isin(pending_months)), log
        )
        cleaned_df = materialize(cleaned_df, "deliveries", partition_by="DELIVERY")
        row_months_by_batch = dict(
            cleaned_df.groupBy("DELIVERY").agg(F.collect_set("ROW_MONTH")).collect()
        )
        for month in pending_months:
            batch_df = cleaned_df.filter(F.col("DELIVERY") == month).drop("DELIVERY")
            new_df = batch_df.join(
                _read_existing_digests(
                    warehouse, log, row_months_by_batch.get(month, [])
                ),
                "ROW_DIGEST",
                "left_anti",
            )
            with warehouse.release(labels[month]) as release:
                release.append(
                    log.name,
                    new_df.select(batch_df.columns).sortWithinPartitions("ROW_MONTH"),
                )
    warehouse.fold(log.name)


def read_loaded_rows(warehouse: Warehouse, log: LogSpec) -> DataFrame:
    """Read the loaded rows, including the timestamp at which each was first received."""
    return warehouse.read_or_empty(
        log.name, f"{log.ddl}, FIRST_RECEIVED_AT timestamp_ntz"
    )


def _clean_per_batch(raw_df: DataFrame, log: LogSpec) -> DataFrame:
    prepared_df = add_pushdown_barrier(prepare_log(raw_df, log))
    deduplicated_df = deduplicate_with_aggregates(
        prepared_df, ["DELIVERY", *log.columns], FIRST_RECEIVED_AT=F.min(RECEIVED_AT)
    )
    dedup_columns = {
        "ROW_MONTH": _month(F.col(log.date_column)),
        "ROW_DIGEST": row_digest(log.sheet_columns),
    }
    return nullify_sentinels(deduplicated_df.withColumns(dedup_columns))


def _read_existing_digests(
    warehouse: Warehouse, log: LogSpec, months: Sequence[str]
) -> DataFrame:
    """Read the digests for ``months`` and for undated rows. Duplicates share a date, so no other rows can match."""
    existing_df = warehouse.read_or_empty(
        log.name, "ROW_MONTH string, ROW_DIGEST binary"
    )
    return existing_df.filter(
        F.col("ROW_MONTH").isin(list(months)) | F.isnull("ROW_MONTH")
    ).select("ROW_DIGEST")


def _month(date_column: Column) -> Column:
    return F.substring_index(date_column.cast("string"), "-", 2)
