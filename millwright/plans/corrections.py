"""Merge cell-level corrections from data owners into refreshed reporting tables.

A correction updates the raw value in every row with its ID, so a row can become valid, invalid or a duplicate.
Rows with different IDs are never duplicates, so it is enough to reprocess the corrected IDs and replace their
stored rows. A Bloom filter excludes unaffected rows before any join to avoid shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.audit.rows import get_rejected_rows
from millwright.functions.text import sentinel_to_null
from millwright.operators.joins import join_aggregate, split_by_key_filter
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.plans.cleaning import RULES, stored
from millwright.plans.refresh import REFRESH_LABEL, in_date_order, stage_reports
from millwright.schemas import LogSpec
from millwright.scratch import materialize, temporary_scratch
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import CORRECTION_COLUMNS

VALID_CORRECTIONS_TABLE = "corrections"
INVALID_CORRECTIONS_TABLE = "unusable_corrections"

_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CORRECTION_COLUMNS.items()
)


@dataclass(frozen=True)
class CorrectionStore:
    """Stores and applies corrections for a warehouse refreshed from the ``raw`` logs as of ``as_of``.

    Each batch writes only its own corrections, which ``read`` applies immediately (merge-on-read). Call
    ``rewrite_tables`` after a run's last batch, and after any later refresh, to persist them for other readers.
    """

    warehouse: Warehouse
    raw: Mapping[LogSpec, DataFrame]
    as_of: date

    def merge(self, batch: DataFrame) -> None:
        """Ingest a batch idempotently. Corrections with an invalid target are quarantined with a ``REASON``."""
        processed_ids = union_by_name(
            self.warehouse.read_or_empty(table, "CORRECTION_ID bigint")
            for table in (VALID_CORRECTIONS_TABLE, INVALID_CORRECTIONS_TABLE)
        )
        new_corrections = batch.distinct().join(
            processed_ids, "CORRECTION_ID", "left_anti"
        )
        row_ids = union_by_name(
            prepend_literal_columns(df.select(_row_id(log)), LOG_NAME=log.name)
            for log, df in self.raw.items()
        )
        row_ids, _ = split_by_key_filter(
            row_ids, batch.select(F.col("ROW_ID").cast("string")), "ROW_ID"
        )
        joined = new_corrections.join(
            prepend_literal_columns(row_ids.distinct(), FOUND=True).hint("rebalance"),
            ["LOG_NAME", "ROW_ID"],
            "left",
        )
        editable_columns = F.coalesce(
            *[
                F.when(
                    F.col("LOG_NAME") == log.name,
                    F.lit(list(_get_editable_columns(log))),
                )
                for log in self.raw
            ]
        )
        reason = (
            F.when(editable_columns.isNull(), "unknown_log")
            .when(
                ~F.array_contains(editable_columns, F.col("COLUMN_NAME")).eqNullSafe(
                    True
                ),
                "unknown_column",
            )
            .when(F.isnull("FOUND"), "unknown_row")
        )
        with temporary_scratch(self.warehouse.spark), self.warehouse.release(
            "corrections"
        ) as release:
            validated = materialize(
                joined.select(*CORRECTION_COLUMNS, reason.alias("REASON")),
                "corrections",
            )
            is_valid = F.isnull("REASON")
            release.append_all(
                {
                    VALID_CORRECTIONS_TABLE: validated.filter(is_valid).drop("REASON"),
                    INVALID_CORRECTIONS_TABLE: validated.filter(~is_valid),
                }
            )
        for table in release.written:
            self.warehouse.fold(table)

    def read(self, log: LogSpec) -> DataFrame:
        """Return the log's table with all merged corrections applied."""
        return union_by_name(self._table(log, self._corrected_raw(log)))

    def rewrite_tables(self) -> None:
        """Publish the corrected tables, their verification reports and the updated rejected rows."""
        with temporary_scratch(self.warehouse.spark), self.warehouse.release(
            REFRESH_LABEL
        ) as release:

            def rewrite_table(log: LogSpec) -> DataFrame:
                corrected = materialize(self._corrected_raw(log), "corrected")
                if RULES[log].rejection:
                    uncorrected_rejects = self._not_corrected(
                        get_rejected_rows(self.raw[log], log), log
                    )
                    release.replace(
                        f"{log.name}_rejected",
                        union_by_name(
                            [*uncorrected_rejects, get_rejected_rows(corrected, log)]
                        ),
                    )
                shuffled, unshuffled = self._table(log, corrected)
                return release.replace(
                    log.name, union_by_name([unshuffled, in_date_order(shuffled, log)])
                )

            written = run_concurrently(
                self.warehouse.spark, [partial(rewrite_table, log) for log in self.raw]
            )
            stage_reports(release, {log.name: df for log, df in zip(self.raw, written)})

    def flagged(self, log: LogSpec) -> DataFrame:
        """Return stored rows with ``TABLE_NAME`` and a ``CORRECTED`` flag, set if their ``ROW_ID`` has a valid correction."""
        stored_df = self.warehouse.read(log.name, log.schema).withColumnRenamed(
            log.id_column, "ROW_ID"
        )
        corrected_ids = self._usable(log).select("ROW_ID")
        candidates, non_candidates = split_by_key_filter(
            stored_df, corrected_ids, "ROW_ID"
        )
        combined = union_by_name(
            [
                join_aggregate(
                    candidates,
                    prepend_literal_columns(corrected_ids.distinct(), CORRECTED=True),
                    "ROW_ID",
                ),
                non_candidates,
            ]
        )
        flagged_df = combined.select(
            "ROW_ID", F.isnotnull("CORRECTED").alias("CORRECTED"), *log.columns[1:]
        )
        return prepend_literal_columns(flagged_df, TABLE_NAME=log.name)

    def _table(
        self, log: LogSpec, corrected_raw: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the corrected table in two parts: shuffled rows, and rows still in their stored order."""
        shuffled, unshuffled = self._not_corrected(
            self.warehouse.read(log.name, log.schema), log
        )
        return (
            union_by_name([shuffled, stored(corrected_raw, log, self.as_of)]),
            unshuffled,
        )

    def _usable(self, log: LogSpec) -> DataFrame:
        return self.warehouse.read_or_empty(VALID_CORRECTIONS_TABLE, _SCHEMA).filter(
            F.col("LOG_NAME") == log.name
        )

    def _not_corrected(
        self, df: DataFrame, log: LogSpec
    ) -> tuple[DataFrame, DataFrame]:
        """Return uncorrected rows in two parts: Bloom filter false positives, and rows that skipped the anti join."""
        corrections = self._usable(log)
        candidates, non_candidates = split_by_key_filter(
            df.select("*", _row_id(log)), corrections, "ROW_ID"
        )
        return candidates.join(corrections, "ROW_ID", "left_anti").drop(
            "ROW_ID"
        ), non_candidates.drop("ROW_ID")

    def _corrected_raw(self, log: LogSpec) -> DataFrame:
        """Return the raw rows that have corrections, with the latest correction applied to each cell."""
        latest_value = F.max(F.struct("CORRECTED_AT", "CORRECTION_ID", "NEW_VALUE"))[
            "NEW_VALUE"
        ].alias("NEW_VALUE")
        grouped_cells = (
            self._usable(log)
            .groupBy("ROW_ID", "COLUMN_NAME")
            .agg(latest_value)
            .groupBy("ROW_ID")
        )
        corrections_by_id = grouped_cells.agg(
            F.map_from_entries(
                F.collect_list(F.struct("COLUMN_NAME", "NEW_VALUE"))
            ).alias("CELLS")
        )
        candidates, _ = split_by_key_filter(
            self.raw[log].select("*", _row_id(log)), self._usable(log), "ROW_ID"
        )
        matched = join_aggregate(candidates, corrections_by_id, "ROW_ID", "inner")
        updates = {
            column: F.when(
                F.map_contains_key("CELLS", name), F.col("CELLS")[name]
            ).otherwise(F.col(column))
            for name, column in _get_editable_columns(log).items()
        }
        return matched.withColumns(updates).select(self.raw[log].columns)


def _row_id(log: LogSpec) -> Column:
    return sentinel_to_null(F.col(log.id_column)).alias("ROW_ID")


def _get_editable_columns(log: LogSpec) -> dict[str, str]:
    """Return the non-ID sheet columns, keyed by the lowercase name that corrections must use."""
    return {column.lower(): column for column in log.sheet_columns[1:]}
