"""Warehouse tables that support upserts and deletes by key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.sinks.warehouse import Release, Warehouse

REMOVED = "REMOVED"
RELEASE_NO = "RELEASE_NO"
MAX_CHANGE_SETS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key matching. ``schema`` is a DDL string.

    Each batch writes only changed rows, so its cost scales with the batch rather than the table. Readers merge
    these change sets into the latest snapshot, and ``compact`` limits their number. Compaction sorts snapshots
    by key, so a filter on the first key column skips most files.
    """

    name: str
    keys: tuple[str, ...]
    schema: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each non-deleted key. The result is empty before the first write."""
        folders = warehouse.folders(self.name)
        df = self._versions(warehouse, folders[:1])
        if folders[1:]:
            changes_df = self._versions(warehouse, folders[1:])
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self.keys]
            df = df.join(changes_df, join_condition, "left_anti").unionByName(
                self._newest(changes_df)
            )
        return df.filter(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED, RELEASE_NO)

    def upsert(self, release: Release, changes_df: DataFrame) -> DataFrame:
        """Upsert rows, one per key. A row whose optional ``REMOVED`` column is true deletes its key."""
        return release.append(
            self.name, changes_df.withColumn(RELEASE_NO, F.lit(release.number))
        )

    def compact(self, warehouse: Warehouse, above: int = MAX_CHANGE_SETS) -> None:
        """Compact more than ``above`` change sets into one, or into the snapshot once they reach half its size."""
        start_index = warehouse.fold_point(self.name, above)
        if start_index == 0:
            warehouse.replace(self.name, self.read(warehouse).orderBy(*self.keys))
        elif start_index:
            changes_df = self._versions(
                warehouse, warehouse.folders(self.name)[start_index:]
            )
            with warehouse.release(f"{self.name}-fold") as release:
                release.replace_after(self.name, start_index, self._newest(changes_df))

    def _versions(self, warehouse: Warehouse, folders: list[str]) -> DataFrame:
        return warehouse.spark.read.schema(
            f"{self.schema}, {REMOVED} boolean, {RELEASE_NO} int"
        ).parquet(*folders)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), RELEASE_NO).alias("ROW"))
            .select("ROW.*")
        )
