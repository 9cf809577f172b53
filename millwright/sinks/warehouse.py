"""A namespace of Parquet tables updated through atomic, numbered releases.

::

    <root>/<table>/<release>.<n>.all/            full table snapshot
    <root>/<table>/<release>.<n>.add/            appended rows
    <root>/<table>/<release>.<n>.after<k>/       replaces all of the table's folders after the first k
    <root>/_published/<release>                  empty commit marker, written last
    <root>/_views/<table>/<database>/<release>   empty marker recording which release a catalog view reads

Readers see only folders whose release has a commit marker, so multi-table updates are atomic and an interrupted
job has no visible effect. Folders are never overwritten, deleted or renamed, which also suits object stores.
Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
import string
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright import files
from millwright.scratch import new_scratch_path
from millwright.session import run_concurrently
from millwright.sinks import catalog

logger = logging.getLogger(__name__)

MARKERS_DIR = "_published"
VIEWS_DIR = "_views"
SNAPSHOT_SUFFIX = ".all"
APPEND_SUFFIX = ".add"
REPLACE_AFTER_SUFFIX = ".after"
MAX_SMALL_FOLDERS = 8

_TABLE_FOLDER_PATTERN = re.compile(
    rf".*\.\d+(\{SNAPSHOT_SUFFIX}|\{APPEND_SUFFIX}|\{REPLACE_AFTER_SUFFIX}\d+)"
)


class MissingTableError(LookupError):
    """Raised when no published release contains the table."""


@dataclass(frozen=True)
class Warehouse:
    """The published tables stored under ``root``."""

    spark: SparkSession
    root: str
    pinned_releases: tuple[str, ...] | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, defaulting to a new one in shared scratch space."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Warehouse:
        """Return a read snapshot pinned to the currently published releases."""
        return Warehouse(self.spark, self.root, tuple(self.releases()))

    def releases(self) -> list[str]:
        """Return the names of the published releases, oldest first."""
        if self.pinned_releases is not None:
            return list(self.pinned_releases)
        return files.list_names(self.spark, files.join(self.root, MARKERS_DIR))

    def labels(self) -> set[str]:
        """Return the labels of the published releases, which identify completed work."""
        return set(map(_parse_release_label, self.releases()))

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if self.folders(name)
        ]

    def folders(self, table: str) -> list[str]:
        """Return the table's active Parquet folders: its latest snapshot and all subsequent appends."""
        published = set(self.releases())
        active_folders: list[str] = []
        for release, folder in self.written_folders(table):
            if release in published:
                _apply_published_folder(active_folders, folder)
        return active_folders

    def origin(self, table: str) -> str | None:
        """Return the release label of the table's first active folder, or None if it has no active folders."""
        base_folders = self.folders(table)[:1]
        return next(
            (
                _parse_release_label(release)
                for release, folder in self.written_folders(table)
                if folder in base_folders
            ),
            None,
        )

    def written_folders(self, table: str) -> list[tuple[str, str]]:
        """Return ``(release name, path)`` for each of the table's folders, published or not, oldest first."""
        names = files.list_names(self.spark, files.join(self.root, table))
        folder_names = [name for name in names if _TABLE_FOLDER_PATTERN.fullmatch(name)]
        return [
            (name.rsplit(".", 2)[0], files.join(self.root, table, name))
            for name in folder_names
        ]

    def superseded_paths(self) -> list[str]:
        """Return obsolete folders and markers that a retention job can delete once existing readers finish.

        Folders referenced by catalog views are retained. So is the latest marker for each label prefix, because
        a restarted stream looks up its last batch.
        """
        releases = self.releases()
        retained_releases = set(
            {
                _parse_release_label(name).rstrip(string.digits): name
                for name in releases
            }.values()
        )
        superseded = []
        for table in self.tables():
            active_folders = self.folders(table)
            referenced_folders = {*active_folders, *self._read_by_views(table)}
            for release, folder in self.written_folders(table):
                if folder in referenced_folders:
                    retained_releases.add(release)
                elif folder < active_folders[-1]:
                    superseded.append(folder)
        return superseded + [
            files.join(self.root, MARKERS_DIR, name)
            for name in releases
            if name not in retained_releases
        ]

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of a table. Later releases do not affect the returned DataFrame."""
        folders = self.folders(table)
        if not folders:
            raise MissingTableError(f"{self.root} has no published table {table}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table has not been published yet."""
        return self.spark.read.schema(schema).parquet(*self.folders(table))

    def next_release(self, label: str, resume_key: str | None = None) -> Release:
        """Return the release that follows the last published one.

        It starts empty unless it resumes an unpublished attempt with the same label and alphanumeric ``resume_key``.
        """
        number = int(self._newest_release().partition("-")[0] or 0) + 1
        return Release(self, number, resume_key or uuid4().hex[:8], label)

    @contextmanager
    def release(self, label: str) -> Iterator[Release]:
        """Yield a new release and publish it on exit, unless the block raises."""
        release = self.next_release(label)
        yield release
        release.publish()

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a single table in its own release and return the written rows."""
        with self.release(table) as release:
            return release.replace(table, df)

    def fold_point(self, table: str, threshold: int = MAX_SMALL_FOLDERS) -> int | None:
        """Return the folder index to compact from, or None if that would save ``threshold`` folders or fewer.

        Compaction is size-tiered: a folder is skipped while it is more than twice the size of all later ones
        combined. This keeps both the rewrites per row and the folder count logarithmic.
        """
        folders = self.folders(table)
        if len(folders) - 1 <= threshold:
            return None
        sizes = [files.get_size_bytes(self.spark, folder) for folder in folders]
        candidates = range(len(folders) - 1 - threshold)
        return next(
            (
                index
                for index in candidates
                if sizes[index] <= 2 * sum(sizes[index + 1 :])
            ),
            None,
        )

    def fold(self, table: str) -> None:
        """Compact an append-only table if it has accumulated too many folders."""
        if (start_index := self.fold_point(table)) is not None:
            with self.release(f"{table}-fold") as release:
                release.replace_after(
                    table,
                    start_index,
                    self.spark.read.parquet(*self.folders(table)[start_index:]),
                )

    def show_in_catalog(self, database: str, table: str) -> DataFrame:
        """Register ``database.table`` as a view that is refreshed by later releases, and return its contents."""
        view_df = catalog.create_or_replace_view(
            self.spark, self.root, database, table, self.folders(table)
        )
        marker = files.join(
            self.root,
            VIEWS_DIR,
            table,
            quote(database, safe=""),
            self._newest_release(),
        )
        if not files.exists(self.spark, marker):
            files.create_marker(self.spark, marker)
        return view_df

    def _newest_release(self) -> str:
        return max(self.releases(), default="")

    def _after_publishing(self, release: Release) -> None:
        for table in release.written:
            for database in map(
                unquote,
                files.list_names(self.spark, files.join(self.root, VIEWS_DIR, table)),
            ):
                if catalog.has_database(self.spark, database):
                    self.show_in_catalog(database, table)

    def _read_by_views(self, table: str) -> Iterator[str]:
        """Yield the table's folders that are referenced by catalog views.

        A view can be stale if a job stopped right after publishing or ran without access to its catalog.
        """
        views_dir = files.join(self.root, VIEWS_DIR, table)
        for database in files.list_names(self.spark, views_dir):
            view_release = max(
                files.list_names(self.spark, files.join(views_dir, database)),
                default="",
            )
            visible_releases = tuple(
                name for name in self.releases() if name <= view_release
            )
            yield from Warehouse(self.spark, self.root, visible_releases).folders(table)


class SingleWriterWarehouse(Warehouse):
    """A warehouse for a long-running job that is the sole writer of its tables.

    It lists releases once and then tracks its own in memory, so batch latency does not grow with the release
    history. Releases published by other jobs after startup are not visible.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.at_start = warehouse.snapshot()
        self._newest = self.at_start._newest_release()
        self._current: dict[str, list[str]] = {}

    def folders(self, table: str) -> list[str]:
        if table not in self._current:
            self._current[table] = self.at_start.folders(table)
        return list(self._current[table])

    def _newest_release(self) -> str:
        return self._newest

    def _after_publishing(self, release: Release) -> None:
        self._newest = release.name
        for table, new_folders in release.written.items():
            self._current[table] = active_folders = self.folders(table)
            for folder in new_folders:
                _apply_published_folder(active_folders, folder)
        super()._after_publishing(release)


@dataclass(frozen=True)
class Release:
    """Staged writes that become visible on ``publish``. Each write returns its rows read back from storage."""

    warehouse: Warehouse
    number: int
    attempt: str
    label: str
    written: dict[str, list[str]] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.attempt}-{self.label}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, SNAPSHOT_SUFFIX)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, APPEND_SUFFIX)

    def replace_after(self, table: str, start_index: int, df: DataFrame) -> DataFrame:
        """Replace the table's folders from ``start_index`` onward with ``df``."""
        return self._write(table, df, f"{REPLACE_AFTER_SUFFIX}{start_index}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently."""
        writes = [partial(self.replace, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.warehouse.spark, writes)))

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.warehouse.spark,
            [partial(self.append, table, df) for table, df in tables.items()],
        )

    def finished(self, table: str, schema: StructType | str) -> DataFrame | None:
        """Read the table's latest write in this release, which may come from an interrupted attempt.

        Returns None if the write is missing or incomplete.
        """
        spark = self.warehouse.spark
        for folder in self._folders(table)[-1:]:
            if files.exists(spark, files.join(folder, "_SUCCESS")):
                return spark.read.schema(schema).parquet(folder)
        return None

    def publish(self) -> None:
        """Commit the release, making all of its writes visible atomically."""
        files.create_marker(
            self.warehouse.spark,
            files.join(self.warehouse.root, MARKERS_DIR, self.name),
        )
        logger.info("Published release %s of %s", self.name, self.warehouse.root)
        self.warehouse._after_publishing(self)

    def _folders(self, table: str) -> list[str]:
        """Return this release's folders for a table, probing for an earlier attempt's by name to avoid a listing."""
        folders = self.written.setdefault(table, [])
        while True:
            candidates = (
                self._next_folder(table, suffix)
                for suffix in (SNAPSHOT_SUFFIX, APPEND_SUFFIX)
            )
            existing = [
                folder
                for folder in candidates
                if files.exists(self.warehouse.spark, folder)
            ]
            if not existing:
                return folders
            folders += existing

    def _next_folder(self, table: str, suffix: str) -> str:
        return files.join(
            self.warehouse.root,
            table,
            f"{self.name}.{len(self.written[table]):03d}{suffix}",
        )

    def _write(self, table: str, df: DataFrame, suffix: str) -> DataFrame:
        folders = self._folders(table)
        folders.append(folder := self._next_folder(table, suffix))
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        return self.warehouse.spark.read.schema(df.schema).parquet(folder)


def _apply_published_folder(active_folders: list[str], folder: str) -> None:
    """Append a published folder to ``active_folders`` in place, removing any folders it supersedes."""
    if not folder.endswith(APPEND_SUFFIX):
        del active_folders[
            (
                0
                if folder.endswith(SNAPSHOT_SUFFIX)
                else int(folder.rpartition(REPLACE_AFTER_SUFFIX)[2])
            ) :
        ]
    active_folders.append(folder)


def _parse_release_label(release_name: str) -> str:
    return release_name.split("-", 2)[2]
