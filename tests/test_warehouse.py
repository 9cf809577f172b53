"""Tests for warehouse releases and keyed tables."""

from pathlib import Path

import pytest

from millwright.sinks.keyed import KeyedTable
from millwright.sinks.warehouse import MissingTableError
from tests.comparison import assert_rows_equal


def test_release_is_not_visible_until_published(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with warehouse.release("both") as release:
        release.replace_all({"a": spark.range(2), "b": spark.range(3)})
        assert warehouse.read("a").count() == 1
        with pytest.raises(MissingTableError):
            warehouse.read("b")
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (2, 3)


def test_failed_release_is_not_published_and_retry_appends_once(spark, warehouse):
    for label in ("abandoned", "retried"):
        with pytest.raises(ZeroDivisionError), warehouse.release(label) as release:
            release.append("t", spark.range(5))
            raise ZeroDivisionError
    with warehouse.release("retried") as release:
        release.append("t", spark.range(2))
    assert warehouse.read("t").count() == 2
    assert warehouse.labels() == {"retried"}


def test_reader_keeps_its_version_and_superseded_paths_are_not_deleted(
    spark, warehouse
):
    warehouse.replace("t", spark.range(1))
    (old_folder,) = warehouse.folders("t")
    old_df = warehouse.read("t")
    warehouse.replace("t", spark.range(2))
    warehouse.next_release("running").replace("t", spark.range(3))
    assert (old_df.count(), warehouse.read("t").count()) == (1, 2)
    assert warehouse.superseded_paths() == [
        old_folder,
        f"{warehouse.root}/_published/{warehouse.releases()[0]}",
    ]
    assert Path(old_folder).is_dir()


def test_snapshot_ignores_later_releases(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    snapshot = warehouse.snapshot()
    warehouse.replace("t", spark.range(2))
    assert snapshot.read("t").count() == 1


def test_upsert_inserts_updates_and_deletes_rows(spark, warehouse):
    table = KeyedTable("t", ("K",), "K string, V int")
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False), ("c", 1, False)],
        [
            ("a", None, False),
            ("b", 0, True),
            (None, 2, False),
            ("d", 2, False),
            ("c", 0, True),
        ],
        [("b", 3, False), ("d", 0, True), ("never there", 0, True)],
    ]
    assert_rows_equal(table.read(warehouse), [])
    for batch in batches:
        with warehouse.release("batch") as release:
            table.upsert(
                release,
                spark.createDataFrame(batch, "K string, V int, REMOVED boolean"),
            )
    expected = [("a", None), ("b", 3), (None, 2)]
    assert_rows_equal(table.read(warehouse), expected)
    table.compact(warehouse, above=2)
    assert len(warehouse.folders("t")) == 3
    table.compact(warehouse, above=1)
    assert len(warehouse.folders("t")) == 1
    assert_rows_equal(table.read(warehouse), expected)


def test_compaction_merges_small_change_sets_without_rewriting_large_base(
    spark, warehouse
):
    table = KeyedTable("t", ("K",), "K long, V long")
    warehouse.replace(
        "t", spark.range(20_000).selectExpr("id AS K", "xxhash64(id) AS V")
    )
    base_folders = warehouse.folders("t")
    for change in [(0, 0, True), (1, 5, False), (1, 6, False)]:
        with warehouse.release("batch") as release:
            table.upsert(
                release,
                spark.createDataFrame([change], "K long, V long, REMOVED boolean"),
            )
    table.compact(warehouse, above=1)
    assert warehouse.folders("t")[:-1] == base_folders
    assert_rows_equal(table.read(warehouse).filter("K < 2"), [(1, 6)])
