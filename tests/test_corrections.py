"""Tests for cell-level corrections and diffs between table snapshots."""

from datetime import date

from millwright.catalogue import QUERIES
from millwright.period import AS_OF
from millwright.plans.changes import compare_tables
from millwright.plans.corrections import CorrectionStore
from millwright.schemas import HEALTH
from tests.builders import make_reporting_df
from tests.comparison import assert_rows_equal


def test_counts_each_duplicate_row_as_a_change(spark, warehouse):
    march_row = {"LOG_ID": "1", "DATE": date(2024, 3, 31)}
    april_row = {"LOG_ID": "1", "DATE": date(2024, 4, 1)}
    unchanged_row = {"LOG_ID": "same"}
    removed_row = march_row | {"LOG_ID": "gone"}
    null_key_row = {"NOTES": "x"}
    old_df = make_reporting_df(
        spark, HEALTH, march_row, april_row, unchanged_row, removed_row
    )
    new_df = make_reporting_df(
        spark,
        HEALTH,
        march_row,
        april_row,
        april_row,
        april_row,
        unchanged_row,
        null_key_row,
    )
    changes_df = compare_tables(
        {HEALTH: old_df}, {HEALTH: new_df}, date(2024, 4, 1), warehouse
    ).drop("TABLE_NAME")
    expected = [
        ("1", "changed", 2, 4, 2, 0, False),
        ("gone", "removed", 1, 0, 0, 1, True),
        (None, "added", 0, 1, 1, 0, False),
    ]
    assert_rows_equal(changes_df, expected)
    assert warehouse.read("machine_health_added").schema == HEALTH.schema
    assert_rows_equal(
        warehouse.read("machine_health_added").select("LOG_ID"),
        [("1",), ("1",), (None,)],
    )
    assert_rows_equal(
        warehouse.read("machine_health_removed").select("LOG_ID"), [("gone",)]
    )
