"""Tests for full refreshes, including auditing and failure handling."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwright.catalogue import QUERIES
from millwright.period import AS_OF
from millwright.reports.verification import run_reports
from millwright.sinks import catalog


def make_machine_rows(*machine_ids):
    return [{"MACHINE_ID": machine_id} for machine_id in machine_ids]


def list_parquet_files(warehouse, table_name):
    return set(Path(warehouse.root, table_name).rglob("*.parquet"))


def test_run_reports_does_not_leak_or_replace_temp_views(spark):
    spark.range(7).createTempView("mine")
    report_df = run_reports(
        {"mine": spark.range(3)},
        {"r": "SELECT id, '{;}' FROM mine ORDER BY id DESC; -- done"},
    )["r"]
    assert [tuple(row) for row in report_df.collect()] == [
        (2, "{;}"),
        (1, "{;}"),
        (0, "{;}"),
    ]
    assert spark.table("mine").count() == 7 and spark.catalog.dropTempView("mine")
    assert not [table.name for table in spark.catalog.listTables() if table.isTemporary]
