"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from millwright.catalogue import QUERIES
from millwright.cli import main
from millwright.schemas import LOGS
from millwright.session import SHUFFLE_PARTITIONS, tune_shuffle_partitions
from millwright.sinks.database import embedded_database
from tests.builders import make_workbook


def test_refresh_and_export_read_one_workbook_per_log(spark, warehouse, tmp_path):
    (tmp_path / "raw").mkdir()
    for log in LOGS:
        (tmp_path / "raw" / f"{log.raw_name}.xlsx").write_bytes(
            make_workbook(log.sheet_columns, ["1"] * len(log.sheet))
        )
    assert main(["refresh", str(tmp_path / "raw"), warehouse.root, "--workbooks"]) == 0
    assert (
        main(["export", str(tmp_path / "raw"), str(tmp_path / "csv"), "--workbooks"])
        == 0
    )
    for log in LOGS:
        assert warehouse.read(log.name).count() == 1
        assert (
            spark.read.csv(str(tmp_path / "csv" / log.name), header=True).count() == 1
        )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, configure):
    configure({SHUFFLE_PARTITIONS: "8"})
    tune_shuffle_partitions(spark, 1024**4)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"
    spark.conf.unset(SHUFFLE_PARTITIONS)
    tune_shuffle_partitions(spark, 1024**4)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "32768"


def test_expected_failures_print_error_and_exit_nonzero(
    spark, tiny_sample, warehouse, capsys
):
    assert main(["row-counts", warehouse.root]) == 1
    assert main(["load-database", tiny_sample, warehouse.root]) == 1
    stderr = capsys.readouterr().err
    assert (
        "no published table machine_health" in stderr
        and "spark.millwright.jdbc.url" in stderr
    )


def test_invalid_source_path_fails_without_publishing(
    spark, tiny_sample, warehouse, tmp_path
):
    assert main(["refresh", str(tmp_path), warehouse.root]) == 1
    assert main(["refresh", str(tmp_path), warehouse.root, "--workbooks"]) == 1
    assert main(["stream", "machine-state", tiny_sample, warehouse.root]) == 1
    assert not warehouse.releases()


def test_load_database_reads_connection_settings_from_file(
    spark, tiny_sample, warehouse, tmp_path
):
    with embedded_database(spark) as database:
        (tmp_path / "plant.json").write_text(
            json.dumps({"url": database.url, **database.options})
        )
        assert (
            main(
                [
                    "load-database",
                    tiny_sample,
                    warehouse.root,
                    "--connection",
                    str(tmp_path / "plant.json"),
                ]
            )
            == 0
        )
        assert all(spark.read.jdbc(database.url, log.name).count() > 0 for log in LOGS)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
