"""Tests for CSV ingestion and export. The malformed inputs are synthetic."""

import csv
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.catalogue import QUERIES
from millwright.plans.exports import export_logs
from millwright.schemas import HEALTH, LOGS_BY_NAME
from millwright.sinks.csv import read_csv, write_csv
from millwright.sources.csv_files import CSV_FILES_TABLE
from tests.comparison import assert_rows_equal, table_to_tuples

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(HEALTH.sheet_columns)


def reference_parse_csv(content):
    """Parse CSV character by character, returning each record's fields, or None if its quoting is malformed."""
    text, records = content.removeprefix(BOM), []
    fields = [""]
    state = "start"
    is_malformed = False
    in_record = False
    for position, character in enumerate(text):
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif text.startswith("\r\n", position):
            continue
        elif character == "\n":
            records += [None if is_malformed else fields] * in_record
            fields = [""]
            state = "start"
            is_malformed = False
            in_record = False
            continue
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        else:
            fields[-1] += character
            state, is_malformed = "bare", is_malformed or state == "closed"
        in_record = True
    return records + [None if is_malformed or state == "quoted" else fields] * in_record


def reference_validate_file(log_name, content):
    """Return the file's validation status, valid records and invalid record count."""
    if log_name not in LOGS_BY_NAME:
        return "unknown_log", [], 0
    header, *records = reference_parse_csv(content) or [None]
    if header != LOGS_BY_NAME[log_name].sheet_columns:
        return "bad_header", [], 0
    valid_records = [
        fields for fields in records if fields and len(fields) == len(header)
    ]
    return "ok", valid_records, len(records) - len(valid_records)


def expected_validation_row(file_id, log_name, content):
    status, valid_records, invalid_count = reference_validate_file(log_name, content)
    return (
        file_id,
        log_name,
        status,
        len(valid_records),
        invalid_count,
        sum(fields.count("") for fields in valid_records),
    )


@pytest.fixture(scope="module")
def sample_files(sample):
    return table_to_tuples(
        pq.read_table(Path(sample) / f"{CSV_FILES_TABLE}.parquet").select(
            ["file_id", "log_name", "content"]
        )
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    edge_case_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        BOM,
        "\x85",
        "😀",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product(edge_case_chars, repeat=length)
    ]
    table = pa.table({"first": [*texts, "x" * 2_000_000], "last": [*texts, None]})
    df = spark.createDataFrame(table)
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), df.schema), table_to_tuples(table)
    )
