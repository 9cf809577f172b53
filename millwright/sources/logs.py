"""Readers for a source folder's raw tables, each stored as ``<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millwright import files
from millwright.functions.measures import checksum
from millwright.operators.cleaning import normalize_headers, require_columns
from millwright.schemas import RECEIVED_AT, WORKORDERS, LogSpec

UPDATES_TABLE = "workorder_updates"
CORRECTIONS_TABLE = "log_corrections"
ASSIGNMENTS_TABLE = "machine_line_assignments"


def log_columns(log: LogSpec) -> dict[str, str]:
    """Return a raw log's schema: every sheet column as a string, plus the arrival timestamp."""
    return {**dict.fromkeys(log.sheet_columns, "string"), RECEIVED_AT: "timestamp_ntz"}


UPDATE_COLUMNS = {
    "UPDATE_ID": "bigint",
    **log_columns(WORKORDERS),
    "WITHDRAWN": "boolean",
    "CHANGED_AT": "timestamp_ntz",
}
CORRECTION_COLUMNS = {
    "CORRECTION_ID": "bigint",
    **dict.fromkeys(("LOG_NAME", "ROW_ID", "COLUMN_NAME", "NEW_VALUE"), "string"),
    "CORRECTED_AT": "timestamp_ntz",
    RECEIVED_AT: "timestamp_ntz",
}
ASSIGNMENT_COLUMNS = {
    "MACHINE_ID": "string",
    "LINE_ID": "string",
    "VALID_FROM": "date",
    "VALID_TO": "date",
}


def table_path(source: str, name: str) -> str:
    return files.join(source, f"{name}.parquet")


def read_log(spark: SparkSession, source: str, log: LogSpec) -> DataFrame:
    """Read the raw rows of a log."""
    return read_with_schema(spark, table_path(source, log.raw_name), log_columns(log))


def read_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read work order change events. Each row holds the full state of the order after the change."""
    return read_with_schema(spark, table_path(source, UPDATES_TABLE), UPDATE_COLUMNS)


def read_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Read the corrections requested by log owners, one cell per row."""
    return read_with_schema(
        spark, table_path(source, CORRECTIONS_TABLE), CORRECTION_COLUMNS
    )


def read_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Read machine-to-line assignments. Validity dates are inclusive, and a null date means unbounded."""
    return read_with_schema(
        spark, table_path(source, ASSIGNMENTS_TABLE), ASSIGNMENT_COLUMNS
    )


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read and cast the declared columns of a Parquet table by normalized name. Fails if any is missing."""
    df = read_table(spark, path)
    require_columns(df.columns, schema, path)
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and normalize its column names."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return normalize_headers(spark.read.parquet(path))


def compute_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum that changes when a table file is added, removed or rewritten. Uses only file metadata."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.agg(checksum(["path", "length", "modificationTime"])).first()[0]
