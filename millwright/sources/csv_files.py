"""Parse CSV files delivered by other sites, validating each file and record.

Spark's CSV source cannot report which file has an invalid header or count bad records without failing, so
files are parsed with regular expressions instead. Possessive quantifiers keep parsing linear in the file
size and allow fields of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.cleaning import cast_columns
from millwright.schemas import LogSpec
from millwright.sources.uploads import (
    FILE_COLUMNS,
    HIDDEN,
    OK,
    expected_columns,
    read_uploads,
    sort_by_destination,
)

CSV_FILES_TABLE = "log_csv_files"

# Only a quote at the start of a field is special, and only CRLF or LF outside quotes ends a record.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+{_UNQUOTED_FIELD}'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"){_UNQUOTED_FIELD})'
_RECORD = rf"(?:\A\x{{FEFF}})?+({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"


def read_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per CSV file from a source folder's upload table or a folder of ``.csv`` files."""
    return read_uploads(spark, source, CSV_FILES_TABLE, "csv", "string")


@dataclass(frozen=True)
class ParsedCsvFiles:
    """Parsed and validated CSV files, with one row per record or a single row for a file with no records."""

    records: DataFrame

    @classmethod
    def parse(cls, uploads_df: DataFrame) -> ParsedCsvFiles:
        """Split the uploaded files into records and validate them.

        A file is valid if its header matches its log's columns exactly and in order. A record is malformed if
        it has the wrong field count or a quoted field that does not end with its closing quote. A byte order
        mark and empty lines are ignored.
        """
        lines = F.array_remove(F.regexp_extract_all("CONTENT", F.lit(_RECORD), 1), "")
        split_df = uploads_df.withColumns(
            {"LINES": lines, "EXPECTED": expected_columns(F.col("LOG_NAME"))}
        )
        file_status = (
            F.when(F.isnull("EXPECTED"), "unknown_log")
            .when(F.isnull("CONTENT"), HIDDEN)
            .when(_fields(F.get("LINES", 0)) == F.col("EXPECTED"), OK)
            .otherwise("bad_header")
        )
        is_valid_file = F.col("VERDICT") == OK
        files_df = split_df.withColumn("VERDICT", file_status).select(
            *FILE_COLUMNS,
            "VERDICT",
            F.size("EXPECTED").alias("WIDTH"),
            F.when(~is_valid_file, F.col("CONTENT")).alias("CONTENT"),
            F.when(is_valid_file, F.slice("LINES", 2, F.size("LINES"))).alias("BODY"),
        )
        records_df = files_df.select(
            "*", F.posexplode_outer("BODY").alias("INDEX", "RECORD")
        )
        is_valid_record = (
            F.array_size("FIELDS").eqNullSafe(F.col("WIDTH")) & is_valid_file
        )
        validated_df = records_df.withColumn("FIELDS", _fields(F.col("RECORD"))).select(
            *FILE_COLUMNS,
            "VERDICT",
            "CONTENT",
            (F.col("INDEX") + 1).alias("RECORD_NO"),
            F.when(~is_valid_record, F.col("RECORD")).alias("BAD_RECORD"),
            F.when(is_valid_record, F.col("FIELDS")).alias("FIELDS"),
            F.when(
                is_valid_record, F.col("WIDTH") - F.size(F.array_remove("FIELDS", ""))
            ).alias("EMPTY_FIELDS"),
        )
        return cls(sort_by_destination(validated_df, usable=F.isnotnull("FIELDS")))

    def verdicts(self) -> DataFrame:
        """Return each file's validation status and its counts of valid records, bad records and empty fields."""
        return self.records.groupBy("FILE_ID", "LOG_NAME", "VERDICT").agg(
            F.count("EMPTY_FIELDS").alias("GOOD_ROWS"),
            F.count("BAD_RECORD").alias("BAD_ROWS"),
            F.zeroifnull(F.sum("EMPTY_FIELDS")).alias("EMPTY_FIELDS"),
        )

    def typed_rows(self, log: LogSpec) -> DataFrame:
        """Return the log's valid records cast to their declared types. Empty or unparseable fields become null."""
        field_exprs = [
            f"nullif(FIELDS[{index}], '') AS `{name}`"
            for index, name in enumerate(log.sheet_columns)
        ]
        raw_df = self.records.filter(F.col("DESTINATION") == log.name).selectExpr(
            "FILE_ID", *field_exprs
        )
        return cast_columns(raw_df, log.sheet)

    def refused_files(self) -> DataFrame:
        """Return rejected files (e.g. unknown log or invalid header) with their full content and status."""
        return (
            self._set_aside()
            .filter(F.col("VERDICT") != OK)
            .select(*FILE_COLUMNS, "VERDICT", "CONTENT")
        )

    def bad_records(self) -> DataFrame:
        """Return the raw text of each malformed record. ``RECORD_NO`` starts at 1 after the header."""
        return (
            self._set_aside()
            .filter(F.isnotnull("BAD_RECORD"))
            .select(*FILE_COLUMNS, "RECORD_NO", "BAD_RECORD")
        )

    def _set_aside(self) -> DataFrame:
        return self.records.filter(F.col("DESTINATION") == "quarantine")


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_VALID_FIELD}),"), 1
    )
    simple_split = F.when(~record.contains('"'), F.split(record, ","))
    return simple_split.when(
        record.rlike(_VALID_RECORD), F.transform(raw_fields, unquote)
    )
