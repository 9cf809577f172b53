"""CSV exports for dashboards: UTF-8 with a header, ISO dates, nulls as empty fields and doubled quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark escapes quotes with a backslash, trims values and rewrites embedded line breaks.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder. All values are preserved, except that empty strings become null."""
    writer = df.write.options(
        **DIALECT, emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv``. Fails if a header or value does not match the schema."""
    reader = spark.read.options(**DIALECT, recursiveFileLookup=True)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one file in the folder."""
    return spark.read.options(**DIALECT).csv(path).columns
