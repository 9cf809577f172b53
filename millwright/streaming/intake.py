"""Streaming ingestion of uploaded workbooks into the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.plans.intake import landing_tables
from millwright.schemas import LOGS
from millwright.scratch import materialize
from millwright.sinks.warehouse import Warehouse
from millwright.sources.uploads import OK, upload_columns
from millwright.sources.workbooks import WORKBOOKS_TABLE, Workbooks
from millwright.streaming.feed import Feed

# One row per batch and distinct file. VERDICT is null if an earlier batch already processed the file.
LEDGER_TABLE = "workbook_ledger"
LEDGER_SCHEMA = (
    "LOG_NAME string, DIGEST string, FILE_ID bigint, UPLOADS bigint, VERDICT string"
)
FILE_DEDUP_KEYS = ["LOG_NAME", "DIGEST"]


def workbook_intake(feed: Feed) -> StreamingQuery:
    """Append the rows of each new workbook to its log's raw landing table, and quarantine rejected files.

    Uploads are deduplicated by log and content hash, so each distinct file is parsed and ingested only once.
    """

    def ingest_batch(uploads_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        by_file = uploads_df.withColumn("DIGEST", F.sha2("CONTENT", 256)).groupBy(
            FILE_DEDUP_KEYS
        )
        files_df = materialize(
            by_file.agg(
                F.min("FILE_ID").alias("FILE_ID"), F.count("*").alias("UPLOADS")
            ),
            "files",
        )
        new_files_df = files_df.join(
            warehouse.read_or_empty(LEDGER_TABLE, LEDGER_SCHEMA),
            FILE_DEDUP_KEYS,
            "left_anti",
        )
        workbooks = Workbooks.parse(
            uploads_df.join(new_files_df, "FILE_ID", "left_semi")
        )
        ledger_df = files_df.join(
            workbooks.verdicts().select("FILE_ID", "VERDICT"), "FILE_ID", "left"
        )
        with warehouse.release(label) as release:
            release.append_all(landing_tables(workbooks) | {LEDGER_TABLE: ledger_df})
        for table in release.written:
            warehouse.fold(table)

    return feed.start(
        "workbook_intake",
        feed.table(WORKBOOKS_TABLE, upload_columns("binary")),
        "append",
        ingest_batch,
    )


def summarize_intake(warehouse: Warehouse) -> DataFrame:
    """Return upload counts by outcome and the landing table row count for each upload folder."""
    by_log = warehouse.read_or_empty(LEDGER_TABLE, LEDGER_SCHEMA).groupBy("LOG_NAME")
    upload_counts_df = by_log.agg(
        F.sum("UPLOADS").alias("UPLOADS"),
        F.count_if(F.col("VERDICT") == OK).alias("FILES_LANDED"),
        F.count_if(F.col("VERDICT") != OK).alias("FILES_REFUSED"),
        (F.sum("UPLOADS") - F.count("VERDICT")).alias("REPEAT_UPLOADS"),
    )
    landed_df = union_by_name(
        prepend_literal_columns(
            warehouse.read_or_empty(log.raw_name, "ROW_NO int"), LOG_NAME=log.name
        )
        for log in LOGS
    )
    row_counts_df = landed_df.groupBy("LOG_NAME").agg(F.count("*").alias("ROWS_LANDED"))
    return upload_counts_df.join(row_counts_df, "LOG_NAME", "left").fillna(
        0, ["ROWS_LANDED"]
    )
