"""Read raw tables as streams and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright import files
from millwright.operators.cleaning import (
    add_pushdown_barrier,
    nullify_sentinels,
    require_columns,
    row_digest,
)
from millwright.plans.cleaning import prepare_log
from millwright.schemas import LogSpec
from millwright.scratch import temporary_scratch
from millwright.session import SHUFFLE_PARTITIONS
from millwright.sinks.warehouse import SingleWriterWarehouse, Warehouse
from millwright.sources.logs import log_columns, table_path

# State grows with the number of rows seen, so store it off-heap unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchStep = Callable[[DataFrame, Warehouse, str], None]

_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source, with one folder of incoming Parquet files per table, and its target warehouse.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it processes the
    available data and exits, to be rerun by a scheduler. Checkpoints are stored inside the warehouse.
    ``state_partitions`` is fixed on a job's first run and defaults to the session's shuffle partitions.
    """

    source: str
    warehouse: Warehouse
    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3
    state_partitions: int | None = None

    def table(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        """Read a raw table as a stream with the declared schema. Fails if existing files are missing a column."""
        spark = self.warehouse.spark
        folder = table_path(self.source, name)
        if not files.is_folder(spark, folder):
            raise NotADirectoryError(
                f"{folder} must be a folder that new Parquet files arrive in"
            )
        if files.has_data_files(spark, folder):
            require_columns(
                [header.upper() for header in spark.read.parquet(folder).columns],
                schema,
                folder,
            )
        reader = spark.readStream.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.schema(
            ", ".join(f"{column} {dtype}" for column, dtype in schema.items())
        ).parquet(folder)

    def raw_rows(self, log: LogSpec) -> DataFrame:
        return self.table(log.raw_name, log_columns(log))

    def stored_rows(self, log: LogSpec) -> DataFrame:
        """Stream the log's cleaned rows without deduplicating. Duplicates have the same ``ROW_DIGEST``."""
        cleaned_df = prepare_log(self.raw_rows(log).select(log.sheet_columns), log)
        return nullify_sentinels(
            add_pushdown_barrier(cleaned_df).withColumn(
                "ROW_DIGEST", row_digest(log.sheet_columns)
            )
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: BatchStep,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch_df, warehouse, label)`` for each micro-batch.

        The callback must publish a release with the given label.
        """
        spark = self.warehouse.spark
        warehouse = SingleWriterWarehouse(self.warehouse)
        published_labels = warehouse.at_start.labels()

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            label = f"{name}-batch-{batch_id}"
            if label in published_labels:
                # Already published before a restart. Spark must still execute the batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_scratch(spark):
                process_batch(batch_df, warehouse, label)

        settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
        )
        with _STREAM_START_LOCK, _override_session_settings(spark, settings):
            return writer.start(
                checkpointLocation=files.join(self.warehouse.root, "_streams", name)
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``ROW_DIGEST``. The state store holds only a digest for each distinct row.

    Spark does not combine duplicates before a streaming shuffle, so a heavily duplicated row would overload
    one task. To limit this skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["ROW_DIGEST"].unique(), batch["ROW_DIGEST"])
            )

    return (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        .dropDuplicates(["ROW_DIGEST"])
        .drop("ROW_DIGEST")
    )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they are safe to restore."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
