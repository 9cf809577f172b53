"""Replay archived tables through a streaming job to inspect its output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from millwright import files
from millwright.scratch import new_scratch_path, temporary_scratch
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse
from millwright.sources.deliveries import split_by_arrival
from millwright.sources.logs import read_table, table_path
from millwright.streaming.feed import Feed

# Bounds on input bytes per state partition; each partition has its own state store to open and commit.
MIN_STATE_BYTES = 1024**2
MAX_STATE_BYTES = 1024**3
# A delivery's rows are contiguous in the archive, so few tasks write them. Small files let all cores clean them.
ROWS_PER_FILE = 50_000


def replay(
    job: Callable[[Feed], StreamingQuery],
    source: str,
    tables: Sequence[str],
    warehouse: Warehouse,
    deliveries: int = 3,
    max_batch_bytes: int = Feed.max_batch_bytes,
) -> None:
    """Copy a source folder's raw tables to a scratch folder, unchanged and in arrival order, and run ``job`` on them.

    The job processes each delivery in batches of at most ``max_batch_bytes``, stops, and resumes for the next,
    as it would under a scheduler.
    """
    spark = warehouse.spark
    source_paths = [table_path(source, name) for name in tables]
    max_table_bytes = max(files.get_size_bytes(spark, path) for path in source_paths)
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, max_table_bytes // MIN_STATE_BYTES),
        max_table_bytes // MAX_STATE_BYTES,
        1,
    )
    with temporary_scratch(spark):
        staging_dir = new_scratch_path(spark, "replay")
        feed = Feed(
            staging_dir,
            warehouse,
            max_batch_bytes=max_batch_bytes,
            state_partitions=num_partitions,
        )
        staging_paths = [table_path(staging_dir, name) for name in tables]
        for delivery_dfs in zip(
            *[
                split_by_arrival(read_table(spark, path), deliveries)
                for path in source_paths
            ]
        ):
            writers = [
                df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE)
                for df in delivery_dfs
            ]
            run_concurrently(
                spark,
                [
                    partial(writer.parquet, path)
                    for writer, path in zip(writers, staging_paths)
                ],
            )
            job(feed).awaitTermination()
