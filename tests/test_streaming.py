"""Tests that streaming jobs process every row exactly once, even after a crash."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millwright import files
from millwright.operators.cleaning import SchemaError
from millwright.sinks.warehouse import Release
from millwright.sources.logs import table_path
from millwright.streaming.feed import Feed
from millwright.streaming.replay import replay


@pytest.fixture
def feed(tmp_path, warehouse):
    return Feed(str(tmp_path / "arrivals"), warehouse)


def run_and_crash(job, feed, monkeypatch, after_publishing):
    original_publish = Release.publish

    def failing_publish(release):
        if after_publishing:
            original_publish(release)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", failing_publish)
        job(feed).awaitTermination()


def test_single_file_replay_is_split_across_partitions(spark, tmp_path, warehouse):
    archive_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", "timestamp_ntz'2024-01-01' AS RECEIVED_AT"
    )
    archive_df.write.parquet(table_path(str(tmp_path), "archive"))
    rows_per_partition = []

    def record_partition_sizes(batch_df, *_):
        rows_per_partition.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    def start_query(feed):
        return feed.start(
            "archive",
            feed.table("archive", {"ID": "bigint"}),
            "append",
            record_partition_sizes,
        )

    replay(start_query, str(tmp_path), ["archive"], warehouse, deliveries=1)
    assert sum(rows_per_partition) == 200_000 and max(rows_per_partition) < 200_000
