"""Shared DataFrame helpers for document columns, join keys and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import files
from millwright.scratch import new_scratch_path, temporary_scratch

DOCUMENT_KEY = "struct<doc_id: long, variant: int>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FRACTION_STEPS = 2**53


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(source, f"{name}.parquet"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def document_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same ID."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(F.col("text").cast("string")).alias("variant"),
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_FRACTION_STEPS)) / _FRACTION_STEPS


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so that it survives executor loss."""
    return _write_and_release_shuffle(df, new_scratch_path(df.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the job's result and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        return _write_and_release_shuffle(job(), path)


def _write_and_release_shuffle(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, eagerly deleting its now unneeded shuffle files to free disk space."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
