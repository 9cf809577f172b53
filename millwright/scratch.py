"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millwright import files
from millwright.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path with a random name under the shared folder. Only a local session may leave that unset."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="millwright-")
        spark.sparkContext.setCheckpointDir(root)
    folder = files.join(root, f"{purpose}-{uuid4().hex}")
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    The result is computed once however often it is used, outlives any executor, and has a true size for
    the planner to choose joins by.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """When the block ends, remove the scratch folders that were made inside it, and nothing else.

    DataFrames are lazy, so write or collect the block's results before leaving it.
    """
    made: list[str] = []
    token = _scoped_folders.set(made)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in made:
            file_system, location = files.resolve_path(spark, folder)
            file_system.delete(location, True)


def keep_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For iterative operators: write the result to a scratch folder and remove those of the steps before it."""

    @wraps(operator)
    def run(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, operator.__name__)
        with temporary_scratch(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
