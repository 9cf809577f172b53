"""Register warehouse tables in the Spark catalog for SQL clients and BI tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright import files


def create_or_replace_view(
    spark: SparkSession, root: str, database: str, table: str, folders: Sequence[str]
) -> DataFrame:
    """Define ``database.table`` as a view over Parquet folders, creating the database under ``root`` if needed.

    Using a view avoids copying data and ensures clients never see a missing or partially replaced table.
    Returns the view as read through the catalog.
    """
    location = (
        files.join(files.qualify_path(spark, root), "_catalog")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION '{location}'"
    )
    query = " UNION ALL ".join(
        f"SELECT * FROM parquet.{_quoted(files.qualify_path(spark, path))}"
        for path in folders
    )
    view_name = f"{_quoted(database)}.{_quoted(table)}"
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return spark.table(view_name)


def has_database(spark: SparkSession, database: str) -> bool:
    return spark.catalog.databaseExists(_quoted(database))


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
