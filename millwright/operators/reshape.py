"""Helpers for unioning DataFrames and reshaping them from wide to long format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning fact tables and grouping once replaces a full outer join of their aggregates: it takes one
    shuffle, null keys match each other, and there is no join fan-out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: str | bool) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def unpivot_measures(df: DataFrame, keys: Mapping[str, str | None]) -> DataFrame:
    """Unpivot all non-key columns into ``MEASURE_NAME`` and ``MEASURE_VALUE``, keeping null values.

    ``keys`` maps each output string column to its source key column, or to None for an all-null column.
    """
    measures = [name for name in df.columns if name not in keys.values()]
    key_columns = [
        (F.col(key) if key else F.lit(None)).cast("string").alias(name)
        for name, key in keys.items()
    ]
    wide_df = df.select(
        *key_columns, *[F.col(name).cast("double") for name in measures]
    )
    return wide_df.unpivot(list(keys), measures, "MEASURE_NAME", "MEASURE_VALUE")


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: Callable[[str], Column]
) -> DataFrame:
    """Aggregate multiple columns in one pass, returning one row per column with ``COLUMN_NAME`` and the measures."""
    profiles = [
        F.struct(
            F.lit(column).alias("COLUMN_NAME"),
            *[agg_fn(column).alias(name) for name, agg_fn in measures.items()],
        )
        for column in columns
    ]
    return df.agg(F.array(*profiles).alias("PROFILES")).select(F.inline("PROFILES"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
