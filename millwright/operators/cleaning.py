"""Individual cleaning steps that can be chained with ``DataFrame.transform``."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.numbers import parse_double, parse_int
from millwright.functions.text import (
    sentinel_to_null,
    standard_label,
    normalize_column_name,
)
from millwright.schemas import DATE, DOUBLE, INT, TEXT, Field
from millwright.session import estimate_partition_count

PARSERS = {DATE: parse_date, INT: parse_int, DOUBLE: parse_double}


class SchemaError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raises ``SchemaError`` if a resulting name is empty or duplicated."""
    names = [normalize_column_name(header) for header in df.columns]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise SchemaError(
            f"Headers give empty or clashing column names: {invalid_headers}"
        )
    return df.toDF(*names)


def require_columns(
    available: Collection[str], required: Iterable[str], table: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def cast_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Cast string columns to their declared types. Unparseable values become null; no rows are dropped."""
    to_cast = [field for field in fields if field.type != TEXT]
    return df.withColumns(
        {
            field.name: _get_cached_expression(PARSERS[field.type], field.name)
            for field in to_cast
        }
    )


def drop_invalid_rows(df: DataFrame, is_invalid: Column) -> DataFrame:
    """Drop rows where ``is_invalid`` is true. Rows where it is null are kept."""
    return df.filter(~F.coalesce(is_invalid, F.lit(False)))


def impute_when(
    df: DataFrame, column: str, value: float, condition: Column
) -> DataFrame:
    """Fill nulls in ``column`` with ``value`` for rows that match ``condition``."""
    return df.withColumn(column, F.coalesce(column, F.when(condition, value)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls with per-column defaults, leaving blank strings unchanged."""
    return df.fillna(dict(defaults))


def standardize_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and title-case the given columns, skipping any that are missing."""
    return df.withColumns(
        {
            name: _get_cached_expression(standard_label, name)
            for name in columns
            if name in df.columns
        }
    )


def nullify_sentinels(df: DataFrame) -> DataFrame:
    """Replace sentinel strings and NaN with null in all string and double columns."""
    nullifiers = {TEXT: sentinel_to_null, DOUBLE: _nan_to_null}
    fields = [field for field in df.schema if field.dataType in nullifiers]
    return df.withColumns(
        {
            field.name: _get_cached_expression(nullifiers[field.dataType], field.name)
            for field in fields
        }
    )


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that each column is evaluated exactly once. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse and
    title-case a column again for every predicate on it. Filters cannot be pushed past the generator, but still
    run before any later shuffle. The generator also starts a new codegen method, which keeps long expression
    chains below the JVM's method size limit for JIT compilation.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack each row into a single struct column, ``ROW``.

    Spark hashes and compares the struct as one block of bytes, about a sixth faster than column by column.
    Packing uses a generator, so it also has the effect of ``add_pushdown_barrier``.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("ROW"))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns with null-safe equality.

    Most log rows are distinct, so map-side aggregation would hold a whole input split in memory for little
    gain. Rows are instead deduplicated after a single shuffle whose partition count scales with the input.
    All duplicates of a row go to the same task, but only use the memory of one row.
    """
    return (
        pack_rows(df)
        .repartition(estimate_partition_count(df), "ROW")
        .distinct()
        .select("ROW.*")
    )


def deduplicate_and_nullify_sentinels(df: DataFrame) -> DataFrame:
    """Equivalent to ``deduplicate_rows`` then ``nullify_sentinels``, but partitioned by the output values.

    Grouping the result by all columns needs no further shuffle. The original sentinel values are carried in a
    temporary column so that rows differing only in their sentinels are not treated as duplicates.
    """
    nullified_df = nullify_sentinels(pack_rows(df).select("ROW.*", "ROW"))
    sentinels = F.struct(
        *[F.when(F.isnull(name), F.col("ROW")[name]).alias(name) for name in df.columns]
    )
    with_sentinels = add_pushdown_barrier(nullified_df).select(
        *df.columns, sentinels.alias("NULLIFIED")
    )
    return (
        with_sentinels.repartition(estimate_partition_count(df), *df.columns)
        .distinct()
        .drop("NULLIFIED")
    )


def deduplicate_with_aggregates(
    df: DataFrame, columns: Iterable[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``columns`` as in ``deduplicate_rows``, computing aggregates over each group of duplicates."""
    grouped = (
        df.withColumn("ROW", F.struct(*columns))
        .repartition(estimate_partition_count(df), "ROW")
        .groupBy("ROW")
    )
    return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()]).select(
        "ROW.*", *aggregates
    )


def row_digest(columns: Iterable[str]) -> Column:
    """Return a SHA-256 row hash, used to identify duplicate rows without storing their long strings."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )


def _nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


@cache
def _get_cached_expression(step: Callable[[Column], Column], column: str) -> Column:
    """Build each expression once per process, since expressions are immutable and take many JVM calls to build."""
    return step(F.col(column))
