"""Star schema of four fact tables with conformed dimensions, so one BI slicer can filter several dashboards.

Surrogate keys are derived from dimension values. They are therefore stable across releases, and fact rows get
their foreign keys without a join, so skew on a machine or line does not affect key assignment.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS, LogSpec
from millwright.scratch import materialize, temporary_scratch
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse

DATE = "DATE"
DIMENSIONS = (DATE, "SHIFT", "MACHINE_ID", "LINE_ID", "PRODUCT_TYPE", "OPERATOR_ID")
NULL_MEMBER_KEY = 0
USAGE_TABLE = "dimension_usage"
FACT_COUNT_COLUMNS = {
    HEALTH: "HEALTH_ROWS",
    PRODUCTION: "PRODUCTION_ROWS",
    WORKORDERS: "WORKORDER_ROWS",
    DEFECTS: "DEFECT_ROWS",
}

_DAYS_PER_CHUNK = 1000


def publish_star_schema(
    tables: Mapping[LogSpec, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Publish ``dim_<dimension>`` and ``fact_<log>`` in a single release and return fact row counts per member.

    Every dimension has a null member, and the date dimension has no gaps. Nothing is published unless every
    foreign key in the written facts matches exactly one written dimension row. This referential integrity check
    also detects hash collisions.
    """
    spark = warehouse.spark
    with temporary_scratch(spark), warehouse.release("star-schema") as release:
        materialized = dict(
            zip(
                tables,
                run_concurrently(
                    spark, [partial(materialize, df, "facts") for df in tables.values()]
                ),
            )
        )
        facts = {
            f"fact_{log.name}": _build_fact_table(df, log)
            for log, df in materialized.items()
        }
        dimensions = {
            f"dim_{name.lower()}": _build_dimension_table(name, materialized)
            for name in DIMENSIONS
        }
        written_tables = release.replace_all(facts | dimensions)
        written_dimensions = {
            name: written_tables[table] for name, table in zip(DIMENSIONS, dimensions)
        }
        return release.replace(
            USAGE_TABLE,
            _count_dimension_usage(
                written_dimensions,
                {log: written_tables[table] for log, table in zip(materialized, facts)},
            ),
        )


def _get_dimension_columns(log: LogSpec) -> dict[str, str]:
    """Map each of the log's dimensions to its source column."""
    return {DATE: log.date_column} | {
        name: name for name in DIMENSIONS[1:] if name in log.columns
    }


def _surrogate_key(dimension: str, column: str) -> Column:
    """Build the surrogate key: yyyymmdd for dates, a hash for strings and ``NULL_MEMBER_KEY`` for nulls."""
    date_key = F.year(column) * 10_000 + F.month(column) * 100 + F.day(column)
    key = date_key.cast("bigint") if dimension == DATE else F.xxhash64(column)
    return (
        F.when(F.isnull(column), NULL_MEMBER_KEY)
        .otherwise(key)
        .alias(f"{dimension}_KEY")
    )


def _build_fact_table(df: DataFrame, log: LogSpec) -> DataFrame:
    columns = _get_dimension_columns(log)
    return df.select(*map(_surrogate_key, columns, columns.values()), "*").drop(
        *columns.values()
    )


def _build_dimension_table(name: str, tables: Mapping[LogSpec, DataFrame]) -> DataFrame:
    values_df = union_by_name(
        df.select(_get_dimension_columns(log)[name]).toDF(name)
        for log, df in tables.items()
        if name in _get_dimension_columns(log)
    )
    members_df = (
        _build_date_spine(values_df) if name == DATE else values_df.dropna().distinct()
    )
    null_member_df = values_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(None)
    )
    return members_df.union(null_member_df).select(_surrogate_key(name, name), name)


def _build_date_spine(dates_df: DataFrame) -> DataFrame:
    """Generate every date from the earliest to the latest.

    Dates are generated in chunks because a mistyped year can make the range span thousands of years.
    """
    bounds_df = dates_df.agg(
        F.unix_date(F.min(DATE)).alias("FIRST"), F.unix_date(F.max(DATE)).alias("LAST")
    )
    chunks_df = bounds_df.select(
        F.explode(F.sequence("FIRST", "LAST", F.lit(_DAYS_PER_CHUNK))).alias("FIRST"),
        "LAST",
    )
    epoch_days = F.sequence(
        "FIRST", F.least("LAST", F.col("FIRST") + _DAYS_PER_CHUNK - 1)
    )
    return chunks_df.select(F.explode(epoch_days).alias("DAY")).select(
        F.date_from_unix_date("DAY").alias(DATE)
    )


def _count_dimension_usage(
    dimensions: Mapping[str, DataFrame], facts: Mapping[LogSpec, DataFrame]
) -> DataFrame:
    """Count fact rows per dimension member by aggregating the union of members and foreign key counts.

    Evaluating the result raises an error unless every key matches exactly one member.
    """

    def select_members(name: str, df: DataFrame) -> DataFrame:
        members_df = df.select(
            F.col(f"{name}_KEY").alias("MEMBER_KEY"),
            F.col(name).cast("string").alias("MEMBER"),
        )
        return prepend_literal_columns(members_df, DIMENSION=name, IS_MEMBER=True)

    def count_references(log: LogSpec, df: DataFrame) -> DataFrame:
        foreign_keys_df = df.select(
            *[F.col(f"{name}_KEY").alias(name) for name in _get_dimension_columns(log)]
        )
        by_member = foreign_keys_df.unpivot(
            [], None, "DIMENSION", "MEMBER_KEY"
        ).groupBy("DIMENSION", "MEMBER_KEY")
        return by_member.agg(F.count("*").alias(FACT_COUNT_COLUMNS[log]))

    combined_df = union_by_name(
        [
            *map(select_members, dimensions, dimensions.values()),
            *map(count_references, facts, facts.values()),
        ]
    )
    integrity_error = F.raise_error(
        F.format_string(
            "Key %d of %s has not exactly one member", "MEMBER_KEY", "DIMENSION"
        )
    )
    usage_df = combined_df.groupBy("DIMENSION", "MEMBER_KEY").agg(
        F.when(F.count("IS_MEMBER") == 1, F.max("MEMBER"))
        .otherwise(integrity_error)
        .alias("MEMBER"),
        *[
            F.zeroifnull(F.sum(FACT_COUNT_COLUMNS[log])).alias(FACT_COUNT_COLUMNS[log])
            for log in facts
        ],
    )
    return usage_df.select(
        "DIMENSION", "MEMBER", "MEMBER_KEY", *[FACT_COUNT_COLUMNS[log] for log in facts]
    )
