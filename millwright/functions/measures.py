"""Aggregate expressions shared across reports."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.numbers import percent


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def availability_pct(uptime: Column, downtime: Column) -> Column:
    """Return uptime as a percentage of total hours, given pre-aggregated uptime and downtime."""
    return percent(uptime, uptime + downtime)


def uptime_pct() -> Column:
    """Return the uptime percentage of a group of health rows as a ratio of sums, each ignoring nulls independently."""
    return availability_pct(F.sum("UPTIME_HOURS"), F.sum("DOWNTIME_HOURS"))


def count_status(*statuses: str) -> Column:
    """Count the rows with any of the given statuses."""
    return F.count_if(F.col("STATUS").isin(*statuses))


def failure_rate_pct() -> Column:
    """Return failed units as a percentage of units produced for a group of production rows."""
    return percent(F.sum("UNITS_FAILED"), F.sum("UNITS_PRODUCED"))


def null_count(column: str) -> Column:
    return F.count("*") - F.count(column)


def count_nulls(columns: Sequence[str]) -> Column:
    """Return the total null count across the given columns."""
    return F.count("*") * len(columns) - reduce(operator.add, map(F.count, columns))


def checksum(columns: Sequence[str]) -> Column:
    """Compute a short, order-independent checksum of a group's rows. Duplicate rows affect the result."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    return F.substring(
        F.sha2(F.concat_ws(":", F.count("*"), F.sum(row_hash)), 256), 1, 20
    )
