"""Named SQL reports on the stored tables, including the five verification reports run for every load."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.reshape import (
    prepend_literal_columns,
    unpivot_measures,
    union_by_name,
)
from millwright.schemas import LOGS

_VALUE_COLUMN_BY_TYPE = {"bigint": "WHOLE_VALUE", "double": "ROUNDED_VALUE"}
_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n']*(?:\n|\Z))*\Z")


@dataclass(frozen=True)
class SqlReport:
    """A Spark SQL template with ``{table}`` placeholders, plus the key columns of its result."""

    label: str
    keys: tuple[str, ...]
    template: str

    @property
    def sql(self) -> str:
        """The SQL statement with each placeholder replaced by its table name."""
        return self.template.format(**{log.name: log.name for log in LOGS})

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the report against the given DataFrames."""
        return next(iter(tables.values())).sparkSession.sql(self.template, **tables)


def _round_two_decimals(expr: str) -> str:
    """Build SQL that rounds half-even to two decimals. Pre-rounding keeps summation order from affecting ties."""
    return f"bround(round({expr}, 8), 2)"


TABLE_ROW_COUNTS = SqlReport(
    "table_row_counts",
    ("table_name",),
    " UNION ALL ".join(
        f"SELECT '{log.name}' AS table_name, count(*) AS row_count FROM {{{log.name}}}"
        for log in LOGS
    ),
)

MACHINE_UPTIME = SqlReport(
    "machine_uptime",
    ("MACHINE_ID", "MACHINE_NAME"),
    f"""
    WITH hours AS (
        SELECT MACHINE_ID, MACHINE_NAME, sum(UPTIME_HOURS) AS up, sum(DOWNTIME_HOURS) AS down,
               count_if(STATUS = 'Down') AS DOWN_COUNT
        FROM {{machine_health}} GROUP BY ALL
    )
    SELECT MACHINE_ID, MACHINE_NAME, {_round_two_decimals("try_divide(up, up + down) * 100")} AS UPTIME_PCT, DOWN_COUNT
    FROM hours ORDER BY UPTIME_PCT NULLS FIRST, MACHINE_ID, MACHINE_NAME
    """,
)

LINE_EFFICIENCY = SqlReport(
    "line_efficiency",
    ("LINE_ID",),
    f"""
    SELECT LINE_ID, {_round_two_decimals("avg(EFFICIENCY_PCT)")} AS AVG_EFFICIENCY_PCT,
           {_round_two_decimals("avg(PASS_RATE_PCT)")} AS AVG_PASS_RATE_PCT, sum(UNITS_FAILED) AS TOTAL_FAILED
    FROM {{production_output}} GROUP BY ALL
    """,
)

WORKORDER_STATUS_COST = SqlReport(
    "workorder_status_cost",
    ("STATUS",),
    f"""
    SELECT STATUS, count(*) AS COUNT, {_round_two_decimals("sum(COST_USD)")} AS TOTAL_COST
    FROM {{maintenance_workorders}} GROUP BY ALL
    """,
)

DEFECTS_BY_TYPE_SEVERITY = SqlReport(
    "defects_by_type_severity",
    ("DEFECT_TYPE", "SEVERITY"),
    """
    SELECT DEFECT_TYPE, SEVERITY, count(*) AS DEFECT_COUNT, sum(UNITS_AFFECTED) AS UNITS_AFFECTED
    FROM {quality_defects} GROUP BY ALL
    """,
)

TOP_DEFECT_TYPES = SqlReport(
    "top_defect_types",
    DEFECTS_BY_TYPE_SEVERITY.keys,
    f"{DEFECTS_BY_TYPE_SEVERITY.template} ORDER BY DEFECT_COUNT DESC, DEFECT_TYPE, SEVERITY LIMIT 5",
)

VERIFICATION = (
    TABLE_ROW_COUNTS,
    MACHINE_UPTIME,
    LINE_EFFICIENCY,
    WORKORDER_STATUS_COST,
    TOP_DEFECT_TYPES,
)
VERIFICATION_REPORTS = {report.label: report.sql for report in VERIFICATION}


def run_reports(
    tables: Mapping[str, DataFrame], reports: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Run each SQL query and return the results by label. Tables are bound as CTEs, not registered in the session."""
    spark = next(iter(tables.values())).sparkSession

    def run_query(sql: str) -> DataFrame:
        referenced_tables = {
            name: df for name, df in tables.items() if name in sql.lower()
        } or tables
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        query = _TRAILING_SEMICOLON.sub("", sql).replace("{", "{{").replace("}", "}}")
        return spark.sql(f"WITH {ctes} ({query}\n)", **referenced_tables)

    return {label: run_query(sql) for label, sql in reports.items()}


def compute_verification_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the five verification reports and combine them into one table with one row per metric."""
    results = run_reports(tables, VERIFICATION_REPORTS)

    def unpivot_report(report: SqlReport) -> DataFrame:
        keys = dict(zip(("KEY_1", "KEY_2"), (*report.keys, None)))
        return prepend_literal_columns(
            unpivot_measures(results[report.label], keys), REPORT=report.label
        )

    return union_by_name(map(unpivot_report, VERIFICATION))


def unpivot_typed_metrics(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the five reports to one row per metric: counts in ``WHOLE_VALUE``, doubles in ``ROUNDED_VALUE``."""

    def unpivot_report(report: SqlReport) -> DataFrame:
        df = results[report.label]
        measures = [
            F.struct(
                F.lit(name).alias("MEASURE_NAME"),
                *[
                    (df[name] if value_type == dtype else F.lit(None))
                    .cast(value_type)
                    .alias(value_column)
                    for value_type, value_column in _VALUE_COLUMN_BY_TYPE.items()
                ],
            )
            for name, dtype in df.drop(*report.keys).dtypes
        ]
        keys = [*map(F.col, report.keys), F.lit(None).cast("string")]
        unpivoted = df.select(
            keys[0].alias("KEY_1"), keys[1].alias("KEY_2"), F.inline(F.array(*measures))
        )
        return prepend_literal_columns(unpivoted, REPORT=report.label)

    return union_by_name(map(unpivot_report, VERIFICATION))
