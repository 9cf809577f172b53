"""Report entry points. ``source`` is a refreshed warehouse, a CSV export or a directory of raw logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.ordering import add_running_totals
from millwright.period import AS_OF, FIRST_DAY, LAST_DAY
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.reports import (
    estimates,
    lines,
    machines,
    maintenance,
    narrative,
    production,
    verification,
)
from millwright.schemas import DEFECTS, HEALTH, LOGS, PRODUCTION, WORKORDERS, LogSpec
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import read_assignments

MONTHLY_COSTS_SQL = """
    SELECT MONTH, sum(MAINTENANCE_COST) AS MAINTENANCE_COST, sum(DEFECT_COST) AS DEFECT_COST
    FROM (
        SELECT trunc(REPORTED_DATE, 'month') AS MONTH, COST_USD AS MAINTENANCE_COST, NULL AS DEFECT_COST
        FROM maintenance_workorders
        UNION ALL
        SELECT trunc(DATE, 'month'), NULL, COST_USD FROM quality_defects
    )
    GROUP BY MONTH
"""


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each reporting table for load verification."""
    return verification.TABLE_ROW_COUNTS.over(
        **_read_tables_by_name(spark, source, *LOGS)
    )


def machine_uptime(spark: SparkSession, source: str) -> DataFrame:
    """Return uptime percentage and breakdown count per machine, lowest uptime first."""
    return verification.MACHINE_UPTIME.over(
        **_read_tables_by_name(spark, source, HEALTH)
    )


def machines_worst_first(spark: SparkSession, source: str) -> DataFrame:
    """Rank machines by ascending uptime, with a running total of breakdowns."""
    uptime = machine_uptime(spark, source)
    ranked = add_running_totals(
        uptime, ["UPTIME_PCT", "MACHINE_ID", "MACHINE_NAME"], "DOWN_COUNT"
    )
    running_down_count = F.col("RUNNING_TOTAL").alias("DOWN_COUNT_SO_FAR")
    return ranked.select("POSITION", *uptime.columns, running_down_count).orderBy(
        "POSITION"
    )


def line_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Return mean efficiency, mean pass rate and total failed units per line."""
    return verification.LINE_EFFICIENCY.over(
        **_read_tables_by_name(spark, source, PRODUCTION)
    )


def workorder_status_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return work order count and total cost per status."""
    return verification.WORKORDER_STATUS_COST.over(
        **_read_tables_by_name(spark, source, WORKORDERS)
    )


def defects_by_type_severity(spark: SparkSession, source: str) -> DataFrame:
    """Return incident count and affected units per defect type and severity."""
    return verification.DEFECTS_BY_TYPE_SEVERITY.over(
        **_read_tables_by_name(spark, source, DEFECTS)
    )


def top_defect_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most frequent combinations of defect type and severity."""
    return verification.TOP_DEFECT_TYPES.over(
        **_read_tables_by_name(spark, source, DEFECTS)
    )


def verification_reports(spark: SparkSession, source: str) -> DataFrame:
    """Return the metrics from all five verification reports in one table."""
    return verification.compute_verification_metrics(
        _read_tables_by_name(spark, source, *LOGS)
    )


def sql_report(
    spark: SparkSession,
    source: str,
    sql: str = MONTHLY_COSTS_SQL,
    as_of: date | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the four tables. Defaults to monthly maintenance and defect costs."""
    return verification.run_reports(
        _read_tables_by_name(spark, source, *LOGS, as_of=as_of), {"report": sql}
    )["report"]


def defects_vs_uptime(spark: SparkSession, source: str) -> DataFrame:
    """Return defect count and uptime per machine."""
    return machines.defects_vs_uptime(
        *read_reporting_tables(spark, source, HEALTH, DEFECTS)
    )


def uptime_defect_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly correlation between machine uptime and defect count."""
    return machines.uptime_defect_correlation(
        *read_reporting_tables(spark, source, HEALTH, DEFECTS)
    )


def machine_directory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a machine directory consolidated from three logs, flagging conflicts and missing data."""
    directory = machines.build_machine_directory(
        *read_reporting_tables(spark, source, HEALTH, WORKORDERS, DEFECTS)
    )
    return Warehouse.at(spark, target).replace("machine_directory", directory)


def machine_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return uptime, maintenance cost and defect cost per machine and month."""
    return machines.build_machine_scorecard(
        *read_reporting_tables(spark, source, HEALTH, WORKORDERS, DEFECTS)
    )


def downtime_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each run of consecutive days on which a machine was down."""
    return machines.downtime_episodes(read_reporting_table(spark, source, HEALTH))


def top_error_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each machine's three most frequent error codes and their associated downtime."""
    return machines.top_error_codes(read_reporting_table(spark, source, HEALTH))


def status_long_run_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return the stationary distribution of each machine's daily status."""
    return machines.status_long_run_shares(read_reporting_table(spark, source, HEALTH))


def defects_vs_output(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile defect incidents with production records by date, shift, line and product."""
    return production.defects_vs_output(
        *read_reporting_tables(spark, source, PRODUCTION, DEFECTS)
    )


def rolling_failure_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compare each line's rolling seven-day failure rate with that of the preceding seven days."""
    return production.rolling_failure_rate(
        read_reporting_table(spark, source, PRODUCTION)
    )


def failure_control_chart(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's daily failure rate, flagging days above the control limit."""
    return production.failure_control_chart(
        read_reporting_table(spark, source, PRODUCTION)
    )


def shift_oee(spark: SparkSession, source: str) -> DataFrame:
    """Return overall equipment effectiveness per date and shift, compared with the 85% target."""
    return production.shift_oee(
        *read_reporting_tables(spark, source, HEALTH, PRODUCTION)
    )


def line_oee(
    spark: SparkSession, source: str, assignments: str | None = None
) -> DataFrame:
    """Return overall equipment effectiveness per line, using point-in-time machine assignments.

    ``assignments`` is the source directory containing the machine-to-line assignments. Defaults to ``source``.
    """
    tables = read_reporting_tables(spark, source, HEALTH, PRODUCTION)
    return lines.line_oee(*tables, read_assignments(spark, assignments or source))


def lost_output_by_machine(
    spark: SparkSession, source: str, assignments: str | None = None
) -> DataFrame:
    """Allocate each line's shortfall against plan to the machines that had downtime in those shifts."""
    tables = read_reporting_tables(spark, source, HEALTH, PRODUCTION)
    return lines.allocate_lost_output(
        *tables, read_assignments(spark, assignments or source)
    )


def operator_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return machine uptime, output, efficiency and failure rate per operator."""
    return production.operator_scorecard(
        *read_reporting_tables(spark, source, HEALTH, PRODUCTION)
    )


def machine_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Return mean time between failures, mean time to repair and repeat failures per machine."""
    return maintenance.compute_reliability_metrics(
        *read_reporting_tables(spark, source, HEALTH, WORKORDERS)
    )


def workorder_backlog(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return daily counts of open and overdue work orders by priority."""
    return maintenance.compute_daily_backlog(
        read_reporting_table(spark, source, WORKORDERS), first_day, last_day
    )


def downtime_while_overdue(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return machine downtime since the due date of each overdue work order."""
    return maintenance.downtime_while_overdue(
        *read_reporting_tables(spark, source, HEALTH, WORKORDERS, as_of=as_of), as_of
    )


def defects_since_maintenance(spark: SparkSession, source: str) -> DataFrame:
    """Return each defect with the latest maintenance completed on its machine as of the defect date."""
    return maintenance.defects_since_maintenance(
        *read_reporting_tables(spark, source, DEFECTS, WORKORDERS)
    )


def maintenance_effect(spark: SparkSession, source: str) -> DataFrame:
    """Compare machine uptime and defect counts in the week before and after each completed maintenance."""
    return maintenance.maintenance_effect(
        *read_reporting_tables(spark, source, HEALTH, WORKORDERS, DEFECTS)
    )


def resolution_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the median, p90 and maximum resolution time of completed work orders by type and priority."""
    return maintenance.resolution_time_percentiles(
        read_reporting_table(spark, source, WORKORDERS)
    )


def root_cause_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Rank root cause and part pairs by maintenance cost, with cumulative share."""
    return maintenance.root_cause_pareto(
        read_reporting_table(spark, source, WORKORDERS)
    )


def defect_narrative(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate a text summary of quality trends, outliers and changes for each line."""
    return narrative.defect_narrative(
        read_reporting_table(spark, source, DEFECTS), as_of
    )


def approx_machines_tracked(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write distinct-count sketches and use them to estimate machine and operator counts by month and shift."""
    sketches = estimates.build_distinct_count_sketches(
        read_reporting_table(spark, source, HEALTH)
    )
    return estimates.estimate_distinct_counts(
        Warehouse.at(spark, target).replace("presence_sketches", sketches)
    )


def approx_cycle_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail cycle times per product and shift."""
    return estimates.estimate_cycle_time_quantiles(
        read_reporting_table(spark, source, PRODUCTION)
    )


def approx_top_defect_machines(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy hitters among machine and defect type pairs, by share of all incidents."""
    return estimates.find_frequent_defect_sources(
        read_reporting_table(spark, source, DEFECTS)
    )


def _read_tables_by_name(
    spark: SparkSession, source: str, *logs: LogSpec, as_of: date | None = None
) -> dict[str, DataFrame]:
    return {
        log.name: df
        for log, df in zip(
            logs, read_reporting_tables(spark, source, *logs, as_of=as_of)
        )
    }
