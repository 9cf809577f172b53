"""Individual unfiltered cards and charts, for embedding one visual without refreshing a whole dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.dashboards.boards import (
    HEALTH_DASHBOARD,
    PRODUCTION_DASHBOARD,
    QUALITY_DASHBOARD,
    WORKORDER_DASHBOARD,
    uptime_hours,
)
from millwright.dashboards.model import Dashboard
from millwright.operators.grouping import count_by_dimensions
from millwright.plans.tables import read_reporting_table
from millwright.reports import quality
from millwright.schemas import DEFECTS, HEALTH, WORKORDERS


def machines_tracked(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct machines in the health log."""
    return _compute_cards(spark, source, HEALTH_DASHBOARD, "TOTAL_MACHINES")


def avg_uptime_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean uptime hours per log entry."""
    return _compute_cards(spark, source, HEALTH_DASHBOARD, "AVG_UPTIME_HOURS")


def total_downtime_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the total downtime hours."""
    return _compute_cards(spark, source, HEALTH_DASHBOARD, "TOTAL_DOWNTIME_HOURS")


def productive_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of log entries, and of logged hours, in which machines were running."""
    return _compute_cards(
        spark, source, HEALTH_DASHBOARD, "PRODUCTIVE_LOG_PCT", "PRODUCTIVE_HOURS_PCT"
    )


def uptime_hours_by_machine(spark: SparkSession, source: str) -> DataFrame:
    """Return total and mean uptime hours by machine ID and name."""
    return uptime_hours(
        read_reporting_table(spark, source, HEALTH), by=("MACHINE_ID", "MACHINE_NAME")
    )


def machine_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of health log entries by machine status."""
    return _compute_chart(spark, source, HEALTH_DASHBOARD, "by_status")


def total_units_produced(spark: SparkSession, source: str) -> DataFrame:
    """Return the total number of units produced."""
    return _compute_cards(spark, source, PRODUCTION_DASHBOARD, "TOTAL_PRODUCED")


def total_units_failed(spark: SparkSession, source: str) -> DataFrame:
    """Return the total number of failed units."""
    return _compute_cards(spark, source, PRODUCTION_DASHBOARD, "TOTAL_FAILED")


def avg_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Return the unweighted mean efficiency of the production records."""
    return _compute_cards(spark, source, PRODUCTION_DASHBOARD, "AVG_EFFICIENCY_PCT")


def failure_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return failed units as a percentage of units produced."""
    return _compute_cards(spark, source, PRODUCTION_DASHBOARD, "FAILURE_RATE_PCT")


def daily_production_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return units produced per day, ordered by date with nulls first."""
    return _compute_chart(spark, source, PRODUCTION_DASHBOARD, "by_day")


def produced_vs_planned(spark: SparkSession, source: str) -> DataFrame:
    """Return units produced versus units planned by line."""
    return _compute_chart(spark, source, PRODUCTION_DASHBOARD, "by_line")


def total_workorders(spark: SparkSession, source: str) -> DataFrame:
    """Count all work orders."""
    return _compute_cards(spark, source, WORKORDER_DASHBOARD, "TOTAL_WORKORDERS")


def overdue_workorders(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count the overdue work orders."""
    return WORKORDER_DASHBOARD.cards(
        read_reporting_table(spark, source, WORKORDERS, as_of), "OVERDUE_WORKORDERS"
    )


def total_maintenance_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the total cost of all work orders, including credits."""
    return _compute_cards(spark, source, WORKORDER_DASHBOARD, "TOTAL_COST")


def completion_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of work orders that are completed."""
    return _compute_cards(spark, source, WORKORDER_DASHBOARD, "COMPLETION_PCT")


def workorder_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of work orders by status."""
    return _compute_chart(spark, source, WORKORDER_DASHBOARD, "by_status")


def workorders_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of work orders by type."""
    return _compute_chart(spark, source, WORKORDER_DASHBOARD, "by_type")


def workorder_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Compute the work order breakdowns by status and by type in a single pass."""
    return count_by_dimensions(
        read_reporting_table(spark, source, WORKORDERS),
        ["STATUS", "WO_TYPE"],
        "WO_COUNT",
    )


def total_defects(spark: SparkSession, source: str) -> DataFrame:
    """Count all defect incidents."""
    return _compute_cards(spark, source, QUALITY_DASHBOARD, "TOTAL_DEFECTS")


def total_units_affected(spark: SparkSession, source: str) -> DataFrame:
    """Return the total number of units affected by defects."""
    return _compute_cards(spark, source, QUALITY_DASHBOARD, "TOTAL_UNITS_AFFECTED")


def total_rework_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the total cost of all defects and of reworked defects only."""
    return _compute_cards(
        spark, source, QUALITY_DASHBOARD, "TOTAL_COST", "REWORK_ONLY_COST"
    )


def defects_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of defect incidents by type."""
    return _compute_chart(spark, source, QUALITY_DASHBOARD, "by_type")


def defects_by_machine(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of defect incidents by machine."""
    return _compute_chart(spark, source, QUALITY_DASHBOARD, "by_machine")


def severity_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of defect incidents by severity."""
    return _compute_chart(spark, source, QUALITY_DASHBOARD, "by_severity")


def defect_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Compute the defect breakdowns by type, by machine and by severity in a single pass."""
    return quality.defect_breakdowns(read_reporting_table(spark, source, DEFECTS))


def _compute_cards(
    spark: SparkSession, source: str, dashboard: Dashboard, *names: str
) -> DataFrame:
    return dashboard.cards(read_reporting_table(spark, source, dashboard.log), *names)


def _compute_chart(
    spark: SparkSession, source: str, dashboard: Dashboard, name: str
) -> DataFrame:
    return dashboard.charts[name](read_reporting_table(spark, source, dashboard.log))
