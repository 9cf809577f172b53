"""Predefined dashboard refresh jobs. ``source`` is a refreshed warehouse, a CSV export or a folder of raw logs.

Slicers default to each dashboard's standard view. Pass an empty sequence, or None for a date, to disable a filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import files
from millwright.dashboards.boards import (
    HEALTH_DASHBOARD,
    PRODUCTION_DASHBOARD,
    QUALITY_DASHBOARD,
    WORKORDER_DASHBOARD,
    build_production_cube,
    refresh_dashboards,
)
from millwright.dashboards.model import Dashboard, Selection
from millwright.dashboards.star import publish_star_schema
from millwright.functions.measures import sum_or_zero
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.period import AS_OF
from millwright.plans import exports
from millwright.plans.cleaning import stored, with_stored_values
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.schemas import DEFECTS, HEALTH, LOGS, PRODUCTION, WORKORDERS
from millwright.scratch import new_scratch_path
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse
from millwright.sources.csv_files import read_csv_files
from millwright.sources.logs import read_log

LATE_SHIFTS = ("Evening", "Night")
DAY_SHIFTS = ("Morning", "Evening")
QUARTER_START = date(2024, 1, 1)
QUARTER_END = date(2024, 3, 31)
HIGH_PRIORITIES = ("Urgent", "High")
MONITORED_LINES = ("Final Pack", "Pilot Cell", "Flow 1")


def health_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    shifts: Sequence[str] = LATE_SHIFTS,
) -> DataFrame:
    """Publish all visuals of the machine health dashboard and return their metrics."""
    return _refresh_dashboard(
        spark, source, target, HEALTH_DASHBOARD, Selection(shifts)
    )


def production_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    shifts: Sequence[str] = DAY_SHIFTS,
    first_day: date | None = QUARTER_START,
    last_day: date | None = QUARTER_END,
) -> DataFrame:
    """Publish all visuals of the production dashboard and return their metrics."""
    return _refresh_dashboard(
        spark,
        source,
        target,
        PRODUCTION_DASHBOARD,
        Selection(shifts, first_day, last_day),
    )


def workorder_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    priorities: Sequence[str] = HIGH_PRIORITIES,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the maintenance dashboard's visuals and detail table, and return its metrics."""
    return _refresh_dashboard(
        spark, source, target, WORKORDER_DASHBOARD, Selection(priorities, as_of=as_of)
    )


def quality_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lines: Sequence[str] = MONITORED_LINES,
) -> DataFrame:
    """Publish the quality dashboard's visuals and insights, and return its metrics."""
    return _refresh_dashboard(
        spark, source, target, QUALITY_DASHBOARD, Selection(lines)
    )


def health_shift_slice(
    spark: SparkSession, source: str, shifts: Sequence[str] = LATE_SHIFTS
) -> DataFrame:
    """Return the machine health cards for the given shifts without publishing them."""
    return HEALTH_DASHBOARD.cards(
        _load_filtered_rows(spark, source, HEALTH_DASHBOARD, Selection(shifts))
    )


def production_shift_date_slice(
    spark: SparkSession,
    source: str,
    shifts: Sequence[str] = DAY_SHIFTS,
    first_day: date | None = QUARTER_START,
    last_day: date | None = QUARTER_END,
) -> DataFrame:
    """Return the production cards for the given shifts and date range without publishing them."""
    selection = Selection(shifts, first_day, last_day)
    return PRODUCTION_DASHBOARD.cards(
        _load_filtered_rows(spark, source, PRODUCTION_DASHBOARD, selection)
    )


def workorder_priority_slice(
    spark: SparkSession,
    source: str,
    priorities: Sequence[str] = HIGH_PRIORITIES,
    as_of: date | None = None,
) -> DataFrame:
    """Return the maintenance cards for the given priorities without publishing them."""
    return WORKORDER_DASHBOARD.cards(workorder_detail(spark, source, priorities, as_of))


def defect_line_slice(
    spark: SparkSession, source: str, lines: Sequence[str] = MONITORED_LINES
) -> DataFrame:
    """Return the quality cards for the given lines without publishing them."""
    return QUALITY_DASHBOARD.cards(
        _load_filtered_rows(spark, source, QUALITY_DASHBOARD, Selection(lines))
    )


def workorder_detail(
    spark: SparkSession,
    source: str,
    priorities: Sequence[str] = HIGH_PRIORITIES,
    as_of: date | None = None,
) -> DataFrame:
    """Return all columns of the work orders with the given priorities."""
    return _load_filtered_rows(
        spark, source, WORKORDER_DASHBOARD, Selection(priorities, as_of=as_of)
    )


def health_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return machine count, uptime, downtime and productive share, overall and by shift."""
    return HEALTH_DASHBOARD.cards_by_slicer(read_reporting_table(spark, source, HEALTH))


def production_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return units produced, units failed, efficiency and failure rate, overall and by shift."""
    return PRODUCTION_DASHBOARD.cards_by_slicer(
        read_reporting_table(spark, source, PRODUCTION)
    )


def workorder_cards(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return work order count, overdue count, cost and completion rate, overall and by priority."""
    return WORKORDER_DASHBOARD.cards_by_slicer(
        read_reporting_table(spark, source, WORKORDERS, as_of)
    )


def quality_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return defect count, units affected and cost, overall and by line."""
    return QUALITY_DASHBOARD.cards_by_slicer(
        read_reporting_table(spark, source, DEFECTS)
    )


def production_slicer_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return production metrics for every combination of month, shift, line and product filters."""
    cube_df = build_production_cube(read_reporting_table(spark, source, PRODUCTION))
    return Warehouse.at(spark, target).replace("production_slicer_cube", cube_df)


def csv_dashboards(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export lightly and fully cleaned logs as CSV, refresh all dashboards from each, and return the metrics."""
    target = target or new_scratch_path(spark, "csv-dashboards")
    light_path = files.join(target, "light")
    stored_path = files.join(target, "stored")
    raw_logs = {log: read_log(spark, source, log) for log in LOGS}

    def refresh_light_profile() -> DataFrame:
        exports.export_logs(raw_logs, light_path)
        metrics_df = refresh_dashboards(
            light_path, Warehouse(spark, f"{light_path}_dashboards"), as_of=as_of
        )
        return prepend_literal_columns(metrics_df, PROFILE="light")

    def refresh_stored_profile() -> DataFrame:
        exports.export_cleaned_tables(
            {log: stored(df, log, as_of) for log, df in raw_logs.items()}, stored_path
        )
        return prepend_literal_columns(
            refresh_dashboards(
                stored_path, Warehouse(spark, f"{stored_path}_dashboards")
            ),
            PROFILE="stored",
        )

    return union_by_name(
        run_concurrently(spark, [refresh_light_profile, refresh_stored_profile])
    )


def dashboard_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish a star schema of four facts and six dimensions, and return each member's key and fact row counts."""
    tables = dict(zip(LOGS, read_reporting_tables(spark, source, *LOGS, as_of=as_of)))
    return publish_star_schema(tables, Warehouse.at(spark, target))


def _load_filtered_rows(
    spark: SparkSession, source: str, dashboard: Dashboard, selection: Selection
) -> DataFrame:
    return dashboard.select(
        read_reporting_table(spark, source, dashboard.log), selection
    )


def _refresh_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None,
    dashboard: Dashboard,
    selection: Selection,
) -> DataFrame:
    return dashboard.refresh(
        read_reporting_table(spark, source, dashboard.log),
        selection,
        Warehouse.at(spark, target),
    )
