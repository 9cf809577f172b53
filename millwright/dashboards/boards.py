"""The machine health, production, maintenance and quality dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.dashboards.model import Dashboard, Selection
from millwright.functions.dates import month_start
from millwright.functions.measures import count_status, failure_rate_pct, sum_or_zero
from millwright.functions.numbers import percent
from millwright.operators.grouping import breakdown
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.plans.tables import read_reporting_tables
from millwright.reports.production import UNIT_COUNTS
from millwright.reports.quality import defect_insights
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS
from millwright.session import run_concurrently
from millwright.sinks.warehouse import Warehouse


def health_measures() -> dict[str, Column]:
    """Return the health KPIs. Productive percentages are the ``Running`` share of entries and of all logged hours."""
    logged_hours = F.zeroifnull("UPTIME_HOURS") + F.zeroifnull("DOWNTIME_HOURS")
    return {
        "TOTAL_MACHINES": F.count_distinct("MACHINE_ID"),
        "AVG_UPTIME_HOURS": F.avg("UPTIME_HOURS"),
        "TOTAL_DOWNTIME_HOURS": F.sum("DOWNTIME_HOURS"),
        "PRODUCTIVE_LOG_PCT": percent(count_status("Running"), F.count("*")),
        "PRODUCTIVE_HOURS_PCT": percent(
            sum_or_zero(F.when(F.col("STATUS") == "Running", logged_hours)),
            F.sum(logged_hours),
        ),
    }


def uptime_hours(health: DataFrame, by: Sequence[str] = ("MACHINE_ID",)) -> DataFrame:
    """Compute each group's total uptime and mean uptime per entry, regardless of status."""
    return health.groupBy(*by).agg(
        F.sum("UPTIME_HOURS").alias("TOTAL_UPTIME_HOURS"),
        F.avg("UPTIME_HOURS").alias("AVG_UPTIME_HOURS"),
    )


def production_measures() -> dict[str, Column]:
    """Return the production KPIs. Efficiency is an unweighted mean over records; failure rate is a ratio of sums."""
    return {
        "TOTAL_PRODUCED": F.sum("UNITS_PRODUCED"),
        "TOTAL_FAILED": F.sum("UNITS_FAILED"),
        "AVG_EFFICIENCY_PCT": F.avg("EFFICIENCY_PCT"),
        "FAILURE_RATE_PCT": failure_rate_pct(),
    }


def daily_output(production: DataFrame) -> DataFrame:
    """Sum units produced per day, ordered by date. Days without records are not filled in."""
    return (
        production.groupBy("DATE")
        .agg(F.sum("UNITS_PRODUCED").alias("UNITS_PRODUCED"))
        .orderBy("DATE")
    )


def output_against_plan(production: DataFrame) -> DataFrame:
    """Sum produced and planned units per line. A record with a null in one column still contributes to the other."""
    unit_sums = [
        F.sum(name).alias(name) for name in ("UNITS_PRODUCED", "UNITS_PLANNED")
    ]
    return production.groupBy("LINE_ID").agg(*unit_sums)


def build_production_cube(production: DataFrame) -> DataFrame:
    """Aggregate production metrics for every combination of the month, shift, line and product dimensions.

    ``ROLLED_UP`` is a bitmask of the rolled-up dimensions (month 8, shift 4, line 2, product 1). Records are
    pre-aggregated at the finest grain, so the cube's 16x row expansion applies only to the aggregates.
    """
    dimensions = ("MONTH", "SHIFT", "LINE_ID", "PRODUCT_TYPE")
    unit_sums = [F.sum(name).alias(name) for name in UNIT_COUNTS]
    by_dimensions = production.withColumn("MONTH", month_start("DATE")).groupBy(
        *dimensions
    )
    preaggregated_df = by_dimensions.agg(
        F.count("*").alias("RECORDS"),
        *unit_sums,
        F.sum("EFFICIENCY_PCT").alias("EFFICIENCY_SUM"),
        F.count("EFFICIENCY_PCT").alias("RATED"),
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("ROLLED_UP"),
        F.sum("RECORDS").alias("RECORDS"),
        *unit_sums,
        F.try_divide(F.sum("EFFICIENCY_SUM"), F.sum("RATED")).alias(
            "AVG_EFFICIENCY_PCT"
        ),
    )
    return cube_df.select(
        "ROLLED_UP", *dimensions, "RECORDS", *UNIT_COUNTS, "AVG_EFFICIENCY_PCT"
    )


def workorder_measures() -> dict[str, Column]:
    """Return the maintenance KPIs. Cost includes credits, and a null status counts as not completed."""
    return {
        "TOTAL_WORKORDERS": F.count("*"),
        "OVERDUE_WORKORDERS": F.count_if(F.col("OVERDUE_FLAG") == 1),
        "TOTAL_COST": F.sum("COST_USD"),
        "COMPLETION_PCT": percent(count_status("Completed"), F.count("*")),
    }


def quality_measures() -> dict[str, Column]:
    """Return the quality KPIs, including total defect cost and rework-only cost."""
    return {
        "TOTAL_DEFECTS": F.count("*"),
        "TOTAL_UNITS_AFFECTED": F.sum("UNITS_AFFECTED"),
        "TOTAL_COST": F.sum("COST_USD"),
        "REWORK_ONLY_COST": F.sum(
            F.when(F.col("DISPOSITION") == "Rework", F.col("COST_USD"))
        ),
    }


HEALTH_DASHBOARD = Dashboard(
    name="health_dashboard",
    log=HEALTH,
    slicer="SHIFT",
    columns=("MACHINE_ID", "STATUS", "UPTIME_HOURS", "DOWNTIME_HOURS"),
    measures=health_measures,
    charts={
        "by_machine": uptime_hours,
        "by_status": partial(breakdown, dimension="STATUS", count_name="LOG_COUNT"),
    },
)

PRODUCTION_DASHBOARD = Dashboard(
    name="production_dashboard",
    log=PRODUCTION,
    slicer="SHIFT",
    columns=("DATE", "LINE_ID", *UNIT_COUNTS, "EFFICIENCY_PCT"),
    measures=production_measures,
    charts={"by_day": daily_output, "by_line": output_against_plan},
)

WORKORDER_DASHBOARD = Dashboard(
    name="workorder_dashboard",
    log=WORKORDERS,
    slicer="PRIORITY",
    columns=WORKORDERS.columns,
    measures=workorder_measures,
    charts={
        "by_status": partial(breakdown, dimension="STATUS", count_name="WO_COUNT"),
        "by_type": partial(breakdown, dimension="WO_TYPE", count_name="WO_COUNT"),
    },
    tables={"detail": lambda orders_df: orders_df},
)

QUALITY_DASHBOARD = Dashboard(
    name="quality_dashboard",
    log=DEFECTS,
    slicer="LINE_ID",
    columns=(
        "MACHINE_ID",
        "DEFECT_TYPE",
        "SEVERITY",
        "UNITS_AFFECTED",
        "DISPOSITION",
        "COST_USD",
    ),
    measures=quality_measures,
    charts={
        "by_type": partial(
            breakdown, dimension="DEFECT_TYPE", count_name="DEFECT_COUNT"
        ),
        "by_machine": partial(
            breakdown, dimension="MACHINE_ID", count_name="DEFECT_COUNT"
        ),
        "by_severity": partial(
            breakdown, dimension="SEVERITY", count_name="DEFECT_COUNT"
        ),
    },
    tables={"insights": defect_insights},
)

DASHBOARDS = {
    "health": HEALTH_DASHBOARD,
    "production": PRODUCTION_DASHBOARD,
    "workorders": WORKORDER_DASHBOARD,
    "quality": QUALITY_DASHBOARD,
}


def refresh_dashboards(
    source: str,
    warehouse: Warehouse,
    selections: Mapping[str, Selection] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish all four dashboards from either type of CSV export, a warehouse or raw logs, and return their metrics.

    ``selections`` is keyed by the names in ``DASHBOARDS``. A dashboard without a selection is unfiltered.
    """
    tables = read_reporting_tables(
        warehouse.spark,
        source,
        *(dashboard.log for dashboard in DASHBOARDS.values()),
        as_of=as_of,
    )

    def refresh_dashboard(name: str, df: DataFrame) -> DataFrame:
        dashboard = DASHBOARDS[name]
        selection = (selections or {}).get(name, Selection())
        return prepend_literal_columns(
            dashboard.refresh(df, selection, warehouse), DASHBOARD=dashboard.name
        )

    return union_by_name(
        run_concurrently(
            warehouse.spark,
            [partial(refresh_dashboard, *pair) for pair in zip(DASHBOARDS, tables)],
        )
    )
