"""Work order and maintenance impact reports.

Reports that relate orders to log entries over a date range union both into a daily timeline per machine
and aggregate with a window function. This avoids a range join between orders and individual log entries.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.measures import availability_pct, count_status, sum_or_zero
from millwright.functions.numbers import percent
from millwright.operators.grouping import compute_exact_percentiles
from millwright.operators.joins import asof_join
from millwright.operators.ordering import add_running_totals
from millwright.operators.reshape import union_by_name
from millwright.scratch import materialize

FAILURE_TYPES = ("Corrective", "Emergency")


def compute_reliability_metrics(
    health: DataFrame, orders: DataFrame, repeat_within_days: int = 14
) -> DataFrame:
    """Compute failures, mean time between failures, mean time to repair and repeat failures per machine.

    A failure is a corrective or emergency order in any status. ``MTBF_HOURS`` is uptime per failure, and
    ``MTTR_DAYS`` excludes orders completed before they were reported. A repeat failure is reported between 1 and
    ``repeat_within_days`` days after a failure order on the same machine was completed.
    """
    failures = orders.filter(F.col("WO_TYPE").isin(*FAILURE_TYPES))
    event_dates = F.explode(
        F.create_map(F.lit(True), "REPORTED_DATE", F.lit(False), "COMPLETED_DATE")
    )
    events = failures.select(
        "MACHINE_ID", "RESOLUTION_DAYS", event_dates.alias("IS_REPORT", "DATE")
    )
    repair_days = F.when(
        F.col("IS_REPORT") & (F.col("RESOLUTION_DAYS") >= 0), F.col("RESOLUTION_DAYS")
    )
    daily_stats = (
        union_by_name([events, health.select("MACHINE_ID", "UPTIME_HOURS")])
        .filter(F.isnotnull("MACHINE_ID"))
        .groupBy("MACHINE_ID", "DATE")
        .agg(
            F.count_if("IS_REPORT").alias("REPORTED"),
            F.bool_or(~F.col("IS_REPORT")).alias("REPAIRED"),
            F.sum(repair_days).alias("REPAIR_DAYS"),
            F.count(repair_days).alias("TIMED_REPAIRS"),
            F.sum("UPTIME_HOURS").alias("UPTIME_HOURS"),
        )
    )
    prior_days_window = _machine_date_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_since_repair = F.datediff(
        "DATE", F.max(F.when(F.col("REPAIRED"), F.col("DATE"))).over(prior_days_window)
    )
    by_machine = daily_stats.withColumn(
        "IS_REPEAT", days_since_repair <= repeat_within_days
    ).groupBy("MACHINE_ID")
    return by_machine.agg(
        F.sum("REPORTED").alias("FAILURES"),
        F.try_divide(F.sum("UPTIME_HOURS"), F.sum("REPORTED")).alias("MTBF_HOURS"),
        F.try_divide(F.sum("REPAIR_DAYS"), F.sum("TIMED_REPAIRS")).alias("MTTR_DAYS"),
        sum_or_zero(F.when(F.col("IS_REPEAT"), F.col("REPORTED"))).alias(
            "REPEAT_FAILURES"
        ),
    )


def compute_daily_backlog(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute open and overdue order counts and the mean age of open orders per day and priority.

    An order is open from its reported date through the day before its completion, if any. Orders with no reported
    date and completed orders with no completion date are never open. An order is overdue after its scheduled date.

    Counts are running sums of deltas emitted when an order opens, becomes overdue and closes, so
    the cost does not depend on how long orders stay open.
    """
    start = F.lit(first_day)
    end_exclusive = F.lit(last_day + timedelta(days=1))
    is_completed = F.col("STATUS").eqNullSafe("Completed")
    has_required_dates = F.isnotnull("REPORTED_DATE") & ~(
        is_completed & F.isnull("COMPLETED_DATE")
    )
    open_date = F.least(F.greatest("REPORTED_DATE", start), end_exclusive)
    close_date = F.least(F.when(is_completed, F.col("COMPLETED_DATE")), end_exclusive)
    intervals = orders.select(
        "PRIORITY",
        F.datediff("REPORTED_DATE", start).alias("REPORTED_DAY"),
        open_date.alias("OPENS"),
        F.greatest(open_date, F.when(has_required_dates, close_date)).alias("CLOSES"),
        F.greatest(
            open_date, F.coalesce(F.date_add("SCHEDULED_DATE", 1), end_exclusive)
        ).alias("LAPSES"),
    )

    def build_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return F.struct(
            day.alias("SINCE"),
            F.lit(open_delta).alias("OPENED"),
            F.lit(overdue_delta).alias("OVERDUE"),
        )

    deltas = F.array(
        build_delta(start, 0, 0),
        build_delta(F.col("OPENS"), 1, 0),
        build_delta(F.least("LAPSES", "CLOSES"), 0, 1),
        build_delta(F.col("CLOSES"), -1, -1),
    )
    priority_window = Window.partitionBy("PRIORITY").orderBy("SINCE")
    running_totals = (
        intervals.select("PRIORITY", "REPORTED_DAY", F.inline(deltas))
        .filter(F.col("SINCE") < end_exclusive)
        .groupBy("PRIORITY", "SINCE")
        .agg(
            F.sum(F.sum("OPENED")).over(priority_window).alias("OPEN_ORDERS"),
            F.sum(F.sum("OVERDUE")).over(priority_window).alias("OVERDUE_ORDERS"),
            F.sum(F.sum(F.col("OPENED") * F.col("REPORTED_DAY")))
            .over(priority_window)
            .alias("REPORTED_DAYS"),
            F.date_sub(
                F.coalesce(F.lead("SINCE").over(priority_window), end_exclusive), 1
            ).alias("UNTIL"),
        )
    )
    total_age = F.datediff("DATE", start) * F.col("OPEN_ORDERS") - F.col(
        "REPORTED_DAYS"
    )
    mean_age = F.try_divide(total_age, "OPEN_ORDERS").alias("AVG_AGE_DAYS")
    daily_backlog = running_totals.withColumn(
        "DATE", F.explode(F.sequence("SINCE", "UNTIL"))
    )
    return daily_backlog.select(
        "DATE", "PRIORITY", "OPEN_ORDERS", "OVERDUE_ORDERS", mean_age
    )


def downtime_while_overdue(
    health: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute machine breakdowns and downtime per overdue order, after its due date and before ``as_of``."""
    overdue_orders = orders.filter(F.col("OVERDUE_FLAG") == 1)
    due_dates = overdue_orders.select(
        "WO_ID", "MACHINE_ID", F.col("SCHEDULED_DATE").alias("DATE")
    ).distinct()
    entries = health.filter(F.col("DATE") < F.lit(as_of)).select(
        "MACHINE_ID", "DATE", "STATUS", "DOWNTIME_HOURS"
    )
    later_window = (
        Window.partitionBy("MACHINE_ID")
        .orderBy(F.desc("DATE"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subsequent_downtime = _group_by_machine_day(entries, due_dates.drop("WO_ID")).agg(
        F.sum(count_status("Down")).over(later_window).alias("DOWN_COUNT"),
        F.sum(F.sum("DOWNTIME_HOURS")).over(later_window).alias("HOURS"),
    )
    return due_dates.join(subsequent_downtime, ["MACHINE_ID", "DATE"], "left").select(
        "WO_ID",
        "MACHINE_ID",
        F.col("DATE").alias("SCHEDULED_DATE"),
        F.datediff(F.lit(as_of), "DATE").alias("DAYS_OVERDUE"),
        F.zeroifnull("DOWN_COUNT").alias("DOWN_COUNT"),
        F.zeroifnull("HOURS").alias("DOWNTIME_HOURS"),
    )


def defects_since_maintenance(defects: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each defect to the latest maintenance completed on its machine on or before the defect date.

    Ties on completion date are broken by the highest order ID. Unmatched defects are kept.
    """
    completed_orders = _filter_completed_orders(orders).withColumn(
        "LAST", F.struct("DATE", "WO_ID")
    )
    incidents = materialize(
        defects.select("DEFECT_ID", "MACHINE_ID", "DATE"), "incidents"
    )
    return asof_join(
        incidents, completed_orders, key="MACHINE_ID", day="DATE", event="LAST"
    ).select(
        *incidents.columns,
        F.col("LAST.WO_ID").alias("LAST_WO_ID"),
        F.col("LAST.DATE").alias("LAST_COMPLETED_DATE"),
        F.datediff("DATE", "LAST.DATE").alias("DAYS_SINCE"),
    )


def maintenance_effect(
    health: DataFrame, orders: DataFrame, defects: DataFrame, days: int = 7
) -> DataFrame:
    """Compare machine uptime and defect counts in the ``days`` days before and after each completed maintenance.

    Both periods exclude the completion date. Orders are deduplicated by machine, completion date and type.
    """
    completed_orders = (
        _filter_completed_orders(orders)
        .select("MACHINE_ID", "DATE", "WO_TYPE")
        .distinct()
    )
    daily_stats = _group_by_machine_day(
        health.select("MACHINE_ID", "DATE", "UPTIME_HOURS", "DOWNTIME_HOURS"),
        defects.select("MACHINE_ID", "DATE", F.lit(True).alias("IS_DEFECT")),
        completed_orders.select(
            "MACHINE_ID", "DATE", F.lit(True).alias("IS_MAINTENANCE")
        ),
    ).agg(
        F.sum("UPTIME_HOURS").alias("UP"),
        F.sum("DOWNTIME_HOURS").alias("DOWN"),
        F.count("IS_DEFECT").alias("DEFECTS"),
        F.bool_or("IS_MAINTENANCE").alias("MAINTAINED"),
    )
    windows = {
        "BEFORE": _machine_date_window().rangeBetween(-days, -1),
        "AFTER": _machine_date_window().rangeBetween(1, days),
    }
    metrics = {
        f"UPTIME_PCT_{name}": availability_pct(
            F.sum("UP").over(window), F.sum("DOWN").over(window)
        )
        for name, window in windows.items()
    } | {
        f"DEFECTS_{name}": F.zeroifnull(F.sum("DEFECTS").over(window))
        for name, window in windows.items()
    }
    effects = daily_stats.withColumns(metrics).filter("MAINTAINED")
    return completed_orders.join(effects, ["MACHINE_ID", "DATE"]).select(
        "MACHINE_ID", F.col("DATE").alias("COMPLETED_DATE"), "WO_TYPE", *metrics
    )


def resolution_time_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum resolution time of completed orders by type and priority."""
    resolved_orders = orders.filter(
        (F.col("STATUS") == "Completed") & (F.col("RESOLUTION_DAYS") >= 0)
    )
    percentiles = {"P50_DAYS": 50, "P90_DAYS": 90, "MAX_DAYS": 100}
    return compute_exact_percentiles(
        resolved_orders,
        ["WO_TYPE", "PRIORITY"],
        "RESOLUTION_DAYS",
        percentiles,
        "WO_COUNT",
    )


def root_cause_pareto(orders: DataFrame) -> DataFrame:
    """Rank root cause and part pairs by total cost in whole cents, with cumulative share. Credits are excluded."""
    by_cause = orders.filter(F.col("COST_USD") > 0).groupBy("ROOT_CAUSE", "PARTS_USED")
    costs = by_cause.agg(
        F.count("*").alias("WO_COUNT"), F.sum("COST_USD").alias("TOTAL_COST")
    )
    sort_keys = [F.round("TOTAL_COST", 2).desc(), "ROOT_CAUSE", "PARTS_USED"]
    return add_running_totals(costs, sort_keys, "TOTAL_COST").select(
        *costs.columns,
        F.col("POSITION").alias("COST_RANK"),
        percent("RUNNING_TOTAL", "GRAND_TOTAL").alias("CUMULATIVE_PCT"),
    )


def _filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with a machine ID and completion date, renaming ``COMPLETED_DATE`` to ``DATE``."""
    completed_orders = orders.filter(F.col("STATUS") == "Completed").withColumnRenamed(
        "COMPLETED_DATE", "DATE"
    )
    return completed_orders.filter(F.isnotnull("MACHINE_ID") & F.isnotnull("DATE"))


def _group_by_machine_day(*dfs: DataFrame) -> GroupedData:
    return union_by_name(dfs).groupBy("MACHINE_ID", "DATE")


def _machine_date_window() -> WindowSpec:
    return Window.partitionBy("MACHINE_ID").orderBy(F.unix_date("DATE"))
