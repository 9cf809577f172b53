"""Model pipelines: train, score a holdout period, and write the model, results and metrics to ``target``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models import breakdowns, clusters, efficiency, forecast, workorders
from millwright.period import FORECAST_START, HOLDOUT_START, LAST_DAY
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS
from millwright.scratch import materialize, temporary_scratch
from millwright.sinks.warehouse import Warehouse


def predict_machine_down(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = HOLDOUT_START,
    last_day: date = LAST_DAY - timedelta(days=breakdowns.HORIZON_DAYS),
    history_days: int = breakdowns.HISTORY_DAYS,
    risk_steps: int = breakdowns.RISK_STEPS,
) -> DataFrame:
    """Predict each machine's risk of going down within a week, for every logged day in the period."""
    with _model_run(spark, target) as warehouse:
        tables = read_reporting_tables(spark, source, HEALTH, WORKORDERS, DEFECTS)
        features_df = materialize(
            breakdowns.build_daily_features(*tables, history_days), "machine-days"
        )
        breakdowns.train(features_df, first_day, warehouse)
        scored = breakdowns.predict(
            features_df.filter(F.col("DATE").between(first_day, last_day)), warehouse
        )
        evaluate = partial(breakdowns.quality, risk_steps=risk_steps)
        return _publish(
            warehouse, "machine_down_risks", scored, "machine_down_quality", evaluate
        )


def predict_resolution_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = HOLDOUT_START,
) -> DataFrame:
    """Return the predicted and actual resolution time of each work order reported on or after ``first_day``."""
    with _model_run(spark, target) as warehouse:
        orders = materialize(
            read_reporting_table(spark, source, WORKORDERS), "workorders"
        )
        workorders.train_resolution_days(orders, first_day, warehouse)
        scored = workorders.predict_resolution_days(
            orders.filter(F.col("REPORTED_DATE") >= first_day), warehouse
        )
        evaluate = workorders.resolution_days_quality
        published = _publish(
            warehouse, "resolution_predictions", scored, "resolution_quality", evaluate
        )
    return published.drop("BASELINE_DAYS")


def suggest_root_cause(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = HOLDOUT_START,
) -> DataFrame:
    """Suggest a root cause for each work order without a known cause.

    Orders reported on or after ``first_day`` are also scored, to measure accuracy.
    """
    with _model_run(spark, target) as warehouse:
        orders = materialize(
            read_reporting_table(spark, source, WORKORDERS), "workorders"
        )
        workorders.train_root_cause(orders, first_day, warehouse)
        orders_to_score = orders.filter(
            workorders.known_cause().isNull() | (F.col("REPORTED_DATE") >= first_day)
        )
        scored = workorders.suggest_root_cause(orders_to_score, warehouse)
        evaluate = workorders.root_cause_quality
        published = _publish(
            warehouse, "root_cause_suggestions", scored, "root_cause_quality", evaluate
        )
    return published.drop("BASELINE_CAUSE")


def forecast_line_output(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = FORECAST_START,
    history_weeks: int = forecast.HISTORY_WEEKS,
) -> DataFrame:
    """Return each line's forecast and actual output for the two weeks starting on ``first_day``."""
    with _model_run(spark, target) as warehouse:
        production = read_reporting_table(spark, source, PRODUCTION)
        scored = forecast.forecast_line_output(
            production, first_day, history_weeks=history_weeks
        )
        published = _publish(
            warehouse,
            "line_forecast",
            scored,
            "line_forecast_quality",
            forecast.forecast_quality,
        )
    return published.drop("BASELINE_UNITS")


def cluster_machines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each machine's health profile and cluster assignment."""
    with _model_run(spark, target) as warehouse:
        clustered = clusters.cluster_machines(
            read_reporting_table(spark, source, HEALTH)
        )
        return _publish(
            warehouse,
            "machine_clusters",
            clustered,
            "cluster_profiles",
            clusters.cluster_profiles,
        )


def operator_adjusted_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Return line efficiency adjusted for operator effects, and operator efficiency adjusted for line effects."""
    return efficiency.compute_adjusted_efficiency(
        read_reporting_table(spark, source, PRODUCTION)
    )


@contextmanager
def _model_run(spark: SparkSession, target: str | None) -> Iterator[Warehouse]:
    """Yield the warehouse for a run's results. Results persist on exit; intermediate tables are cleaned up."""
    warehouse = Warehouse.at(spark, target)
    with temporary_scratch(spark):
        yield warehouse


def _publish(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    summary_table: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with warehouse.release(table) as release:
        published = release.replace(table, df)
        release.replace(summary_table, summarize(published))
    return published
