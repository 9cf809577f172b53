"""Tests that models avoid data leakage and handle sparse or empty training data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.catalogue import QUERIES
from millwright.models import breakdowns, clusters, forecast, workorders
from millwright.period import AS_OF, FORECAST_START, HOLDOUT_START
from millwright.plans.tables import read_reporting_table, read_reporting_tables
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS
from tests.builders import make_reporting_df
from tests.comparison import assert_rows_equal, table_to_tuples


def stored(spark, source, log):
    return read_reporting_table(spark, source, log).drop("NOTES").toArrow().to_pandas()


def test_breakdown_risk_does_not_leak_future_data(spark, tiny_sample, warehouse):
    def score_day_before_holdout(tables):
        features_df = breakdowns.build_daily_features(*tables)
        breakdowns.train(features_df, HOLDOUT_START, warehouse)
        scored_df = breakdowns.predict(
            features_df.where(F.col("DATE") == HOLDOUT_START - timedelta(1)), warehouse
        )
        return scored_df.drop("WENT_DOWN")

    def mask_future_dates(df):
        date_columns = [name for name in df.columns if name.endswith("DATE")]
        return df.withColumns(
            {
                name: F.when(F.col(name) < HOLDOUT_START, F.col(name))
                for name in date_columns
            }
        )

    tables = read_reporting_tables(spark, tiny_sample, HEALTH, WORKORDERS, DEFECTS)
    expected = table_to_tuples(score_day_before_holdout(tables))
    assert expected
    assert_rows_equal(
        score_day_before_holdout(map(mask_future_dates, tables)),
        expected,
        tolerance=1e-7,
    )


def test_workorder_models_do_not_leak_holdout_outcomes(spark, sample, warehouse):
    def train_and_predict(df):
        workorders.train_resolution_days(df, HOLDOUT_START, warehouse)
        workorders.train_root_cause(df, HOLDOUT_START, warehouse)
        resolution_df = workorders.predict_resolution_days(
            df.where(is_holdout), warehouse
        )
        causes_df = workorders.suggest_root_cause(df.where(is_holdout), warehouse)
        return (
            resolution_df.drop("ACTUAL_DAYS").toArrow(),
            causes_df.drop("KNOWN_CAUSE").toArrow(),
        )

    orders_df = read_reporting_table(spark, sample, WORKORDERS)
    is_holdout = F.col("REPORTED_DATE") >= HOLDOUT_START
    outcomes = {
        "ROOT_CAUSE": "Gremlins",
        "RESOLUTION_DAYS": 77,
        "COMPLETED_DATE": date(2024, 7, 1),
        "COST_USD": 1.0,
    }
    modified_df = orders_df.withColumns(
        {
            name: F.when(is_holdout, v).otherwise(F.col(name))
            for name, v in outcomes.items()
        }
    )
    for before, after in zip(
        train_and_predict(orders_df), train_and_predict(modified_df)
    ):
        assert_rows_equal(after, table_to_tuples(before))


def test_workorder_models_handle_empty_training_set(spark, warehouse):
    orders_df = make_reporting_df(spark, WORKORDERS, {"REPORTED_DATE": HOLDOUT_START})
    workorders.train_resolution_days(orders_df, HOLDOUT_START, warehouse)
    workorders.train_root_cause(orders_df, HOLDOUT_START, warehouse)
    assert_rows_equal(
        workorders.predict_resolution_days(orders_df, warehouse).select(
            "PREDICTED_DAYS"
        ),
        [(0.0,)],
    )
    suggestions_df = workorders.suggest_root_cause(orders_df, warehouse)
    assert_rows_equal(
        suggestions_df.select("SUGGESTED_CAUSE", "CONFIDENCE"), [(None, None)]
    )


def test_forecast_with_short_history_uses_only_past_data(spark):
    def make_row(line_id, day_offset, units):
        return {
            "LINE_ID": line_id,
            "DATE": FORECAST_START + timedelta(day_offset),
            "UNITS_PRODUCED": units,
        }

    rows = [
        make_row("new", -1, 10),
        make_row("new", 0, 999),
        make_row("negative", -1, -5),
        make_row("idle", -400, 7),
    ]
    forecast_df = forecast.forecast_line_output(
        make_reporting_df(spark, PRODUCTION, *rows, make_row("future", 1, 5)),
        FORECAST_START,
    )
    assert_rows_equal(
        forecast_df.select("LINE_ID", "FORECAST_UNITS"),
        [("new", 10.0), ("negative", 0.0), ("idle", 0.0)] * 14,
    )


@pytest.mark.parametrize(
    "statuses",
    [["Running"], ["Running", "Running"], ["Running", "Running", "Error", "Down"]],
)
def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, statuses
):
    statuses_by_uptime = ["Running", "Error", "Down"]
    rows = [
        {
            "MACHINE_ID": f"M{n}",
            "STATUS": status,
            "UPTIME_HOURS": 7.0,
            "DOWNTIME_HOURS": statuses_by_uptime.index(status),
        }
        for n, status in enumerate(statuses)
    ]
    clustered_df = clusters.cluster_machines(
        make_reporting_df(spark, HEALTH, *rows * 20, {"MACHINE_ID": "new"})
    )
    expected = [
        (f"M{n}", statuses_by_uptime.index(status)) for n, status in enumerate(statuses)
    ]
    assert_rows_equal(
        clustered_df.select("MACHINE_ID", "CLUSTER_NO"), [*expected, ("new", None)]
    )
