"""Predict the probability that a machine goes down within a week, using logistic regression on its recent logs."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.measures import count_status
from millwright.operators.reshape import create_literal_df, union_by_name
from millwright.reports.maintenance import FAILURE_TYPES
from millwright.sinks.warehouse import Warehouse

HORIZON_DAYS = 7
HISTORY_DAYS = 120
MODEL_TABLE = "machine_down_model"
MODEL_SCHEMA = "FEATURE string, WEIGHT double"
INTERCEPT = "INTERCEPT"
EXAMPLE_COLUMNS = ("MACHINE_ID", "DATE", "WENT_DOWN")

# Smoothing prior: a new machine's rates start at one event per this many log entries.
PRIOR_ENTRIES = 20
RISK_STEPS = 1_000


def build_daily_features(
    health: DataFrame,
    orders: DataFrame,
    defects: DataFrame,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build point-in-time features and the ``WENT_DOWN`` label for each machine and logged day.

    Rates cover the last ``history_days``, and days since the last service are capped at half that period.
    """
    failure_date = F.when(F.col("WO_TYPE").isin(*FAILURE_TYPES), F.col("REPORTED_DATE"))
    # If an order's completion date precedes its report date, use the report date to avoid data leakage.
    is_completed = (F.col("STATUS") == "Completed") & F.isnotnull("COMPLETED_DATE")
    service_date = F.when(is_completed, F.greatest("COMPLETED_DATE", "REPORTED_DATE"))
    order_events = F.explode(
        F.create_map(F.lit("failure"), failure_date, F.lit("service"), service_date)
    )
    events = union_by_name(
        [
            health.select(
                "MACHINE_ID", F.lit("entry").alias("EVENT"), "DATE", "STATUS"
            ),
            defects.select("MACHINE_ID", F.lit("defect").alias("EVENT"), "DATE"),
            orders.select("MACHINE_ID", order_events.alias("EVENT", "DATE")),
        ]
    )
    event_types = {
        "ENTRIES": "entry",
        "DEFECTS": "defect",
        "FAILURES": "failure",
        "SERVICES": "service",
    }
    daily_counts = (
        events.filter(F.isnotnull("MACHINE_ID") & F.isnotnull("DATE"))
        .groupBy("MACHINE_ID", "DATE")
        .agg(
            *[
                F.count_if(F.col("EVENT") == event_type).alias(name)
                for name, event_type in event_types.items()
            ],
            count_status("Down").alias("DOWNS"),
            count_status("Error").alias("ERRORS"),
        )
        .withColumn("DAY_NO", F.unix_date("DATE"))
    )
    window = Window.partitionBy("MACHINE_ID").orderBy("DAY_NO")
    past_week = window.rangeBetween(-6, 0)
    before_history = window.rangeBetween(Window.unboundedPreceding, -history_days)

    def rolling_sum(column: str) -> Column:
        """Sum over ``history_days`` by subtracting cumulative sums, since Spark recomputes sliding frames per row."""
        return F.sum(column).over(window) - F.zeroifnull(
            F.sum(column).over(before_history)
        )

    def log_rate(column: str) -> Column:
        return F.log(
            (rolling_sum(column) + 1) / (rolling_sum("ENTRIES") + PRIOR_ENTRIES)
        )

    last_service_date = F.max(F.when(F.col("SERVICES") > 0, F.col("DATE"))).over(window)
    features = {
        "DOWN_TODAY": F.signum("DOWNS"),
        "ERROR_TODAY": F.signum("ERRORS"),
        **{
            f"{name}_THIS_WEEK": F.log1p(F.sum(name).over(past_week))
            for name in ("ENTRIES", "ERRORS", "DEFECTS")
        },
        **{
            f"{name}_PER_ENTRY": log_rate(name)
            for name in ("DOWNS", "ERRORS", "DEFECTS", "FAILURES")
        },
        "SINCE_SERVICE": F.log1p(
            F.least(F.datediff("DATE", last_service_date), F.lit(history_days // 2))
        ),
    }
    label = F.zeroifnull(F.sum("DOWNS").over(window.rangeBetween(1, HORIZON_DAYS))) > 0
    features_df = daily_counts.withColumns({"WENT_DOWN": label, **features})
    return features_df.filter(F.col("ENTRIES") > 0).select(*EXAMPLE_COLUMNS, *features)


def train(features_df: DataFrame, cutoff_date: date, warehouse: Warehouse) -> None:
    """Fit on rows whose one-week label window ends before ``cutoff_date``, and save the weights."""
    feature_cols = [name for name in features_df.columns if name not in EXAMPLE_COLUMNS]
    train_df = features_df.filter(
        F.col("DATE") < F.lit(cutoff_date - timedelta(days=HORIZON_DAYS))
    )
    num_positives, num_negatives = train_df.agg(
        F.count_if("WENT_DOWN"), F.count_if(~F.col("WENT_DOWN"))
    ).first()
    if num_positives and num_negatives:
        vectors = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col("WENT_DOWN").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-8).fit(vectors)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, map(float, model.coefficients))),
        }
    else:
        weights = {INTERCEPT: math.log((num_positives + 1) / (num_negatives + 1))}
    warehouse.replace(
        MODEL_TABLE, create_literal_df(warehouse.spark, weights.items(), MODEL_SCHEMA)
    )


def predict(features_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score each machine-day using the saved weights (one per feature, so safe to collect)."""
    weights = dict(warehouse.read(MODEL_TABLE, MODEL_SCHEMA).collect())
    intercept = F.lit(weights.pop(INTERCEPT))
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights.items()), intercept
    )
    return features_df.select(
        *EXAMPLE_COLUMNS, (1 / (1 + F.exp(-log_odds))).alias("RISK")
    )


def quality(predictions: DataFrame, risk_steps: int = RISK_STEPS) -> DataFrame:
    """Compute the Brier score and ROC AUC. AUC uses ``risk_steps`` bins and treats risks in the same bin as ties."""
    bins = predictions.groupBy(F.floor(F.col("RISK") * risk_steps).alias("STEP")).agg(
        F.count_if("WENT_DOWN").cast("double").alias("DOWN"),
        F.count_if(~F.col("WENT_DOWN")).cast("double").alias("UP"),
        F.sum((F.col("RISK") - F.col("WENT_DOWN").cast("int")) ** 2).alias(
            "SQUARED_ERROR"
        ),
    )
    # The unpartitioned window holds at most risk_steps + 1 rows.
    negatives_below = F.sum("UP").over(Window.orderBy("STEP")) - F.col("UP") / 2
    total_count = F.sum("DOWN") + F.sum("UP")
    return bins.withColumn("OUTRANKED", negatives_below).agg(
        F.zeroifnull(total_count.cast("bigint")).alias("DAYS_CHECKED"),
        F.try_divide(
            F.sum(F.col("DOWN") * F.col("OUTRANKED")), F.sum("DOWN") * F.sum("UP")
        ).alias("AREA_UNDER_ROC"),
        F.try_divide(F.sum("SQUARED_ERROR"), total_count).alias("BRIER_SCORE"),
    )
