"""Resolution time and root cause models for work orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.models.backoff import BackoffEstimator, get_baseline_prediction
from millwright.plans.cleaning import RULES
from millwright.schemas import WORKORDERS
from millwright.sinks.warehouse import Warehouse

# Longer intervals between an order's dates are treated as data entry errors.
MAX_PLAUSIBLE_DAYS = 90

# Resolution time is the wait until the scheduled date plus an overrun, which depends mostly on the spare part used.
WAIT_ESTIMATOR = BackoffEstimator([["PRIORITY"]])
OVERRUN_ESTIMATOR = BackoffEstimator(
    [["PARTS_USED", "WO_TYPE"], ["PARTS_USED"]], min_support=20
)
DURATION_ESTIMATOR = BackoffEstimator([])
CAUSE_ESTIMATOR = BackoffEstimator(
    [["WO_TYPE", "PARTS_USED"], ["PARTS_USED"], ["WO_TYPE"]]
)


def train_resolution_days(
    orders: DataFrame, completed_before: date, warehouse: Warehouse
) -> None:
    """Train on orders completed before the cutoff date and save the ``resolution_*_model`` tables."""
    train_df = orders.filter(
        _actual_days().isNotNull() & (F.col("COMPLETED_DATE") < F.lit(completed_before))
    )
    models = {
        "resolution_wait_model": WAIT_ESTIMATOR.fit_median(train_df, _scheduled_wait()),
        "resolution_overrun_model": OVERRUN_ESTIMATOR.fit_median(
            train_df, _actual_days() - _scheduled_wait()
        ),
        "resolution_median_model": DURATION_ESTIMATOR.fit_median(
            train_df, _actual_days()
        ),
    }
    with warehouse.release("resolution-model") as release:
        release.replace_all(models)


def predict_resolution_days(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score orders with the saved model, using only features available when an order is reported.

    ``BASELINE_DAYS`` is the baseline prediction: the median resolution time of all training orders.
    """
    scored = WAIT_ESTIMATOR.predict(
        orders, warehouse.read("resolution_wait_model"), "USUAL_WAIT"
    )
    scored = OVERRUN_ESTIMATOR.predict(
        scored, warehouse.read("resolution_overrun_model"), "OVERRUN"
    )
    scored = DURATION_ESTIMATOR.predict(
        scored, warehouse.read("resolution_median_model"), "BASELINE_DAYS"
    )
    days = F.coalesce(
        F.coalesce(_scheduled_wait(), "USUAL_WAIT") + F.col("OVERRUN"), "BASELINE_DAYS"
    )
    predicted = F.greatest(days, F.lit(0)).cast("double").alias("PREDICTED_DAYS")
    return scored.select(
        "WO_ID",
        "REPORTED_DATE",
        _actual_days().alias("ACTUAL_DAYS"),
        predicted,
        "BASELINE_DAYS",
    )


def resolution_days_quality(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and its baseline on completed orders."""
    return predictions.agg(
        F.count("ACTUAL_DAYS").alias("ORDERS_CHECKED"),
        F.avg(F.abs(F.col("PREDICTED_DAYS") - F.col("ACTUAL_DAYS"))).alias(
            "MEAN_ABSOLUTE_ERROR"
        ),
        F.avg(F.abs(F.col("BASELINE_DAYS") - F.col("ACTUAL_DAYS"))).alias(
            "BASELINE_ERROR"
        ),
    )


def train_root_cause(
    orders: DataFrame, reported_before: date, warehouse: Warehouse
) -> None:
    """Train on labeled orders reported before the cutoff date and save the ``root_cause_model`` table."""
    train_df = orders.filter(F.col("REPORTED_DATE") < F.lit(reported_before))
    warehouse.replace(
        "root_cause_model", CAUSE_ESTIMATOR.fit_commonest(train_df, known_cause())
    )


def suggest_root_cause(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict root causes from order type and spare part. ``BASELINE_CAUSE`` is the most frequent cause overall."""
    model = warehouse.read("root_cause_model")
    return CAUSE_ESTIMATOR.predict(orders, model, "SUGGESTION").select(
        "WO_ID",
        "REPORTED_DATE",
        known_cause().alias("KNOWN_CAUSE"),
        F.col("SUGGESTION.OUTCOME").alias("SUGGESTED_CAUSE"),
        F.col("SUGGESTION.CHANCE").alias("CONFIDENCE"),
        get_baseline_prediction(model)["OUTCOME"].alias("BASELINE_CAUSE"),
    )


def root_cause_quality(suggestions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and its baseline on orders with a known root cause."""

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("KNOWN_CAUSE")).cast("int"))

    return suggestions.agg(
        F.count("KNOWN_CAUSE").alias("ORDERS_CHECKED"),
        accuracy("SUGGESTED_CAUSE").alias("ACCURACY"),
        accuracy("BASELINE_CAUSE").alias("BASELINE_ACCURACY"),
    )


def known_cause() -> Column:
    """Return an order's root cause, or null while it is under investigation."""
    return F.nullif("ROOT_CAUSE", F.lit(RULES[WORKORDERS].defaults["ROOT_CAUSE"]))


def _nullify_out_of_range(days: Column) -> Column:
    return F.when(days.between(0, MAX_PLAUSIBLE_DAYS), days)


def _actual_days() -> Column:
    return F.when(
        F.col("STATUS") == "Completed", _nullify_out_of_range(F.col("RESOLUTION_DAYS"))
    )


def _scheduled_wait() -> Column:
    return _nullify_out_of_range(F.datediff("SCHEDULED_DATE", "REPORTED_DATE"))
