"""Lookup models that back off from a specific context to a more general one.

A model is a human-readable table with one row per ``CONTEXT``, such as ``{"WO_TYPE":"Emergency"}``.
Fitting is an aggregation and scoring is one join per level, regardless of the number of contexts and outcomes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.grouping import compute_exact_percentiles, argmax_with_weight

EMPTY_CONTEXT = "{}"


@dataclass(frozen=True)
class BackoffEstimator:
    """Fit and apply backoff models.

    ``levels`` lists the columns of each context, most specific first; the final fallback is the empty context.
    Other contexts need at least ``min_support`` training rows to be used. Null is treated as a distinct value.
    """

    levels: Sequence[Sequence[str]]
    min_support: int = 10

    def fit_median(self, df: DataFrame, outcome: Column) -> DataFrame:
        """Fit a model whose ``PREDICTION`` is the median of an integer outcome."""
        examples = self._examples(df, outcome)
        return self._supported(
            compute_exact_percentiles(
                examples, ["CONTEXT"], "OUTCOME", {"PREDICTION": 50}, "SUPPORT"
            )
        )

    def fit_commonest(self, df: DataFrame, outcome: Column) -> DataFrame:
        """Fit a model whose ``PREDICTION`` holds the most frequent ``OUTCOME`` and its Laplace-smoothed ``CHANCE``."""
        counts = self._examples(df, outcome).groupBy("CONTEXT", "OUTCOME").count()
        mode = argmax_with_weight(F.col("OUTCOME"), F.col("count"))
        support = F.sum("count")
        prediction = F.struct(
            mode["value"].alias("OUTCOME"),
            ((mode["weight"] + 1) / (support + 2)).alias("CHANCE"),
        )
        return self._supported(
            counts.groupBy("CONTEXT").agg(
                support.alias("SUPPORT"), prediction.alias("PREDICTION")
            )
        )

    def predict(self, df: DataFrame, model: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each row's most specific known context; null if the model is empty."""
        scored = df.withColumn(output_col, get_baseline_prediction(model))
        for level in reversed(self.levels):
            joined = scored.withColumn("CONTEXT", _context_key(level)).join(
                model, "CONTEXT", "left"
            )
            scored = joined.select(
                *df.columns, F.coalesce("PREDICTION", output_col).alias(output_col)
            )
        return scored

    def _examples(self, df: DataFrame, outcome: Column) -> DataFrame:
        contexts = F.array(*map(_context_key, self.levels), F.lit(EMPTY_CONTEXT))
        return df.filter(outcome.isNotNull()).select(
            F.explode(contexts).alias("CONTEXT"), outcome.alias("OUTCOME")
        )

    def _supported(self, model: DataFrame) -> DataFrame:
        return model.filter(
            (F.col("SUPPORT") >= self.min_support) | (F.col("CONTEXT") == EMPTY_CONTEXT)
        )


def get_baseline_prediction(model: DataFrame) -> Column:
    """Return the model's fallback prediction (the empty context) as a scalar subquery."""
    return model.filter(F.col("CONTEXT") == EMPTY_CONTEXT).select("PREDICTION").scalar()


def _context_key(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
