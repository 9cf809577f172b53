"""Ridge regression on two crossed factors of arbitrary cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millwright.operators.joins import join_aggregate
from millwright.operators.reshape import prepend_literal_columns, union_by_name
from millwright.scratch import keep_only_result, materialize

MAX_ITERATIONS = 1_000


@keep_only_result
def crossed_effects(
    rows: DataFrame,
    first: str,
    second: str,
    value: str,
    penalty: float,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Fit ``value = mean + a[first] + b[second]``, with L2 regularization of strength ``penalty`` on the effects.

    Returns one row per level of each factor: ``FACTOR`` (the column name), ``LEVEL``, ``RECORDS`` and
    ``ADJUSTED_MEAN`` (the mean plus the level's effect), which is within ``tolerance`` of the exact solution.

    After scaling each level by sqrt(records + penalty) and eliminating the second factor, the normal equations
    are (I - W W')x = c, where W has one entry per observed pair of levels. They are solved with a distributed
    conjugate gradient method that collects only three scalars to the driver per iteration.
    """
    pairs = rows.groupBy(F.col(first).alias("A"), F.col(second).alias("B"))
    cells = materialize(
        pairs.agg(F.count("*").alias("RECORDS"), F.sum(value).alias("TOTAL")), "cells"
    )
    mean = cells.agg(F.try_divide(F.sum("TOTAL"), F.sum("RECORDS"))).first()[0] or 0.0

    def aggregate_levels(factor: str) -> DataFrame:
        records = F.sum("RECORDS")
        scale = F.sqrt(F.sum("RECORDS") + penalty)
        residual = (F.sum("TOTAL") - records * mean) / scale
        totals = cells.groupBy(factor).agg(
            records.alias("RECORDS"), scale.alias("SCALE"), residual.alias("VALUE")
        )
        return materialize(totals, "levels")

    a_levels = aggregate_levels("A")
    b_levels = aggregate_levels("B")
    scaled = cells.join(a_levels.select("A", F.col("SCALE").alias("SCALE_A")), "A")
    scaled = scaled.join(b_levels.select("B", F.col("SCALE").alias("SCALE_B")), "B")
    weights = materialize(
        scaled.selectExpr("A", "B", "RECORDS / SCALE_A / SCALE_B AS WEIGHT"), "weights"
    )

    rhs = _subtract(a_levels, _product_terms(weights, b_levels, "B", "A"), "A")
    a_effects = _solve_conjugate_gradient(weights, rhs, tolerance * penalty)
    b_effects = _subtract(b_levels, _product_terms(weights, a_effects, "A", "B"), "B")
    adjusted_mean = (mean + F.col("VALUE") / F.col("SCALE")).alias("ADJUSTED_MEAN")
    return union_by_name(
        prepend_literal_columns(
            effects.select(F.col(key).alias("LEVEL"), "RECORDS", adjusted_mean),
            FACTOR=factor,
        )
        for effects, key, factor in ((a_effects, "A", first), (b_effects, "B", second))
    )


def _solve_conjugate_gradient(
    weights: DataFrame, rhs: DataFrame, residual_tolerance: float
) -> DataFrame:
    """Solve (I - W W')x = c, returning ``rhs`` with its ``VALUE`` column c replaced by x.

    Uses the Chronopoulos-Gear variant, which needs one pass per iteration. The unscaled system is diagonally
    dominant by the penalty, so each effect's error is bounded by the largest unscaled residual divided by the
    penalty. Iteration stops once that residual is within ``residual_tolerance``.
    """
    # R is the residual and P the search direction; MR and MP are their products with the matrix.
    initial_state = rhs.selectExpr(
        "A", "RECORDS", "SCALE", "0D AS X", "VALUE AS R", "0D AS P", "0D AS MP"
    )
    state = materialize(initial_state, "solver")
    previous_norm_sq = alpha = None
    for _ in range(MAX_ITERATIONS):
        b_vector = _sum_by(
            _product_terms(weights, state.withColumnRenamed("R", "VALUE"), "A", "B"),
            "B",
        )
        a_terms = join_aggregate(weights, b_vector, "B", "inner").selectExpr(
            "A", "WEIGHT * VALUE AS VALUE"
        )
        with_product = _sum_by(union_by_name([state, a_terms]), "A").selectExpr(
            *initial_state.columns, "R - VALUE AS MR"
        )
        observation = Observation()
        metrics = (
            "sum(R * R) AS NORM",
            "sum(R * MR) AS CURVATURE",
            "max(abs(R * SCALE)) AS WORST",
        )
        state = materialize(
            with_product.observe(observation, *map(F.expr, metrics)), "solver"
        )
        norm_sq, curvature, max_residual = (
            observation.get[name] for name in ("NORM", "CURVATURE", "WORST")
        )
        if max_residual is None or max_residual <= residual_tolerance:
            return state.withColumnRenamed("X", "VALUE").select(rhs.columns)

        beta = norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        alpha = norm_sq / (curvature - beta * norm_sq / alpha if beta else curvature)
        previous_norm_sq = norm_sq
        state = (
            state.withColumns(
                {
                    "P": F.col("R") + beta * F.col("P"),
                    "MP": F.col("MR") + beta * F.col("MP"),
                }
            )
            .withColumns(
                {
                    "X": F.col("X") + alpha * F.col("P"),
                    "R": F.col("R") - alpha * F.col("MP"),
                }
            )
            .drop("MR")
        )
    raise ArithmeticError(
        f"The effects did not settle within {MAX_ITERATIONS} iterations."
    )


def _product_terms(
    weights: DataFrame, vector: DataFrame, join_key: str, output_key: str
) -> DataFrame:
    """Return the unsummed terms of a matrix-vector product."""
    return weights.join(vector.select(join_key, "VALUE"), join_key).selectExpr(
        output_key, "WEIGHT * VALUE AS VALUE"
    )


def _subtract(vector: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    return _sum_by(
        union_by_name([vector, terms.withColumn("VALUE", -F.col("VALUE"))]), key
    )


def _sum_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in rows.columns if name != key]
    )
