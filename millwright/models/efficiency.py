"""Separate operator effects from production line effects on efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.effects import crossed_effects

# Efficiencies outside this range are treated as data entry errors.
PLAUSIBLE_EFFICIENCY_PCT = (0, 200)


def compute_adjusted_efficiency(
    production: DataFrame, penalty: float = 20
) -> DataFrame:
    """Estimate each line's efficiency with an average operator, and each operator's on an average line.

    ``penalty`` shrinks each effect toward zero as if that many average records had been added, which prevents
    overfitting to a few unusually good shifts.
    """
    in_range = F.col("EFFICIENCY_PCT").between(*PLAUSIBLE_EFFICIENCY_PCT)
    valid_df = production.filter(
        F.isnotnull("LINE_ID") & F.isnotnull("OPERATOR_ID") & in_range
    )
    return crossed_effects(
        valid_df, "LINE_ID", "OPERATOR_ID", "EFFICIENCY_PCT", penalty
    ).select(
        F.when(F.col("FACTOR") == "LINE_ID", "line")
        .otherwise("operator")
        .alias("KIND"),
        F.col("LEVEL").alias("MEMBER_ID"),
        "RECORDS",
        F.col("ADJUSTED_MEAN").alias("ADJUSTED_EFFICIENCY_PCT"),
    )
