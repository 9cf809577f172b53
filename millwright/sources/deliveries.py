"""Split an archived table into batches by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.schemas import RECEIVED_AT


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split into similarly sized batches, oldest first. Each row is in exactly one batch; some may be empty."""
    quantiles = F.percentile_approx(
        RECEIVED_AT, [i / num_batches for i in range(1, num_batches + 1)], 100
    )
    cutoffs = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * num_batches
    batches = []
    for cutoff in cutoffs[:-1]:
        in_batch = F.col(RECEIVED_AT) <= F.lit(cutoff).cast("timestamp_ntz")
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]
