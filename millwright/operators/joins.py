"""Joins that tolerate skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.reshape import union_by_name

# Bloom filter sizing for ``split_by_key_filter``: maximum 64-bit words, and bits set per key (all in one word).
FILTER_WORDS, BITS_PER_KEY = 2**19, 3


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join an aggregate with one row per key to a DataFrame that may have hot keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregate on the join key would reuse its existing partitioning, so it is rebalanced first.
    """
    return df.join(aggregate_df.hint("rebalance"), key, how)


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    Only the possible matches need to be joined. Null counts as a key, and ``key`` must have the same type on both
    sides. Broadcasts a bounded-size Bloom filter: more keys cause more false positives, but never false negatives.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = F.lit(0)
    for bit in range(BITS_PER_KEY):
        bit_offset = (
            F.shiftrightunsigned(F.xxhash64(key), 58 - 6 * bit)
            .bitwiseAND(63)
            .cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("FILTER_WORD")).agg(
        F.bit_or(mask).alias("FILTER_BITS")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("FILTER_WORD"), "left"
    )
    might_match = F.coalesce("FILTER_BITS", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def asof_join(
    df: DataFrame, events: DataFrame, key: str, day: str, event: str
) -> DataFrame:
    """Join each row to the latest ``event`` for its key on or before its ``day``.

    Same-day ties are broken by the greatest event. Both sides are first reduced to one row per key and day,
    which bounds each window partition by the number of days and avoids joining rows to all earlier events.
    """
    grouped = union_by_name(
        [events.select(key, day, event), df.select(key, day)]
    ).groupBy(key, day)
    daily_events = grouped.agg(
        F.max(F.when(F.isnotnull(key) & F.isnotnull(day), F.col(event))).alias(event)
    )
    window = (
        Window.partitionBy(key)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(
        daily_events.withColumn(event, F.last(event, ignorenulls=True).over(window)),
        [key, day],
        "left",
    )
