"""Tests that jobs affecting few rows avoid repeated full-table shuffles."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millwright.catalogue import QUERIES
from millwright.operators.joins import split_by_key_filter
from tests.comparison import assert_rows_equal

ROWS, NOTE_BYTES = 2_000, 2_000


@pytest.mark.parametrize(("words", "most"), [(1, 1_000), (1_024, 110)])
def test_split_by_key_filter_preserves_rows_regardless_of_saturation(
    spark, words, most
):
    df = spark.range(1_000).select(
        F.nullif("id", F.lit(0)).cast("string").alias("key"), "id"
    )
    candidates_df, unmatched_df = split_by_key_filter(
        df, df.filter("id < 100"), "key", words
    )
    assert_rows_equal(
        candidates_df.union(unmatched_df),
        [(str(n) if n else None, n) for n in range(1_000)],
    )
    assert unmatched_df.filter("id < 100").isEmpty() and candidates_df.count() <= most
