"""Tests that deduplication keeps rows per task roughly constant as the input grows."""

import re

import pytest

from millwright import files, session
from millwright.catalogue import QUERIES
from millwright.period import AS_OF


@pytest.mark.parametrize(
    ("megabytes", "tasks"), [(400, 100), (804, 200), (6_400, 200), (6_404, 1_601)]
)
def test_partition_count_is_capped_until_partitions_exceed_size_limit(
    spark, monkeypatch, megabytes, tasks
):
    monkeypatch.setattr(files, "input_size", lambda _: megabytes * 1024**2)
    assert session.estimate_partition_count(spark.range(0)) == tasks
