"""Tests for shared scratch directory configuration and cleanup."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from millwright.catalogue import QUERIES
from millwright.scratch import (
    SHARED_FOLDER_SETTING,
    keep_only_result,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from millwright.session import run_concurrently


@pytest.fixture
def new_folders(spark):
    """Return a function that lists the name prefixes of scratch directories added during the test."""
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    initial_paths = set(shared_dir.iterdir())
    return lambda: sorted(
        path.name.partition("-")[0]
        for path in set(shared_dir.iterdir()) - initial_paths
    )


def test_temporary_scratch_removes_only_its_own_directories(spark, new_folders):
    retained_df = materialize(spark.range(3), "kept")
    with temporary_scratch(spark):
        run_concurrently(spark, [partial(materialize, retained_df, "passing")] * 2)
        assert new_folders() == ["kept", "passing", "passing"]
    assert new_folders() == ["kept"]


def test_keep_only_result_removes_intermediate_directories(spark, new_folders):
    @keep_only_result
    def twice(df):
        return materialize(materialize(df, "step"), "step")

    assert twice(spark.range(3)).count() == 3
    assert new_folders() == ["twice"]


def test_scratch_path_requires_shared_folder_setting_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
