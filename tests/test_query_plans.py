"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from millwright.audit.rows import repeated_ids
from millwright.catalogue import QUERIES
from millwright.operators.joins import asof_join, join_aggregate
from millwright.operators.reshape import union_by_name
from millwright.period import AS_OF
from millwright.plans.cleaning import clean_log_minimal, stored
from millwright.schemas import HEALTH, LOGS
from millwright.scratch import materialize
from millwright.sources.logs import read_log
from tests.builders import make_reporting_df
from tests.comparison import assert_rows_equal

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000

JOINING_OR_WINDOWED_REPORTS = [
    "defects_vs_uptime",
    "machine_scorecard",
    "downtime_episodes",
    "top_error_codes",
    "status_long_run_shares",
    "rolling_failure_rate",
    "failure_control_chart",
    "shift_oee",
    "machine_reliability",
    "workorder_backlog",
    "downtime_while_overdue",
    "defects_since_maintenance",
    "maintenance_effect",
    "resolution_time_percentiles",
    "defect_breakdowns",
    "repeated_ids",
    "profile_reconciliation",
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def eager_skew_splitting(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.parametrize("log", LOGS, ids=lambda log: log.name)
def test_cleaning_shuffles_once_and_minimal_cleaning_does_not_shuffle(
    spark, tiny_sample, explain, log
):
    raw_df = read_log(spark, tiny_sample, log)
    assert explain(stored(raw_df, log)).count("Exchange") == 1
    assert "Exchange" not in explain(clean_log_minimal(raw_df, log))


def test_slicer_filter_does_not_recompute_cleaning_expression(
    spark, tiny_sample, explain
):
    plan = explain(QUERIES["health_shift_slice"](spark, tiny_sample), "formatted")
    conditions = re.findall(r"^Condition : .*", plan, re.MULTILINE)
    assert any("Evening" in condition for condition in conditions)
    assert not any("initcap" in condition for condition in conditions)


@pytest.mark.parametrize("name", JOINING_OR_WINDOWED_REPORTS)
def test_report_plans_are_distributed_and_jit_compilable(
    spark, tiny_sample, configure, explain, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    report_df = QUERIES[name](spark, tiny_sample)
    plan = explain(report_df)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\([^,]* (ASC|DESC)", plan
    ), "a window has no partition"
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", explain(report_df, "codegen")
    )
    assert method_sizes and all(
        0 < int(size) < JIT_METHOD_SIZE_LIMIT for size in method_sizes
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_sample, explain):
    assert "TakeOrderedAndProject" in explain(
        QUERIES["top_defect_types"](spark, tiny_sample)
    )
    assert re.search(
        "WindowGroupLimit .*Partial",
        explain(QUERIES["top_error_codes"](spark, tiny_sample)),
    )


@pytest.fixture(scope="module")
def hot_rows(spark):
    skewed_df = spark.range(0, 100_000, numPartitions=8).select(
        F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0).alias("key"),
        F.lit(date(2024, 1, 2)).alias("day"),
        F.xxhash64("id").alias("payload"),
    )
    return materialize(skewed_df, "hot-rows")


def test_join_aggregate_splits_skewed_partitions(
    hot_rows, eager_skew_splitting, explain
):
    joined_df = join_aggregate(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in explain(joined_df)


def test_asof_join_splits_skewed_partitions(hot_rows, eager_skew_splitting, explain):
    events_df = hot_rows.withColumnRenamed("payload", "event")
    joined_df = asof_join(hot_rows, events_df, key="key", day="day", event="event")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in explain(joined_df)


def test_duplicate_id_audit_splits_skewed_partitions(
    spark, hot_rows, eager_skew_splitting, explain
):
    health_df = hot_rows.selectExpr("string(key) AS LOG_ID", "string(payload) AS NOTES")
    duplicates_df = repeated_ids(
        union_by_name([make_reporting_df(spark, HEALTH), health_df]), HEALTH
    )
    assert_rows_equal(duplicates_df, [("machine_health", "0", 99_001, "NOTES")])
    assert "skew=true" in explain(duplicates_df)
