"""Tests for cleaning rules whose results depend on step order."""

import pyarrow.parquet as pq
import pytest

from millwright.audit.rows import row_accounts
from millwright.operators import cleaning as steps
from millwright.plans.cleaning import stored
from tests.comparison import assert_rows_equal


def test_cleaning_steps_accept_arbitrary_schema(spark):
    df = spark.createDataFrame(
        [("none", float("nan"), "a_b")], "text string, number double, label string"
    )
    assert_rows_equal(
        steps.nullify_sentinels(steps.standardize_labels(df, ["label", "absent"])),
        [(None, None, "A_B")],
    )


@pytest.mark.parametrize("headers", [("a b", "A_B"), ("ok", "???")])
def test_invalid_headers_raise_schema_error(spark, headers):
    with pytest.raises(steps.SchemaError):
        steps.normalize_headers(spark.range(1).selectExpr("1", "2").toDF(*headers))
