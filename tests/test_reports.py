"""Tests for reports with no SQL equivalent and for row ordering guarantees."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.catalogue import QUERIES
from millwright.period import AS_OF
from millwright.reports import estimates, machines, maintenance
from millwright.reports.narrative import defect_narrative
from millwright.schemas import DEFECTS, HEALTH, WORKORDERS
from tests.builders import make_reporting_df
from tests.comparison import assert_rows_equal


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    exprs = [
        "string(id % 400000) AS MACHINE_ID",
        "'O' AS OPERATOR_ID",
        "string(id % 3) AS SHIFT",
        "curdate() AS DATE",
    ]
    sketches_df = estimates.build_distinct_count_sketches(
        spark.range(600_000).selectExpr(*exprs)
    )
    assert sketches_df.agg(F.max(F.length("MACHINES"))).first()[0] < 17_000
    overall = (
        estimates.estimate_distinct_counts(sketches_df).filter("GRAIN = 'all'").first()
    )
    assert overall.MACHINES == pytest.approx(400_000, rel=0.05)


def test_correlation_is_null_when_either_variable_is_constant(spark):
    def make_health_rows(month, *hours):
        day = date(2024, month, 1)
        return [
            {"MACHINE_ID": m, "DATE": day, "UPTIME_HOURS": up, "DOWNTIME_HOURS": down}
            for m, up, down in hours
        ]

    near_constant_rows = make_health_rows(
        1, ("M1", 0.1, 1.0), ("M1", 0.2, 0.0), ("M2", 0.3, 1.0), ("M3", 0.3, 1.0)
    )
    varying_rows = make_health_rows(
        2, ("M1", 1.0, 1.0), ("M2", 2.0, 1.0), ("M3", 3.0, 1.0)
    )
    health_df = make_reporting_df(spark, HEALTH, *near_constant_rows, *varying_rows)
    defects_df = make_reporting_df(
        spark, DEFECTS, {"MACHINE_ID": "M1", "DATE": date(2024, 1, 5)}
    )
    expected = [(date(2024, 1, 1), 3, None, None), (date(2024, 2, 1), 3, None, 0.0)]
    assert_rows_equal(
        machines.uptime_defect_correlation(health_df, defects_df), expected
    )


def test_backlog_includes_reported_date_and_excludes_completed_date(spark):
    jan_1, jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in (1, 2, 3, 4))
    order = {
        "REPORTED_DATE": jan_2,
        "SCHEDULED_DATE": jan_2,
        "COMPLETED_DATE": jan_4,
        "STATUS": "Completed",
    }
    backlog_df = maintenance.compute_daily_backlog(
        make_reporting_df(spark, WORKORDERS, order), jan_1, jan_4
    ).drop("PRIORITY")
    assert_rows_equal(
        backlog_df,
        [
            (jan_1, 0, 0, None),
            (jan_2, 1, 0, 0.0),
            (jan_3, 1, 1, 1.0),
            (jan_4, 0, 0, None),
        ],
    )


def test_defect_narrative_reports_trend_rising_type_and_outlier(spark):
    def make_defects(line_id, defect_type, days_ago):
        return [
            {
                "LINE_ID": line_id,
                "DEFECT_TYPE": defect_type,
                "MACHINE_ID": "M1",
                "DATE": AS_OF - timedelta(n),
            }
            for n in days_ago
        ]

    rows = make_defects("Calm", "Burr", range(1, 57)) + make_defects(
        "Wild", "Burr", range(1, 57)
    )
    rows += (
        make_defects("Wild", "Crack", [3] * 40)
        + make_defects("Better", "Burr", range(29, 57))
        + [{"LINE_ID": "Bare"}]
    )
    narratives = {
        row.LINE_ID: row
        for row in defect_narrative(
            make_reporting_df(spark, DEFECTS, *rows), AS_OF
        ).collect()
    }
    trends = {line_id: row.TREND for line_id, row in narratives.items()}
    assert trends == {
        "Calm": "steady",
        "Wild": "rising",
        "Better": "falling",
        "Bare": "steady",
    }
    assert "Crack is on the rise, up from 0 to 40." in narratives["Wild"].NARRATIVE
    assert "2024-04-28 stands out with 41 incidents" in narratives["Wild"].NARRATIVE
    assert narratives["Calm"].NARRATIVE.endswith(
        "is steady, with 28 in the last 28 days against 28 in the 28 before."
    )
    totals_only_text = "Bare logged 1 defect incident (0% critical), affecting 0 units at a cost of $0.00."
    assert narratives["Bare"].NARRATIVE == totals_only_text
