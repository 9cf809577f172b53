"""Tests for dashboard filters and the tables published by a refresh."""

from datetime import date
from pathlib import Path

import pytest

from millwright.catalogue import QUERIES
from millwright.dashboards import star
from millwright.dashboards.boards import PRODUCTION_DASHBOARD, WORKORDER_DASHBOARD
from millwright.dashboards.model import Selection
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS
from tests.builders import make_reporting_df
from tests.comparison import assert_rows_equal


def test_date_range_filter_is_inclusive(spark):
    production_df = make_reporting_df(
        spark, PRODUCTION, {}, *[{"DATE": date(2024, 1, day)} for day in (1, 2, 3, 4)]
    )
    selected_df = PRODUCTION_DASHBOARD.select(
        production_df, Selection(first_day=date(2024, 1, 2), last_day=date(2024, 1, 3))
    )
    assert_rows_equal(selected_df.selectExpr("day(DATE)"), [(2,), (3,)])


def test_overdue_order_count_uses_as_of_date(spark):
    orders_df = make_reporting_df(
        spark, WORKORDERS, {"SCHEDULED_DATE": date(2024, 1, 1), "OVERDUE_FLAG": 0}
    )
    for as_of, overdue_count in (
        (None, 0),
        (date(2024, 1, 1), 0),
        (date(2024, 1, 2), 1),
    ):
        selected_df = WORKORDER_DASHBOARD.select(orders_df, Selection(as_of=as_of))
        assert_rows_equal(
            WORKORDER_DASHBOARD.cards(selected_df, "OVERDUE_WORKORDERS"),
            [(overdue_count,)],
        )


def create_star_schema_tables(spark, *extra_health_rows):
    health_row = {"MACHINE_ID": "M1", "DATE": date(2024, 2, 28), "NOTES": "kept"}
    return {
        HEALTH: make_reporting_df(
            spark, HEALTH, health_row, health_row, *extra_health_rows
        ),
        PRODUCTION: make_reporting_df(spark, PRODUCTION, {"LINE_ID": "L1"}),
        WORKORDERS: make_reporting_df(
            spark, WORKORDERS, {"MACHINE_ID": "m1", "REPORTED_DATE": date(2024, 3, 1)}
        ),
        DEFECTS: make_reporting_df(spark, DEFECTS, {"MACHINE_ID": "M1"}),
    }


def test_dimensions_are_conformed_and_surrogate_keys_are_stable(spark, warehouse):
    members_df = star.publish_star_schema(create_star_schema_tables(spark), warehouse)
    expected = [
        ("DATE", "2024-02-28", 2, 0, 0, 0),
        ("DATE", "2024-02-29", 0, 0, 0, 0),
        ("DATE", "2024-03-01", 0, 0, 1, 0),
        ("DATE", None, 0, 1, 0, 1),
        ("SHIFT", None, 2, 1, 0, 1),
        ("MACHINE_ID", "M1", 2, 0, 0, 1),
        ("MACHINE_ID", "m1", 0, 0, 1, 0),
        ("MACHINE_ID", None, 0, 0, 0, 0),
        ("LINE_ID", "L1", 0, 1, 0, 0),
        ("LINE_ID", None, 0, 0, 0, 1),
        ("PRODUCT_TYPE", None, 0, 1, 0, 1),
        ("OPERATOR_ID", None, 2, 1, 0, 0),
    ]
    assert_rows_equal(members_df.drop("MEMBER_KEY"), expected)
    old_facts_df = warehouse.read("fact_machine_health")
    star.publish_star_schema(
        create_star_schema_tables(
            spark, {"MACHINE_ID": "A0", "DATE": date(2014, 3, 1)}
        ),
        warehouse,
    )
    assert (
        warehouse.read("dim_date").count()
        == (date(2024, 3, 1) - date(2014, 3, 1)).days + 2
    )
    dim_machine_df = warehouse.read("dim_machine_id")
    dim_date_df = warehouse.read("dim_date")
    joined_df = old_facts_df.join(dim_machine_df, "MACHINE_ID_KEY").join(
        dim_date_df, "DATE_KEY"
    )
    assert_rows_equal(
        joined_df.select("MACHINE_ID", "DATE", "NOTES"),
        [("M1", date(2024, 2, 28), "kept")] * 2,
    )


def test_surrogate_key_collision_aborts_publish(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        star.F, "xxhash64", lambda column: star.F.length(column).cast("bigint")
    )
    with pytest.raises(
        Exception, match="Key 2 of MACHINE_ID has not exactly one member"
    ):
        star.publish_star_schema(create_star_schema_tables(spark), warehouse)
    assert not warehouse.releases()
