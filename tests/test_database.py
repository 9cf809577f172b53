"""Tests for database loads, using an embedded Derby database visible only to the test process."""

import pytest

from millwright.period import AS_OF
from millwright.plans.cleaning import stored
from millwright.reports.verification import run_reports
from millwright.schemas import HEALTH
from millwright.sinks.database import Database, embedded_database
from tests.builders import make_reporting_df


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_creates_tables_with_declared_types_and_lengths(spark, database, monkeypatch):
    monkeypatch.setattr(Database, "declares_lengths", True)
    database.replace_table(HEALTH, make_reporting_df(spark, HEALTH))
    query = """SELECT COLUMNNAME, CAST(COLUMNDATATYPE AS VARCHAR(40)) AS DECLARED
               FROM SYS.SYSCOLUMNS JOIN SYS.SYSTABLES ON REFERENCEID = TABLEID WHERE TABLENAME = 'MACHINE_HEALTH'"""
    column_types = dict(
        spark.read.format("jdbc").load(url=database.url, query=query).collect()
    )
    assert (
        column_types.items()
        >= {
            "MACHINE_ID": "VARCHAR(10)",
            "DATE": "DATE",
            "UPTIME_HOURS": "DOUBLE",
        }.items()
    )


def test_reads_jdbc_settings_from_session_config(spark, configure):
    assert Database.from_session(spark) is None
    configure(
        {
            "spark.millwright.jdbc.url": "jdbc:derby:memory:plant",
            "spark.millwright.jdbc.user": "loader",
        }
    )
    assert Database.from_session(spark) == Database(
        "jdbc:derby:memory:plant", {"user": "loader"}
    )
