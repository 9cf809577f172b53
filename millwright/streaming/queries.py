"""Queries that replay each streaming job over a source folder's archived tables and return its final output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.period import UPDATES_AS_OF
from millwright.plans.workorders import CurrentWorkorders
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS, LogSpec
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import UPDATES_TABLE, read_log
from millwright.streaming import bursts, intake, live_tables
from millwright.streaming.feed import Feed
from millwright.streaming.replay import replay


def stream_health_load(spark: SparkSession, source: str) -> DataFrame:
    """Replay the health stream and return record counts, machine counts and hours per date and status."""
    health_df = _replay_logs(
        spark, source, live_tables.health_load, HEALTH
    ).read_or_empty(HEALTH.name, HEALTH.schema)
    return health_df.groupBy("DATE", "STATUS").agg(
        F.count("*").alias("LOG_COUNT"),
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
        *[F.sum(name).alias(name) for name in ("UPTIME_HOURS", "DOWNTIME_HOURS")],
    )


def stream_daily_production(spark: SparkSession, source: str) -> DataFrame:
    """Replay the production stream and return daily metrics per line."""
    return live_tables.DAILY_PRODUCTION.read(
        _replay_logs(spark, source, live_tables.daily_production, PRODUCTION)
    )


def stream_machine_state(spark: SparkSession, source: str) -> DataFrame:
    """Replay the health stream and return each machine's latest status and last breakdown date."""
    return live_tables.MACHINE_STATE.read(
        _replay_logs(spark, source, live_tables.machine_state, HEALTH)
    )


def stream_defect_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Replay the defect stream and return bursts of the same defect on the same machine."""
    return bursts.BURSTS.read(
        _replay_logs(spark, source, bursts.defect_bursts, DEFECTS)
    )


def stream_defects_on_faults(spark: SparkSession, source: str) -> DataFrame:
    """Replay the health and defect streams and return the shifts in which a machine had both faults and defects."""
    warehouse = _replay_logs(
        spark, source, live_tables.defects_on_faults, HEALTH, DEFECTS
    )
    return live_tables.DEFECTS_ON_FAULTS.read(warehouse)


def stream_workorder_board(
    spark: SparkSession, source: str, as_of: date = UPDATES_AS_OF
) -> DataFrame:
    """Replay the update stream and return work order counts and costs by status and priority."""
    warehouse = Warehouse.at(spark)
    CurrentWorkorders(warehouse, as_of).start_from(read_log(spark, source, WORKORDERS))
    replay(
        partial(live_tables.workorder_board, as_of=as_of),
        source,
        [UPDATES_TABLE],
        warehouse,
    )
    return warehouse.read(live_tables.WORKORDER_BOARD)


def _replay_logs(
    spark: SparkSession,
    source: str,
    job: Callable[[Feed], StreamingQuery],
    *logs: LogSpec,
) -> Warehouse:
    warehouse = Warehouse.at(spark)
    replay(job, source, [log.raw_name for log in logs], warehouse)
    return warehouse
