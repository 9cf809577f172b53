"""Streaming jobs over the health, production and defect logs, and over work order updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.measures import sum_or_zero
from millwright.operators.cleaning import add_pushdown_barrier, nullify_sentinels
from millwright.operators.reshape import union_by_name
from millwright.plans.cleaning import prepare_log
from millwright.plans.refresh import require_not_refreshed
from millwright.plans.workorders import CurrentWorkorders
from millwright.reports.production import UNIT_COUNTS
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, RECEIVED_AT
from millwright.sinks.keyed import KeyedTable
from millwright.sinks.warehouse import Warehouse
from millwright.sources.logs import UPDATE_COLUMNS, UPDATES_TABLE
from millwright.streaming.feed import Feed, deduplicate_stream

SHIFT_ORDER = ["Morning", "Evening", "Night"]
FAULT_STATUSES = ("Down", "Error")

DAILY_PRODUCTION = KeyedTable(
    "daily_production",
    keys=("DATE", "LINE_ID"),
    schema="DATE date, LINE_ID string, RECORDS bigint, UNITS_PLANNED bigint, UNITS_PRODUCED bigint, "
    "UNITS_FAILED bigint, AVG_EFFICIENCY_PCT double",
)
MACHINE_STATE = KeyedTable(
    "machine_state",
    keys=("MACHINE_ID",),
    schema="MACHINE_ID string, DATE date, LOG_ID string, STATUS string, LAST_DOWN_DATE date, LAST_RUNNING_DATE date",
)
DEFECTS_ON_FAULTS = KeyedTable(
    "defects_on_faults",
    keys=("MACHINE_ID", "DATE", "SHIFT"),
    schema="MACHINE_ID string, DATE date, SHIFT string, FAULT_COUNT bigint, DEFECT_COUNT bigint, "
    "UNITS_AFFECTED bigint, DEFECT_COST double",
)
WORKORDER_BOARD = "workorder_board"


def health_load(feed: Feed) -> StreamingQuery:
    """Append cleaned, deduplicated health records to the ``machine_health`` reporting table."""

    def append_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        require_not_refreshed(warehouse, HEALTH)
        with warehouse.release(label) as release:
            release.append(HEALTH.name, batch_df)
        warehouse.fold(HEALTH.name)

    require_not_refreshed(feed.warehouse, HEALTH)
    return feed.start(
        HEALTH.name,
        deduplicate_stream(feed.stored_rows(HEALTH)),
        "append",
        append_batch,
    )


def daily_production(feed: Feed) -> StreamingQuery:
    """Upsert daily production metrics per line; late-arriving records update the row for their event date."""
    records_df = feed.stored_rows(PRODUCTION).select(
        "ROW_DIGEST", "DATE", "LINE_ID", *UNIT_COUNTS, "EFFICIENCY_PCT"
    )
    by_date_and_line = deduplicate_stream(records_df).groupBy(*DAILY_PRODUCTION.keys)
    metrics_df = by_date_and_line.agg(
        F.count("*").alias("RECORDS"),
        *[F.sum(name).alias(name) for name in UNIT_COUNTS],
        F.avg("EFFICIENCY_PCT").alias("AVG_EFFICIENCY_PCT"),
    )
    return _start_upsert_stream(feed, DAILY_PRODUCTION, metrics_df)


def machine_state(feed: Feed) -> StreamingQuery:
    """Upsert each machine's latest status and the dates it was last down and last running.

    The latest record is chosen by date, then shift, then log ID, never by arrival time.

    Records dated after their arrival date are treated as typos and dropped. Every aggregate is a maximum,
    so no deduplication is needed and the state holds one row per machine.
    """
    cleaned_df = nullify_sentinels(prepare_log(feed.raw_rows(HEALTH), HEALTH))
    records_df = add_pushdown_barrier(
        cleaned_df.select(
            "MACHINE_ID", "DATE", "SHIFT", "LOG_ID", "STATUS", RECEIVED_AT
        )
    )
    valid_df = records_df.filter(
        F.isnotnull("MACHINE_ID") & (F.col("DATE") <= F.to_date(RECEIVED_AT))
    )
    shift_no = F.zeroifnull(F.array_position(F.lit(SHIFT_ORDER), F.col("SHIFT"))).alias(
        "SHIFT_NO"
    )
    latest_record = F.max(F.struct("DATE", shift_no, "LOG_ID", "STATUS"))
    state_df = valid_df.groupBy("MACHINE_ID").agg(
        *[latest_record[name].alias(name) for name in ("DATE", "LOG_ID", "STATUS")],
        F.max(F.when(F.col("STATUS") == "Down", F.col("DATE"))).alias("LAST_DOWN_DATE"),
        F.max(F.when(F.col("STATUS") == "Running", F.col("DATE"))).alias(
            "LAST_RUNNING_DATE"
        ),
    )
    return _start_upsert_stream(feed, MACHINE_STATE, state_df)


def defects_on_faults(feed: Feed) -> StreamingQuery:
    """Upsert the shifts in which a machine both reported a fault and produced defects.

    The two streams are unioned and aggregated per shift instead of joined, which avoids join fan-out
    and lets either side arrive first.
    """
    shift_keys = DEFECTS_ON_FAULTS.keys
    faults_df = feed.stored_rows(HEALTH).filter(F.col("STATUS").isin(*FAULT_STATUSES))
    events_df = union_by_name(
        [
            faults_df.select("ROW_DIGEST", *shift_keys, F.lit(True).alias("IS_FAULT")),
            feed.stored_rows(DEFECTS).select(
                "ROW_DIGEST", *shift_keys, "UNITS_AFFECTED", "COST_USD"
            ),
        ]
    )
    by_shift = deduplicate_stream(events_df.dropna(subset=shift_keys)).groupBy(
        *shift_keys
    )
    metrics_df = by_shift.agg(
        F.count("IS_FAULT").alias("FAULT_COUNT"),
        F.count_if(F.isnull("IS_FAULT")).alias("DEFECT_COUNT"),
        sum_or_zero("UNITS_AFFECTED").alias("UNITS_AFFECTED"),
        sum_or_zero("COST_USD").alias("DEFECT_COST"),
    )
    return _start_upsert_stream(
        feed,
        DEFECTS_ON_FAULTS,
        metrics_df.filter("FAULT_COUNT > 0 AND DEFECT_COUNT > 0"),
    )


def workorder_board(feed: Feed, as_of: date | None = None) -> StreamingQuery:
    """Merge updates into the current work orders, and aggregate counts and costs by status and priority.

    Call ``CurrentWorkorders.start_from`` first to seed the table from the work order log. Without ``as_of``,
    each batch evaluates overdue status as of its processing date. The board is fully recomputed for each batch
    rather than updated incrementally, so a mistyped cost no longer affects the totals once it is corrected.
    """

    def merge_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        workorders = CurrentWorkorders(warehouse, as_of or date.today())
        workorders.merge(batch_df)
        by_status_and_priority = workorders.read().groupBy("STATUS", "PRIORITY")
        summary_df = by_status_and_priority.agg(
            F.count("*").alias("WO_COUNT"),
            F.sum("OVERDUE_FLAG").alias("OVERDUE_WORKORDERS"),
            sum_or_zero("COST_USD").alias("TOTAL_COST"),
        )
        with warehouse.release(label) as release:
            release.replace(WORKORDER_BOARD, summary_df)

    return feed.start(
        WORKORDER_BOARD,
        feed.table(UPDATES_TABLE, UPDATE_COLUMNS),
        "append",
        merge_batch,
    )


def _start_upsert_stream(
    feed: Feed, table: KeyedTable, aggregated_df: DataFrame
) -> StreamingQuery:
    """Start an update-mode query that upserts the groups changed by each batch into ``table``."""

    def upsert_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        with warehouse.release(label) as release:
            table.upsert(release, batch_df)
        table.compact(warehouse)

    return feed.start(table.name, aggregated_df, "update", upsert_batch)
