"""Upserts that maintain one current row per work order, and each order's status history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import sentinel_to_null, standard_label
from millwright.operators.cleaning import add_pushdown_barrier, nullify_sentinels
from millwright.operators.ordering import collapse_runs
from millwright.plans.cleaning import prepare_log, with_indicators
from millwright.schemas import RECEIVED_AT, WORKORDERS
from millwright.session import run_concurrently
from millwright.sinks.keyed import KeyedTable
from millwright.sinks.warehouse import Warehouse

ORDERS = KeyedTable(
    "current_workorders",
    keys=("WO_ID",),
    schema=f"{WORKORDERS.ddl}, LAST_UPDATE_ID bigint, CHANGED_AT timestamp_ntz, WITHDRAWN boolean",
)
ORDERS_WITHOUT_ID_TABLE = "workorders_without_id"
UPDATES_WITHOUT_ID_TABLE = "workorder_updates_without_id"
INITIAL_LOAD_LABEL = "workorders-start"


@dataclass(frozen=True)
class CurrentWorkorders:
    """A warehouse table holding the current state of each work order.

    A withdrawn order is kept as a tombstone with its withdrawal timestamp, so that a late-arriving older
    update cannot restore it.
    """

    warehouse: Warehouse
    as_of: date

    def start_from(self, raw_df: DataFrame) -> None:
        """Initialize the table with the last received row for each order. No-op if already initialized."""
        if INITIAL_LOAD_LABEL in self.warehouse.labels():
            return
        orders_df = _deduplicate_orders(
            _prepare_orders(raw_df, self.as_of), RECEIVED_AT
        ).drop(RECEIVED_AT)
        with self.warehouse.release(INITIAL_LOAD_LABEL) as release:
            release.replace_all(
                {
                    ORDERS.name: orders_df,
                    ORDERS_WITHOUT_ID_TABLE: raw_df.filter(~_has_id()),
                }
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of raw updates. Updates without an order ID are deduplicated and quarantined.

        The latest change for each order is kept regardless of batch order, so replaying a batch is idempotent.
        """
        changes_df = _prepare_orders(updates_df, self.as_of).withColumnRenamed(
            "UPDATE_ID", "LAST_UPDATE_ID"
        )
        latest_df = _deduplicate_orders(
            changes_df, "CHANGED_AT", "LAST_UPDATE_ID", "WITHDRAWN"
        )
        version = F.struct("CHANGED_AT", "LAST_UPDATE_ID")
        previously_updated_df = ORDERS.read(self.warehouse).filter(
            F.isnotnull("CHANGED_AT")
        )
        joined_df = latest_df.join(
            previously_updated_df.select("WO_ID", version.alias("HELD")),
            "WO_ID",
            "left",
        )
        upserts_df = joined_df.filter(
            F.isnull("HELD") | (version > F.col("HELD"))
        ).drop("HELD")
        quarantined_df = self.warehouse.read_or_empty(
            UPDATES_WITHOUT_ID_TABLE, "UPDATE_ID bigint"
        )
        missing_id_df = (
            updates_df.filter(~_has_id())
            .dropDuplicates(["UPDATE_ID"])
            .join(quarantined_df, "UPDATE_ID", "anti")
        )
        with self.warehouse.release("workorders-merge") as release:
            quarantine_task = partial(
                release.append, UPDATES_WITHOUT_ID_TABLE, missing_id_df
            )
            run_concurrently(
                self.warehouse.spark,
                [partial(ORDERS.upsert, release, upserts_df), quarantine_task],
            )
        ORDERS.compact(self.warehouse)
        self.warehouse.fold(UPDATES_WITHOUT_ID_TABLE)

    def read(self) -> DataFrame:
        """Return the orders that are not withdrawn. ``LAST_UPDATE_ID`` is null if an order was never updated."""
        active_df = ORDERS.read(self.warehouse).filter(
            ~F.col("WITHDRAWN").eqNullSafe(True)
        )
        return with_indicators(active_df, WORKORDERS, self.as_of).select(
            *WORKORDERS.columns, "LAST_UPDATE_ID"
        )


def build_status_history(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status. ``VALID_TO`` is null for the current version."""
    state = F.when(F.col("WITHDRAWN"), "Withdrawn").otherwise(
        sentinel_to_null(standard_label(F.col("STATUS")))
    )
    changes_df = (
        updates_df.filter(_has_id())
        .select("WO_ID", "CHANGED_AT", "UPDATE_ID", state.alias("STATE"))
        .distinct()
    )
    return collapse_runs(
        changes_df, key="WO_ID", time="CHANGED_AT", tie_break="UPDATE_ID", value="STATE"
    ).select(
        "WO_ID",
        F.col("RUN_NO").cast("int").alias("VERSION_NO"),
        "STATE",
        F.col("RUN_START").alias("VALID_FROM"),
        F.col("RUN_END").alias("VALID_TO"),
        F.col("RUN_SIZE").alias("UPDATE_COUNT"),
    )


def _has_id() -> Column:
    return sentinel_to_null(F.col("WO_ID")).isNotNull()


def _prepare_orders(raw_df: DataFrame, as_of: date) -> DataFrame:
    return nullify_sentinels(
        add_pushdown_barrier(prepare_log(raw_df.filter(_has_id()), WORKORDERS, as_of))
    )


def _deduplicate_orders(df: DataFrame, *rank_by: str) -> DataFrame:
    """Keep the row with the greatest ``rank_by`` for each order, breaking ties by the greatest column values.

    Uses an aggregate so that partial aggregation reduces hot keys within each task.
    """
    value_columns = WORKORDERS.columns[1:]
    latest_df = df.groupBy("WO_ID").agg(
        F.max(F.struct(*rank_by, *value_columns)).alias("ROW")
    )
    return latest_df.select(
        "WO_ID", *[f"ROW.{name}" for name in (*value_columns, *rank_by)]
    )
