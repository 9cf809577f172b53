"""Machine-level reports.

Logs can be heavily skewed toward one machine. Every report therefore aggregates before joins and window
functions, and a machine's window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millwright.functions.dates import month_start
from millwright.functions.measures import count_status, sum_or_zero, uptime_pct
from millwright.functions.numbers import percent
from millwright.operators.grouping import argmax_with_weight
from millwright.operators.reshape import union_by_name

# Ordered from worst to best. A day with multiple statuses is assigned the worst one.
DAY_STATES = ("Down", "Error", "Maintenance", "Running")

# Relative tolerance for uptime percentages. Smaller differences are floating-point noise from summation order.
FLOAT_TOLERANCE = 1e-12


def defects_vs_uptime(health_df: DataFrame, defects_df: DataFrame) -> DataFrame:
    """Return the name, uptime and defect count of each machine in either table.

    If a machine has multiple names, the first in sort order is used. Uptime is null if it has no health entries.
    """
    facts_df = _union_machine_facts(
        health=health_df.select(
            "MACHINE_ID", "MACHINE_NAME", "UPTIME_HOURS", "DOWNTIME_HOURS"
        ),
        defects=defects_df.select("MACHINE_ID"),
    )
    # Pre-aggregate by name, because min() on a string column forces a sort-based aggregation.
    totals_by_name_df = facts_df.groupBy("MACHINE_ID", "MACHINE_NAME").agg(
        *[F.sum(name).alias(name) for name in ("UPTIME_HOURS", "DOWNTIME_HOURS")],
        F.count("IN_DEFECTS").alias("DEFECTS"),
    )
    return totals_by_name_df.groupBy("MACHINE_ID").agg(
        F.min("MACHINE_NAME").alias("MACHINE_NAME"),
        uptime_pct().alias("UPTIME_PCT"),
        F.sum("DEFECTS").alias("DEFECT_COUNT"),
    )


def uptime_defect_correlation(
    health_df: DataFrame, defects_df: DataFrame, min_machines: int = 3
) -> DataFrame:
    """Compute the monthly Pearson correlation and regression slope of machine defect counts against uptime.

    Machines with a non-null uptime are weighted equally. Both metrics are null if uptime has zero variance,
    and the correlation is also null if the defect count has zero variance.
    """
    facts_df = _union_machine_facts(
        health=health_df.select("MACHINE_ID", "DATE", "UPTIME_HOURS", "DOWNTIME_HOURS"),
        defects=defects_df.select("MACHINE_ID", "DATE"),
    )
    machine_months_df = facts_df.groupBy(
        month_start("DATE").alias("MONTH"), "MACHINE_ID"
    ).agg(uptime_pct().alias("UPTIME"), F.count("IN_DEFECTS").alias("DEFECTS"))
    uptime_varies = F.max("UPTIME") - F.min("UPTIME") > FLOAT_TOLERANCE * F.max(
        F.abs("UPTIME")
    )
    stddev_product = F.stddev_pop("UPTIME") * F.stddev_pop("DEFECTS")
    monthly_stats_df = (
        machine_months_df.dropna()
        .groupBy("MONTH")
        .agg(
            F.count("*").alias("MACHINES"),
            F.when(
                uptime_varies,
                F.try_divide(F.covar_pop("UPTIME", "DEFECTS"), stddev_product),
            ).alias("CORRELATION"),
            F.when(uptime_varies, F.regr_slope("DEFECTS", "UPTIME")).alias(
                "DEFECTS_PER_POINT"
            ),
        )
    )
    return monthly_stats_df.filter(F.col("MACHINES") >= min_machines)


def build_machine_directory(
    health_df: DataFrame, orders_df: DataFrame, defects_df: DataFrame
) -> DataFrame:
    """List every machine with its name, location, distinct name count and the logs it appears in.

    The most frequent name and location are used. Ties go to the first value in sort order.
    """
    facts_df = _union_machine_facts(
        health=health_df.select("MACHINE_ID", "MACHINE_NAME", "LOCATION", "DATE"),
        workorders=orders_df.select("MACHINE_ID", "MACHINE_NAME"),
        defects=defects_df.select("MACHINE_ID"),
    )
    source_flags = ("IN_HEALTH", "IN_WORKORDERS", "IN_DEFECTS")
    by_name_or_location = facts_df.groupingSets(
        [["MACHINE_ID", "MACHINE_NAME"], ["MACHINE_ID", "LOCATION"]],
        "MACHINE_ID",
        "MACHINE_NAME",
        "LOCATION",
    )
    value_counts_df = by_name_or_location.agg(
        F.count("*").alias("MENTIONS"),
        F.min("DATE").alias("FIRST_LOGGED"),
        F.max("DATE").alias("LAST_LOGGED"),
        *[F.bool_or(flag).alias(flag) for flag in source_flags],
    )
    return value_counts_df.groupBy("MACHINE_ID").agg(
        *[
            argmax_with_weight(F.col(name), F.col("MENTIONS"))["value"].alias(name)
            for name in ("MACHINE_NAME", "LOCATION")
        ],
        F.count("MACHINE_NAME").alias("NAME_COUNT"),
        F.min("FIRST_LOGGED").alias("FIRST_LOGGED"),
        F.max("LAST_LOGGED").alias("LAST_LOGGED"),
        *[(F.count(flag) > 0).alias(flag) for flag in source_flags],
    )


def build_machine_scorecard(
    health_df: DataFrame, orders_df: DataFrame, defects_df: DataFrame
) -> DataFrame:
    """Compute uptime, maintenance cost and defect cost for each machine and month.

    Orders are attributed to the month they were reported in. Undated rows are grouped under a null month.
    """
    facts_df = _union_machine_facts(
        health=health_df.select(
            "MACHINE_ID", "DATE", "STATUS", "UPTIME_HOURS", "DOWNTIME_HOURS"
        ),
        workorders=orders_df.selectExpr(
            "MACHINE_ID", "REPORTED_DATE AS DATE", "COST_USD AS ORDER_COST"
        ),
        defects=defects_df.selectExpr(
            "MACHINE_ID", "DATE", "COST_USD AS INCIDENT_COST"
        ),
    )
    total_cost = sum_or_zero("ORDER_COST") + sum_or_zero("INCIDENT_COST")
    return facts_df.groupBy("MACHINE_ID", month_start("DATE").alias("MONTH")).agg(
        uptime_pct().alias("UPTIME_PCT"),
        count_status("Down").alias("DOWN_COUNT"),
        F.count("IN_WORKORDERS").alias("WORKORDERS"),
        sum_or_zero("ORDER_COST").alias("MAINTENANCE_COST"),
        F.count("IN_DEFECTS").alias("DEFECT_COUNT"),
        sum_or_zero("INCIDENT_COST").alias("DEFECT_COST"),
        F.try_divide(total_cost, F.sum("UPTIME_HOURS")).alias("COST_PER_UPTIME_HOUR"),
    )


def downtime_episodes(health_df: DataFrame) -> DataFrame:
    """Group each machine's consecutive down days into episodes. Days without entries do not end an episode.

    A day is down if any of its entries is. ``RECOVERED_DATE`` is the next logged day, or null for an ongoing episode.
    """
    is_down = F.col("STATUS") == "Down"
    daily_df = _group_health_by_machine_day(health_df).agg(
        (F.count_if(is_down) > 0).alias("IS_DOWN"),
        sum_or_zero(F.when(is_down, F.col("DOWNTIME_HOURS"))).alias("HOURS"),
    )
    # All days in an episode share the same next non-down day, so that date serves as the grouping key.
    lookahead_window = (
        Window.partitionBy("MACHINE_ID")
        .orderBy(F.desc("DATE"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    recovery_date = F.min(F.when(~F.col("IS_DOWN"), F.col("DATE"))).over(
        lookahead_window
    )
    episodes_df = (
        daily_df.withColumn("RECOVERED_DATE", recovery_date)
        .filter("IS_DOWN")
        .groupBy("MACHINE_ID", "RECOVERED_DATE")
        .agg(
            F.min("DATE").alias("START_DATE"),
            F.max("DATE").alias("END_DATE"),
            F.count("*").alias("DOWN_DAYS"),
            F.sum("HOURS").alias("DOWNTIME_HOURS"),
        )
    )
    return episodes_df.select(
        "MACHINE_ID",
        "START_DATE",
        "END_DATE",
        "DOWN_DAYS",
        "DOWNTIME_HOURS",
        "RECOVERED_DATE",
    )


def top_error_codes(health_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each machine's most frequent error codes, with their downtime and share of the machine's errors.

    Totals are joined rather than windowed so that Spark can apply the top-N limit in each task before the
    shuffle, regardless of how many distinct codes a machine has.
    """
    code_counts_df = (
        health_df.dropna(subset=["MACHINE_ID", "ERROR_CODE"])
        .groupBy("MACHINE_ID", "ERROR_CODE")
        .agg(
            F.count("*").alias("LOG_COUNT"),
            sum_or_zero("DOWNTIME_HOURS").alias("DOWNTIME_HOURS"),
        )
    )
    machine_totals_df = code_counts_df.groupBy("MACHINE_ID").agg(
        F.sum("LOG_COUNT").alias("CODED_ROWS")
    )
    rank = F.row_number().over(
        Window.partitionBy("MACHINE_ID").orderBy(F.desc("LOG_COUNT"), "ERROR_CODE")
    )
    top_codes_df = code_counts_df.withColumn("CODE_RANK", rank).filter(
        F.col("CODE_RANK") <= top_n
    )
    return top_codes_df.join(machine_totals_df, "MACHINE_ID").select(
        "MACHINE_ID",
        "CODE_RANK",
        "ERROR_CODE",
        "LOG_COUNT",
        "DOWNTIME_HOURS",
        percent("LOG_COUNT", "CODED_ROWS").alias("SHARE_PCT"),
    )


def status_long_run_shares(health_df: DataFrame) -> DataFrame:
    """Compute each machine's long-run share of days in each of the four statuses.

    Daily status transitions define a Markov chain, with add-one smoothing to guarantee a unique stationary
    distribution. By the Markov chain tree theorem, each state's weight is a minor of the chain's Laplacian.
    """
    states = range(len(DAY_STATES))
    valid_df = health_df.filter(F.col("STATUS").isin(*DAY_STATES))
    daily_df = _group_health_by_machine_day(valid_df).agg(
        F.min(F.array_position(F.lit(list(DAY_STATES)), F.col("STATUS")) - 1).alias(
            "NOW"
        )
    )
    transitions_df = daily_df.withColumn(
        "NEXT", F.lead("NOW").over(Window.partitionBy("MACHINE_ID").orderBy("DATE"))
    )
    transition_counts_df = transitions_df.groupBy("MACHINE_ID").agg(
        *[
            F.expr(f"count_if(NOW = {i} AND NEXT = {j}) + 1D AS MOVES_{i}_{j}")
            for i in states
            for j in states
        ]
    )

    def count_transitions_from(i: int) -> Column:
        return F.expr(" + ".join(f"MOVES_{i}_{j}" for j in states))

    laplacian = [
        [
            (count_transitions_from(i) if i == j else 0) - F.col(f"MOVES_{i}_{j}")
            for j in states
        ]
        for i in states
    ]
    weights = {
        f"WEIGHT_{i}": count_transitions_from(i)
        * _determinant(_submatrix(laplacian, i, i))
        for i in states
    }
    status_structs = [
        F.struct(
            F.lit(status).alias("STATUS"),
            (count_transitions_from(i) - len(states))
            .cast("bigint")
            .alias("TRANSITIONS"),
            (F.col(f"WEIGHT_{i}") / F.expr(" + ".join(weights))).alias(
                "LONG_RUN_SHARE"
            ),
        )
        for i, status in enumerate(DAY_STATES)
    ]
    return transition_counts_df.withColumns(weights).select(
        "MACHINE_ID", F.inline(F.array(*status_structs))
    )


def _union_machine_facts(**tables: DataFrame) -> DataFrame:
    """Union the rows with a non-null ``MACHINE_ID``. ``IN_<TABLE>`` is true for rows from that table, else null."""
    flagged_dfs = [
        df.withColumn(f"IN_{name.upper()}", F.lit(True)) for name, df in tables.items()
    ]
    return union_by_name(flagged_dfs).filter(F.isnotnull("MACHINE_ID"))


def _group_health_by_machine_day(health_df: DataFrame) -> GroupedData:
    return health_df.filter(F.isnotnull("MACHINE_ID") & F.isnotnull("DATE")).groupBy(
        "MACHINE_ID", "DATE"
    )


def _submatrix(
    matrix: Sequence[list[Column]], row: int, column: int
) -> list[list[Column]]:
    return [
        cells[:column] + cells[column + 1 :]
        for index, cells in enumerate(matrix)
        if index != row
    ]


def _determinant(matrix: Sequence[list[Column]]) -> Column:
    if len(matrix) == 1:
        return matrix[0][0]
    return sum(
        (-1) ** index * cell * _determinant(_submatrix(matrix, 0, index))
        for index, cell in enumerate(matrix[0])
    )
