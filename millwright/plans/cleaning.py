"""Cleaning rules and pipeline stages for the four logs.

raw
    Data as landed, with every column as a string.
lightly cleaned
    Dates and numbers are parsed and rows missing their key are dropped. Used for CSV exports.
cleaned
    Also validated, imputed, title-cased, enriched with indicators and deduplicated. Used for audit counts.
stored
    Cleaned rows with sentinel strings replaced by null. This can create new duplicates; reports count each one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions import indicators
from millwright.operators import cleaning as steps
from millwright.schemas import DEFECTS, HEALTH, PRODUCTION, WORKORDERS, LogSpec


@dataclass(frozen=True)
class RejectionRule:
    """A validation rule that excludes matching typed rows from a reporting table."""

    reason: str
    applies: Callable[[], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one log, listed in the order they are applied."""

    rejection: RejectionRule | None
    repair: Callable[[DataFrame], DataFrame] | None
    defaults: Mapping[str, str]
    labels: tuple[str, ...]
    indicators: Callable[[date], dict[str, Column]]


def _impute_scrap_rework(defects: DataFrame) -> DataFrame:
    """Fill missing rework hours with 0 for scrap. Runs before title-casing, so only the exact value ``Scrap`` matches."""
    return steps.impute_when(
        defects, "REWORK_HOURS", 0.0, F.col("DISPOSITION") == "Scrap"
    )


def _production_indicators(_: date) -> dict[str, Column]:
    produced = F.col("UNITS_PRODUCED")
    return {
        "PASS_RATE_PCT": indicators.pass_rate_pct(produced, F.col("UNITS_FAILED")),
        "EFFICIENCY_PCT": indicators.efficiency_pct(produced, F.col("UNITS_PLANNED")),
    }


def _workorder_indicators(as_of: date) -> dict[str, Column]:
    return {
        "RESOLUTION_DAYS": indicators.resolution_days(
            F.col("REPORTED_DATE"), F.col("COMPLETED_DATE")
        ),
        "OVERDUE_FLAG": indicators.overdue_flag(
            F.col("STATUS"), F.col("SCHEDULED_DATE"), as_of
        ),
    }


def _defect_indicators(_: date) -> dict[str, Column]:
    return {"SEVERITY_SCORE": indicators.severity_score(F.col("SEVERITY"))}


MISSING_MACHINE = RejectionRule("missing_machine", lambda: F.isnull("MACHINE_ID"))
FAILED_ABOVE_PRODUCED = RejectionRule(
    "failed_above_produced", lambda: F.col("UNITS_FAILED") > F.col("UNITS_PRODUCED")
)

# Per-log cleaning rules, including default values and the label columns to title-case.
RULES = {
    HEALTH: CleaningRules(
        rejection=MISSING_MACHINE,
        repair=None,
        defaults={"SHIFT": "Unknown", "ERROR_CODE": "None", "NOTES": ""},
        labels=("MACHINE_NAME", "LOCATION", "SHIFT", "STATUS"),
        indicators=lambda _: {},
    ),
    PRODUCTION: CleaningRules(
        rejection=FAILED_ABOVE_PRODUCED,
        repair=None,
        defaults={"NOTES": ""},
        labels=("SHIFT", "LINE_ID", "PRODUCT_TYPE"),
        indicators=_production_indicators,
    ),
    WORKORDERS: CleaningRules(
        rejection=None,
        repair=None,
        defaults={"ROOT_CAUSE": "Under Investigation"},
        labels=("MACHINE_NAME", "WO_TYPE", "PRIORITY", "PARTS_USED", "STATUS"),
        indicators=_workorder_indicators,
    ),
    DEFECTS: CleaningRules(
        rejection=None,
        repair=_impute_scrap_rework,
        defaults={"NOTES": ""},
        labels=(
            "SHIFT",
            "LINE_ID",
            "PRODUCT_TYPE",
            "DEFECT_TYPE",
            "SEVERITY",
            "DISPOSITION",
        ),
        indicators=_defect_indicators,
    ),
}


def cast_log_columns(raw_df: DataFrame, log: LogSpec) -> DataFrame:
    """Parse the log's date and numeric columns. Columns outside the sheet schema pass through unchanged."""
    return steps.cast_columns(raw_df, log.sheet)


def filter_valid_rows(df: DataFrame, log: LogSpec) -> DataFrame:
    """Drop typed rows that match the log's rejection rule, if it has one."""
    rejection = RULES[log].rejection
    return steps.drop_invalid_rows(df, rejection.applies()) if rejection else df


def impute_missing_values(df: DataFrame, log: LogSpec) -> DataFrame:
    """Fill nulls in typed rows using the log's repair step and default values."""
    rules = RULES[log]
    return steps.fill_defaults(rules.repair(df) if rules.repair else df, rules.defaults)


def with_indicators(
    df: DataFrame, log: LogSpec, as_of: date | None = None
) -> DataFrame:
    """Add the log's derived columns. ``as_of`` is the reference date for overdue checks and defaults to today."""
    return df.withColumns(RULES[log].indicators(as_of or date.today()))


def standardize_values(
    df: DataFrame, log: LogSpec, as_of: date | None = None
) -> DataFrame:
    """Impute missing values, standardize labels and add indicators to typed rows. No rows are dropped."""
    return with_indicators(
        steps.standardize_labels(impute_missing_values(df, log), RULES[log].labels),
        log,
        as_of,
    )


def with_stored_values(
    df: DataFrame, log: LogSpec, as_of: date | None = None
) -> DataFrame:
    """Standardize typed rows, such as a lightly cleaned export, and nullify sentinels. No rows are dropped."""
    return steps.nullify_sentinels(
        steps.add_pushdown_barrier(standardize_values(df, log, as_of))
    )


def prepare_log(
    raw_df: DataFrame, log: LogSpec, as_of: date | None = None
) -> DataFrame:
    """Apply all cleaning steps except deduplication. Stateless, so it also works on streaming DataFrames."""
    return standardize_values(
        filter_valid_rows(cast_log_columns(raw_df, log), log), log, as_of
    )


def clean_log_minimal(raw_df: DataFrame, log: LogSpec) -> DataFrame:
    """Select and cast the sheet columns, dropping only health rows without a machine ID.

    Duplicates and other invalid rows are kept.
    """
    typed_df = cast_log_columns(raw_df.select(log.sheet_columns), log)
    return (
        filter_valid_rows(typed_df, log)
        if RULES[log].rejection is MISSING_MACHINE
        else typed_df
    )


def clean_log(raw_df: DataFrame, log: LogSpec, as_of: date | None = None) -> DataFrame:
    """Clean and deduplicate a log. The shuffle key is the whole row, so high-volume machines do not cause skew."""
    return steps.deduplicate_rows(
        prepare_log(raw_df.select(log.sheet_columns), log, as_of)
    )


def stored(
    raw_df: DataFrame, log: LogSpec, as_of: date | None = None, by_value: bool = False
) -> DataFrame:
    """Build the log's reporting table. ``by_value`` colocates identical rows in one partition for later comparison."""
    if by_value:
        return steps.deduplicate_and_nullify_sentinels(
            prepare_log(raw_df.select(log.sheet_columns), log, as_of)
        )
    return steps.nullify_sentinels(clean_log(raw_df, log, as_of))
