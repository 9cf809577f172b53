"""Row-level indicator columns added to the reporting tables during cleaning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.numbers import percent, round_to_hundredths

# Score for each severity level. Unrecognised levels score 0.
SEVERITY_SCORES = {"Critical": 3, "Major": 2, "Minor": 1}


def pass_rate_pct(produced: Column, failed: Column) -> Column:
    """Return passed units as a percentage of units produced."""
    return round_to_hundredths(percent(produced.cast("double") - failed, produced))


def efficiency_pct(produced: Column, planned: Column) -> Column:
    """Return units produced as a percentage of units planned. The result can exceed 100."""
    return round_to_hundredths(percent(produced, planned))


def resolution_days(reported_date: Column, completed_date: Column) -> Column:
    """Return the days from report to completion, negative if the completion date precedes the report date."""
    return F.datediff(completed_date, reported_date)


def overdue_flag(status: Column, scheduled_date: Column, as_of: date) -> Column:
    """Return 1 if a work order was due before ``as_of`` and its status is null or not ``Completed``, otherwise 0."""
    return F.when(
        ~status.eqNullSafe("Completed") & (scheduled_date < F.lit(as_of)), 1
    ).otherwise(0)


def severity_score(severity: Column) -> Column:
    """Map a title-cased severity level to its score. Null and unrecognised levels score 0."""
    scores = [
        F.when(severity == level, score) for level, score in SEVERITY_SCORES.items()
    ]
    return F.coalesce(*scores, F.lit(0))
