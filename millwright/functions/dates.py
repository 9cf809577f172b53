"""Parsing of date strings in mixed formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.text import PADDING

# Accepted formats as regex templates with placeholders for the date parts. The first matching format is used.
DATE_FORMATS = (
    "{year}-{month}-{day}",
    "{year}-{month}-{day} {time}",
    "{month}/{day}/{year}",
    "{year}/{month}/{day}",
    "{day}-{short_month}-{year}",
    "{long_month} {day}, {year}",
    "{short_month} {day}, {year}",
    "{month}-{day}-{year}",
)

MONTH_NAMES = "January February March April May June July August September October November December".split()

_SECONDS_PER_DAY = 86_400
_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "0?[1-9]|1[0-2]"
_DAY = "0?[1-9]|[12][0-9]|3[01]"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_ISO_DATE = rf"^{_YEAR}-(?:{_MONTH})-(?:{_DAY})\z"


def parse_date(text: Column, spellings: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date string, returning null for invalid input. The format is never inferred from other rows.

    Plain ISO dates, by far the most common, are cast directly. A single regex replacement normalises every other
    format to year-month-day, so a value is parsed once rather than tried against each format in turn. Append
    ``"{day}/{month}/{year}"`` to ``spellings`` to also accept unambiguous day-first dates.
    """
    format_indices = range(len(spellings))
    date_pattern = rf"^{PADDING}(?:{'|'.join(map(_format_to_regex, spellings, format_indices))}){PADDING}\z"
    iso_replacement = "-".join(
        "".join(f"${{{part}{index}}}" for index in format_indices) for part in "ymd"
    )
    # Parse as midnight UTC, because the session time zone may skip an entire calendar day.
    midnight_utc = F.try_to_timestamp(
        F.regexp_replace(text, date_pattern, f"{iso_replacement}Z"),
        F.lit("yyyy-[MMM][M]-dX"),
    )
    parsed_date = F.date_from_unix_date(
        (F.unix_seconds(midnight_utc) / _SECONDS_PER_DAY).cast("int")
    )
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date")).when(
        text.rlike(date_pattern), parsed_date
    )


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def _format_to_regex(spelling: str, number: int) -> str:
    """Convert a date format to a regex with named capture groups y, m and d, each suffixed with ``number``."""
    return spelling.format(
        year=f"(?<y{number}>{_YEAR})",
        month=f"(?<m{number}>{_MONTH})",
        short_month=f"(?<m{number}>(?i:{'|'.join(name[:3] for name in MONTH_NAMES)}))",
        long_month=f"(?=(?i:{'|'.join(MONTH_NAMES)})(?![A-Za-z]))(?<m{number}>...)[A-Za-z]*+",
        day=f"(?<d{number}>{_DAY})",
        time=_TIME,
    )
