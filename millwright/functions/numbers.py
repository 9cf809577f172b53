"""Numeric parsing and arithmetic that return null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.text import PADDING, trim

_NUMBER = (
    rf"^{PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{PADDING}\z"
)
_PLAIN_INT = r"^[0-9]{1,9}\z"
_PLAIN_DECIMAL = r"^[0-9]++\.?[0-9]*+\z"


def parse_double(text: Column) -> Column:
    """Parse an ASCII numeric string as a finite double, returning null for invalid input.

    A plain cast would also accept ``4d``, ``nan`` and ``inf``.
    """
    numeric_text = F.when(text.rlike(_PLAIN_DECIMAL), text).when(
        text.rlike(_NUMBER), trim(text)
    )
    # Adding zero normalises -0.0 to 0.0, so that equal values serialise and hash identically.
    return F.nullif(
        F.nullif(numeric_text.cast("double") + 0.0, F.lit(math.inf)), F.lit(-math.inf)
    )


def parse_int(text: Column) -> Column:
    """Parse a string such as ``3``, ``3.0`` or ``3e0`` as a 32-bit integer, returning null for invalid input."""
    number = F.when(text.rlike(_NUMBER), trim(text).cast("double"))
    return F.when(text.rlike(_PLAIN_INT), text.cast("int")).when(
        number % 1 == 0, number.try_cast("int")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if either is null or the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def round_to_hundredths(number: Column) -> Column:
    """Round half to even at two decimal places, using double precision to match NumPy."""
    return F.rint(number * 100) / 100
