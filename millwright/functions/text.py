"""String normalisation: trimming, title-casing and detecting sentinels for missing values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

# Strings treated as missing values after trimming and lower-casing.
SENTINELS = ("nan", "nat", "none", "")

# Characters that are not allowed in a normalised column name.
INVALID_COLUMN_NAME_CHARS = "[^A-Z0-9_]"

_SENTINEL = rf"^{PADDING}(?i:{'|'.join(SENTINELS)}){PADDING}\z"
_CASED = r"A-Za-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_TITLE_CASED_ASCII = r"^(?:[A-Z][a-z]*+[0-9 _-]++)*+(?:[A-Z][a-z]*+)?+\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so ``LED_driver_4g`` becomes ``Led_Driver_4G``.

    ``initcap`` treats only spaces as word boundaries, so a temporary ``"| "`` delimiter is inserted after each run
    of uncased, non-space characters. This also separates any ``|`` in the input from a following space, so only
    the inserted delimiters are removed afterwards.
    """
    delimited = F.regexp_replace(text, f"[^ {_CASED}]++", "$0| ")
    return F.replace(F.initcap(delimited), F.lit("| "))


def standard_label(text: Column) -> Column:
    """Trim and title-case a label, returning null if the result is ``Nan``.

    Most labels are already title-cased and take the fast path.
    """
    label = F.when(text.rlike(_TITLE_CASED_ASCII), F.rtrim(text)).otherwise(
        title_case(trim(text))
    )
    return F.nullif(label, F.lit("Nan"))


def is_sentinel(text: Column) -> Column:
    return text.rlike(_SENTINEL)


def sentinel_to_null(text: Column) -> Column:
    """Replace sentinel values with null. Other values are returned as is, without trimming."""
    return F.when(~is_sentinel(text), text)


def longer_than(text: Column | str, max_length: int) -> Column:
    """Check whether a string exceeds ``max_length`` code points, short-circuiting on its byte length."""
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def header_to_name(header: Column) -> Column:
    """Normalise a header value to a column name, so ``" Cost (usd)"`` becomes ``COST_USD``."""
    return F.regexp_replace(
        F.translate(F.upper(trim(header)), " ", "_"), INVALID_COLUMN_NAME_CHARS, ""
    )


def normalize_column_name(header: str) -> str:
    """Normalise a schema field name using the same rules as ``header_to_name``."""
    return re.sub(
        INVALID_COLUMN_NAME_CHARS,
        "",
        header.strip(WHITE_SPACE).upper().replace(" ", "_"),
    )
