"""Unicode-aware string normalization and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column

# The lookbehind and possessive quantifiers keep matching linear on long runs of inner whitespace.
_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def title_case(text: ColumnOrName) -> Column:
    """Convert each run of letters to title case, as in 'In-Person'.

    ``initcap`` only starts a word after a space, so one is temporarily inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def to_number(text: ColumnOrName) -> Column:
    """Trim and parse digits with an optional sign and fraction; return null for other formats."""
    trimmed = strip(to_column(text))
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))
