r"""Strict conversion of delivered text to warehouse types.

Each builder returns null when the text does not convert, so a caller can tell a
failed conversion (text present, value null) from a missing field (text null).
Patterns are checked first because Spark's casts are lenient: they trim spaces and
accept a leading plus sign or a bare year. Patterns anchor with \A and \z, since
``$`` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus and digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Optional minus, digits, and optionally a point followed by digits.
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
# The two accepted date spellings: yyyy-MM-dd and M/d/yyyy.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_TEXT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_int(text: Column) -> Column:
    """32-bit integer from an optional minus and digits; null if out of range or malformed."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero to ``scale``; null on separators, words or overflow."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def parse_date(text: Column) -> Column:
    """Calendar date from yyyy-MM-dd or M/d/yyyy; impossible dates give null."""
    return (F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(US_DATE_TEXT), F.try_to_date(text, "M/d/yyyy")))


def within_length(text: Column, max_chars: int) -> Column:
    """The text itself when it has at most ``max_chars`` characters, else null."""
    return F.when(F.length(text) <= max_chars, text)
