"""Text helpers that treat only U+0020 as padding, as the feed's rules require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_spaces(text: Column) -> Column:
    """Remove trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.rtrim(text)


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(text)


def in_domain(text: Column, values: Sequence[str], ignore_case: bool = False) -> Column:
    """True when the text, without trailing spaces, is one of ``values``.

    Leading spaces are kept, so they fail. With ``ignore_case`` both sides are
    compared after Unicode lower-casing. A null text gives null.
    """
    candidate = rtrim_spaces(text)
    if ignore_case:
        return F.lower(candidate).isin([v.lower() for v in values])
    return candidate.isin(list(values))
