"""Exact decimal arithmetic for report measures.

Spark rounds a decimal quotient to at least six places and rounds again when the
result is cast to a narrower scale, so 12.3449996 can end up as 12.35. ``ratio``
instead computes the quotient on scaled integers and rounds exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(value: int | str, scale: int = 0) -> Column:
    digits = max(len(str(abs(int(Decimal(value).scaleb(scale))))), 1)
    return F.lit(Decimal(value)).cast(f"decimal({digits + scale},{scale})")


def ratio(num: Column, den: Column, scale: int, multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half away from zero to ``scale`` places.

    Null when ``den`` is null or zero. Inputs are decimals or integers; the result
    is a decimal of ``scale`` places that callers cast to their column type.
    """
    nonzero_den = F.when(den != 0, den)
    two_scaled = _dec(2 * multiplier * 10**scale)
    n = F.abs(num) * two_scaled + F.abs(nonzero_den)
    d = F.abs(nonzero_den) * _dec(2)
    quotient = (n - F.pmod(n, d)) / d
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (num != 0), -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    value = signed.cast(f"decimal({38 - scale - 2},0)") * unit
    return value


def int_mean(values_sum: Column, values_count: Column) -> Column:
    """Integer mean: the sum divided by the count, truncated toward zero; null for no values."""
    s = values_sum.cast("decimal(38,0)")
    c = values_count.cast("decimal(38,0)")
    whole = (s - s % c) / c
    return F.when(values_count > 0, whole.cast("long"))
