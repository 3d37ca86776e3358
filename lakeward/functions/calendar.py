"""Calendar attributes of dates, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# Full English day names in Spark's dayofweek order, Sunday = 1.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

_MICROS_PER_DAY = 86_400_000_000


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def _lookup(index: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def month_name(d: Column) -> Column:
    """Full English month name."""
    return _lookup(F.month(d), MONTH_NAMES)


def day_name(d: Column) -> Column:
    """Full English day name."""
    return _lookup(F.dayofweek(d), DAY_NAMES)


def is_weekend(d: Column) -> Column:
    """1 for Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(d).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
