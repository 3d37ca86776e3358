"""Scalar Column builders: typing of delivered text, exact decimal ratios, calendar parts."""

from lakeward.functions.arithmetic import int_mean, ratio
from lakeward.functions.calendar import date_key, day_name, is_weekend, month_name, utc_date
from lakeward.functions.parsing import parse_date, parse_decimal, parse_int, within_length
from lakeward.functions.text import in_domain, rtrim_spaces, trim_spaces

__all__ = [
    "date_key", "day_name", "in_domain", "int_mean", "is_weekend", "month_name", "parse_date",
    "parse_decimal", "parse_int", "ratio", "rtrim_spaces", "trim_spaces",
    "utc_date", "within_length",
]
