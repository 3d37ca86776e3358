"""Typing of staged text records and quarantine of records that cannot be typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.parsing import parse_date, parse_decimal, parse_int, within_length
from lakeward.schemas import BUSINESS_FIELDS

TYPED_FLAG = "__failed_columns"


def typed_value(name: str, dtype: T.DataType, max_chars: int | None) -> Column:
    raw = F.col(name)
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DateType):
        return parse_date(raw)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(raw, dtype.precision, dtype.scale)
    return within_length(raw, max_chars) if max_chars else raw


def type_records(staged: DataFrame) -> DataFrame:
    """Typed business columns plus an array naming every column that failed to convert.

    A field fails when its text is present but does not convert or is too long; a
    null field stays null, except that a null ``row_id`` fails. Other columns of
    ``staged`` (file, record number, arrival time) pass through. Values are
    converted once in one projection and checked in the next, so no conversion is
    evaluated twice.
    """
    keep = [c for c in staged.columns if c not in dict.fromkeys(n for n, _, _ in BUSINESS_FIELDS)]
    converted = staged.select(
        *keep,
        *[F.col(n).alias(f"__raw_{n}") for n, _, _ in BUSINESS_FIELDS],
        *[typed_value(n, dtype, m).alias(n) for n, dtype, m in BUSINESS_FIELDS],
    )
    failures = []
    for name, _, _ in BUSINESS_FIELDS:
        raw = F.col(f"__raw_{name}")
        failed = raw.isNotNull() & F.col(name).isNull()
        if name == "row_id":
            failed = raw.isNull() | failed
        failures.append(F.when(failed, F.lit(name)))
    return converted.select(
        *keep,
        *[F.col(n) for n, _, _ in BUSINESS_FIELDS],
        F.array_compact(F.array(*failures)).alias(TYPED_FLAG),
        F.col("__raw_row_id"),
    )


def typed_rows(staged: DataFrame) -> DataFrame:
    """Records whose every field converts, with warehouse types; text kept verbatim."""
    t = type_records(staged)
    return t.where(F.size(TYPED_FLAG) == 0).drop(TYPED_FLAG, "__raw_row_id")


def quarantined_rows(staged: DataFrame, keys: tuple[str, ...] = ("file_name", "record_no")) -> DataFrame:
    """Records that cannot be typed, with the raw row id and every failing column."""
    t = type_records(staged)
    return t.where(F.size(TYPED_FLAG) > 0).select(
        *keys, F.col("__raw_row_id").alias("raw_row_id"), F.col(TYPED_FLAG).alias("failed_columns"))

