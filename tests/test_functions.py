from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from lakeward.functions import (date_key, day_name, int_mean, is_weekend, month_name, parse_date, parse_decimal,
                                parse_int, ratio, utc_date, within_length)


def test_parse_int_accepts_minus_digits_and_leading_zero(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "0012", "-1", "2147483648", "1.5", " 5", "+5", "two", "12\n"]],
                               "s string")
    got = [r[0] for r in df.select(parse_int(F.col("s"))).collect()]
    assert got == [12, 12, -1, None, None, None, None, None, None]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(v,) for v in ["0.205", "-0.125", "100.5", "1,234.00", "N/A", ".5", "5."]], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"), 5, 2)).collect()]
    assert got == [Decimal("0.21"), Decimal("-0.13"), Decimal("100.50"), None, None, None, None]


def test_parse_date_two_spellings_and_real_dates_only(spark):
    df = spark.createDataFrame([(v,) for v in ["2023-01-04", "1/7/2021", "12/31/2021", "2/30/2023", "13/01/2022",
                                               "2022", "2021-1-7", "02/03/2021"]], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"))).collect()]
    assert got == [dt.date(2023, 1, 4), dt.date(2021, 1, 7), dt.date(2021, 12, 31), None, None, None, None,
                   dt.date(2021, 2, 3)]


def test_length_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 20,), ("é" * 10,), ("x" * 21,)], "s string")
    got = [r[0] for r in df.select(within_length(F.col("s"), 20)).collect()]
    assert got == ["é" * 20, "é" * 10, None]


def test_ratio_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("123449.9960"), Decimal("1000000.0000")),
                                (Decimal("-1.0050"), Decimal("100.0000")),
                                (Decimal("1.0000"), Decimal("0.0000")),
                                (Decimal("2.0000"), Decimal("-3.0000"))], "n decimal(18,4), d decimal(18,4)")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2, multiplier=100).cast("decimal(9,2)")).collect()]
    assert got == [Decimal("12.34"), Decimal("-1.01"), None, Decimal("-66.67")]


def test_int_mean_truncates(spark):
    df = spark.createDataFrame([(3,), (4,), (4,)], "d int")
    got = df.agg(int_mean(F.sum("d"), F.count("d")).cast("decimal(9,2)")).first()[0]
    assert got == Decimal("3.00")


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 4),)], "d date")
    got = df.select(date_key(F.col("d")), month_name(F.col("d")), day_name(F.col("d")), is_weekend(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(20230101, "January", "Sunday", 1), (20230104, "January", "Wednesday", 0)]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2023, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
