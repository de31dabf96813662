"""Value conversions on small hand-made rows, odd values included."""

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    age_in_years,
    combine_date_time,
    divide_and_round,
    format_date,
    format_hhmmss_time,
    normalize_text,
    parse_currency_int,
    parse_day_first_date,
    parse_money_decimal,
    recode_gender,
    replace_out_of_range,
    text_to_double,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("text, expected", [
    ("10/1/94", dt.date(1994, 1, 10)),
    ("1/1/26", dt.date(1926, 1, 1)),
    ("31/12/25", dt.date(2025, 12, 31)),
    ("29/2/00", dt.date(2000, 2, 29)),
    ("02/08/16", dt.date(2016, 8, 2)),
    ("1/1/1880", dt.date(1880, 1, 1)),
    ("14/7/1985", dt.date(1985, 7, 14)),
    ("31/2/90", None),
    ("31/2/25", None),
    ("29/2/01", None),
    ("nan", None),
    ("", None),
    (None, None),
    (" 1/1/90", None),
    ("1/1/90 ", None),
    ("1/1/190", None),
    ("1-1-90", None),
    ("001/1/90", None),
    ("1/1/90\n", None),
    ("0/1/90", None),
])
def test_parse_day_first_date(spark, text, expected):
    assert one_column(spark, [text], parse_day_first_date) == [expected]


def test_parse_date_ignores_ansi_and_parser_policy(spark):
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        assert one_column(spark, ["1/1/26", "31/2/90"], parse_day_first_date) == [dt.date(1926, 1, 1), None]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one_column(spark, ["31/2/90", "x/y/zz"], parse_day_first_date) == [None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("text, expected", [
    ("143207", "14:32:07"),
    ("93015", "09:30:15"),
    ("5", "00:00:05"),
    ("256199", "25:61:99"),
    ("000000", "00:00:00"),
    ("1234567", None),
    ("abc", None),
    ("", None),
    (" 93015", None),
    ("-93015", None),
    (None, None),
])
def test_format_hhmmss_time(spark, text, expected):
    assert one_column(spark, [text], format_hhmmss_time) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("$2143", 2143),
    ("$-372", -372),
    ("-$372", -372),
    ("$12.99", 12),
    ("$-12.99", -12),
    ("$1,200", None),
    ("$3000000000", None),
    ("$2147483647", 2147483647),
    ("$-2147483648", -2147483648),
    ("$-2147483648.9", -2147483648),
    ("$2147483648", None),
    ("1853", 1853),
    (" $ 5 ", 5),
    ("$5 $", 5),
    ("$ -", None),
    ("$ 5", 5),
    ("$.5", 0),
    ("$", None),
    ("nan", None),
    ("$1e3", None),
    (None, None),
])
def test_parse_currency_int(spark, text, expected):
    assert one_column(spark, [text], parse_currency_int) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("$2.675", "2.68"),
    ("$-2.665", "-2.67"),
    ("$12.99", "12.99"),
    ("$1,200", None),
    ("$3000000000", "3000000000.00"),
    ("$2.6749999", "2.67"),
    ("$0.005", "0.01"),
    ("$-0.004", "0.00"),
    ("nan", None),
    ("$9999999999999999.99", "9999999999999999.99"),
    ("$99999999999999999", None),
    (None, None),
])
def test_parse_money_decimal(spark, text, expected):
    got = one_column(spark, [text], parse_money_decimal)[0]
    assert got == (decimal.Decimal(expected) if expected is not None else None)


@pytest.mark.parametrize("text, expected", [
    ("17819.05", 17819.05),
    (" 2400.0 ", 2400.0),
    ("-5", -5.0),
    ("+1e3", 1000.0),
    ("1.", 1.0),
    (".5", 0.5),
    ("n/a", None),
    ("$25", None),
    ("1,250.00", None),
    ("", None),
    ("1.5d", None),
    ("0x1p3", None),
    ("\t2", None),
    (None, None),
])
def test_text_to_double(spark, text, expected):
    assert one_column(spark, [text], text_to_double) == [expected]


def test_text_to_double_special_values(spark):
    got = one_column(spark, ["nan", "NaN", " -NAN ", "inf", "-Infinity", "+INF"], text_to_double)
    assert all(math.isnan(v) for v in got[:3])
    assert got[3:] == [math.inf, -math.inf, math.inf]


@pytest.mark.parametrize("duration, half_up, floor", [
    (182, 0, 0), (183, 1, 0), (547, 1, 1), (548, 2, 1), (0, 0, 0), (365, 1, 1), (None, None, None),
])
def test_divide_and_round(spark, duration, half_up, floor):
    assert one_column(spark, [duration], lambda c: divide_and_round(c, 365), "int") == [half_up]
    assert one_column(spark, [duration], lambda c: divide_and_round(c, 365, "floor"), "int") == [floor]


def test_divide_and_round_rejects_unknown_mode():
    with pytest.raises(ValueError):
        divide_and_round("d", 365, "ceiling")


@pytest.mark.parametrize("text, normalized, gender", [
    ("M", "m", "Male"),
    (" f ", "f", "Female"),
    ("F ", "f", "Female"),
    ("T", "t", "Other"),
    ("Male", "male", "Other"),
    ("", "", "Other"),
    ("\tm", "\tm", "Other"),
    ("É", "é", "Other"),
    (None, None, "Other"),
])
def test_normalize_and_recode(spark, text, normalized, gender):
    assert one_column(spark, [text], normalize_text) == [normalized]
    assert one_column(spark, [text], recode_gender) == [gender]
    twice = one_column(spark, [text], lambda c: normalize_text(normalize_text(c)))
    assert twice == [normalized]


def test_combine_date_time(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 2), "09:30:15"), (dt.date(2025, 1, 2), "25:61:99"), (None, "10:00:00"),
         (dt.date(2025, 1, 2), None), (dt.date(2025, 1, 2), "23:59:59")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 9, 30, 15), None, None, None, dt.datetime(2025, 1, 2, 23, 59, 59)]


def test_format_and_replace_dates(spark):
    df = spark.createDataFrame([(dt.date(1994, 1, 10),), (dt.date(1880, 1, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(format_date("d")).collect()] == ["1994/01/10", "1880/01/01", None]
    cleaned = df.select(replace_out_of_range("d", "1900-01-01", "2025-12-31", "1900-01-01")).collect()
    assert [r[0] for r in cleaned] == [dt.date(1994, 1, 10), dt.date(1900, 1, 1), None]


@pytest.mark.parametrize("birth, as_of, age", [
    (dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24),
    (dt.date(2000, 2, 29), dt.date(2025, 3, 1), 25),
    (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24),
    (dt.date(1990, 12, 31), dt.date(2025, 12, 31), 35),
    (dt.date(1991, 1, 1), dt.date(2025, 12, 31), 34),
    (dt.date(1880, 1, 1), dt.date(2025, 12, 31), 145),
])
def test_age_in_years(spark, birth, as_of, age):
    df = spark.createDataFrame([(birth,)], "b date")
    assert df.select(age_in_years("b", as_of)).first()[0] == age
