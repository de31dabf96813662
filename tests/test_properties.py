"""Properties of the conversions over generated values (one Spark job per example list)."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import (
    format_hhmmss_time,
    parse_currency_int,
    parse_day_first_date,
    parse_money_decimal,
    text_to_double,
)
from ledgerloom.jobs import conversions

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1926, 1, 1), max_value=dt.date(2025, 12, 31)), min_size=1, max_size=60))
def test_two_digit_year_dates_round_trip(spark, dates):
    texts = [f"{d.day}/{d.month}/{d.year % 100:02d}" for d in dates]
    padded = [f"{d.day:02d}/{d.month:02d}/{d.year % 100:02d}" for d in dates]
    four = [f"{d.day}/{d.month}/{d.year}" for d in dates]
    df = spark.createDataFrame(list(zip(texts, padded, four)), "a string, b string, c string")
    got = df.select(*[parse_day_first_date(c) for c in "abc"]).collect()
    assert all(tuple(r) == (d, d, d) for r, d in zip(got, dates))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=999999), min_size=1, max_size=60))
def test_times_pad_to_six_digits(spark, numbers):
    df = spark.createDataFrame([(str(n),) for n in numbers], "t string")
    got = [r[0] for r in df.select(format_hhmmss_time("t")).collect()]
    expected = [f"{n:06d}"[0:2] + ":" + f"{n:06d}"[2:4] + ":" + f"{n:06d}"[4:6] for n in numbers]
    assert got == expected


@SETTINGS
@given(st.lists(st.decimals(min_value=-3_000_000_000, max_value=3_000_000_000, places=2, allow_nan=False),
                min_size=1, max_size=60))
def test_currency_truncates_and_money_rounds(spark, values):
    texts = [f"${v}" if i % 2 else f"-${-v}" if v < 0 else f"${v}" for i, v in enumerate(values)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_currency_int("t"), parse_money_decimal("t"), text_to_double(F.replace("t", F.lit("$"), F.lit("")))).collect()
    for v, (as_int, as_money, as_double) in zip(values, got):
        whole = int(v)  # truncates toward zero
        assert as_int == (whole if -2**31 <= whole < 2**31 else None)
        assert as_money == v.quantize(decimal.Decimal("0.01"))
        assert as_double == float(v)


def test_conversion_reports_ignore_ansi_and_partitioning(spark, sf_tiny):
    jobs = [conversions.cast_amounts, conversions.parse_birth_dates, conversions.format_transaction_time,
            conversions.parse_currency_int_job, conversions.combine_date_time_job]
    baseline = [sorted(map(repr, j(spark, sf_tiny).collect())) for j in jobs]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        changed = [sorted(map(repr, j(spark, sf_tiny).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert changed == baseline


def test_loads_ignore_partitioning_and_ansi(spark, sf_tiny):
    from ledgerloom.jobs import loads

    def tables():
        return (sorted(map(repr, loads.customers_load(spark, sf_tiny).collect())),
                sorted(map(repr, loads.transactions_load(spark, sf_tiny).collect())))

    baseline = tables()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        changed = tables()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert changed == baseline


def _python_text_to_double(text):
    """Plain-Python statement of the decimal-text rule, for comparison."""
    import math
    import re

    if text is None:
        return None
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text.strip(" "))
    low = text.lower()
    if re.fullmatch(r" *[+-]?nan *", low):
        return math.nan
    if re.fullmatch(r" *-(inf|infinity) *", low):
        return -math.inf
    if re.fullmatch(r" *\+?(inf|infinity) *", low):
        return math.inf
    return None


def _python_day_first_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})", text):
        return None
    d, m, y = (int(p) for p in text.split("/"))
    if len(text.split("/")[2]) == 2:
        y += 1900 if y > 25 else 2000
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


WIDE = settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
NUMBERISH = st.text(alphabet=" +-.0123456789eEnaNiIfty$,\t", max_size=10)
DATEISH = st.text(alphabet="0123456789/ -a", max_size=11)


@WIDE
@given(st.lists(NUMBERISH, min_size=1, max_size=80))
def test_text_to_double_matches_plain_rule(spark, texts):
    import math

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_double("t")).collect()]
    for text, value in zip(texts, got):
        expected = _python_text_to_double(text)
        if expected is not None and math.isnan(expected):
            assert value is not None and math.isnan(value), text
        else:
            assert value == expected, text


@WIDE
@given(st.lists(DATEISH, min_size=1, max_size=80))
def test_day_first_dates_match_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_date("t")).collect()]
    assert got == [_python_day_first_date(t) for t in texts]


def _python_plain_decimal(text):
    """(sign, whole, fraction) of plain decimal text after removing '$', or None."""
    import re

    if text is None:
        return None
    stripped = text.replace("$", "")
    m = re.fullmatch(r" *([+-]?)([0-9]*)(?:\.([0-9]*))? *", stripped)
    if not m or not re.search(r"[0-9]", stripped):
        return None
    return m.group(1), m.group(2) or "0", m.group(3) or ""


def _python_currency_int(text):
    parts = _python_plain_decimal(text)
    if parts is None:
        return None
    value = int(parts[0] + parts[1])
    return value if -2**31 <= value < 2**31 else None


def _python_money(text):
    parts = _python_plain_decimal(text)
    if parts is None:
        return None
    exact = decimal.Decimal(f"{parts[0]}{parts[1]}.{parts[2] or '0'}")
    rounded = exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return rounded if abs(rounded) < decimal.Decimal(10) ** 16 else None


MONEYISH = st.text(alphabet=" +-.0123456789$,a", max_size=14)


@WIDE
@given(st.lists(MONEYISH, min_size=1, max_size=80))
def test_money_parsing_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_currency_int("t"), parse_money_decimal("t")).collect()
    for text, (as_int, as_money) in zip(texts, got):
        assert as_int == _python_currency_int(text), text
        assert as_money == _python_money(text), text


def _python_time(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,6}", text):
        return None
    p = text.rjust(6, "0")
    return f"{p[0:2]}:{p[2:4]}:{p[4:6]}"


@WIDE
@given(st.lists(st.text(alphabet="0123456789 a-:", max_size=8), min_size=1, max_size=80))
def test_time_format_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(format_hhmmss_time("t")).collect()]
    assert got == [_python_time(t) for t in texts]
