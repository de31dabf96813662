"""Dates and times read from day-first text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._util import as_col

# The whole text must be day/month/year: 1-2 digit day and month, 2 or 4 digit year.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"
# Time text with lost leading zeros: 1 to 6 ASCII digits.
_HHMMSS_DIGITS = r"^[0-9]{1,6}\z"
# A valid time of day written HH:MM:SS.
_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

DEFAULT_PIVOT = 25


def parse_day_first_date(c: Column | str, pivot: int = DEFAULT_PIVOT) -> Column:
    """Parse ``d/M/yy`` or ``d/M/yyyy`` text into a date.

    Two-digit years above ``pivot`` mean 19yy, the others 20yy; four-digit years
    are literal.  Impossible dates (31/2/90) and any other text give NULL.  The
    century rule is fixed, so the result never depends on the current date or on
    the session's time-parser policy.
    """
    col = as_col(c)
    day = F.substring_index(col, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(col, "/", 2), "/", -1).try_cast("int")
    year_text = F.substring_index(col, "/", -1)
    year_num = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num > pivot, year_num + 1900)
        .otherwise(year_num + 2000)
    )
    midnight = F.lit(0)
    stamp = F.try_make_timestamp_ntz(year, month, day, midnight, midnight, midnight)
    return F.when(col.rlike(_DAY_MONTH_YEAR), stamp.cast("date"))


def format_hhmmss_time(c: Column | str) -> Column:
    """``HHMMSS`` digits whose leading zeros were lost, written ``HH:MM:SS``.

    1 to 6 digits are left-padded to six; values are not range-checked, so
    ``256199`` gives ``25:61:99``.  Anything else gives NULL.
    """
    col = as_col(c)
    padded = F.lpad(col, 6, "0")
    text = F.concat(
        F.substring(padded, 1, 2), F.lit(":"),
        F.substring(padded, 3, 2), F.lit(":"),
        F.substring(padded, 5, 2),
    )
    return F.when(col.rlike(_HHMMSS_DIGITS), text)


def is_valid_time_of_day(c: Column | str) -> Column:
    """True when ``HH:MM:SS`` text is a real time of day (00:00:00 to 23:59:59)."""
    col = as_col(c)
    return F.coalesce(col.rlike(_TIME_OF_DAY), F.lit(False))


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """A date and an ``HH:MM:SS`` text joined into a ``timestamp_ntz``.

    NULL when either part is NULL or the time is not a valid time of day.
    """
    d = as_col(date)
    t = as_col(time)
    hours = F.substring(t, 1, 2).try_cast("int")
    minutes = F.substring(t, 4, 2).try_cast("int")
    seconds = F.substring(t, 7, 2).try_cast("int")
    stamp = F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hours, minutes, seconds)
    return F.when(is_valid_time_of_day(t) & d.isNotNull(), stamp)


def format_date(c: Column | str, pattern: str = "yyyy/MM/dd") -> Column:
    """Render a date or timestamp as text with a datetime pattern."""
    return F.date_format(as_col(c), pattern)


def _date_lit(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def replace_out_of_range(
    c: Column | str,
    lo: _dt.date | str | Column,
    hi: _dt.date | str | Column,
    replacement: _dt.date | str | Column,
) -> Column:
    """Dates outside ``[lo, hi]`` become ``replacement``; NULL stays NULL."""
    col = as_col(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("date"))
        .when(col.between(_date_lit(lo), _date_lit(hi)), col)
        .otherwise(_date_lit(replacement))
    )


def age_in_years(birth: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    The year difference, less one when the month and day of ``as_of`` come before
    those of the birthday; a 29 February birthday therefore counts as reached on
    1 March in other years.
    """
    b = as_col(birth)
    a = _date_lit(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock time of ``value``.

    ``lit(datetime)`` would make a session-zone timestamp, whose cast to
    ``timestamp_ntz`` shifts the clock when the Python process and the session
    disagree on the time zone; going through text never shifts.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
