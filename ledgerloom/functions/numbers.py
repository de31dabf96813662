"""Numbers read from text: amounts, balances, money with a currency symbol."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._util import as_col

# A decimal number, optionally signed, with an optional exponent, surrounded by
# spaces only.  ASCII digits only.
_DECIMAL_WITH_EXPONENT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# The special spellings of not-a-number and infinity, in any case.
_NAN = r"^ *[+-]?(?i:nan) *\z"
_POSITIVE_INF = r"^ *[+]?(?i:inf|infinity) *\z"
_NEGATIVE_INF = r"^ *-(?i:inf|infinity) *\z"
# A plain decimal number (no exponent): sign, integer digits, fraction digits.
_PLAIN_DECIMAL = r"^ *([+-]?)([0-9]*)(?:\.([0-9]*))? *\z"

INT_MIN = -2147483648
INT_MAX = 2147483647


def text_to_double(c: Column | str) -> Column:
    """Read decimal text as a double.

    Surrounding spaces are ignored; sign and exponent are allowed; ``nan``,
    ``inf`` and ``infinity`` in any case give NaN or signed infinity.  Anything
    else -- currency symbols, thousands separators, ``n/a``, empty text,
    Java-only forms such as ``1.5d`` or hex floats -- gives NULL.
    """
    col = as_col(c)
    return (
        F.when(col.rlike(_DECIMAL_WITH_EXPONENT), F.trim(col).try_cast("double"))
        .when(col.rlike(_NAN), F.lit(float("nan")))
        .when(col.rlike(_POSITIVE_INF), F.lit(float("inf")))
        .when(col.rlike(_NEGATIVE_INF), F.lit(float("-inf")))
    )


def _plain_decimal_parts(col: Column) -> tuple[Column, Column, Column, Column]:
    """(is_number, sign, integer digits, fraction digits) of plain decimal text."""
    ok = col.rlike(_PLAIN_DECIMAL) & col.rlike("[0-9]")
    sign = F.regexp_extract(col, _PLAIN_DECIMAL, 1)
    whole = F.regexp_extract(col, _PLAIN_DECIMAL, 2)
    frac = F.regexp_extract(col, _PLAIN_DECIMAL, 3)
    return ok, sign, whole, frac


def parse_currency_int(c: Column | str, symbol: str = "$") -> Column:
    """Money text to a whole number, truncating toward zero.

    Every ``symbol`` is removed first, so ``$-372`` and ``-$372`` both give -372.
    The rest must be a plain decimal number (spaces around it allowed); a comma
    or any other character gives NULL, as does a result outside the int range.
    The integer part is taken from the text itself, so no rounding can creep in.
    """
    text = F.replace(as_col(c), F.lit(symbol), F.lit(""))
    ok, sign, whole, _ = _plain_decimal_parts(text)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    value = F.concat(sign, digits).try_cast("decimal(38,0)")
    in_range = value.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return F.when(ok & in_range, value.cast("int"))


def parse_money_decimal(
    c: Column | str, symbol: str = "$", precision: int = 18, scale: int = 2
) -> Column:
    """Money text to an exact ``decimal(precision, scale)``, rounding half away from zero.

    Only the first ``scale + 1`` fraction digits decide a half-up rounding, so the
    text is cut there before the cast; the value is never routed through a double.
    Too many digits for the target type gives NULL.
    """
    text = F.replace(as_col(c), F.lit(symbol), F.lit(""))
    ok, sign, whole, frac = _plain_decimal_parts(text)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    kept = F.rpad(F.substring(frac, 1, scale + 1), scale + 1, "0")
    exact = F.concat(sign, digits, F.lit("."), kept).try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(ok, rounded)


def divide_and_round(c: Column | str, divisor: int, rounding: str = "half_up") -> Column:
    """``c / divisor`` computed exactly as a decimal, then rounded to an int.

    ``half_up`` rounds halves away from zero; ``floor`` rounds down.
    """
    if rounding not in ("half_up", "floor"):
        raise ValueError(f"rounding must be 'half_up' or 'floor', not {rounding!r}")
    quotient = as_col(c).cast("decimal(20,0)") / F.lit(divisor).cast("decimal(20,0)")
    if rounding == "half_up":
        return F.round(quotient, 0).try_cast("int")
    return F.floor(quotient).try_cast("int")


def double_to_text(c: Column | str) -> Column:
    """Doubles as text: NaN as ``NaN``, otherwise Spark's shortest decimal form."""
    col = as_col(c)
    return F.when(F.isnan(col), F.lit("NaN")).otherwise(col.cast("string"))
