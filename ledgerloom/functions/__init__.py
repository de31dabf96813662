"""Column expressions for value conversions.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so conversions stay inside whole-stage code generation, never throw
under ANSI mode (they use ``try_*`` forms and regex guards) and never depend on
session settings such as the time-parser policy or the time zone.
"""

from ledgerloom.functions.dates import (
    age_in_years,
    combine_date_time,
    format_date,
    format_hhmmss_time,
    is_valid_time_of_day,
    ntz_literal,
    parse_day_first_date,
    replace_out_of_range,
)
from ledgerloom.functions.numbers import (
    divide_and_round,
    double_to_text,
    parse_currency_int,
    parse_money_decimal,
    text_to_double,
)
from ledgerloom.functions.text import normalize_text, recode_gender, recode_values

__all__ = [
    "age_in_years",
    "combine_date_time",
    "divide_and_round",
    "double_to_text",
    "format_date",
    "format_hhmmss_time",
    "is_valid_time_of_day",
    "normalize_text",
    "ntz_literal",
    "parse_currency_int",
    "parse_day_first_date",
    "parse_money_decimal",
    "recode_gender",
    "recode_values",
    "replace_out_of_range",
    "text_to_double",
]
