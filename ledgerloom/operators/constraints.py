"""Warehouse rules as Spark operators.

Each ``check_*`` returns the offending rows or keys, so the same rule can stop a
load, feed a quarantine table or just be reported.  All of them are joins and
aggregations that partition on the checked key; none collects a group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import age_in_years
from ledgerloom.operators.joins import join_small, key_set


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | _q(k).isNull()
    return cond


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL (in any part) or occur on more than one row.

    Output: the key columns and ``row_count``.  All NULL keys of one shape fall
    into one group, which partial aggregation collapses before the shuffle.
    """
    counted = df.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(_any_null(keys) | (F.col("row_count") > 1))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL value tuples of ``columns`` that occur on more than one row."""
    present = df.where(~_any_null(columns))
    counted = present.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1)


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    on: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    ``on`` lists shared column names, or maps child columns to parent columns.
    A reference with a NULL part passes.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    parent_keys = key_set(parent.select(*[_q(p).alias(c) for c, p in pairs.items()]), list(pairs))
    checked = child.where(~_any_null(list(pairs)))
    return join_small(checked, parent_keys, on=list(pairs), how="left_anti")


def check_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not one of ``allowed`` (exact comparison)."""
    c = _q(column)
    return df.where(c.isNotNull() & ~c.isin(list(allowed)))


def trimmed_length(column: str) -> Column:
    """Characters (not bytes) after removing trailing spaces, as a VARCHAR limit counts them."""
    return F.length(F.rtrim(_q(column)))


def check_length(
    df: DataFrame, limits: Mapping[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit.

    Output: the ``keep`` columns, ``column_name`` and ``length``.  NULL passes.
    """
    entries = [
        F.struct(F.lit(c).alias("column_name"), trimmed_length(c).alias("length"),
                 F.lit(n).alias("limit"))
        for c, n in limits.items()
    ]
    exploded = df.select(*[_q(k) for k in keep], F.inline(F.array(*entries)))
    return exploded.where(F.col("length") > F.col("limit")).drop("limit")


def length_violation(limits: Mapping[str, int]) -> Column:
    """True when any column of ``limits`` exceeds its limit (a row-level flag)."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(trimmed_length(c) > n, F.lit(False))
    return cond


def check_format(df: DataFrame, column: Column | str, pattern: str) -> DataFrame:
    """Rows whose value is NULL-free text not fully matching ``pattern``."""
    c = _q(column) if isinstance(column, str) else column
    return df.where(c.isNotNull() & ~c.rlike(pattern))


def check_age(
    df: DataFrame,
    column: str,
    as_of: _dt.date | str,
    lo: int = 18,
    hi: int = 100,
    age_col: str = "age",
) -> DataFrame:
    """Rows whose age at ``as_of`` lies outside ``[lo, hi]``; NULL dates pass."""
    age = age_in_years(_q(column), as_of)
    out = df.where(_q(column).isNotNull()).withColumn(age_col, age)
    return out.where((F.col(age_col) < lo) | (F.col(age_col) > hi))


def check_max_year(df: DataFrame, column: str, max_year: int) -> DataFrame:
    """Rows whose date lies after the cut-off year; NULL passes."""
    return df.where(F.year(_q(column)) > max_year)


# A comma and the CSV field after it: a quoted field with doubled inner quotes, or unquoted text.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its field texts, honouring quotes (RFC 4180)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def check_header(
    lines: DataFrame,
    expected: Sequence[str],
    file_col: str = "source_file",
    line_number_col: str = "line_number",
    line_col: str = "line",
) -> DataFrame:
    """Header problems per file: expected names it lacks and names it should not have.

    ``lines`` holds one row per text line of each file.  Only line 1 of each file
    is read; names are compared exactly and order does not matter.  Output:
    (file, column_name, problem) with problem ``missing`` or ``unexpected``.
    """
    wanted = F.array(*[F.lit(n) for n in expected])
    headers = lines.where(F.col(line_number_col) == 1).select(
        F.col(file_col).alias(file_col), csv_fields(F.col(line_col)).alias("names")
    )
    missing = headers.select(
        file_col, F.explode(F.array_except(wanted, F.col("names"))).alias("column_name"),
    ).withColumn("problem", F.lit("missing"))
    unexpected = headers.select(
        file_col, F.explode(F.array_except(F.col("names"), wanted)).alias("column_name"),
    ).withColumn("problem", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def range_problem(
    text: Column,
    lo: float | None = None,
    hi: float | None = None,
) -> Column:
    """Why raw number text fails a range rule, judged from the text itself.

    ``unparseable`` when it is not a number, ``nan`` for not-a-number, ``negative``
    or ``below`` under ``lo`` (``negative`` when ``lo`` is 0), ``above`` over ``hi``;
    NULL text and values in range give NULL.  Casting first would hide the
    unparseable kind, hence the text input.
    """
    from ledgerloom.functions.numbers import text_to_double

    value = text_to_double(text)
    out = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("unparseable"))
        .when(F.isnan(value), F.lit("nan"))
    )
    if lo is not None:
        out = out.when(value < F.lit(lo), F.lit("negative" if lo == 0 else "below"))
    if hi is not None:
        out = out.when(value > F.lit(hi), F.lit("above"))
    return out


def check_range(
    df: DataFrame, column: str, lo: float | None = None, hi: float | None = None, problem_col: str = "problem"
) -> DataFrame:
    """Rows whose raw number text is unparseable, NaN or outside ``[lo, hi]``, with the problem."""
    judged = df.withColumn(problem_col, range_problem(_q(column), lo, hi))
    return judged.where(F.col(problem_col).isNotNull())
