"""Profiling: NULL counts, ranges, distinct values, shapes, statistics, sketches.

Every profile is a single aggregation pass over its input (partial aggregates in
the map tasks, a small final merge), reshaped afterwards with ``inline`` so that
one row per column comes out without a second scan or a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def stack_columns(
    df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value"
) -> DataFrame:
    """Unpivot ``columns`` into (name_col, value_col) rows, one per input row and column.

    The columns must share a type.  This is a narrow ``Generate``; no shuffle.
    """
    pairs = [
        F.struct(F.lit(c).alias(name_col), _q(c).alias(value_col)) for c in columns
    ]
    return df.select(F.inline(F.array(*pairs)))


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str = "source_column",
    value_col: str = "raw_text",
    count_col: str = "row_count",
) -> DataFrame:
    """Distinct (column, value) pairs with their row counts; NULL is one value.

    Conversions applied to the result run once per distinct value instead of
    once per row, which is what makes text-conversion reports cheap.
    """
    stacked = stack_columns(df, columns, name_col, value_col)
    return stacked.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def single_value_counts(df: DataFrame, column: str, value_col: str = "raw_text") -> DataFrame:
    """Distinct values of one column with their row counts; NULL is one value."""
    return df.groupBy(_q(column).alias(value_col)).agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count, row_count) for every column.

    ``count_if`` gives 0 on an empty table, where a ``sum`` would give NULL.
    Empty text and the text ``nan`` are values, not NULLs.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            F.col("__rows").cast("bigint").alias("row_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def column_ranges(
    df: DataFrame,
    columns: Sequence[str],
    render: Callable[[str, Column], Column] | None = None,
) -> DataFrame:
    """(column_name, min_value, max_value) over ``columns``, ignoring NULLs, in one pass.

    Values are compared in their own type; ``render`` turns a min or max into
    text (default: a plain cast to string).
    """
    render = render or (lambda _name, c: c.cast("string"))
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(_q(c)).alias(f"__lo{i}"), F.max(_q(c)).alias(f"__hi{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            render(c, F.col(f"__lo{i}")).alias("min_value"),
            render(c, F.col(f"__hi{i}")).alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def distinct_values(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """(column_name, value, row_count) for each distinct value, NULL included."""
    return df.groupBy(_q(column).alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.lit(label or column).alias("column_name"), "value", "row_count")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable ascending, NULLs-first order.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps only its ``n``
    best rows), so no full sort or shuffle of the table happens.
    """
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[_q(c).asc_nulls_first() for c in order_by]).limit(n)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, column_name, data_type, row_count) for every column.

    The schema comes from the plan; the row count from one aggregation.
    """
    one = df.agg(F.count(F.lit(1)).alias("__rows"))
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").cast("bigint").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.inline(F.array(*rows)))


def summary_stats(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, count, mean, stddev, min, max) per column, in one pass.

    NULL, NaN and infinite values are left out of all five statistics; ``stddev``
    is the sample standard deviation (NULL below two values).
    """
    aggs = []
    for i, c in enumerate(columns):
        x = _q(c).cast("double")
        finite = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
        aggs += [
            F.count(finite).alias(f"__c{i}"),
            F.avg(finite).alias(f"__m{i}"),
            F.stddev_samp(finite).alias(f"__s{i}"),
            F.min(finite).alias(f"__lo{i}"),
            F.max(finite).alias(f"__hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"__c{i}").cast("bigint").alias("count"),
            F.col(f"__m{i}").alias("mean"),
            F.when(F.col(f"__c{i}") >= 2, F.col(f"__s{i}")).alias("stddev"),
            F.col(f"__lo{i}").alias("min"),
            F.col(f"__hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct_estimate) for every column, from HyperLogLog++ sketches.

    The columns are unpivoted into (column_name, value) rows and grouped by column
    name, so each column gets its own sketch in a hash aggregation; sketches
    merge across tasks, memory per task is fixed whatever the data size, and the
    estimate is deterministic for the same data.  (One global aggregation holding
    every column's sketch compiles to a very wide buffer and runs several times
    slower.)  Columns of different types are compared as text.  ``rsd`` is the
    relative standard deviation of the estimate.
    """
    types = {f.dataType.simpleString() for f in df.schema.fields}
    source = df if len(types) == 1 else df.select(*[_q(c).cast("string").alias(c) for c in df.columns])
    stacked = stack_columns(source, source.columns, "column_name", "value")
    estimates = stacked.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")
    )
    # Columns whose values are all NULL still get a row (an estimate of 0).
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(F.broadcast(estimates), on="column_name", how="left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate")
    )


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentages: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """(column_name, p, value) from Greenwald-Khanna summaries merged across tasks.

    The rank error is at most ``1 / accuracy`` of the value count; NULL and NaN
    are left out.  Every value returned occurs in the column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = _q(c)
        clean = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(clean, list(percentages), accuracy).alias(f"__p{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(p)).alias("p"),
            F.col(f"__p{i}").getItem(j).cast("double").alias("value"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(percentages)
    ]
    return one.select(F.inline(F.array(*rows)))


def missing_value_report(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], out_col: str = "missing_fields"
) -> DataFrame:
    """Rows with a NULL in any of ``columns``: the ``keys`` and the names of the NULL
    columns, in the order given.  Empty text and NaN are values, not NULLs."""
    names = F.array(*[F.when(_q(c).isNull(), F.lit(c)) for c in columns])
    listed = df.select(*[_q(k) for k in keys], F.filter(names, lambda x: x.isNotNull()).alias(out_col))
    return listed.where(F.size(out_col) > 0)
