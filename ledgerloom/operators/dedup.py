"""De-duplication and latest-version selection.

The pattern throughout is an aggregation, never a window: ``max`` of a struct
whose leading fields are the ordering keys.  An aggregation is computed
partially in every map task, so a key holding a third of all rows is reduced
to one row per task before anything is shuffled, where a window would sort the
whole group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def count_copies(df: DataFrame, columns: Sequence[str] | None = None, copies_col: str = "copies") -> DataFrame:
    """Distinct rows over ``columns`` (default: all) with how many input rows each stood for.

    NULLs equal each other and NaN equals NaN, as in Spark's grouping.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias(copies_col))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[Column],
    payload: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the row that is greatest by ``order_desc``.

    Ordering is descending with NULLs last (Spark orders NULL below every value,
    so ``max`` prefers any value to NULL).  Rows that tie on every ordering
    expression are broken by the payload values, so the choice is repeatable.
    ``extra_aggs`` are computed in the same pass (for example a row count).
    """
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order_desc)]
    best = F.max(F.struct(*order_fields, *[_q(p) for p in payload])).alias("__best")
    grouped = df.groupBy(*[_q(k) for k in keys]).agg(best, *extra_aggs)
    return grouped.select(
        *[_q(k) for k in keys],
        *[F.col("__best").getField(p).alias(p) for p in payload],
        *[_q(c) for c in grouped.columns if c not in set(keys) | {"__best"}],
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column]
) -> DataFrame:
    """Keep one whole row per key, the same one every run (see :func:`latest_per_key`)."""
    payload = [c for c in df.columns if c not in set(keys)]
    return latest_per_key(df, keys, order_desc, payload).select(*df.columns)


def latest_unambiguous_version(
    df: DataFrame,
    key: str,
    version_col: str,
    payload: Sequence[str],
    fall_back: bool = False,
) -> DataFrame:
    """Newest version of each key, skipping versions whose time is ambiguous.

    Exact repeats count once.  A version time is ambiguous when two differing
    rows share it.  With ``fall_back`` false a key whose newest time is
    ambiguous is dropped; with ``fall_back`` true the newest unambiguous time
    wins instead (and a key without one is dropped).

    Three aggregations, no window and no join: distinct rows, then per (key,
    time) the number of differing versions, then per key the best time.
    """
    cols = [key, version_col, *[p for p in payload if p not in (key, version_col)]]
    distinct = df.select(*[_q(c) for c in cols]).distinct()
    rest = cols[2:]
    per_time = distinct.groupBy(_q(key), _q(version_col)).agg(
        F.count(F.lit(1)).alias("__versions"),
        F.max(F.struct(*[_q(c) for c in rest])).alias("__row"),
    )
    if fall_back:
        per_time = per_time.where(F.col("__versions") == 1)
    best = per_time.groupBy(_q(key)).agg(
        F.max(F.struct(_q(version_col), F.col("__versions"), F.col("__row"))).alias("__best")
    )
    if not fall_back:
        best = best.where(F.col("__best.__versions") == 1)
    return best.select(
        _q(key),
        F.col("__best").getField(version_col).alias(version_col),
        *[F.col("__best.__row").getField(c).alias(c) for c in rest],
    )
