"""Row classification against a table spec: which rows load and which are set aside.

``classify`` adds a ``_rule`` column holding the first rule a row breaks, in the
order null_key, repeated_key, length, unique_value, foreign_key (NULL when the
row is clean).  Repeated keys are counted beside the rows, which are dealt out by key
once; the other rules join a derived frame (first owners of a value, parent keys).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import length_violation
from ledgerloom.operators.joins import join_small, key_set
from ledgerloom.plans.specs import TableSpec

RULES = ("null_key", "repeated_key", "length", "unique_value", "foreign_key")

RULE_COL = "_rule"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _q(c).isNotNull()
    return cond


def classify(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    missing_parents: Mapping[str, DataFrame] | None = None,
    keys_unique: bool = False,
) -> DataFrame:
    """Add ``_rule`` to every row of ``df`` (which holds the spec's columns).

    ``parents`` maps a parent table name to its surviving rows.  For a parent
    built from the same input as the child, ``missing_parents`` may give the
    parent keys known to be absent instead (the parent's set-aside keys): a
    child then breaks the foreign key exactly when its key is in that usually
    tiny frame, which avoids joining the child against the whole parent.
    """
    parents = parents or {}
    missing_parents = missing_parents or {}
    key = list(spec.key)
    out = df

    # repeated_key: keys carried by more than one row.
    if keys_unique:
        out = out.withColumn("__repeated", F.lit(False))
    else:
        same_key = Window.partitionBy(*[_q(k) for k in key])
        out = out.withColumn("__repeated", F.count(F.lit(1)).over(same_key) > 1)

    # unique_value: a non-NULL value already owned by a row with a smaller key.
    unique_flags = []
    for i, col in enumerate(spec.unique):
        owner = f"__owner{i}"
        owners = (
            df.where(_q(col).isNotNull()).groupBy(_q(col))
            .agg(F.min(F.struct(*[_q(k) for k in key])).alias(owner))
        )
        out = join_small(out, owners, on=[col], how="left")
        unique_flags.append(
            _q(col).isNotNull() & (F.struct(*[_q(k) for k in key]) != F.col(owner))
        )

    # foreign_key: a non-NULL reference with no surviving parent row.
    fk_flags = []
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"__fk{i}"
        if fk.parent in missing_parents:
            absent = key_set(
                missing_parents[fk.parent].select(_q(fk.parent_column).alias(fk.column)),
                [fk.column],
            ).withColumn(flag, F.lit(True))
            out = join_small(out, absent, on=[fk.column], how="left")
            fk_flags.append(F.coalesce(F.col(flag), F.lit(False)))
        elif fk.parent in parents:
            present = key_set(
                parents[fk.parent].select(_q(fk.parent_column).alias(fk.column)), [fk.column]
            ).withColumn(flag, F.lit(True))
            out = join_small(out, present, on=[fk.column], how="left")
            fk_flags.append(_q(fk.column).isNotNull() & F.col(flag).isNull())
        else:
            raise ValueError(f"{spec.name}: no rows given for parent table {fk.parent}")

    def any_of(flags: list[Column]) -> Column:
        cond = F.lit(False)
        for f in flags:
            cond = cond | F.coalesce(f, F.lit(False))
        return cond

    rule = (
        F.when(~_not_null(key), F.lit("null_key"))
        .when(F.coalesce(F.col("__repeated"), F.lit(False)), F.lit("repeated_key"))
        .when(length_violation(spec.max_lengths), F.lit("length"))
        .when(any_of(unique_flags), F.lit("unique_value"))
        .when(any_of(fk_flags), F.lit("foreign_key"))
    )
    helper = [c for c in out.columns if c.startswith("__")]
    return out.withColumn(RULE_COL, rule).drop(*helper).select(*df.columns, RULE_COL)


def row_key_text(spec: TableSpec) -> Column:
    """The key as text (integers in plain decimal); NULL when any part is NULL."""
    parts = [_q(k).cast("string") for k in spec.key]
    if len(parts) == 1:
        return parts[0]
    return F.when(_not_null(list(spec.key)), F.concat_ws("|", *parts))


def quarantine_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Set-aside rows as (table_name, row_key, rule, row), ``row`` holding all columns as JSON."""
    data = [_q(c) for c in spec.column_names]
    return classified.where(F.col(RULE_COL).isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        row_key_text(spec).alias("row_key"),
        F.col(RULE_COL).alias("rule"),
        F.to_json(F.struct(*data)).alias("row"),
    )
