"""Column mapping: renames, selection, casts, derived columns, schema conformance, audit stamps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import ntz_literal


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name in one projection.

    Entries whose source column is absent are ignored, unlisted columns keep
    their names, and values and rows are untouched.  Renames are simultaneous, so
    swapping two names works (``withColumnsRenamed`` would apply them in turn).
    """
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order.

    A missing column raises ``ValueError`` while the plan is built, before any
    row is read, so a partial table is never produced.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def cast_columns(df: DataFrame, types: Mapping[str, str | Callable[[Column], Column]]) -> DataFrame:
    """Convert columns in place.

    A type name uses ``try_cast`` (bad text gives NULL, never an error); a
    callable is applied to the column, for conversions a plain cast cannot
    express (see ``ledgerloom.functions``).
    """
    def convert(name: str) -> Column:
        rule = types[name]
        c = F.col(f"`{name}`")
        out = rule(c) if callable(rule) else c.try_cast(rule)
        return out.alias(name)

    return df.select(*[convert(c) if c in types else F.col(f"`{c}`") for c in df.columns])


def derive_if_present(
    df: DataFrame, requires: str, out: str, expr: Callable[[Column], Column]
) -> DataFrame:
    """Add ``out = expr(requires)`` only when column ``requires`` exists."""
    if requires not in df.columns:
        return df
    return df.withColumn(out, expr(F.col(f"`{requires}`")))


def conform_schema(df: DataFrame, schema: T.StructType, case_sensitive: bool = False) -> DataFrame:
    """Align ``df`` with ``schema`` by column name.

    Each target column takes the source column of the same name (ignoring case
    unless ``case_sensitive``), converted with ``try_cast``; target columns with
    no source are NULL; other source columns are dropped.  No row is added or
    removed.
    """
    def key(name: str) -> str:
        return name if case_sensitive else name.lower()

    by_name = {key(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_name.get(key(field.name))
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


AUDIT_COLUMNS = ("created_at", "updated_at")


def add_audit_columns(
    df: DataFrame, load_ts: _dt.datetime, keep_source: bool = False
) -> DataFrame:
    """Stamp ``created_at`` and ``updated_at``.

    By default both are the run's single ``load_ts``.  With ``keep_source`` the
    frame's own values are kept and only NULLs (or absent columns) take
    ``load_ts``.
    """
    stamp = ntz_literal(load_ts)
    out = df
    for name in AUDIT_COLUMNS:
        if keep_source and name in df.columns:
            value = F.coalesce(F.col(name).try_cast("timestamp_ntz"), stamp)
        else:
            value = stamp
        out = out.withColumn(name, value)
    return out


@dataclass(frozen=True)
class MappingRules:
    """One table's column rules, applied in a fixed order by :func:`apply_mapping`.

    ``renames`` (old -> new name), then ``derived`` (new column -> expression over
    the renamed frame), then ``conversions`` (column -> type name or callable),
    then the final ``columns`` selection, then ``clean`` (column -> callable).
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    conversions: Mapping[str, str | Callable[[Column], Column]] = field(default_factory=dict)
    columns: Sequence[str] | None = None
    clean: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


def apply_mapping(df: DataFrame, rules: MappingRules) -> DataFrame:
    """Run a table's rules as a chain of projections (Spark collapses them into one).

    No step shuffles; the row count never changes.
    """
    out = rename_columns(df, rules.renames)
    if rules.derived:
        out = out.withColumns({name: make() for name, make in rules.derived.items()})
    if rules.conversions:
        out = cast_columns(out, rules.conversions)
    if rules.columns is not None:
        out = select_columns(out, rules.columns)
    if rules.clean:
        out = cast_columns(out, rules.clean)
    return out
