"""Positions of regular-expression matches, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,rank:int,match:string>>"


def match_spans(text: Column, pattern: str | Column, kind: Column, rank: Column) -> Column:
    """Every match of ``pattern`` in ``text`` as ``SPAN`` items, left to right.

    ``start`` and ``end`` count code points, the end exclusive.  The text between the
    matches gives the offsets, so a pattern must never match the empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.transform(
        F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap")),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), x["match"].alias("match")),
    )
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(
            kind.alias("kind"), start.alias("start"), end.alias("end"), rank.alias("rank"), part["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).cast(SPAN).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, state, step, lambda acc: acc["spans"])).otherwise(
        F.array().cast(SPAN)
    )


def span_text(spans: Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans as ``kind:start:end`` joined by commas, by start and then by rank."""
    chosen = spans if keep is None else F.filter(spans, keep)
    ordered = F.array_sort(
        F.transform(chosen, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"].alias("kind")))
    )
    return F.array_join(
        F.transform(
            ordered,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
