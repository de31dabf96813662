"""Join helpers for sides that hold each key once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_set(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL key tuples of ``df``: the parent side of a membership test."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
    """Join ``big`` with ``small``, which holds each key once and is usually the smaller.

    Nothing is counted or forced: from the sizes in bytes at run time, adaptive
    execution broadcasts ``small`` or shuffles both and splits the partition of a busy key.
    """
    return big.join(small, on=[on] if isinstance(on, str) else list(on), how=how)
