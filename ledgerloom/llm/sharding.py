"""Contiguous shards of near equal size, found by a search for the smallest capacity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, store, text_or_empty

_FIRST_DIGITS = 3
_MORE_DIGITS = 2


@dataclass
class _Blocks:
    """Consecutive ranges of the group order; ``atomic`` ones hold a single group."""

    prefix: np.ndarray
    first: np.ndarray
    size: np.ndarray
    atomic: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.size)


def _cuts(blocks: _Blocks, capacity: int, n_shards: int, divisible: bool) -> list[int] | None:
    """Greedy shard ends in bytes, or None if ``n_shards`` of ``capacity`` do not suffice.

    With ``divisible``, a block of several groups may be cut anywhere, which bounds
    what cutting between its groups can reach.
    """
    ends, at, cuts = blocks.ends, 0, []
    total = int(ends[-1])
    for _ in range(n_shards):
        limit = at + capacity
        if limit >= total:
            return cuts + [total] * (n_shards - len(cuts))
        k = int(np.searchsorted(ends, limit, side="right"))
        before = int(ends[k - 1]) if k else 0
        at_next = limit if divisible and not blocks.atomic[k] else before
        if at_next == at:
            return None
        at = at_next
        cuts.append(at)
    return None


def _smallest_capacity(blocks: _Blocks, n_shards: int, divisible: bool) -> int:
    low, high = 0, int(blocks.ends[-1])
    while high - low > 1:
        middle = (low + high) // 2
        if _cuts(blocks, middle, n_shards, divisible) is None:
            low = middle
        else:
            high = middle
    return high


def _read_blocks(groups: DataFrame, digits: int, within: list[str] | None) -> _Blocks:
    prefix = F.substring("key", 1, digits)
    if within is not None:
        groups = groups.where(F.substring("key", 1, len(within[0])).isin(within))
    rows = (
        groups.groupBy(prefix.alias("prefix"))
        .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("size"))
        .orderBy("prefix")
        .collect()
    )
    return _Blocks(
        np.array([r["prefix"] for r in rows], dtype=object),
        np.array([r["first"] for r in rows], dtype=object),
        np.array([r["size"] for r in rows], dtype=np.int64),
        np.array([r["first"] == r["last"] for r in rows], dtype=bool),
    )


def _refined(groups: DataFrame, blocks: _Blocks, chosen: np.ndarray) -> _Blocks:
    """``blocks`` with the chosen ones replaced by blocks of longer key prefixes."""
    keep = ~chosen
    parts = [_Blocks(blocks.prefix[keep], blocks.first[keep], blocks.size[keep], blocks.atomic[keep])]
    lengths = np.array([len(p) for p in blocks.prefix])
    for length in np.unique(lengths[chosen]):
        names = list(blocks.prefix[chosen & (lengths == length)])
        parts.append(_read_blocks(groups, int(length) + _MORE_DIGITS, names))
    fields = [np.concatenate([getattr(p, name) for p in parts]) for name in ("prefix", "first", "size", "atomic")]
    order = np.argsort(fields[1].astype(str))
    return _Blocks(*(f[order] for f in fields))


def minimax_cut_keys(groups: DataFrame, n_shards: int) -> list[str]:
    """First group key of the second and each later shard.

    ``groups`` has ``key`` (hexadecimal text that gives the order and marks the atomic
    groups) and ``size``.  The cuts make the largest shard as small as any contiguous
    partition between groups can.  Only sums over key prefixes reach the driver: at
    first 4,096 of them, then finer ones for the ranges that a cut can still fall into,
    whose number depends on ``n_shards`` and not on the rows.
    """
    blocks = _read_blocks(groups, _FIRST_DIGITS, None)
    if not len(blocks.size):
        return []
    while True:
        low = _smallest_capacity(blocks, n_shards, divisible=True)
        coarse = ~blocks.atomic & (blocks.size > max(1, low // (4 * n_shards)))
        if not coarse.any():
            high = _smallest_capacity(blocks, n_shards, divisible=False)
            ends, starts = blocks.ends, blocks.ends - blocks.size
            earliest = _greedy_floor(blocks, low, n_shards)
            latest = _cuts(blocks, high, n_shards, divisible=True)
            for a, b in zip(earliest, latest, strict=True):
                coarse |= ~blocks.atomic & (ends > a) & (starts <= b)
            if not coarse.any():
                break
        blocks = _refined(groups, blocks, coarse)
    ends = blocks.ends
    cuts = _cuts(blocks, high, n_shards, divisible=False)
    return [str(blocks.first[k]) for c in cuts[:-1] if (k := int(np.searchsorted(ends, c, side="right"))) < len(ends)]


def _greedy_floor(blocks: _Blocks, capacity: int, n_shards: int) -> list[int]:
    """Ends of greedy shards that take whole blocks only, however many rows remain."""
    ends, at, cuts = blocks.ends, 0, []
    for _ in range(n_shards):
        k = int(np.searchsorted(ends, at + capacity, side="right"))
        at = max(at, int(ends[k - 1]) if k else 0)
        cuts.append(at)
    return cuts


def assign_shards(
    docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every row into one of ``n_shards`` shards of near equal bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (the row's place in its shard, gapless from 0).

    Rows are ordered by a digest of their text; rows of equal texts form one group that
    no cut divides, so copies share a shard and one very large group can make its shard
    larger than the rest.  A null text counts as empty.  Repeated ids are separate rows.
    An empty table gives an empty result, and other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = store(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("key"),
        ),
        "shard-rows",
    )
    cuts = minimax_cut_keys(rows.select("key", "size"), n_shards)
    shard = F.lit(0)
    for key in cuts:
        shard = shard + (F.col("key") >= key).cast("int")
    # Sorted runs are written first: the written row order then fixes each row's number.
    placed = store(
        rows.withColumn("shard", shard)
        .repartitionByRange("shard", "key", id_col)
        .sortWithinPartitions("shard", "key", id_col)
        .withColumn("number", F.monotonically_increasing_id())
        .drop("key"),
        "shard-slots",
    )
    run = F.shiftright("number", 33)
    runs = placed.groupBy("shard", run.alias("run")).agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
    # One row per shuffle partition and shard border: bounded by the partition count.
    return (
        placed.withColumn("run", run)
        .join(F.broadcast(offsets.select("shard", "run", "offset")), ["shard", "run"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("number") + F.col("offset")).alias("slot"))
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    return assign_shards(documents(spark, source_dir), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
