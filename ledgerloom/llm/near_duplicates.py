"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, flag_members, store
from ledgerloom.llm.ngram_join import linked_groups, shared_keys
from ledgerloom.llm.wordhash import hashed_words, mix, shingles

BANDS = 16
ROWS = 4  # values per band
_LEVELS = np.uint64(1 << 32)


def signatures(values: np.ndarray, bounds: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures: one row of ``size`` numbers for each set of hashes.

    Set ``r`` holds ``values[bounds[r]:bounds[r + 1]]``; repeated values change nothing,
    and an empty set has only the largest number.  Every element draws a random
    permutation of the places.  At level ``j`` it offers the place that its permutation
    has at ``j`` the number ``j`` plus a random fraction, and each place keeps the least
    offer.  A set is finished once all its places are taken, as later levels can only
    offer more; then its elements draw no further.
    """
    sets = len(bounds) - 1
    least = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for level in range(size):
        draw = mix(values + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = level + ((draw >> np.uint64(32)) % np.uint64(size - level)).astype(np.int64)
        if order is None:
            place = swap
        else:
            row = np.arange(len(values))
            place = order[row, swap].astype(np.int64)
            order[row, swap] = order[:, level]
        np.minimum.at(least, owner * size + place, np.uint64(level) * _LEVELS + draw % _LEVELS)
        open_sets = (least.reshape(sets, size) == np.iinfo(np.uint64).max).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        values, owner = values[going], owner[going]
        if order is None:
            # Most elements end at the first level, so permutations are only laid out now.
            order = np.tile(np.arange(size, dtype=np.uint16), (len(values), 1))
            order[np.arange(len(values)), place[going]] = 0
        else:
            order = order[going]
    return least.reshape(sets, size)


def band_keys(values: np.ndarray, bounds: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band for each set; sets that agree in a whole band share its key."""
    parts = signatures(values, bounds, bands * rows).reshape(-1, bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(rows):
        keys = mix(keys ^ parts[:, :, k]) + np.uint64(k)
    return keys


def _distinct(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, sorted, and their bounds."""
    rows = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([found[:0], *rows]), np.cumsum([0, *map(len, rows)])


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5BD1E995)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _profiled(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``id`` and ``text``: its set's size, 64-bit set id and band keys (null if empty)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                values, bounds = _distinct(*shingles(words, size))
                sizes = np.diff(bounds)
                keys = band_keys(values, bounds, bands, rows).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.rows),
                        pa.array(sizes, pa.int64()),
                        pa.array(_set_ids(values, bounds), pa.int64(), mask=sizes == 0),
                        lists,
                    ],
                    ["id", "n_shingles", "set_id", "keys"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {kind}, n_shingles long, set_id long, keys array<long>")


def _full_sets(texts: DataFrame, size: int) -> DataFrame:
    """``items``, the whole set, per row of ``set_id`` and ``text``; a text with another set has none."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                values, bounds = _distinct(*shingles(words, size))
                wanted = batch.column(0).slice(words.first_row, words.rows)
                same = _set_ids(values, bounds) == wanted.to_numpy(zero_copy_only=False)
                own = np.repeat(same, np.diff(bounds))
                sizes = np.where(same, np.diff(bounds), 0)
                lists = pa.ListArray.from_arrays(
                    np.cumsum([0, *sizes]).astype(np.int32), pa.array(values[own].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([wanted, lists], ["set_id", "items"])

    return texts.select("set_id", "text").mapInArrow(sets, "set_id long, items array<long>")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group texts whose sets of ``size``-word sequences are alike by ``percent`` per cent or more.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is the
    row's own).  Words are lower-cased in ASCII; a text of fewer than ``size`` words has
    its whole sequence as the only one.  A null, empty or blank text has an empty set and
    is a group of its own.  A row without an id only joins the group of an equal set that
    has one, and its ``kept`` is null.  Repeated rows and ids are kept, other columns
    ignored; an empty table gives no rows.

    SuperMinHash signatures are cut into ``bands``.  Two sets of similarity s share a band
    with probability ``1 - (1 - s**rows)**bands``: 0.9998 at 0.8 and 0.99999 at 0.85.
    Sets of a band are verified in full against one of them, and with each other where
    that leaves them apart (see ``ngram_join.linked_groups``), so groups of any size need
    neither a cap nor all their pairs.  Equal sets are one node throughout.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = store(_profiled(texts, size, bands, rows), "near-profile")
    nodes = store(
        profile.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")),
        "near-sets",
    )
    shared = store(shared_keys(nodes.select(F.explode("keys").alias("key"), "set_id")), "near-shared")
    wanted = store(shared.select("set_id").distinct().join(nodes.select("set_id", "id"), "set_id"), "near-wanted")
    maybe = flag_members(texts, F.xxhash64("id"), wanted.select(F.xxhash64("id").alias("id"))).where("maybe")
    full = _full_sets(maybe.join(wanted, "id"), size).where("size(items) > 0")
    groups = linked_groups(shared, store(full, "near-items"), percent)
    member = nodes.join(groups, "set_id", "left").select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = member.groupBy("component").agg(F.min("id").alias("component_id"))
    by_set = member.join(smallest, "component").select("set_id", "component_id")
    found = profile.select("id", "n_shingles", "set_id").join(by_set, "set_id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word sequences, similarity 0.85."""
    return near_duplicate_groups(documents(spark, source_dir), percent=85)
