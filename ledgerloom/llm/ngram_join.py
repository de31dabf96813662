"""Exact Jaccard self-join of texts over word n-grams, by partitioning the hash universe."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.frames import discard, documents, flag_members, store, store_result
from ledgerloom.llm.wordhash import hashed_words, mix, shingles


@dataclass(frozen=True)
class Allocation:
    """How sets of one size band are indexed.

    Two linked sets differ in at most ``distance`` n-grams.  Cut into ``distance + 1 +
    slack`` segments, they agree in more than ``slack`` of them, so a set with at most
    ``slack`` empty segments agrees with each partner in one that is not empty.  Sets
    with more empty segments also use ``coarse`` segments, half as many as differences:
    in one of those the partners differ by one n-gram at most.
    """

    segments: int
    slack: int
    coarse: int


@lru_cache(maxsize=None)
def band_starts(percent: int, upto: int) -> tuple[int, ...]:
    """Smallest set size of each band; linked sets lie in the same or in adjacent bands."""
    starts = [1, 2]
    while starts[-1] <= upto:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    return (*starts, max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))


@lru_cache(maxsize=None)
def allocate(smallest: int, both: int, percent: int) -> Allocation | None:
    """The cheapest allocation for pairs of sets; None if no two different ones link.

    ``smallest`` is the size of the smallest set, ``both`` the largest sum of two sizes.
    The cost is the expected number of index entries of a set: one per segment, and for
    the rare sets with too many empty segments the coarse segments with all their
    one-deletion neighbours.
    """
    distance = both * (100 - percent) // (100 + percent)
    if not distance:
        return None
    coarse = distance // 2 + 1

    def cost(slack: int) -> float:
        segments = distance + 1 + slack
        empty = segments * math.exp(-smallest / segments)
        too_many = math.erfc((slack + 0.5 - empty) / math.sqrt(2 * empty + 1e-9)) / 2
        return segments + too_many * (coarse + smallest)

    slack = min(range(0, distance + 40, 1 + distance // 500), key=cost)
    return Allocation(distance + 1 + slack, slack, coarse)


def _cut(values: np.ndarray, segments: int) -> np.ndarray:
    """Bounds of the segments, equal ranges of the hash universe, in sorted ``values``."""
    edges = np.arange(1, segments, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // segments)
    return np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])


def index_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of hashes; any two different linked sets share one."""
    starts = band_starts(percent, 1 << max(4, len(values).bit_length()))
    band = int(np.searchsorted(starts, len(values), side="right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    keys = []
    for scheme in (band, band + 1):
        smallest = starts[max(scheme - 1, 0)]
        # Two sets of one band share the scheme above it, so here one set is below the band.
        plan = allocate(smallest, starts[scheme] + starts[scheme + 1] - 2, percent)
        if plan is None:
            continue
        bounds = _cut(values, plan.segments)
        full = np.flatnonzero(np.diff(bounds))
        tag = np.uint64(scheme * 2_000_003)
        place = mix(full.astype(np.uint64) + tag * np.uint64(1_000_003))
        keys.append(mix((sums[bounds[full + 1]] - sums[bounds[full]]) ^ place))
        if plan.segments - len(full) > plan.slack:
            bounds = _cut(values, plan.coarse)
            place = mix(np.arange(plan.coarse, dtype=np.uint64) + (tag + np.uint64(1)) * np.uint64(1_000_003))
            whole = sums[bounds[1:]] - sums[bounds[:-1]]
            keys.append(mix(whole ^ place))
            segment = np.repeat(np.arange(plan.coarse), np.diff(bounds))
            keys.append(mix((whole[segment] - values) ^ place[segment]))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and sorted sets of distinct n-gram hashes of the rows, some at a time."""
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            found, bounds = shingles(words, size)
            rows = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield batch.column(0).slice(words.first_row, words.rows), rows


def _set_id(values: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(values ^ np.uint64(0xA5A5A5A5)))], np.uint64)).view(np.int64)[0])


def _lists(rows: list[np.ndarray]) -> pa.Array:
    lengths = np.array([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), pa.array(values.view(np.int64)))


def _profiled(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per row its set's size, 64-bit set id and index keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([_set_id(r) if len(r) else None for r in rows], pa.int64()),
                    _lists([index_keys(r, percent) if len(r) else r for r in rows]),
                ],
                ["id", "n_shingles", "set_id", "keys"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        profile, f"id {kind}, n_shingles long, set_id long, keys array<long>"
    )


def _hashed_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``set_id`` and ``text`` the set's hashes; a text with another set has none."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _sets(batches, size):
            own = [r if _set_id(r) == i else r[:0] for i, r in zip(ids.to_pylist(), rows, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, _lists(own)], ["set_id", "items"])

    return docs.select("set_id", "text").mapInArrow(sets, "set_id long, items array<long>")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of set ids ``a`` and ``b`` with their items, sizes and whether they are ``linked``."""
    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("size_a", F.size("of_a"))
        .withColumn("size_b", F.size("of_b"))
        .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        .withColumn("linked", F.expr(f"common * {100 + percent} >= {percent} * (size_a + size_b)"))
    )


def _entries(profile: DataFrame, repeated: DataFrame) -> DataFrame:
    """``key`` and ``set_id`` once per set; only keys of ``repeated`` sets have to move for that."""
    flagged = flag_members(profile.select("set_id", "keys"), F.col("set_id"), repeated)
    once = flagged.where("maybe").groupBy("set_id").agg(F.any_value("keys").alias("keys"))
    return flagged.where("not maybe").select("set_id", "keys").union(once).select(F.explode("keys").alias("key"), "set_id")


def shared_keys(entries: DataFrame) -> DataFrame:
    """Rows of ``key`` and ``set_id`` whose key several sets have, with its number of sets ``n``.

    Keys are counted before their rows move, and rows of most other keys stay behind.
    """
    counts = store(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "ngram-keys")
    maybe = flag_members(entries, F.col("key"), counts.select("key")).where("maybe").drop("maybe")
    return maybe.join(counts, "key")


def _hub_pairs(rows: DataFrame) -> DataFrame:
    """Each set of a key with the key's hub: the set that shares keys with most others."""
    degree = rows.groupBy("set_id").agg(F.sum("n").alias("degree"))
    hubs = rows.join(degree, "set_id").groupBy("key").agg(F.max(F.struct("degree", "set_id")).alias("hub"))
    pairs = rows.join(hubs, "key").select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b"))
    return pairs.where("a != b").distinct()


def _differences(compared: DataFrame, percent: int) -> DataFrame:
    """How each ``a`` differs from its hub ``b``: the number ``edits`` and one ``keys`` entry for each.

    ``places`` tells how many of them, in any order that all sets of the hub share,
    ``_unseen_pairs`` may have to look at.
    """
    joint, apart = 100 + percent, 100 - percent
    reach = f"floor(size_a * {apart} / {percent}) + 1"
    both_far = f"ceil(({joint} * edits + {apart} * (size_a - size_b)) / {2 * joint})"
    near_hub = f"{joint} * edits <= {apart} * (size_a + size_b + 2 * least(size_a, size_b) * 100 / {percent})"
    places = f"case when not linked and {near_hub} then {reach} else greatest(0, least({both_far}, {reach})) end"
    every = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    return (
        compared.withColumn("edits", F.expr("size_a + size_b - 2 * common"))
        .withColumn("places", F.expr(places).cast("int"))
        .where("places > 0")
        .select(
            F.xxhash64("a", "b").alias("pair"), "a", "label", "linked", "edits", "places", F.col("size_a").alias("size"),
            F.transform(every, lambda edit: F.xxhash64("b", edit)).alias("keys"),
        )
    )


def _unseen_pairs(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different ``label`` that may be linked though a hub does not show it.

    Let x and y share a hub h, x not being linked to h.  If x and y are linked, so many
    of their differences from h agree that the first one in common stands early in both:
    x and y together have ``edits_x + edits_y`` differences, and all but ``(100 -
    percent) / (100 + percent)`` of ``size_x + size_y`` must cancel out.  Rare
    differences stand first; those that no other set has lead to nothing and only count.
    """
    joint, apart = 100 + percent, 100 - percent
    common = shared_keys(differences.select(F.explode("keys").alias("key"), F.col("pair").alias("set_id")))
    ordered = common.groupBy(F.col("set_id").alias("pair")).agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("ranked"))
    rows = (
        differences.drop("keys")
        .join(ordered, "pair")
        .select("a", "label", "linked", "edits", "size", "places", F.size("ranked").alias("others"), F.posexplode("ranked").alias("place", "edit"))
        .withColumn("place", F.expr("edits - others + place"))
        .where("place < places")
        .select(F.col("a").alias("set_id"), "label", "linked", "edits", "size", "place", "edit.key")
    )
    rows = store(rows, "ngram-places")
    contested = (
        rows.groupBy("key")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.bool_and("linked").alias("all_linked"))
        .where("low != high and not all_linked")
        .select("key")
    )
    rows = rows.join(contested, "key", "left_semi")
    agree = f"{joint} * (x.edits + y.edits) - {apart} * (x.size + y.size)"
    return (
        rows.alias("x")
        .join(rows.alias("y"), "key")
        .where("x.label != y.label and not x.linked and (y.linked or x.set_id < y.set_id)")
        .where(f"{2 * joint} * (x.edits - x.place) >= {agree} and {2 * joint} * (y.edits - y.place) >= {agree}")
        .selectExpr("x.set_id as a", "y.set_id as b", "x.label as label_a", "y.label as label_b")
        .distinct()
    )


def linked_groups(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``component`` of the sets that links join to others.

    ``shared`` has the keys of the sets as ``shared_keys`` returns them, ``sets`` each
    set's ``items``; both are read several times.  Of the sets that share a key, no link
    that joins two groups is lost.  Differences from a hub are looked at only where its
    other sets are not all in one group yet and some are not linked to it.
    """
    return store_result("linked-groups", lambda: _linked_groups(shared, sets, percent))


def _linked_groups(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = store(_compared(_hub_pairs(shared), sets, percent).select("a", "b", "linked"), "ngram-pairs")
    groups = connected_components(pairs.where("linked"))
    labelled = pairs.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("label", F.coalesce("component", "a"))
    unsettled = (
        labelled.groupBy("b")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.bool_and("linked").alias("all_linked"))
        .where("low != high and not all_linked")
        .select("b")
    )
    rest = labelled.join(unsettled, "b", "left_semi").select("a", "b", "label")
    differences = store(_differences(_compared(rest, sets, percent), percent), "ngram-differences")
    unseen = _compared(_unseen_pairs(differences, percent), sets, percent)
    links = unseen.where("linked").select("label_a", "label_b")
    joined = connected_components(links, "label_a", "label_b").toDF("label", "joined")
    # A set without a link to its hub is its own label, and may still be joined to others.
    labels = groups.toDF("set_id", "label").union(joined.select("label", "label")).distinct()
    return labels.join(joined, "label", "left").select("set_id", F.coalesce("joined", "label").alias("component"))


def ngram_jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 4,
    percent: int = 85,
) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` per cent or more.

    A text's set holds its distinct ``size``-word sequences (the whole text if shorter),
    lower-cased in ASCII.  Returns one row per row of ``docs``: ``id_col``,
    ``n_shingles`` (size of the set) and ``component_id``, the smallest id that links
    reach.  A null, empty or blank text has an empty set and is a component of its own.
    Repeated rows and ids are kept; other columns are ignored.

    No link that joins two groups is lost, and no group is compared pair by pair.  Linked
    sets share an index key (see ``Allocation``).  All sets of a key are compared with one
    of them, its hub.  Two that this leaves apart can only be linked if they differ from
    the hub in the same way; the few that do are compared with each other (see
    ``_unseen_pairs``).  Equal sets are one node throughout.  Sets are told apart by a
    64-bit hash, and so are n-grams.
    """
    keyed = store(_profiled(docs, id_col, text_col, size, percent), "ngram-index")
    profile = store(keyed.drop("keys"), "ngram-profile")
    by_set = store_result("ngram-components", lambda: _components_of_sets(docs, keyed, id_col, text_col, size, percent))
    return profile.join(by_set, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _components_of_sets(
    docs: DataFrame, keyed: DataFrame, id_col: str, text_col: str, size: int, percent: int
) -> DataFrame:
    """``set_id`` and ``component_id`` of every set in ``keyed``, a stored table.

    The table goes as soon as the shared keys are known: its keys outweigh the texts.
    """
    filled = keyed.where("set_id is not null")
    nodes = store(filled.groupBy("set_id").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "ngram-sets")
    shared = store(shared_keys(_entries(filled, nodes.where("copies > 1").select("set_id"))), "ngram-shared")
    discard(keyed)
    wanted = store(shared.select("set_id").distinct().join(nodes.select("set_id", "id"), "set_id"), "ngram-wanted")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = flag_members(texts, F.xxhash64("id"), wanted.select(F.xxhash64("id").alias("id"))).where("maybe").drop("maybe")
    hashed = store(_hashed_sets(wanted.join(texts, "id"), size).where("size(items) > 0"), "ngram-hashes")
    groups = linked_groups(shared, hashed, percent)
    member = (
        nodes.select("set_id", "id")
        .join(groups, "set_id", "left")
        .select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    )
    smallest = member.groupBy("component").agg(F.min("id").alias("component_id"))
    return member.join(smallest, "component").select("set_id", "component_id")


def document_ngram_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word sequences, similarity 0.85."""
    return ngram_jaccard_components(documents(spark, source_dir))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group, columns unchanged.

    The row with the smallest id of each group stays; rows that repeat that id stay too.
    Rows without an id cannot be told apart and all stay.
    """

    def smallest() -> DataFrame:
        groups = ngram_jaccard_components(docs, id_col, text_col, **options)
        return groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()

    kept = store_result("ngram-kept", smallest)
    return docs.join(kept, id_col, "left_semi").union(docs.where(F.col(id_col).isNull()))
