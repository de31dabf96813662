"""Training texts that hold benchmark items, also edited ones: shared word groups, then alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, flag_members, store, store_result
from ledgerloom.llm.quality import with_words
from ledgerloom.llm.wordhash import hashed_words, mix
from ledgerloom.sources.tables import read_table

_FILTER_BITS = 1 << 23
MATCH, MISMATCH, GAP = 2, -1, -1


# Places of a seed's words, by their number: between them up to one word a gap may be left out.
_PLACES = {
    1: [(0,)],
    2: [(0, 1), (0, 2)],
    3: [(0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4), (0, 1, 4), (0, 3, 4)],
}


def _seeds(texts: DataFrame, kinds: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """``id``, word number ``pos`` and hash ``seed`` of the seeds of ``id`` and ``text`` rows.

    ``kinds`` has the numbers of words that seeds may have.  With ``bits``, only seeds
    whose bit in that filter is set.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                for places in (p for kind in kinds for p in _PLACES[kind]):
                    count = max(0, len(words.hashes) - places[-1])
                    seeds = np.full(count, len(places), np.uint64)
                    for k in places:
                        seeds = (seeds + words.hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
                    seeds = mix(seeds)
                    at = np.arange(count)
                    if bits is not None:
                        place = seeds & np.uint64(_FILTER_BITS - 1)
                        at = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    row = np.searchsorted(words.bounds, at, side="right") - 1
                    within = at + places[-1] < words.bounds[row + 1]
                    at, row = at[within], row[within]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + words.first_row)),
                            pa.array(at - words.bounds[row], pa.int64()),
                            pa.array(seeds[at].view(np.int64)),
                        ],
                        ["id", "pos", "seed"],
                    )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(found, f"id {kind}, pos long, seed long")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of one megabyte, whatever the number of seeds, with the bits of all seeds set."""
    # Hashes are unsigned: the low bits of the signed value are the remainder by a power of two.
    place = F.col("seed").bitwiseAND(_FILTER_BITS - 1)
    bytes_set = seeds.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(7).cast("int"))).alias("bits")
    )
    rows = bytes_set.toPandas()
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    bits[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of word sequences, pair by pair, and where in the text each ends.

    A score of 1 means that the text holds the whole item unchanged.  All pairs advance
    one item word at a time; gaps along the text come from a running maximum.
    """
    width, height = max(map(len, texts)), max(map(len, items))
    text = np.zeros((len(texts), width), np.uint64)
    item = np.zeros((len(items), height), np.uint64)
    for k, (a, b) in enumerate(zip(texts, items, strict=True)):
        text[k, : len(a)], item[k, : len(b)] = a, b
    lengths = np.array([len(b) for b in items])
    slope = -GAP * np.arange(width + 1)
    row = np.zeros((len(texts), width + 1), np.int64)
    best, end = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(height):
        live = (i < lengths)[:, None]
        same = np.where((text == item[:, i : i + 1]) & (text != 0), MATCH, MISMATCH)
        following = np.zeros_like(row)
        following[:, 1:] = np.maximum(np.maximum(row[:, :-1] + same, row[:, 1:] + GAP), 0)
        following = np.maximum.accumulate(following + slope, axis=1) - slope
        row = np.where(live, following, row)
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best / np.maximum(1, MATCH * lengths), end


def _scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at : at + 256]
            sides = []
            for column in ("window", "item_text"):
                sides.append(
                    [
                        w.hashes[a:b]
                        for w in hashed_words(pa.array(part[column], pa.string()))
                        for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)
                    ]
                )
            score, end = align(*sides)
            yield pd.DataFrame(
                {"id": part["id"], "item": part["item"], "length": part["length"], "score": score, "last_word": part["start"] + end - 1}
            )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Pairs of a text and a benchmark item that it holds, whole or edited.

    Returns ``id_col``, ``item_col``, ``score`` (share of the item's words that the best
    local alignment matches, less its errors; at least ``threshold``) and ``last_word``
    (where the passage ends, in words from 0).

    Texts and items are compared in lower case.  Seeds are groups of two or three words in
    order, with gaps.  Any passage with a score of 0.5 or of ``threshold``, if higher, must
    share a certain number of an item's seeds: ``E`` errors spoil at most ``E / 2`` of the
    pairs of neighbouring matches and ``2 * E / 3`` of the triples.  So it holds at least
    one of the item's rarest seeds, when all but that number less one are taken.  Those
    join texts to items; every place of such a text that shares enough of all seeds is
    aligned.  Under a ``threshold`` of 0.5 some passages can be missed.

    Items of fewer than four words are only found whole.  Null and empty texts and items
    match nothing; an empty table on either side gives no rows; repeated rows count once.
    Texts without an id are left out.  Items that share an id, or have none, are all
    searched, and the best score of an id is returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text")).where("id is not null")
    named = benchmark.select(F.col(item_col).alias("name"), F.lower(F.col(item_text_col).cast("string")).alias("text"))
    items = with_words(named.withColumn("id", F.xxhash64("name", "text")).dropDuplicates(["id"])).withColumn("length", F.size("words"))
    kind = F.expr("case when length = 1 then 1 when length = 3 or length >= 13 then 3 else 2 end")
    items = store(items.where("length > 0").select("id", "name", "text", "length", kind.alias("kind")), "benchmark-items")
    kinds = sorted(r["kind"] for r in items.select("kind").distinct().collect())
    of_items = reduce(DataFrame.union, [_seeds(items.where(F.col("kind") == k), [k]) for k in kinds or [1]])
    sizes = items.select(F.col("id").alias("item"), "length", "kind")
    # No passage over the threshold is longer than its reach, so each lies within two neighbouring stretches.
    reach = F.ceil(F.col("length") * (3 - 2 * min(threshold, 1.0))).cast("long")
    least = max(threshold, 0.5)
    needed = F.when(F.col("length") < 4, 1).when(F.col("kind") == 2, F.col("length") * least - 1)
    needed = needed.otherwise(F.col("length") * (4 * least - 1) / 3 - 2)
    seeds = store(
        of_items.select(F.col("id").alias("item"), F.col("pos").alias("at"), "seed")
        .distinct()
        .join(sizes, "item")
        .select("item", "at", "seed", reach.alias("reach"), F.greatest(F.lit(1), F.ceil(needed - 1e-6)).alias("needed")),
        "item-seeds",
    )
    held = store(_seeds(texts, kinds, _seed_filter(seeds)), "text-seeds")
    rare = _rarest(seeds, held)
    candidates = store(held.join(rare, "seed").select("id", "item").distinct(), "seed-candidates")
    # Most texts hold only common seeds; theirs stay out of the join.
    likely = flag_members(held, F.xxhash64("id"), candidates.select(F.xxhash64("id").alias("h"))).where("maybe")
    stretch = F.floor(F.col("pos") / F.col("reach"))
    places = (
        likely.join(seeds, "seed")
        .join(candidates, ["id", "item"], "left_semi")
        .select("id", "item", "at", "needed", "reach", F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
        .where("stretch >= 0")
        .groupBy("id", "item", "needed", "reach", "stretch")
        .agg(F.size(F.collect_set("at")).alias("n"))
        .where("n >= needed")
    )
    found = store(places.select("id", "item", "reach", "stretch"), "item-places")
    whole = with_words(flag_members(texts, F.xxhash64("id"), found.select(F.xxhash64("id").alias("h"))).where("maybe"))
    start = (F.col("stretch") * F.col("reach")).cast("int")
    window = F.array_join(F.slice("words", start + 1, (2 * F.col("reach")).cast("int")), " ")
    windows = (
        found.join(items.select(F.col("id").alias("item"), "length", F.col("text").alias("item_text")), "item")
        .join(whole.select("id", "words"), "id")
        .select("id", "item", "item_text", "length", start.alias("start"), window.alias("window"))
    )
    return (
        windows.mapInPandas(
            _scored, f"id {texts.schema['id'].dataType.simpleString()}, item long, length int, score double, last_word long"
        )
        .where((F.col("score") >= threshold) & (F.expr("length >= 4 or score = 1")))
        .join(items.select(F.col("id").alias("item"), "name"), "item")
        .groupBy(F.col("id").alias(id_col), F.col("name").alias(item_col))
        .agg(F.max("score").alias("score"), F.max_by("last_word", "score").alias("last_word"))
    )


def _rarest(seeds: DataFrame, held: DataFrame) -> DataFrame:
    """``item`` and ``seed`` of those places of each item of which every match holds one.

    A match shares ``needed`` places of an item, so it misses at most the others: the
    rarest places, one more than those others, always hold one that it shares.
    """
    counts = held.groupBy("seed").agg(F.count("*").alias("n"))
    known = seeds.join(counts, "seed", "left")
    places = known.groupBy("item", "at", "needed").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    of_item = Window.partitionBy("item")
    ranked = places.withColumns(
        {"rank": F.row_number().over(of_item.orderBy("n", "at")), "places": F.count("*").over(of_item)}
    )
    return ranked.where("rank <= places - needed + 1").select("item", "at").join(seeds, ["item", "at"]).select("item", "seed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; other rows stay as they are.

    Rows are judged by their text alone, whatever their id.
    """
    key = F.xxhash64(F.col(text_col))

    def found() -> DataFrame:
        texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
        return contaminated(texts, benchmark, "key", "text", **options).select("key").distinct()

    held = store_result("contaminated-texts", found)
    rows = flag_members(docs.select(F.struct("*").alias("row"), key.alias("key")), F.col("key"), held)
    kept = rows.where("maybe").join(held, "key", "left_anti").select("row.*")
    return rows.where("not maybe").select("row.*").union(kept)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table, with the item and a score."""
    return contaminated(documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))
