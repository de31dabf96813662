"""Phrases whose words belong together, mined from sorted streams of phrase counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, store
from ledgerloom.llm.wordhash import mix, scales, text_buffers

LONGEST = 4
UNKNOWN = "und"
_CHUNK_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20  # the filter of frequent hashes has 64 * 2**20 bits whatever the input

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9] = 32
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAPS = _BREAKS | np.isin(np.arange(256), [9, 32])
_VALUES = np.where(_GAPS, np.uint64(0), mix(_LOWER.astype(np.uint64) + np.uint64(77)))


@dataclass
class Pieces:
    """Words of some texts: where each stands in ``data``, its row, its piece and its hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray
    hashes: np.ndarray

    def phrases(self, size: int) -> np.ndarray:
        """Hashes of all ``size``-word runs, by their first word; 0 where a piece ends before."""
        count = max(len(self.hashes) - size + 1, 0)
        joined = self.hashes[:count]
        for k in range(1, size):
            joined = joined * _BASE + self.hashes[k : k + count]
        joined = mix(joined + np.uint64(size)) | np.uint64(1)
        return np.where(self.pieces[:count] == self.pieces[size - 1 : size - 1 + count], joined, np.uint64(0))

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The runs that begin at the words ``first``, with single spaces."""
        begin, length = self.starts[first], self.ends[first + size - 1] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at]))


def split_pieces(texts: pa.Array, seeds: np.ndarray) -> Iterator[Pieces]:
    """Lower-case ``texts`` in ASCII and split them at punctuation and line ends, then at blanks.

    ``seeds`` sets the hashes of rows apart.  Works on some megabytes of text at a time,
    or on one row if that is longer.
    """
    data, offsets = text_buffers(texts)
    row = 0
    while row < len(offsets) - 1:
        until = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
        until = min(max(until, row + 1), len(offsets) - 1)
        part = data[offsets[row] : offsets[until]]
        edges = offsets[row:until] - offsets[row]
        gap = _GAPS[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[edges] = True
        begins = ~gap
        begins[1:] &= gap[:-1] | edge[1:-1]
        at = np.flatnonzero(begins)
        if len(at):
            powers, inverses = scales(len(part))
            hashes = np.add.reduceat(_VALUES[part] * powers[: len(part)], at) * inverses[at]
            last = ~gap
            last[:-1] &= gap[1:] | edge[1:-1]
            # Of a run of blanks one space stays.
            kept = np.ones(len(part), bool)
            kept[1:] = ~(gap[1:] & gap[:-1])
            place = np.cumsum(kept) - 1
            rows = np.searchsorted(edges, at, side="right") - 1
            pieces = np.cumsum(_BREAKS[part] | edge[:-1])[at]
            yield Pieces(
                _LOWER[part][kept], place[at], place[np.flatnonzero(last)] + 1, rows + row, pieces, mix(hashes ^ seeds[rows + row])
            )
        row = until


def _seeds(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    named = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(named, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)] if named else np.zeros(0, np.uint64)


def _hash_counts(texts: DataFrame) -> DataFrame:
    """Counts of the hashes of all words and word pairs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_pieces(batch.column(1), _seeds(batch.column(0))):
                found = np.concatenate([words.phrases(1), words.phrases(2)])
                values, counts = np.unique(found[found > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "n"])

    return texts.mapInArrow(work, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _frequent_filter(counts: DataFrame, at_least: int) -> np.ndarray:
    """A bitmap of fixed size that holds all hashes counted ``at_least`` times, and some others."""
    frequent = counts.where(F.col("n") >= at_least)
    bit = F.shiftright("hash", _FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    words = frequent.groupBy(F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1)).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    found = words.toArrow()
    bitmap = np.zeros(1 << _FILTER_BITS, np.int64)
    bitmap[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _maybe(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = bitmap[(hashes & np.uint64(len(bitmap) - 1)).astype(np.int64)]
    return ((word >> ((hashes >> np.uint64(_FILTER_BITS)) & np.uint64(63))) & np.uint64(1)).astype(bool) & (hashes > 0)


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, at_least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all runs of one to four words with ``n`` of ``at_least`` or more.

    A row with the empty phrase has the number of all words of the language.  Hashes of
    words and pairs are counted first.  As a run is never more frequent than the pairs in
    it, only runs of frequent pairs are then carried as text and counted; hashes that
    collide cost time but change no count.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    bitmap = _frequent_filter(store(_hash_counts(texts).where(F.col("n") >= at_least), "phrase-hashes"), at_least)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for words in split_pieces(batch.column(1), _seeds(langs)):
                totals = langs.take(pa.array(words.rows)).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [totals.field("values"), pa.array([""] * len(totals)), totals.field("counts")], ["lang", "phrase", "n"]
                )
                pairs = _maybe(bitmap, words.phrases(2))
                for size in range(1, LONGEST + 1):
                    hashes = words.phrases(size)
                    likely = _maybe(bitmap, hashes) if size == 1 else hashes > 0
                    for k in range(size - 1):
                        likely &= pairs[k : k + len(likely)]
                    first = np.flatnonzero(likely)
                    _, at, counts = np.unique(hashes[first], return_index=True, return_counts=True)
                    first = first[at]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(words.rows[first])), words.texts(first, size), pa.array(counts, pa.int64())],
                        ["lang", "phrase", "n"],
                    )

    counted = texts.mapInArrow(work, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= at_least) | (F.col("phrase") == ""))


def _part(first: int | str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    at_least: int = 30,
    absorbed: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that hold together best.

    Texts are lower-cased in ASCII and split at ``. , ; : ! ?`` and line ends; phrases
    never cross these.  A candidate occurs ``a`` times, ``at_least`` or more.  Cut after
    one of its words, its parts occur ``l`` and ``r`` times; its ``score`` is the whole
    part of 2,000,000 a / (l + r) at the cut where that is lowest (of equal ones the
    first).  A candidate goes if a longer one holds it and occurs at least ``absorbed`` per
    cent as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, ranked by score, then ``a``, then phrase.

    A null language counts as ``und``; null or empty texts have no words; repeated rows
    count each; other columns are ignored; an empty table gives no rows.

    The counts of the candidates' parts come from merge joins of sorted streams: the
    frequent phrases in order of their words meet the first parts, then the last parts,
    then the candidates one word longer.
    """
    counts = store(phrase_counts(docs, text_col, lang_col, at_least), "phrase-counts")
    stream = counts.where("phrase != ''").hint("merge")
    phrases = counts.where("instr(phrase, ' ') > 0").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, "k").alias("left"), _part("k + 1", "size(words)").alias("right")
    )
    of_left = stream.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = stream.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = lambda c: f"cast({c} as decimal(20, 0))"
    scored = (
        cuts.join(of_left, ["lang", "left"])
        .join(of_right, ["lang", "right"])
        .withColumn("score", F.expr(f"{wide(2_000_000)} * {wide('a')} div ({wide('l')} + {wide('r')})"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    # A phrase inside one two words longer is as well inside the one between them.
    longer = phrases.where("size(words) > 2").select(
        "lang", "a", F.explode(F.array(_part(1, "size(words) - 1"), _part(2, "size(words)"))).alias("phrase")
    )
    extended = longer.groupBy("lang", "phrase").agg(F.max("a").alias("extension")).hint("merge")
    alone = scored.join(extended, ["lang", "phrase"], "left").where(
        F.expr(f"extension is null or {wide(100)} * {wide('extension')} < {wide(absorbed)} * {wide('a')}")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest 2,000 phrases of each language over all documents."""
    return mine_collocations(documents(spark, source_dir))
