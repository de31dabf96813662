"""Removal of repeated and near-identical lines across a corpus, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, flag_members, store, store_result, text_or_empty
from ledgerloom.llm.ngram_join import linked_groups, shared_keys

SHINGLE = 8
_BINS = 16
# Bins whose minima make up each band key.  Every bin serves twice.
_BANDS = [(2 * k, 2 * k + 1, (2 * k + 5) % _BINS, (2 * k + 10) % _BINS) for k in range(8)]


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line to compare: ``doc``, its place ``pos`` and the line."""
    return docs.select(
        F.col(id_col).alias("doc"), F.posexplode(F.split(text_or_empty(text_col), "\n", -1)).alias("pos", "line")
    ).where(F.length(F.btrim("line", F.lit(" \t\r"))) >= min_chars)


def _shingle_hashes(line: Column) -> Column:
    """Hashes of all character shingles of a line; a shorter line is its own shingle."""
    every = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))
    return F.transform(F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(every), lambda s: F.xxhash64(s))


def band_keys(lines: DataFrame) -> DataFrame:
    """Add ``keys``: one MinHash band key for each of ``_BANDS``.

    The hashes are sorted and their range cut into bins; a bin's minimum is one MinHash
    value, and an empty bin takes the next bin's.
    """
    hashed = lines.withColumn("_sorted", F.sort_array(_shingle_hashes(F.col("line"))))
    bin_of = lambda h: F.shiftright(h, 60)
    minima = F.filter("_sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1))))
    hashed = hashed.withColumn("_minima", minima)
    # One bit per filled bin: the filled bins below a bin tell where its minimum stands.
    filled = F.aggregate(
        "_minima",
        F.lit(0),
        lambda bits, m: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1), (bin_of(m) + _BINS // 2).cast("int"))),
    )
    hashed = hashed.withColumn("_filled", filled)
    below = [F.bit_count(F.col("_filled").bitwiseAND(F.lit((1 << b) - 1))) for b in range(_BINS)]
    signature = F.array(*[F.coalesce(F.get("_minima", n), F.get("_minima", F.lit(0))) for n in below])
    hashed = hashed.withColumn("_signature", signature)
    keys = [
        F.xxhash64(F.lit(k), *[F.get("_signature", F.lit(b)) for b in bins]) for k, bins in enumerate(_BANDS)
    ]
    return hashed.withColumn("keys", F.array(*keys)).drop("_sorted", "_minima", "_filled", "_signature")


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_chars: int = 1
) -> DataFrame:
    """Places of all lines to drop: ``doc``, ``pos``, the line's number from 0, and ``line_id``, its hash.

    Lines whose character 8-gram sets have a Jaccard similarity of ``percent`` per cent
    or more are linked, and of each component the line that comes first (by id, then
    place) stays.  MinHash bands propose the pairs.  Lines that share a band are compared
    with one of them, and those that this leaves apart with each other if they differ from
    it in the same way (see ``linked_groups``).  Blank lines are never compared, nor are
    lines under ``min_chars`` characters.  An empty table has no lines to drop.
    """
    lines = _lines(docs, id_col, text_col, min_chars)
    identified = lines.withColumn("line_id", F.xxhash64("line"))
    distinct = store(
        band_keys(identified)
        .groupBy("line_id")
        .agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")),
        "line-classes",
    )
    shared = store(shared_keys(distinct.select(F.explode("keys").alias("key"), F.col("line_id").alias("set_id"))), "line-keys")
    wanted = distinct.select("line_id", "first.doc", "first.pos").join(
        shared.select(F.col("set_id").alias("line_id")).distinct(), "line_id", "left_semi"
    )
    places = store(wanted, "line-places")
    texts = flag_members(identified, F.xxhash64("doc", "pos"), places.select(F.xxhash64("doc", "pos").alias("place")))
    at = places.select(F.struct("doc", "pos", "line_id").alias("_at"))
    same = F.struct("doc", "pos", "line_id").eqNullSafe(F.col("_at"))
    known = texts.where("maybe").join(at, same, "left_semi").dropDuplicates(["line_id"])
    sets = known.select(F.col("line_id").alias("set_id"), F.array_distinct(_shingle_hashes(F.col("line"))).alias("items"))
    groups = linked_groups(shared, store(sets, "line-shingles"), percent).withColumnRenamed("set_id", "line_id")
    classes = distinct.join(groups, "line_id", "left").where("copies > 1 or component is not null")
    classes = classes.select("line_id", "first", F.coalesce("component", "line_id").alias("component"))
    kept = classes.groupBy("component").agg(F.min("first").alias("kept"))
    decided = store(classes.join(kept, "component").select("line_id", "kept"), "line-decisions")
    return (
        flag_members(identified.drop("line"), F.col("line_id"), decided.select("line_id"))
        .where("maybe")
        .join(decided, "line_id")
        .where(~F.struct("doc", "pos").eqNullSafe(F.col("kept")))
        .select("doc", "pos", "line_id")
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_chars: int = 1
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_dropped`` added.

    See ``repeated_lines`` for which lines go.  Other columns and the number of rows stay
    as they are.  A null or empty text has no lines to drop and stays as it is.  Of rows
    that share an id, each loses only lines that it holds itself.  A row without an id
    keeps its lines.  An input column named ``lines_dropped`` is replaced.
    """
    docs = docs.drop("lines_dropped")

    def drops_by_document() -> DataFrame:
        found = repeated_lines(docs, id_col, text_col, percent, min_chars).where("doc is not null")
        return found.groupBy("doc").agg(F.collect_set(F.xxhash64("pos", "line_id")).alias("dropped"))

    drops = store_result("line-drops", drops_by_document)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    flagged = flag_members(rows, F.xxhash64("doc"), drops.select(F.xxhash64("doc").alias("doc")))
    left = F.filter("lines", lambda line, i: ~F.array_contains("dropped", F.xxhash64(i, F.xxhash64(line))))
    touched = (
        flagged.where("maybe")
        .join(drops, "doc", "left")
        .withColumn("lines", F.when(F.col("dropped").isNotNull(), F.split("text", "\n", -1)))
        .withColumn("left", left)
        .select(
            "row",
            F.coalesce(F.array_join("left", "\n"), "text").alias("text"),
            F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("lines_dropped"),
        )
    )
    thinned = flagged.where("not maybe").select("row", "text", F.lit(0).alias("lines_dropped")).union(touched)
    columns = [F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns]
    return thinned.select(*columns, "lines_dropped")


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines that repeat or nearly repeat an earlier one of the corpus."""
    return drop_repeated_lines(documents(spark, source_dir).select("doc_id", "text"))
