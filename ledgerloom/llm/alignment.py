"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import symbol_bytes
from ledgerloom.llm.frames import documents, store

BROADCAST_PAIRS = 4_000_000
_SLICE = 32  # texts per batch of results
_KNOWN_WORDS = 400_000


def gallop(sought: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the sorted ``sought``, how many of the sorted ``ends`` are smaller.

    Each search starts at the place in proportion to its own, doubles its step until the
    value is passed, and halves the range that is left.  All searches step together.
    """
    if not len(ends):
        return np.zeros(len(sought), np.int64)
    start = np.arange(len(sought)) * len(ends) // max(len(sought), 1)
    up = ends[start] < sought
    low, high = np.where(up, start + 1, 0), np.where(up, len(ends), start)
    step, going = 1, np.arange(len(sought))
    while len(going):
        ahead = np.where(up[going], start[going] + step, start[going] - step)
        inside = (ahead >= 0) & (ahead < len(ends))
        going, ahead = going[inside], ahead[inside]
        smaller = ends[ahead] < sought[going]
        low[going[smaller]] = ahead[smaller] + 1
        high[going[~smaller]] = ahead[~smaller]
        going = going[smaller == up[going]]
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        smaller = ends[middle] < sought[going]
        low[going[smaller]] = middle[smaller] + 1
        high[going[~smaller]] = middle[~smaller]
        going = going[low[going] < high[going]]
    return low


@dataclass
class Alignment:
    """Where two token sequences of one text meet.

    ``ends_a`` and ``ends_b`` list the tokens with which each group ends; ``links_a`` and
    ``links_b`` are the places of the tokens of every overlapping pair.
    """

    ends_a: np.ndarray
    ends_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two sequences given the byte offsets at which their tokens end.

    The shorter list drives the search into the longer one.  Offsets found in both cut
    the groups.  Between the ranks of a token's start and end lie the tokens of the other
    sequence that overlap it.
    """
    if len(ends_a) > len(ends_b):
        turned = align(ends_b, ends_a)
        return Alignment(turned.ends_b, turned.ends_a, turned.links_b, turned.links_a)
    rank = gallop(ends_a, ends_b)
    common = ends_b[np.minimum(rank, max(len(ends_b) - 1, 0))] == ends_a if len(ends_b) else rank < 0
    first = np.concatenate([[0], (rank + common)[:-1]]) if len(rank) else rank
    overlapping = rank - first + 1
    before = np.cumsum(overlapping) - overlapping
    links_a = np.repeat(np.arange(len(ends_a)), overlapping)
    links_b = np.arange(len(links_a)) - np.repeat(before - first, overlapping)
    return Alignment(np.flatnonzero(common), rank[common], links_a, links_b)


class _Side:
    """One vocabulary: the bytes of each token id."""

    def __init__(self, labels: list[bytes]):
        self.labels = labels
        self.sizes = np.array([len(x) for x in labels], np.int64)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))


class TokenizerPair:
    """A byte-level BPE vocabulary file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        with open(path_a, encoding="utf-8") as file:
            special = {t["id"] for t in json.load(file)["added_tokens"]}
        symbols = symbol_bytes()
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.side_a = _Side(
            [
                names[i].encode() if i in special else bytes(symbols[c] for c in names[i]) if i in names else b""
                for i in range(max(names) + 1)
            ]
        )
        self.side_b = _Side([self._piece(i) for i in range(self.b.get_piece_size())])
        # Every id with each mark that may follow it in a written group, A's before B's.
        self.written = [f"{i}{mark}" for side in (self.side_a, self.side_b) for i in range(len(side.labels)) for mark in ",|;"]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if code := re.fullmatch("<0x([0-9A-F]{2})>", piece):
            return bytes([int(code[1], 16)])
        return piece.replace("\u2581", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids by A and by B of the text with a space before it; none where bytes are lost."""
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b, whole = self.b.encode(text), (" " + text).encode()
        return (a, b) if text and self.side_a.spell(a) == whole == self.side_b.spell(b) else ([], [])


# Aligned tokens of one text or word: how many of A, of B and groups, the linked id pairs as
# bytes of 64-bit numbers, and the groups as text.
Groups = tuple[int, int, int, bytes, str]


def groups_of(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> list[Groups]:
    """Align the tokens of a text, then part the result at the byte offsets ``cuts``, the last one its end.

    Both tokenizers must end a token at every cut.
    """
    ends_a, ends_b = np.cumsum(pair.side_a.sizes[a]), np.cumsum(pair.side_b.sizes[b])
    found = align(ends_a, ends_b)
    links = (a[found.links_a] << 32 | b[found.links_b]).tobytes()
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[found.ends_a], marks_b[found.ends_b] = 1, 2
    # Tokens stand by group, those of A first.
    group_a, group_b = np.cumsum(marks_a) - marks_a, (np.cumsum(marks_b) - marks_b) // 2
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    places = np.concatenate([3 * a + marks_a, 3 * (b + len(pair.side_a.labels)) + marks_b])[order]
    names = list(map(pair.written.__getitem__, places.tolist()))
    upto_a, upto_b = (np.searchsorted(ends, cuts, side="right") for ends in (ends_a, ends_b))
    upto_group = np.searchsorted(ends_a[found.ends_a], cuts, side="right")
    upto_link = 8 * np.searchsorted(found.links_a, upto_a)
    counts = (np.diff(upto, prepend=0).tolist() for upto in (upto_a, upto_b, upto_group))
    at_link, at_name = [0, *upto_link.tolist()], [0, *(upto_a + upto_b).tolist()]
    spans = (map(slice, at[:-1], at[1:]) for at in (at_link, at_name))
    return [(x, y, g, links[p], "".join(names[q])) for x, y, g, p, q in zip(*counts, *spans, strict=True)]


class Aligner:
    """Aligns texts word by word, and remembers the words.

    A word is a run of spaces with what follows up to the next space.  Both tokenizers end
    a token before a space that follows a visible character, so words can be encoded
    apart; all new words of some texts are encoded in one go.  A text where that may not hold,
    as a space follows other white space or the text ends in white space, is encoded
    whole, and so is one that loses bytes.
    """

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.known: dict[str, Groups] = {}
        inner = re.compile(r"\S ")
        labels = (x.decode("utf-8", "ignore") for side in (pair.side_a, pair.side_b) for x in side.labels)
        self.apart = not any(map(inner.search, labels))
        self.words = re.compile(" +[^ ]+")
        self.unclear = re.compile(r"[^\S ] |\s$")

    def _whole(self, text: str) -> list[Groups]:
        a, b = (np.array(x, np.int64) for x in self.pair.encode(text))
        return groups_of(self.pair, a, b, np.array([len(text.encode()) + 1])) if len(a) else []

    def _learn(self, words: dict[str, None]) -> bool:
        """Align new words, all in one go; False if bytes are lost."""
        a, b = (np.array(x, np.int64) for x in self.pair.encode("".join(words)[1:]))
        if len(a):
            cuts = np.cumsum([len(w.encode()) for w in words])
            self.known.update(zip(words, groups_of(self.pair, a, b, cuts), strict=True))
        return len(a) > 0

    def parts(self, texts: list[str]) -> list[list[Groups]]:
        """For each text the alignments that make up its own, in order; none if it has no tokens."""
        split = [
            self.words.findall(" " + t) if t and self.apart and not self.unclear.search(t) else [] for t in texts
        ]
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        known = self.known
        new = {w: None for words in split for w in words if w not in known}
        if new and not self._learn(new):
            for words in split:
                if rest := {w: None for w in words if w not in known}:
                    self._learn(rest)
        out = []
        for text, words in zip(texts, split, strict=True):
            try:
                out.append([known[w] for w in words] or (self._whole(text) if text else []))
            except KeyError:
                out.append(self._whole(text))
        return out


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One per Python process."""
    return Aligner(TokenizerPair(path_a, path_b))


_STATIC = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``id`` and ``text`` its counts, and its distinct linked id pairs with how often each occurs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                rows = []
                for found in tool.parts([text or "" for text in part.column(1).to_pylist()]):
                    n_a, n_b, n_groups, linked, written = zip(*found or [(0, 0, 0, b"", "")], strict=True)
                    links, times = np.unique(np.frombuffer(b"".join(linked), np.int64), return_counts=True)
                    groups = "".join(written)[:-1]
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    n_links = int(times.sum())
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), n_links, digest, links, times.astype(np.int32)))
                columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
                names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(work, f"id {kind}, {_STATIC}, links array<long>, times array<int>")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many rows hold each linked pair of ids, and whether that is the most for its A id."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, rows = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(rows, pa.int64())], ["link", "docs"])

    counts = aligned.select("links").mapInArrow(fold, "link long, docs long").groupBy("link").agg(F.sum("docs").alias("docs"))
    counts = store(counts, "alignment-pairs")
    most = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("docs").alias("most"))
    return counts.withColumn("a", F.shiftright("link", 32)).join(most, "a").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _sums_by_table(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Look the links of every row up in ``counts``, which every task holds as sorted arrays."""
    table = counts.toArrow().sort_by("link")
    link, docs, best = (table.column(c).to_numpy() for c in ("link", "docs", "best"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            place = np.searchsorted(link, links.flatten().to_numpy())
            often = times.flatten().to_numpy().astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(often * of[place])]) for of in (best, docs)] if len(link) else [np.zeros(1, np.int64)] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *(pa.array(s[bounds[1:]] - s[bounds[:-1]], pa.int64()) for s in sums)],
                [*batch.schema.names[:-2], "n_best", "count_sum"],
            )

    kind = aligned.schema["id"].dataType.simpleString()
    return aligned.mapInArrow(work, f"id {kind}, {_STATIC}, n_best long, count_sum long")


def _sums_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The same by a shuffle, with frequent pairs spread over many tasks."""
    salts = 64
    rows = store(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    links = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select(
        "row", "x.*", F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt")
    )
    spread = counts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    sums = (
        links.join(spread, [F.col("links") == F.col("link"), links["salt"] == spread["salt"]])
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return rows.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", zero("n_best"), zero("count_sum")
    )


def align_tokenizers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    vocabulary: str = "byte_bpe_50k.json",
    model: str = "piece_bpe_32k.model",
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """Cut each text into the smallest groups that both tokenizers end at the same byte.

    A is the byte-level BPE ``vocabulary``, which reads a space and the text; B is the
    sentencepiece ``model``, which adds that space itself.  Both files lie in
    ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names) on every node.
    Strings of special tokens are plain text.  Returns one row per row of ``docs``:
    ``id_col``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``, the pairs of
    overlapping tokens; ``n_best``, those whose pair of ids is linked in as many texts as
    any pair of its A id; ``count_sum``, in how many texts each link's pair occurs, summed
    over the links; and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one of which either tokenizer loses bytes, has no tokens:
    zeros and an empty digest.  Repeated rows count each; other columns are ignored; an
    empty table gives no rows.  Up to ``broadcast_pairs`` distinct pairs of ids are sent
    to all tasks; more are joined by a shuffle, with the same result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    aligned = store(_aligned(texts, os.path.join(folder, vocabulary), os.path.join(folder, model)), "alignment")
    counts = store(_pair_counts(aligned), "alignment-counts")
    small = counts.limit(broadcast_pairs + 1).count() <= broadcast_pairs
    sums = _sums_by_table(aligned, counts) if small else _sums_by_join(aligned, counts)
    return sums.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both tokenizers' tokens of every document aligned, with corpus-wide counts of linked ids."""
    return align_tokenizers(documents(spark, source_dir))
