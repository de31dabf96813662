"""Byte-pair encoding by a deterministic automaton compiled from the merge list."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents

# How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_CACHED_WORDS = 300_000
_NEVER = 1 << 60


def symbol_bytes() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BpeAutomaton:
    """States are tokens; an arc emits the token it leads to.

    Merges are added in order.  The gadget of a merge ``(a, b)`` forbids the arc from
    any token that ends in an ``a`` to any that begins with a ``b``, if both parts still
    stand alone when the merge's turn comes: the merge would have joined them.  What
    remains is deterministic: for every prefix of a word exactly one last token is
    possible, so a word is encoded from left to right by table look-ups, longest token
    first; a place that turns out to lead nowhere is never tried again.  Arcs are worked
    out from the gadgets when first needed and then kept.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        symbols = symbol_bytes()
        self.special = special
        self.labels: dict[int, bytes] = {
            i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in special
        }
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.ids: dict[bytes, int] = {self.labels[vocab[s]]: vocab[s] for s in symbols if s in vocab}
        # Last and first parts of each token, with the turns between which they stand alone.
        self.endings = {i: [(i, -1)] for i in self.ids.values()}
        self.beginnings = {i: [(i, -1)] for i in self.ids.values()}
        for turn, (a, b) in enumerate(merges):
            self._add_gadget(turn, vocab[a], vocab[b], vocab[a + b])
        # Length of the longest token by its first three bytes; rows absent here have two at most.
        self.reach: dict[bytes, int] = {}
        for label in self.ids:
            if len(label) > 2:
                self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, turn: int, left: int, right: int, merged: int) -> None:
        self.merges[left, right] = turn
        if merged in self.endings or left not in self.endings or right not in self.endings:
            return
        # A token that its own text never gives, as an earlier merge crosses its seam, gets no state.
        if self._conflict(left, right, turn):
            return
        self.endings[merged] = [(merged, turn), *self.endings[right]]
        self.beginnings[merged] = [(merged, turn), *self.beginnings[left]]
        self.ids[self.labels[merged]] = merged

    def _conflict(self, left: int, right: int, before: int) -> bool:
        """Whether some merge earlier than ``before`` joins the end of ``left`` to ``right``."""
        gone_a = before
        for a, made_a in self.endings[left]:
            gone_b = before
            for b, made_b in self.beginnings[right]:
                turn = self.merges.get((a, b))
                # Of equal merges the leftmost goes first, so ``b`` is still free at its own last turn.
                if turn is not None and max(made_a, made_b) < turn < gone_a and turn <= gone_b and turn < before:
                    return True
                gone_b = made_b
            gone_a = made_a
        return False

    def follows(self, left: int, right: int) -> bool:
        arc = self.arcs.get((left, right))
        if arc is None:
            if len(self.arcs) > 4_000_000:
                self.arcs.clear()
            arc = self.arcs[left, right] = not self._conflict(left, right, _NEVER)
        return arc

    def encode_word(self, word: bytes) -> list[int]:
        """The only path through the automaton that emits ``word``."""
        ids, arcs, reach, size = self.ids, self.arcs, self.reach, len(word)
        path: list[int] = []
        at, stop = 0, min(size, reach.get(word[:3], 2))
        closed: set[int] = set()  # places that no path to the end passes
        while at < size:
            while stop > at:
                token = ids.get(word[at:stop])
                if token is not None and stop not in closed:
                    if not path:
                        break
                    arc = arcs.get((path[-1], token))
                    if arc or (arc is None and self.follows(path[-1], token)):
                        break
                stop -= 1
            else:
                closed.add(at)
                stop = at - 1
                at -= len(self.labels[path.pop()])
                continue
            path.append(token)
            at, stop = stop, min(size, stop + reach.get(word[stop : stop + 3], 2))
        return path


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoded(dict):
    """Little-endian token ids by word, filled as words come."""

    def __init__(self, automaton: BpeAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = _packed(self.automaton.encode_word(word.encode()))
        if len(word) <= 64:
            self[word] = found
        return found


class Tokenizer:
    """Encodes whole texts with one vocabulary file, special tokens included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.automaton = BpeAutomaton(model["model"]["vocab"], merges, special)
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.encoded = _Encoded(self.automaton)
        labels = self.automaton.labels
        self.table = [labels.get(i, b"") for i in range(max(labels) + 1)]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.automaton.special else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(_packed([self.automaton.special[part]]))
            else:
                out.extend(map(self.encoded.__getitem__, self.words.findall(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One compiled automaton per vocabulary file and Python process."""
    return Tokenizer(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _mapped(df: DataFrame, source: str, target: str, kind: str, convert, path: str) -> DataFrame:
    """Replace or add ``target``, made from ``source`` by ``convert(tokenizer, value)``."""
    kept = df.drop(target) if target != source else df
    schema = kept.withColumn(target, F.lit(None).cast(kind)).schema
    at, names = kept.columns.index(source), [*kept.columns, target]
    arrow_kind = pa.large_binary() if kind == "binary" else pa.large_string()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        for batch in batches:
            for part in _slices(batch):
                values = [convert(encoder, v) for v in part.column(at).to_pylist()]
                arrays = [*part.columns, pa.array(values, arrow_kind).cast(pa.binary() if kind == "binary" else pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return kept.mapInArrow(work, schema)


def encode_texts(
    docs: DataFrame, text_col: str = "text", tokens_col: str = "token_ids", vocabulary: str | None = None
) -> DataFrame:
    """Add ``tokens_col``: the text's token ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON file of a byte-level BPE tokenizer, readable on every
    node (default: ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names).  Texts
    are encoded whole; strings of special tokens become those tokens.  A null or empty
    text gives no tokens (an empty value).  Repeated rows and other columns pass through;
    an input column named ``tokens_col`` is replaced.
    """
    return _mapped(
        docs, text_col, tokens_col, "binary", lambda t, v: t.encode(v or ""), vocabulary or default_vocabulary()
    )


def decode_tokens(
    docs: DataFrame, tokens_col: str = "token_ids", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Add ``text_col``: the text that the token ids of ``tokens_col`` stand for.

    Null or empty ids give an empty text.  Bytes that are no valid UTF-8, as when a text
    was cut between tokens, become replacement characters.
    """
    return _mapped(
        docs, tokens_col, text_col, "string", lambda t, v: t.decode(v or b""), vocabulary or default_vocabulary()
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of both forms."""
    encoded = encode_texts(documents(spark, source_dir).select("doc_id", "text")).drop("text")
    return decode_tokens(encoded).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
