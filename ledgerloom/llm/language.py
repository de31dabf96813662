"""Language identification by character models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents
from ledgerloom.llm.wordhash import mix, text_buffers

UNKNOWN = "und"
_SPACE = 32
_CHUNK_BYTES = 1 << 20
_MEMO = 1 << 18
_LETTERS = np.array([chr(c).isalpha() for c in range(0x32400)])


def _characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the rows in ``data`` as code points, other runs as one space, and row bounds."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = heads[starts]
    letter = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    before = np.concatenate([[False], letter[:-1]])
    before[bounds[:-1][bounds[:-1] < len(codes)]] = False
    kept = letter | before
    places = np.concatenate([[0], np.cumsum(kept)])
    return np.where(letter, codes, _SPACE)[kept].astype(np.uint64), places[bounds]


def _contexts(characters: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Each character with the ``order - 1`` before it in its row, oldest first; spaces before the row."""
    within = np.arange(len(characters)) - np.repeat(bounds[:-1], np.diff(bounds))
    columns = []
    for back in range(order - 1, -1, -1):
        shifted = np.concatenate([np.full(back, _SPACE, np.uint64), characters[: len(characters) - back]])[: len(characters)]
        columns.append(np.where(within >= back, shifted, np.uint64(_SPACE)))
    return np.stack(columns, axis=1) if columns else np.zeros((0, order), np.uint64)


def _hash(grams: np.ndarray) -> np.ndarray:
    value = np.full(len(grams), grams.shape[1], np.uint64)
    for column in range(grams.shape[1]):
        value = value * np.uint64(0x9E3779B97F4A7C15) + grams[:, column]
    return mix(value)


@dataclass
class _Level:
    """Sorted hashes of one order's n-grams and contexts, with probabilities and back-off weights."""

    grams: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    weight: np.ndarray


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class CharacterModel:
    """One language's probabilities of the next character."""

    def __init__(self, grams: np.ndarray, alphabet: int):
        self.alphabet = alphabet
        order = grams.shape[1]
        counted = []
        _, first, counts = np.unique(_hash(grams), return_index=True, return_counts=True)
        grams = grams[first]
        for _ in range(order):
            counted.append((grams, counts))
            # Below the highest order an n-gram counts once for each character seen before it.
            _, first, counts = np.unique(_hash(grams[:, 1:]), return_index=True, return_counts=True)
            grams = grams[first][:, 1:]
        self.levels: list[_Level] = []
        for grams, counts in reversed(counted):
            self.levels.append(self._level(grams, counts))

    def _level(self, grams: np.ndarray, counts: np.ndarray) -> _Level:
        once, twice = int((counts == 1).sum()), int((counts == 2).sum())
        discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
        contexts, row, kinds = np.unique(_hash(grams[:, :-1]), return_inverse=True, return_counts=True)
        totals = np.bincount(row, counts)
        weight = discount * kinds / totals
        probability = np.maximum(counts - discount, 0) / totals[row] + weight[row] * self.probability(grams[:, 1:])
        hashes = _hash(grams)
        order = np.argsort(hashes)
        return _Level(hashes[order], probability[order], contexts, weight)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        value = np.full(len(grams), 1.0 / self.alphabet)
        for size, level in enumerate(self.levels[: grams.shape[1]], start=1):
            part = grams[:, grams.shape[1] - size :]
            lower = value * _found(level.contexts, level.weight, _hash(part[:, :-1]), 1.0)
            value = _found(level.grams, level.probability, _hash(part), lower)
        return value


class LanguageIdentifier:
    """Character models of several languages, and for each the cross-entropy it is used to."""

    def __init__(self, rows: list[tuple[str, str]], order: int = 4):
        self.order = order
        self.languages = sorted({lang for lang, _ in rows})
        parts = {}
        for lang in self.languages:
            texts = pa.array([text for name, text in rows if name == lang], pa.large_string())
            data, offsets = text_buffers(texts)
            parts[lang] = _characters(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        alphabet = len(np.unique(np.concatenate([c for c, _ in parts.values()]))) + 1 if parts else 1
        self.models = [CharacterModel(_contexts(*parts[lang], order), alphabet) for lang in self.languages]
        self.limits = np.array([self._limit(k, *parts[lang]) for k, lang in enumerate(self.languages)])
        self._keys = self._values = None

    def _limit(self, k: int, characters: np.ndarray, bounds: np.ndarray) -> float:
        """Cross-entropy that one text in a thousand of the language itself is expected to exceed."""
        cost = -np.log(self.models[k].probability(_contexts(characters, bounds, self.order)))
        sums = np.concatenate([[0.0], np.cumsum(cost)])
        long = np.diff(bounds) >= 20
        rates = ((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))[long]
        return float(rates.mean() + 4 * rates.std() + 0.5) if len(rates) else np.inf

    def costs(self, characters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Negative log-likelihood of every character, one column per language.

        N-grams that were looked up before come from a table of fixed size.
        """
        if self._keys is None:
            self._keys = np.zeros(_MEMO, np.uint64)
            self._values = np.zeros((_MEMO, len(self.models)), np.float32)
        grams = _contexts(characters, bounds, self.order)
        hashes = _hash(grams)
        place = (hashes >> np.uint64(46)).astype(np.int64)
        out = self._values[place]
        new = np.flatnonzero(self._keys[place] != hashes)
        if len(new):
            unique, first, row = np.unique(hashes[new], return_index=True, return_inverse=True)
            fresh = np.stack([-np.log(m.probability(grams[new[first]])) for m in self.models], axis=1)
            out[new] = fresh[row]
            self._keys[place[new[first]]] = unique
            self._values[place[new[first]]] = fresh
        return out

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_keys": None, "_values": None}

    def predict(self, texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Language, score and whether the text looks like that language, for some rows at a time."""
        data, offsets = text_buffers(texts)
        row, rows = 0, len(offsets) - 1
        while row < rows:
            until = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
            until = min(max(until, row + 1), rows)
            characters, bounds = _characters(data[offsets[row] : offsets[until]], offsets[row : until + 1] - offsets[row])
            lengths = np.diff(bounds)
            if not self.models or not len(characters):
                yield [UNKNOWN] * (until - row), np.zeros(until - row), np.zeros(until - row, bool)
                row = until
                continue
            # Rows without letters have no characters; an extra zero row keeps their sums apart.
            costs = np.concatenate([self.costs(characters, bounds), np.zeros((1, len(self.models)), np.float32)])
            sums = np.add.reduceat(costs.astype(np.float64), bounds[:-1], axis=0)
            sums[lengths == 0] = 0
            best = sums.argmin(axis=1)
            score = 1 / np.exp(np.minimum(0, sums.min(axis=1, keepdims=True) - sums)).sum(axis=1)
            rate = sums.min(axis=1) / np.maximum(1, lengths)
            names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, lengths, strict=True)]
            yield names, np.where(lengths > 0, score, 0.0), (rate <= self.limits[best]) & (lengths > 0)
            row = until


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400, max_chars: int = 20_000
) -> LanguageIdentifier:
    """Fit one model per value of ``lang_col`` on a bounded sample of labelled texts.

    The sample has about ``texts_per_language`` whole texts of each language, drawn among
    those of at most ``max_chars`` characters.  Rows without a letter or language are ignored.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        (F.length("text") <= max_chars) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, texts_per_language / n) for lang, n in counts.items()}
    if not shares:
        return LanguageIdentifier([])
    rows = usable.sampleBy("lang", shares, seed=11).withColumn("text", F.lower("text")).collect()
    return LanguageIdentifier([(r["lang"], r["text"]) for r in rows])


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted``, judged from the whole text alone.

    ``lang_pred`` is the language whose model needs the fewest bits per character, and
    ``und`` for a text that is null or has no letter.  ``lang_score`` is its probability
    among the known languages.  ``lang_accepted`` is false if the text is unlike even that
    language, as text in an unknown one is.  Of equal languages the first by name wins.
    Repeated rows and other columns pass through; input columns with these names are
    replaced.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_accepted", "_lowered")
    source = kept.withColumn("_lowered", F.lower(F.col(text_col).cast("string")))
    schema = kept.selectExpr("*", "'' as lang_pred", "0D as lang_score", "true as lang_accepted").schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for names, scores, accepted in identifier.predict(batch.column(batch.num_columns - 1)):
                columns = [c.slice(row, len(names)) for c in batch.columns[:-1]]
                row += len(names)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)], names=schema.names
                )

    return source.mapInArrow(work, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by models of the documents that are not held out for testing."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    identifier = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", F.col("text")), identifier).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )
