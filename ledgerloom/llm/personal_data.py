"""Personal data in texts: exact patterns, and a conditional random field for other spellings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents

Span = tuple[str, int, int]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id")

# A match can begin only where its first run of characters does, or where the last match ended.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = regex.compile("[0-9@]")

# Labelled lines, all made up.  {kind|text} marks personal data; the rest is ordinary text.
LABELLED = """
call me at {phone|555-0143} after lunch
phone: {phone|(212) 555-0187} or write
tel. {phone|020 7946 0321} office hours only
mobile {phone|0171 5550 142} bitte anrufen
fax {phone|212.555.0166} for the forms
my number is {phone|555 0199} thanks
phone {phone|(415) 555-0112} ext
contact {phone|800-555-0134} for help
téléphone {phone|01 99 00 12 34} le matin
reach us on {phone|303-555-0177} today
card number {card|4111 1111 1111 1112} expires soon
visa {card|5500-0000-0000-0005} was charged
pay with card {card|4000 0012 3456 7890} please
credit card {card|371449635398432} on file
ssn {id|078-05-1121} on the form
social security number {id|219-09-9998} was lost
her ssn is {id|457-55-5463} she said
ssn: {id|123-45-6780} do not share
write to {email|anna@localhost} for access
mail {email|bob.lee@intranet} about it
email {email|carol@mailhost} now
server {ip|10.0.0.300} did not answer
on 2024-05-17 we met again
from 1998-2004 he lived there
in 1987 the town had 12,500 people
the score was 3-2 after 90 minutes
version 2.10.3 fixes 14 bugs
pages 112-118 of volume 7
it cost 1,250.00 dollars in 2019
at 10:30 on 12/05/2021 they left
order 20394857 has 3 items
about 50 percent of 800 voters
chapter 4 section 12 line 300
isbn 978-3-16-148410-0 second edition
room 204 on floor 2
ratio 16:9 and 4:3 screens
follow @reader for news
see figure 12 and table 3
between 5 and 10 of the 25 sites
released under version 4.0 terms
license version 3 or later
built 100-200 km north of 55.7 degrees
part number 555-0 is sold out
serial 8829104 model 300
"""
_MARK = regex.compile(r"\{(\w+)\|([^}]*)\}")
_CUES = {
    "phone": "phone tel tel. mobile fax call number contact téléphone telefon teléfono móvil reach cell",
    "card": "card visa mastercard amex credit carte karte tarjeta",
    "ssn": "ssn social security",
    "mail": "mail email e-mail write",
}
_CUE_OF = {word: cue for cue, words in _CUES.items() for word in words.split()}


def labelled_tokens(lines: str = LABELLED) -> list[tuple[list[str], list[str]]]:
    """Words and their kinds (``O``: none) of each marked line."""
    found = []
    for line in lines.strip().splitlines():
        words, kinds, at = [], [], 0
        for mark in [*_MARK.finditer(line), None]:
            plain = line[at : mark.start() if mark else None].split()
            words, kinds = words + plain, kinds + ["O"] * len(plain)
            if mark:
                inside = mark[2].split()
                words, kinds, at = words + inside, kinds + [mark[1]] * len(inside), mark.end()
        found.append((words, kinds))
    return found


@lru_cache(maxsize=100_000)
def _shape(word: str) -> str:
    """Digits as 9, letters as x (runs of letters once), other characters as they are."""
    word = regex.sub(r"\p{L}+", "x", word.strip(".,;:!?\"'")[:64])
    return regex.sub("[0-9]", "9", word)


def _features(words: Sequence[str], i: int) -> list[str]:
    shape = _shape(words[i])
    short = regex.sub("9+", "9", shape)
    around = [_CUE_OF.get(w.lower().rstrip(":"), "") for w in words[max(0, i - 3) : i]]
    return [
        f"shape={shape}",
        f"short={short}",
        f"digits={min(20, shape.count('9'))}",
        f"cue={next((c for c in reversed(around) if c), '')}",
        f"before={_shape(words[i - 1]) if i else ''}",
        f"after={_shape(words[i + 1]) if i + 1 < len(words) else ''}",
    ]


@dataclass
class RandomField:
    """A linear-chain conditional random field: weights of word features and of kind pairs."""

    kinds: list[str]
    index: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, sentences: list[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores by sentence, place and kind, padded to the longest; and the lengths."""
        lengths = np.array([len(s) for s in sentences])
        out = np.zeros((len(sentences), lengths.max(initial=0), len(self.kinds)))
        for k, words in enumerate(sentences):
            for i in range(len(words)):
                rows = [self.index[f] for f in _features(words, i) if f in self.index]
                out[k, i] = self.emission[rows].sum(axis=0)
        return out, lengths

    def decode(self, sentences: list[Sequence[str]]) -> list[list[str]]:
        """Viterbi paths of many sentences at once."""
        if not sentences:
            return []
        scores, lengths = self.scores(sentences)
        best, back = scores[:, 0], []
        for i in range(1, scores.shape[1]):
            options = best[:, :, None] + self.transition
            back.append(options.argmax(axis=1))
            best = np.where((i < lengths)[:, None], options.max(axis=1) + scores[:, i], best)
        paths = []
        for k, length in enumerate(lengths):
            path = [int(best[k].argmax())]
            for i in range(length - 2, -1, -1):
                path.append(int(back[i][k, path[-1]]))
            paths.append([self.kinds[p] for p in reversed(path)])
        return paths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_random_field(
    labelled: list[tuple[list[str], list[str]]], steps: int = 120, rate: float = 0.1, decay: float = 0.01
) -> RandomField:
    """Maximise the likelihood of the labelled lines by gradient steps (Adam) with weight decay."""
    kinds = ["O", *sorted({k for _, tags in labelled for k in tags} - {"O"})]
    names = sorted({f for words, _ in labelled for i in range(len(words)) for f in _features(words, i)})
    field = RandomField(kinds, {f: i for i, f in enumerate(names)}, np.zeros((len(names), len(kinds))), np.zeros((len(kinds),) * 2))
    lines = [
        (np.array([[field.index[f] for f in _features(words, i)] for i in range(len(words))]), np.array([kinds.index(t) for t in tags]))
        for words, tags in labelled
        if words
    ]
    weights = [field.emission, field.transition]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        slopes = [decay * w for w in weights]
        for features, tags in lines:
            scores = field.emission[features].sum(axis=1)
            forward, backward = [scores[0]], [np.zeros(len(kinds))]
            for row in scores[1:]:
                forward.append(_log_sum(forward[-1][:, None] + field.transition, 0) + row)
            for row in scores[:0:-1]:
                backward.append(_log_sum(field.transition + row + backward[-1], 1))
            backward = backward[::-1]
            total = _log_sum(forward[-1], 0)
            share = np.exp(np.array(forward) + np.array(backward) - total)
            share[np.arange(len(tags)), tags] -= 1
            for column in features.T:
                np.add.at(slopes[0], column, share)
            for i in range(1, len(tags)):
                pair = forward[i - 1][:, None] + field.transition + scores[i] + backward[i]
                slopes[1] += np.exp(pair - total)
                slopes[1][tags[i - 1], tags[i]] -= 1
        for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Addresses, network addresses, card and phone numbers that follow their exact forms."""
    if not _HINT.search(text):
        return []
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") <= 255


_WORD = regex.compile(r"\S+")
_TRIGGER = regex.compile(r"\S*[0-9@]\S*")
_AROUND = 3
_FAR = 200


def _windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the words near those with a digit or an at sign; overlapping windows are joined."""
    spans: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        if m.end() - m.start() > 64:
            continue
        if spans and m.start() - spans[-1][1] <= 60:
            spans[-1][1] = m.end()
        else:
            spans.append([m.start(), m.end()])
    for start, end in spans:
        before = [(m.start(), m.end()) for m in _WORD.finditer(text, max(0, start - _FAR), start)][-_AROUND:]
        inside = [(m.start(), m.end()) for m in _WORD.finditer(text, start, end)]
        after = [(m.start(), m.end()) for m in _WORD.finditer(text, end, end + _FAR)][:_AROUND]
        yield before + inside + after


def field_spans(texts: Sequence[str], field: RandomField) -> list[list[Span]]:
    """Spans that the random field finds in each text: neighbouring words of one kind."""
    owners, places, sentences = [], [], []
    for k, text in enumerate(texts):
        if _HINT.search(text):
            for window in _windows(text):
                for at in range(0, len(window), 200):
                    part = window[at : at + 200]
                    owners.append(k)
                    places.append(part)
                    sentences.append([text[a:b] for a, b in part])
    found: list[list[Span]] = [[] for _ in texts]
    for at in range(0, len(sentences), 2000):
        paths = field.decode(sentences[at : at + 2000])
        for owner, place, path in zip(owners[at : at + 2000], places[at : at + 2000], paths, strict=True):
            last = "O"
            for (start, end), kind in zip(place, path, strict=True):
                if kind != "O" and kind == last:
                    found[owner][-1] = (kind, found[owner][-1][1], end)
                elif kind != "O":
                    found[owner].append((kind, start, end))
                last = kind
    return found


_SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", field: RandomField | None = None) -> DataFrame:
    """Add ``personal_spans``: kind, start, end and whether an exact pattern found it.

    Offsets count code points, the end exclusive.  The random field (default: trained
    here on ``LABELLED``) reads the words within three of any word with a digit or an at
    sign, and adds what the exact patterns miss, such as phone numbers without a country
    code; what overlaps an exact span is left out.  Null and empty texts have no spans.
    Repeated rows and other columns pass through; an input column named
    ``personal_spans`` is replaced.
    """
    field = field or fit_random_field(labelled_tokens())
    kept = docs.drop("personal_spans")
    at = kept.columns.index(text_col)
    schema = kept.selectExpr("*", f"cast(array() as {_SPANS}) as personal_spans").schema
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [t or "" for t in part.column(at).to_pylist()]
                rows = []
                for text, more in zip(texts, field_spans(texts, field), strict=True):
                    exact = pattern_spans(text)
                    free = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in exact)]
                    rows.append([{"kind": k, "start": a, "end": b, "exact": s is exact} for s in (exact, free) for k, a, b in s])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], names=schema.names)

    return kept.mapInArrow(work, schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the number of exact spans of each kind, and where all personal data stands."""
    found = find_personal_data(documents(spark, source_dir).select("doc_id", "text")).drop("text")
    order = F.array(*map(F.lit, KINDS))

    def text(only_exact: bool) -> Column:
        spans = F.filter("personal_spans", lambda s: s["exact"] | F.lit(not only_exact))
        ranked = F.transform(
            spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"])
        )
        parts = F.transform(
            F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        )
        return F.array_join(parts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(text(True).cast("binary"), 256).alias("base_sha256"),
        text(False).alias("spans"),
    )
