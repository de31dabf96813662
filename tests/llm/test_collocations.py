"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from ledgerloom.llm import collocations
from tests.llm import plain

COLUMNS = "lang", "rank", "phrase", "a", "l", "r", "n", "score"


def mined(rows, at_least, top, absorbed=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain.ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        gone = {
            q[i : i + size]
            for q, a in candidates.items()
            for size in range(2, len(q))
            for i in range(len(q) - size + 1)
            if 100 * a >= absorbed * f[q[i : i + size]]
        }
        scored = []
        for p in candidates.keys() - gone:
            a = f[p]
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus():
    rng = random.Random(11)
    fixed = ["new york city", "new york", "of the", "as well as", "été à Paris", "A\tB  c", "tie tie tie"]
    rows = [(None, t) for t in plain.ODD_TEXTS]
    for _ in range(120):
        parts = [rng.choice(fixed) if rng.random() < 0.5 else f"w{rng.randrange(25)}" for _ in range(60)]
        rows.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice(["  ", " ", "\t", ". ", ",", "\n", "; "]) for p in parts)))
    return rows + rows[-3:]


def test_phrases_equal_plain_counting(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for at_least, top in ((8, 2000), (3, 40)):
        found = collocations.mine_collocations(docs, at_least=at_least, top=top)
        assert found.columns == list(COLUMNS)
        assert sorted(tuple(r) for r in found.collect()) == mined(rows, at_least, top)


def test_a_crowded_filter_changes_nothing(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(collocations, "_maybe", lambda bitmap, hashes: hashes > 0)
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.phrase_counts(docs, "text", "lang", 8).collect()
    assert {r["phrase"] for r in found} >= {"new york", "of the", "as well as", "a b c"}


def test_empty_table_and_texts_without_words(spark, tmp_path):
    docs = spark.createDataFrame([("en", None), (None, ""), ("en", " . ,\n")], "lang string, text string")
    assert collocations.mine_collocations(docs).collect() == []
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert collocations.document_collocations(spark, str(tmp_path)).collect() == []
