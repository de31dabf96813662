"""Near-duplicate groups by SuperMinHash against plain comparison of all pairs."""

import random

import numpy as np
import pytest

from ledgerloom.llm import near_duplicates
from tests.llm import plain


def edited(words, changes, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, percent):
    rng = random.Random(7)
    texts = dict(enumerate(plain.ODD_TEXTS))
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 20, 60, 250]))]
        for _ in range(8):
            texts[len(texts)] = edited(base, min(len(base), rng.choice([0, 0, 1, 1, 2, 4])), rng)
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string, set_id int")
    found = near_duplicates.near_duplicate_groups(docs, percent=percent).collect()
    expected = plain.linked_components(texts, percent, size=5)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_group_of_edited_copies(spark):
    """Hundreds of copies around the threshold, all in the same bands."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = {i: edited(base, rng.choice([0, 1, 1, 2, 2, 3]), rng) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain.linked_components(texts, 85, size=5)


def test_signatures_estimate_similarity_with_less_variance_than_plain_minhash():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(300):
        pool = rng.integers(0, 1 << 64, 24, dtype=np.uint64)
        both = np.concatenate([pool[:17], pool[7:]])
        one, two = near_duplicates.signatures(both, np.array([0, 17, 34]))
        errors.append((one == two).mean() - 10 / 24)
    plain_variance = 10 / 24 * 14 / 24 / one.size
    assert abs(np.mean(errors)) < 0.01 and np.var(errors) < 0.8 * plain_variance


def test_signatures_ignore_order_repeats_and_other_sets():
    values = np.arange(1, 9, dtype=np.uint64) * np.uint64(987654321987654321)
    alone = near_duplicates.signatures(values, np.array([0, 8]))[0]
    mixed = np.concatenate([values[:3], values[::-1], values[:2]])
    assert (near_duplicates.signatures(mixed, np.array([0, 3, 3, 13]))[2] == alone).all()


def test_rows_without_id_repeated_rows_and_empty_table(spark, tmp_path):
    text = "one two three four five six"
    rows = [(5, text), (5, text), (None, text), (None, "something else altogether here now"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in found), key=str) == sorted(
        [(5, 5, True), (5, 5, True), (None, 5, None), (None, None, None), (7, 7, True), (7, 7, True)], key=str
    )
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert near_duplicates.document_near_duplicates(spark, str(tmp_path)).count() == 0
