"""Alignment of two tokenizers' tokens against a plain version."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import alignment
from tests.llm import plain

TEXTS = plain.ODD_TEXTS + [
    "The quick brown fox, naïve café 12345 — 🙂\nnext line  two spaces",
    "The quick brown fox <|endoftext|> </s> <unk>",
    "▁ is lost by one of them",
    "nul \x00 byte",
    " starts and ends with spaces  ",
    "a\n b \nc\x1c d\u3000 e",
    "don't stop 3.14 x=1;y don't  stop",
    "The quick brown fox",
    "The quick brown fox",
]


def expected(texts):
    """Every field from token byte ranges compared pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = []
    for a, b in (pair.encode(t or "") for t in texts):
        spans = []
        for ids, labels in ((a, pair.side_a.labels), (b, pair.side_b.labels)):
            ends = np.cumsum([len(labels[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        links, low = [], 0
        for start, end, i in spans[0]:
            while low < len(spans[1]) and spans[1][low][1] <= start:
                low += 1
            at = low
            while at < len(spans[1]) and spans[1][at][0] < end:
                links.append((i, spans[1][at][2]))
                at += 1
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(cuts), links, digest))
    docs = Counter(link for *_, links, _ in rows for link in set(links))
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [
        (a, b, cuts, len(links), sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links), digest)
        for a, b, cuts, links, digest in rows
    ]


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 10])
def test_alignment_equals_comparing_all_tokens(spark, broadcast_pairs):
    texts = [t if t is None or len(t) < 20000 else t[:3000] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, links int, row string")
    found = alignment.align_tokenizers(docs, broadcast_pairs=broadcast_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(texts)
    assert found[-1]["n_links"] > 0 and found[0]["groups_sha256"] == ""


def test_special_tokens_are_plain_text_and_bytes_are_never_lost():
    rows = expected(["a <|endoftext|> b", "a ▁ b", "x" * 5000])
    assert rows[0][0] > 4 and rows[1][:2] == (0, 0) and rows[2][0] > 0


def test_gallop_counts_smaller_values():
    rng = np.random.default_rng(1)
    for n, m in [(1, 1), (5, 300), (300, 5), (0, 7), (7, 0), (200, 200)]:
        sought, ends = np.unique(rng.integers(0, 900, n)), np.unique(rng.integers(0, 900, m))
        assert (alignment.gallop(sought, ends) == np.searchsorted(ends, sought)).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.document_alignment(spark, str(tmp_path)).collect() == []
