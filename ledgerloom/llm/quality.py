"""Quality rules over texts, run as a cascade ordered by rejection per cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import BLANKS, documents, store, text_or_empty

SYMBOLS = r"[#*$%&|<>]"


def with_words(docs: DataFrame, text_col: str = "text", name: str = "words") -> DataFrame:
    """Add the words of a text: its runs of characters other than ASCII white space."""
    trimmed = F.btrim(text_or_empty(text_col), F.lit(" \t\n\x0b\f\r"))
    return docs.withColumn(
        name, F.when(trimmed != "", F.split(trimmed, f"[{BLANKS}]+", -1)).otherwise(F.array().cast("array<string>"))
    )


def word_chars(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def duplicate_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def line_count(text: Column) -> Column:
    return F.size(F.split(text, "\n", -1)).cast("long")


def with_repeated_words(docs: DataFrame, words: str = "words", name: str = "n_repeat_words") -> DataFrame:
    """Add the number of words that lie in a three-word window found twice or more.

    Windows are compared by a 64-bit hash.  Sorting a text's windows by hash puts equal
    ones next to each other; their places, sorted again, give the covered words.
    """
    w = F.col(words)
    windows = F.when(
        F.size(w) > 3,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")),
        ),
    )
    s = F.col("_sorted")
    same = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
    places = F.transform(F.filter(s, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"])
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.sort_array("_places"),
        start,
        lambda acc, i: F.struct((i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n")),
        lambda acc: acc["n"],
    )
    return (
        docs.withColumn("_windows", windows)
        .withColumn("_sorted", F.sort_array("_windows"))
        .withColumn("_places", places)
        .withColumn(name, F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_windows", "_sorted", "_places")
    )


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text to drop; it reads the columns named in ``signals``."""

    signals: tuple[str, ...]
    rejects: Callable[[], Column]


# How each signal is added to a table that has ``text`` and ``words``.
SIGNALS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "n_words": lambda df: df.withColumn("n_words", F.size("words").cast("long")),
    "word_chars": lambda df: df.withColumn("word_chars", word_chars(F.col("text"), F.col("words"))),
    "n_symbols": lambda df: df.withColumn("n_symbols", symbol_count(F.col("text"), F.col("words"))),
    "n_dup_lines": lambda df: df.withColumn("n_dup_lines", duplicate_lines(F.col("text"), F.col("words"))),
    "n_lines": lambda df: df.withColumn("n_lines", line_count(F.col("text"))),
    "n_repeat_words": with_repeated_words,
}

RULES: Mapping[str, Rule] = {
    "short": Rule(("n_words",), lambda: F.col("n_words") < 50),
    "repeated": Rule(("n_words", "n_repeat_words"), lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    "symbols": Rule(("n_words", "n_symbols"), lambda: 4 * F.col("n_symbols") > F.col("n_words")),
    "duplicate_lines": Rule(("n_lines", "n_dup_lines"), lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    "word_length": Rule(("n_words", "word_chars"), lambda: F.col("word_chars") < 2 * F.col("n_words")),
}


@dataclass(frozen=True)
class RuleEstimate:
    name: str
    seconds: float
    rejected: float


def _signalled(df: DataFrame, signals: tuple[str, ...], present: set[str]) -> DataFrame:
    for name in signals:
        if name not in present:
            df = SIGNALS[name](df)
            present.add(name)
    return df


def estimate_rules(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000) -> list[RuleEstimate]:
    """Cost and rejection rate of each rule on at most ``sample_rows`` rows, best first.

    The order is by share rejected per second, which minimises the expected work of a
    cascade of independent rules.  It never changes which rows are kept.
    """
    sample = store(docs.select("text").sample(0.05, seed=7).limit(sample_rows), "quality-sample")
    base = with_words(sample.withColumn("text", text_or_empty("text")))
    found = []
    for name, rule in rules.items():
        began = time.perf_counter()
        row = (
            _signalled(base, rule.signals, set())
            .agg(F.avg(F.when(rule.rejects(), 1.0).otherwise(0.0)).alias("rejected"))
            .first()
        )
        found.append(RuleEstimate(name, time.perf_counter() - began, row["rejected"] or 0.0))
    return sorted(found, key=lambda e: (-e.rejected / max(e.seconds, 1e-6), e.seconds))


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged.

    The rules run in their estimated order.  A row that one rejects loses its text and
    words there, so the signals of the rules after it are worked out for survivors only.
    A null or empty text has no words and is rejected as short.  Repeated rows are judged
    alike, and an empty table stays empty.
    """
    columns = docs.columns
    body = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), text_or_empty(text_col).alias("text"))
    rows, present = with_words(body).withColumn("kept", F.lit(True)), set()
    for estimate in estimate_rules(docs.select(F.col(text_col).alias("text")), rules):
        rule = rules[estimate.name]
        rows = _signalled(rows, rule.signals, present).withColumn("kept", F.col("kept") & ~rule.rejects())
        rows = rows.withColumns({name: F.when(F.col("kept"), F.col(name)) for name in ("text", "words")})
    # A filter straight on the verdict would be pushed below the signals and work them out anew.
    verdict = F.explode_outer(F.when(F.col("kept"), F.array(F.lit(True)))).alias("kept")
    return rows.select("row", verdict).where("kept").select(*[F.col("row")[c].alias(c) for c in columns])


def _verdict(texts: DataFrame, rules: Mapping[str, Rule]) -> Column:
    """True unless a rule rejects; the rules run in their estimated order and stop at the first."""
    verdict = F.when(F.lit(False), False)
    for estimate in estimate_rules(texts, rules):
        verdict = verdict.when(rules[estimate.name].rejects(), False)
    return verdict.otherwise(True)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's signals and verdict: ``base_failed`` for the two hard rules, and ``kept``.

    All signals are computed for all rows; ``kept`` runs the rules as one short-circuit
    expression in their estimated order.
    """
    rows = with_words(docs.select(id_col, text_or_empty(text_col).alias("text")))
    rows = _signalled(rows, tuple(SIGNALS), set())
    verdict = _verdict(docs.select(F.col(text_col).alias("text")), RULES)
    return rows.select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (RULES["short"].rejects() | RULES["repeated"].rejects()).alias("base_failed"),
        verdict.alias("kept"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signals and verdict of the quality rules for every document."""
    return judged_documents(documents(spark, source_dir))
