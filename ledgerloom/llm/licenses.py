"""License detection: ordered signature rules, gated by keywords, with overlaps resolved."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, text_or_empty
from ledgerloom.llm.spans import SPAN, match_spans

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license family wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label | keywords | how texts write the name | its page, if it has one of its own.
# Whatever way the name is written, one of the keywords stands in it.
# The first license is the most specific: of two that match the same place, it stays.
LICENSES = r"""
agpl-3.0 | affero general, agpl | (?:GNU )?Affero General Public License(?:,? v(?:ersion)? ?3(?:\.0)?)?|AGPL-?v?3(?:\.0)? | gnu\.org/licenses/agpl
lgpl-2.1 | lesser general, lgpl | (?:GNU )?Lesser General Public License,? v(?:ersion)? ?2\.1|LGPL-?v?2\.1 | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-3.0 | lesser general, lgpl | (?:GNU )?Lesser General Public License,? v(?:ersion)? ?3(?:\.0)?|LGPL-?v?3(?:\.0)? | gnu\.org/licenses/lgpl-3
lgpl | lesser general, gnu library general | (?:GNU )?Lesser General Public License|GNU Library General Public License | gnu\.org/licenses/lgpl
gfdl-1.3 | documentation license | (?:GNU )?Free Documentation License(?:,? v(?:ersion)? ?1\.\d)? | gnu\.org/licenses/fdl
gpl-2.0 | general public license | (?:GNU )?General Public License,? v(?:ersion)? ?2(?:\.0)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2
gpl-3.0 | general public license | (?:GNU )?General Public License,? v(?:ersion)? ?3(?:\.0)? | gnu\.org/licenses/gpl-3
gpl | general public license, gnu gpl | GNU General Public License|GNU GPL | gnu\.org/licenses/gpl
apache-1.1 | apache license, apache software license | Apache (?:Software )?License,? v(?:ersion)? ?1\.1 | apache\.org/licenses/LICENSE-1\.1
apache-2.0 | apache license, apache software license, apache-2.0 | Apache (?:Software )?License,? v(?:ersion)? ?2(?:\.0)?|Apache-2\.0 | apache\.org/licenses/LICENSE-2\.0
apache | apache license, apache software license | Apache (?:Software )?License | apache\.org/licenses
cc-by-nc-nd | cc by, cc-by | CC[ -]BY[ -]NC[ -]ND(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa | cc by, cc-by | CC[ -]BY[ -]NC[ -]SA(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by-nc-sa
cc-by-nc | cc by, cc-by | CC[ -]BY[ -]NC(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by-nc/
cc-by-nd | cc by, cc-by | CC[ -]BY[ -]ND(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by-nd
cc-by-sa | cc by, cc-by | CC[ -]BY[ -]SA(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by-sa
cc-by | cc by, cc-by | CC[ -]BY(?:[ -]\d\.\d)? | creativecommons\.org/licenses/by/
cc0-1.0 | cc0 | CC0(?:[ -]1\.0)?(?: Universal)? | creativecommons\.org/publicdomain/zero
cc-by-nc | creative commons attribution | Creative Commons Attribution[- ]Non-?Commercial(?: \d\.\d)? |
cc-by-sa | creative commons attribution | Creative Commons Attribution[- ]Share-?Alike(?: \d\.\d)? |
cc-by | creative commons attribution | Creative Commons Attribution(?: \d\.\d)? |
mit-0 | mit no attribution, mit-0 | MIT No Attribution(?: License)?|MIT-0 | opensource\.org/licenses?/mit-0
mit | mit license | (?:The )?MIT License | opensource\.org/licenses?/mit
bsd-2-clause | bsd license, bsd 2, bsd-2 | (?:Simplified|FreeBSD|2-clause) BSD License|BSD[ -]2[ -]Clause(?: License)? | opensource\.org/licenses?/bsd-2-clause
bsd-3-clause | bsd license, bsd 3, bsd-3 | (?:New|Revised|Modified|3-clause) BSD License|BSD[ -]3[ -]Clause(?: License)? | opensource\.org/licenses?/bsd-3-clause
bsd-4-clause | bsd license, bsd 4, bsd-4 | (?:Original|4-clause) BSD License|BSD[ -]4[ -]Clause(?: License)? |
bsd | bsd license, bsd-license, style license | BSD[- ](?:style )?License | opensource\.org/licenses?/bsd
mpl-1.1 | mozilla public license | Mozilla Public License,? v(?:ersion)? ?1\.1 | mozilla\.org/MPL/1\.1
mpl-2.0 | mozilla public license | Mozilla Public License,? v(?:ersion)? ?2(?:\.0)? | mozilla\.org/(?:en-US/)?MPL/2\.0
mpl | mozilla public license | Mozilla Public License | mozilla\.org/MPL
epl-1.0 | eclipse public license | Eclipse Public License(?: -)?,? v(?:ersion)? ?1\.0 | eclipse\.org/legal/epl-v10
epl-2.0 | eclipse public license | Eclipse Public License(?: -)?,? v(?:ersion)? ?2\.0 | eclipse\.org/legal/epl-2
epl | eclipse public license | Eclipse Public License | eclipse\.org/legal/epl
cddl-1.0 | distribution license | Common Development and Distribution License | opensource\.org/licenses?/cddl
eupl-1.2 | union public licen | European Union Public Licen[cs]e | joinup\.ec\.europa\.eu/[a-z/]*eupl
isc | isc license | (?:The )?ISC License | opensource\.org/licenses?/isc
zlib | zlib license, libpng license | (?:The )?zlib(?:/libpng)? License | opensource\.org/licenses?/zlib
unlicense | unlicense, unencumbered software | The Unlicense|free and unencumbered software | unlicense\.org
wtfpl | want to public license | Do What The F\w+ You Want To Public License | wtfpl\.net
artistic-2.0 | artistic license | Artistic License(?:,? v?(?:ersion)? ?2\.0)? | opensource\.org/licenses?/artistic
boost-1.0 | boost software license | Boost Software License | boost\.org/LICENSE_1_0
python-2.0 | foundation license, psf license | Python Software Foundation License|PSF License | docs\.python\.org/[0-9a-z/]*license
postgresql | postgresql licen | (?:The )?PostgreSQL Licen[cs]e | opensource\.org/licenses?/postgresql
ofl-1.1 | open font license | SIL Open Font License(?:,? v?(?:ersion)? ?1\.1)? | scripts\.sil\.org/ofl
odbl-1.0 | database license | Open (?:Data Commons Open )?Database License | opendatacommons\.org/licenses/odbl
odc-by-1.0 | commons attribution license | Open Data Commons Attribution License | opendatacommons\.org/licenses/by
openrail | responsible ai license, openrail | (?:Open )?Responsible AI License|OpenRAIL(?:-M)? |
all-rights-reserved | all rights reserved | All rights reserved |
proprietary | proprietary | proprietary (?:and|or|&) confidential |
"""

# Ways in which a text refers to a license, strongest first: the pattern around the name and its score.
_FORMS = (
    ("tag", r"SPDX-License-Identifier:\s*{label}(?:-only|-or-later)?", 1.0),
    ("grant", r"(?:licen[cs]ed|released|distributed|available|redistribute it)[^.\n]{{0,60}}?\b(?:under|by)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:{name})", 0.95),
    ("page", r"https?://(?:www\.)?{page}[^\s<>\"')]*", 0.9),
    ("name", r"(?<![A-Za-z0-9])(?:{name})(?![A-Za-z0-9])", 0.7),
)


@dataclass(frozen=True)
class Signature:
    """``rank`` orders the rules, 0 first; one of ``keywords`` stands in every text that the rule matches."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    score: float
    rank: int


def _fixed_start(pattern: str) -> str:
    """The text that all matches of a page's pattern begin with."""
    return re.match(r"(?:\\\.|[\w/-])+(?![?*])", pattern)[0].replace("\\.", ".")


def signatures() -> list[Signature]:
    """The rules: every license in every way that texts refer to it, in order of priority."""
    rows = [[part.strip() for part in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    found = []
    for form, around, score in _FORMS:
        for label, keywords, name, *page in rows:
            page = "".join(page).strip(" |")
            if form == "page" and not page:
                continue
            pattern = around.format(label=label.replace(".", r"\."), name=name.rstrip(" |"), page=page)
            if form == "tag":
                keywords_here = ["spdx-license-identifier"]
            elif form == "page":
                keywords_here = [_fixed_start(page).lower()]
            else:
                keywords_here = keywords.split(", ")
            found.append(Signature(label, tuple(keywords_here), f"(?i){pattern}", score, len(found)))
    return found


def _may_match(lowered: Column) -> Column:
    """Whether a text in lower case holds a rule's keyword or may hold a phrase: a few searches for all."""
    # Most keywords and phrases hold a form of the word license.
    needed = {"licen" if "licen" in k else k for s in signatures() for k in s.keywords}
    needed = sorted(k for k in needed if not any(other != k and other in k for other in needed))
    phrases = [_GAP.join(phrase.split()) for phrase in PHRASES if "licen" not in phrase]
    found = [F.contains(lowered, F.lit(k)) for k in needed] + [lowered.rlike(p) for p in phrases]
    return reduce(or_, found)


def _places_of(words: Column, phrase: str, label: str) -> Column:
    want = phrase.split()
    rest = F.array(*map(F.lit, want))
    at = F.transform(
        words, lambda w, i: F.when((w == want[0]) & (F.slice(words, i + 1, len(want)) == rest), i)
    )
    return F.transform(
        F.filter(at, lambda i: i.isNotNull()), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label"))
    )


def _phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase's words stand in ``words``."""
    return F.concat(*[_places_of(words, phrase, label) for phrase, label in PHRASES.items()])


def _detections(text: Column) -> Column:
    """Spans of all rules with a keyword in ``text``; the kind names rule and label."""
    rules = F.array(
        *[
            F.struct(
                F.array(*map(F.lit, s.keywords)).alias("keywords"),
                F.lit(s.pattern).alias("pattern"),
                F.lit(s.label).alias("label"),
                F.lit(s.rank).alias("rank"),
            )
            for s in signatures()
        ]
    )
    held = lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("_lowered"), k))
    due = F.filter(rules, lambda r: held(r) & F.rlike(text, r["pattern"]))
    return F.flatten(F.transform(due, lambda r: match_spans(text, r["pattern"], r["label"], r["rank"])))


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license_words``, ``license_places`` and ``license_spans`` to every row.

    ``license_words`` counts the words of the text; ``license_places`` has the word
    index and family label of each phrase of ``PHRASES``; ``license_spans`` has the
    detections of the signature rules that survive: one that lies within another's
    interval goes if the other is longer or comes first in the rules' order.

    Only texts with a keyword are searched by the rules.  Null and empty texts have no
    words, places or spans.  Repeated rows and other columns pass through; input columns
    with these three names are replaced.
    """
    text = text_or_empty(text_col)
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.withColumn("_small", F.lower(text)).withColumns(
        {
            "license_words": F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long"),
            "_lowered": F.when(_may_match(F.col("_small")), lowered),
        }
    ).withColumn("_words", F.regexp_extract_all("_lowered", F.lit(f"{_WORD}+"), F.lit(0)))
    places = F.when(F.size("_words") > 0, _phrase_places(F.col("_words")))
    spans = F.when(F.col("_lowered").isNotNull(), _detections(text))
    found = found.withColumns({"_places": places, "_spans": spans})
    beats = lambda a, b: (
        (a["start"] <= b["start"])
        & (a["end"] >= b["end"])
        & ((a["end"] - a["start"] > b["end"] - b["start"]) | (a["rank"] < b["rank"]))
    )
    survivors = F.filter("_spans", lambda b: ~F.exists("_spans", lambda a: beats(a, b)))
    no_places = F.array().cast("array<struct<at:int,label:string>>")
    return found.withColumns(
        {
            "license_places": F.coalesce("_places", no_places),
            "license_spans": F.coalesce(survivors, F.array().cast(SPAN)),
        }
    ).drop("_small", "_lowered", "_words", "_places", "_spans")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the license phrases and all license labels found in its text."""
    found = find_licenses(documents(spark, source_dir).select("doc_id", "text")).drop("text")
    places, spans = F.col("license_places"), F.col("license_spans")
    base = F.transform(places, lambda p: p["label"])
    starts = F.transform(places, lambda p: p["at"])
    scores = F.array(*[F.lit(s.score) for s in signatures()])
    best = F.array_max(F.transform(spans, lambda s: F.element_at(scores, s["rank"] + 1)))
    phrase_score = F.when(F.size(places) > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id",
        F.col("license_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_distinct(F.concat(base, F.transform(spans, lambda s: s["kind"])))), ","
        ).alias("labels"),
        F.greatest(phrase_score, F.coalesce(best, F.lit(0.0))).alias("score"),
    )
