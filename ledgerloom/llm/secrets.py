"""Secrets in texts: direct patterns, and weak candidates backed by a complementary part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import documents, text_or_empty
from ledgerloom.llm.spans import SPAN, match_spans, span_text

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# A run of 20 or more base64 characters: often a secret, as often a file name or a checksum.
# One that is itself given a value is a setting's name.
OPAQUE_STRING = r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?!\x20*=["']?[A-Za-z0-9+/_-]|\x20+=\x20)={0,2}"""
# What names an account or a place to log in: it makes an opaque string next to it a credential.
IDENTIFIER = r"""(?i)(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
ENDPOINT = r"(?i)(?:https?|jdbc:[a-z]+|s3|ftp|amqp|mongodb|redis|postgres(?:ql)?)://[A-Za-z0-9._:@-]+"

_KINDS = ("assign", "access", "hex", "identifier", "endpoint", "opaque", "linked")
# Any text without one of these holds no span at all.
_GATE = r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{32}"
_WEAK_GATE = r"(?i)user|login|account|client_?id|access_?key|://|AKIA"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    return match_spans(text, pattern, F.lit(kind), F.lit(_KINDS.index(kind)))


def _near(a: Column, b: Column, scope: int) -> Column:
    return (a["start"] <= b["end"] + scope) & (b["start"] <= a["end"] + scope)


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = 200) -> DataFrame:
    """Add ``secret_spans``: kind, start, end, rank and matched text of every secret.

    Kinds ``assign`` (a value given to a secret's name, 8 characters or more),
    ``access`` (access key ids) and ``hex`` (32 hexadecimal digits or more) always
    count.  An opaque base64 string alone is too weak: it is reported as ``linked`` only
    if an identifier, an access key id or an endpoint lies within ``scope`` characters
    and none of the direct kinds covers it.

    Offsets count code points.  A null or empty text has no spans; repeated rows and
    other columns pass through.  An input column named ``secret_spans`` is replaced.
    """
    text = text_or_empty(text_col)
    none = F.array().cast(SPAN)
    assigned = F.filter(
        _spans(text, ASSIGNMENT, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 8
    )
    direct = F.when(
        text.rlike(_GATE), F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_STRING, "hex"))
    ).otherwise(none)
    partners = F.when(
        text.rlike(_WEAK_GATE),
        F.concat(
            _spans(text, IDENTIFIER, "identifier"), _spans(text, ENDPOINT, "endpoint"), _spans(text, ACCESS_KEY, "access")
        ),
    ).otherwise(none)
    found = docs.withColumns({"_direct": direct, "_partners": partners})
    weak = F.when(F.size("_partners") > 0, _spans(text, OPAQUE_STRING, "linked")).otherwise(none)
    covered = lambda s: F.exists("_direct", lambda d: (d["start"] < s["end"]) & (s["start"] < d["end"]))
    inside = lambda s: F.exists("_partners", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))
    backed = lambda s: F.exists("_partners", lambda p: _near(p, s, scope))
    found = found.withColumn("_weak", weak)
    linked = F.filter("_weak", lambda s: backed(s) & ~inside(s) & ~covered(s))
    return found.withColumn("secret_spans", F.concat("_direct", linked)).drop("_direct", "_partners", "_weak")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the number of secrets of each direct kind, and where all secrets stand."""
    found = find_secrets(documents(spark, source_dir).select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    spans = F.col("secret_spans")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(spans, lambda s: s["rank"] < 3).cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
