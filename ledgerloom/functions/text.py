"""Text clean-up and category recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions._util import as_col


def normalize_text(c: Column | str) -> Column:
    """Remove surrounding spaces (U+0020 only) and lower-case every letter.

    Spark's ``trim`` strips only the space character, so tabs and other white
    space survive, and ``lower`` is Unicode-aware.  The result is idempotent.
    """
    return F.lower(F.trim(as_col(c)))


def recode_values(
    c: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map exact values through ``mapping``; everything else, NULL included, gets ``default``."""
    col = as_col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when if out is None else out.when)(col == F.lit(source), F.lit(target))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


# Gender codes of the transaction file, after normalize_text, and their labels.
GENDER_CODES = {"m": "Male", "f": "Female"}
GENDER_DEFAULT = "Other"


def recode_gender(c: Column | str) -> Column:
    """Raw gender code to Male, Female or Other (never NULL).

    Applies to raw codes only: the label ``Male`` itself normalizes to ``male``,
    which is not a code, so recoding twice turns it into ``Other``.
    """
    return recode_values(normalize_text(c), GENDER_CODES, GENDER_DEFAULT)
