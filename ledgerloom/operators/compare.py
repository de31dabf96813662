"""Row-by-row comparison of two tables that hold each key once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONLY_LEFT, ONLY_RIGHT, DIFFERENT = "only_left", "only_right", "different"


def compare_by_key(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows do not match: ``key``, ``problem`` and ``differing_columns``.

    ``problem`` tells whether only one side has the key or a column differs; then
    ``differing_columns`` names these, in the order given, and is NULL otherwise.  NULLs
    equal each other, text is compared exactly.  One full outer join; matching rows are
    dropped in it.
    """
    pack = lambda df, name: df.select(key, F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name))
    joined = pack(left, "_left").join(pack(right, "_right"), key, "full_outer")
    value = lambda side, c: F.col(side).getField(c)
    differing = F.array_compact(
        F.array(*[F.when(~value("_left", c).eqNullSafe(value("_right", c)), F.lit(c)) for c in columns])
    )
    problem = (
        F.when(F.col("_right").isNull(), ONLY_LEFT)
        .when(F.col("_left").isNull(), ONLY_RIGHT)
        .when(F.size("differing") > 0, DIFFERENT)
    )
    return (
        joined.withColumn("differing", differing)
        .withColumn("problem", problem)
        .where("problem is not null")
        .select(key, "problem", F.when(F.col("problem") == DIFFERENT, F.col("differing")).alias("differing_columns"))
    )
