"""k-means over the columns of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardized(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` shifted to mean 0 and scaled to standard deviation 1; all 0 where they are all equal."""
    stats = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scaled = {
        c: (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"std_{c}"]) if stats[f"std_{c}"] else F.lit(0.0)
        for c in columns
    }
    return df.withColumns(scaled)


def kmeans(df: DataFrame, columns: Sequence[str], k: int, starts: int = 4, max_steps: int = 100) -> DataFrame:
    """Add ``segment``, the number of the nearest of ``k`` means of the numeric ``columns``.

    Of ``starts`` runs from different seeds the one with most segments in use wins, then
    the one with the least sum of squared distances.  With fewer than ``k`` different rows
    there are fewer segments; an empty table stays empty.  ``df`` is read once per step, so
    pass a written or cached table; only the means come to the driver.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(None).cast("int"))
    points = VectorAssembler(inputCols=list(columns), outputCol="_point").transform(df)
    runs = [
        KMeans(k=k, featuresCol="_point", predictionCol="segment", seed=seed, maxIter=max_steps, tol=1e-4).fit(points)
        for seed in range(1, starts + 1)
    ]
    best = max(runs, key=lambda m: (sum(n > 0 for n in m.summary.clusterSizes), -m.summary.trainingCost))
    return best.transform(points).drop("_point")
