"""Key-bucketed Parquet tables that streams merge into.

A table is partitioned by ``_bucket = pmod(xxhash64(key), buckets)``.  Batches add
their rows to the buckets they touch; a merge then combines all rows of those buckets
and rewrites just these partitions (dynamic partition overwrite).  Merging after many
batches instead of after each one keeps the bytes written in proportion to the input.
The combined rows are staged to a fresh folder first, because the buckets being
rewritten are also being read.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key: str | list[str], buckets: int) -> Column:
    keys = [key] if isinstance(key, str) else key
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_buckets(target: str, batch: DataFrame, key: str | list[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Add the rows of ``batch`` to their buckets, one new file per touched bucket."""
    rows = batch.withColumn(BUCKET, bucket_of(key, buckets))
    rows.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(target)


def merge_buckets(
    spark: SparkSession, target: str, combine: Callable[[DataFrame], DataFrame], staging_root: str
) -> None:
    """Merge the rows that were added to the buckets of ``target`` since the last merge.

    ``combine`` receives all rows of the buckets that consist of several files, clustered
    by ``_bucket``, and returns their new contents.  Those buckets number at most as many
    as the table has, so the filter on them prunes the scan.
    """
    current = read_or_none(spark, target)
    if current is None:
        return
    files = Counter(re.search(f"/{BUCKET}=([0-9]+)/", name)[1] for name in current.inputFiles())
    added = [int(bucket) for bucket, n in files.items() if n > 1]
    if not added:
        return
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    combine(current.where(F.col(BUCKET).isin(added)).repartition(BUCKET)).write.partitionBy(BUCKET).parquet(staged)
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(target)
    )
