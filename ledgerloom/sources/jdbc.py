"""Database tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection details, taken from configuration rather than code.

    ``from_env`` reads ``<PREFIX>_URL``, ``<PREFIX>_USER``, ``<PREFIX>_PASSWORD``
    and ``<PREFIX>_DRIVER``; ``from_conf`` reads ``<prefix>.url`` etc. from the
    Spark session.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str) -> JdbcSource:
        def get(key: str) -> str | None:
            return os.environ.get(f"{prefix}_{key}")

        url = get("URL")
        if not url:
            raise ValueError(f"{prefix}_URL is not set")
        return cls(url=url, user=get("USER"), password=get("PASSWORD"), driver=get("DRIVER"))

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str) -> JdbcSource:
        def get(key: str) -> str | None:
            return spark.conf.get(f"{prefix}.{key}", None)

        url = get("url")
        if not url:
            raise ValueError(f"{prefix}.url is not set")
        return cls(url=url, user=get("user"), password=get("password"), driver=get("driver"))

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.options}
        for key in ("user", "password", "driver"):
            value = getattr(self, key)
            if value:
                opts[key] = value
        return opts


def read_jdbc(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, keeping its own column types.

    With ``partition_column`` the read is split into ``num_partitions`` key
    ranges that run as parallel tasks.  Spark's range splitting covers every row
    (the first and last ranges are open-ended, and NULL keys go to the first), so
    the result does not depend on the number of ranges.  When ``bounds`` are not
    given, one small query asks the database for the key's minimum and maximum.
    """
    base = (
        spark.read.format("jdbc")
        .options(**source.reader_options())
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", True)
    )
    if partition_column is None:
        return base.option("dbtable", table).load()
    if bounds is None:
        query = (
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
            f"FROM {table}) bounds"
        )
        row = base.option("dbtable", query).load().first()
        lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
        bounds = (int(lo or 0), int(hi or 0))
    return (
        base.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", bounds[0])
        .option("upperBound", max(bounds[1], bounds[0] + 1))
        .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        .load()
    )
