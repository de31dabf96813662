"""Pick a reader for a named source by a format word."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.csv import read_csv_parts
from ledgerloom.sources.jdbc import JdbcSource, read_jdbc

FORMATS = ("csv", "db")


@dataclass(frozen=True)
class SourceConfig:
    """Where sources live.

    ``csv_root``: folder holding one sub-folder of part files per CSV source
    (``<csv_root>/<name>/part-*.csv``).  ``database``: JDBC connection for ``db``
    sources; when it is None, ``db`` sources are tables of the session catalog
    (for example tables registered by a metastore or as views).
    ``partition_columns`` names a key per database table for parallel reads.
    """

    csv_root: str | None = None
    database: JdbcSource | None = None
    partition_columns: dict[str, str] | None = None
    csv_pattern: str = "part-*.csv"


def extract(spark: SparkSession, name: str, format_word: str, config: SourceConfig) -> DataFrame:
    """Read source ``name`` with the reader chosen by ``format_word`` (case-insensitive).

    An unknown format raises ``ValueError`` before any job starts.
    """
    fmt = (format_word or "").strip().lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown source format {format_word!r}; expected one of {FORMATS}")
    if fmt == "csv":
        if not config.csv_root:
            raise ValueError("csv_root is not configured")
        return read_csv_parts(spark, f"{config.csv_root.rstrip('/')}/{name}", config.csv_pattern)
    if config.database is None:
        return spark.table(name)
    key = (config.partition_columns or {}).get(name)
    return read_jdbc(spark, config.database, name, partition_column=key)
