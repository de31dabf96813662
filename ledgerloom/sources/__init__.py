"""Readers: Parquet tables, CSV files and folders, database tables over JDBC."""
from ledgerloom.sources.extract import SourceConfig, extract
from ledgerloom.sources.jdbc import JdbcSource, read_jdbc
from ledgerloom.sources.tables import read_table, read_tables

__all__ = [
    "JdbcSource",
    "SourceConfig",
    "extract",
    "read_jdbc",
    "read_table",
    "read_tables",
]
