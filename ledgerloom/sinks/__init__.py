"""Sinks: a path-based Parquet warehouse and a JDBC writer."""

from ledgerloom.sinks.jdbc_warehouse import JdbcWarehouse
from ledgerloom.sinks.warehouse import CascadeRefused, Warehouse, write_jdbc

__all__ = ["CascadeRefused", "JdbcWarehouse", "Warehouse", "write_jdbc"]
