"""ledgerloom: turn raw banking CSV files and source database tables into clean,
typed warehouse tables with Spark.

Sub-packages:

* ``functions`` -- column expressions for the value conversions (dates, times,
  money text, category codes).
* ``sources`` -- readers for CSV folders, database tables and Parquet tables.
* ``sinks`` -- a path-based warehouse with reload, append and cascade semantics.
* ``operators`` -- table-level operators: mapping, profiling, constraint checks,
  de-duplication.
* ``plans`` -- the banking table specs and the load plans built from them.
* ``streaming`` -- Structured Streaming ingestion of daily files and change feeds.
* ``jobs`` -- ready-made jobs over a folder of source tables.
"""

__version__ = "0.1.0"
