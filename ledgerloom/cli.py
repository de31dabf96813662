"""Command line: run the warehouse load or a report job.

    python -m ledgerloom.cli load --sources /data/sources --warehouse /data/warehouse
    python -m ledgerloom.cli load --landing '/landing/new_bank_transaction_*' \\
        --jdbc-prefix SRCDB --warehouse /data/warehouse --mode fail
    python -m ledgerloom.cli load --sources /data/sources --warehouse /data/run-files --target-jdbc-prefix DW
    python -m ledgerloom.cli job quality_scorecard --sources /data/sources --out /data/reports/scorecard

``--sources`` is a folder of Parquet source tables.  ``--landing`` reads the
daily CSV part files instead (all text, header names standardized); the
database tables then come from JDBC (``--jdbc-prefix``: connection settings in
``<PREFIX>_URL``, ``<PREFIX>_USER`` ...) or, without it, from the session catalog.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from ledgerloom.plans.load import Sources, run_load
from ledgerloom.plans.specs import BANKING_SPECS
from ledgerloom.sinks.jdbc_warehouse import JdbcWarehouse
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.csv import read_csv_parts, standardize_header_names
from ledgerloom.sources.extract import SourceConfig, extract
from ledgerloom.sources.jdbc import JdbcSource
from ledgerloom.sources.tables import read_table

DB_TABLES = {
    "campaign": "campaign_deposit_src",
    "marital_status": "marital_status_src",
    "education_status": "education_status_src",
}


def _sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.sources:
        return Sources(
            transactions_raw=read_table(spark, args.sources, "bank_txn_raw"),
            **{field: read_table(spark, args.sources, name) for field, name in DB_TABLES.items()},
        )
    raw = standardize_header_names(read_csv_parts(spark, args.landing, args.pattern))
    database = JdbcSource.from_env(args.jdbc_prefix) if args.jdbc_prefix else None
    config = SourceConfig(database=database, partition_columns={"campaign_deposit_src": "loan_data_id"})
    return Sources(
        transactions_raw=raw,
        **{field: extract(spark, name, "db", config) for field, name in DB_TABLES.items()},
    )


def _jobs() -> dict:
    from ledgerloom.jobs import checks, conversions, customers, files, incremental, loads, profiles, reports

    modules = (checks, conversions, customers, files, incremental, loads, profiles, reports)
    return {
        name: getattr(m, name)
        for m in modules
        for name in dir(m)
        if not name.startswith("_") and callable(getattr(m, name))
        and getattr(getattr(m, name), "__module__", "") == m.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="reload the five warehouse tables")
    src = load.add_mutually_exclusive_group(required=True)
    src.add_argument("--sources", help="folder of Parquet source tables")
    src.add_argument("--landing", help="folder (or glob) of daily CSV folders")
    load.add_argument("--pattern", default="part-*.csv")
    load.add_argument("--jdbc-prefix")
    load.add_argument("--warehouse", required=True,
                      help="Parquet warehouse folder; with --target-jdbc-prefix, the folder for side tables")
    load.add_argument("--target-jdbc-prefix",
                      help="load into a database instead (settings in <PREFIX>_URL, _USER ...)")
    load.add_argument("--load-ts", help="ISO time stamped into audit columns (default: now)")
    load.add_argument("--mode", choices=("quarantine", "fail"), default="quarantine")
    job = sub.add_parser("job", help="run one job over a folder of source tables")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--out", required=True, help="Parquet folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerloom-{args.command}").getOrCreate()
    if args.command == "load":
        load_ts = (_dt.datetime.fromisoformat(args.load_ts) if args.load_ts
                   else _dt.datetime.now().replace(microsecond=0))
        if args.target_jdbc_prefix:
            target = JdbcSource.from_env(args.target_jdbc_prefix)
            warehouse = JdbcWarehouse(spark, target, BANKING_SPECS, args.warehouse)
        else:
            warehouse = Warehouse(spark, args.warehouse, BANKING_SPECS)
        result = run_load(spark, _sources(spark, args), warehouse, load_ts, mode=args.mode)
        result.to_frame(spark).show(truncate=False)
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; one of {sorted(jobs)}")
    jobs[args.name](spark, args.sources).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
