"""Source tables of the jobs, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.load import Sources
from ledgerloom.plans.specs import BANKING_SPECS
from ledgerloom.settings import new_run_dir
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.tables import read_table

RAW_TRANSACTIONS = "bank_txn_raw"
RAW_LINES = "bank_txn_lines"
CAMPAIGN_SOURCE = "campaign_deposit_src"
CAMPAIGN_CHANGES = "campaign_deposit_changes"
MARITAL_SOURCE = "marital_status_src"
EDUCATION_SOURCE = "education_status_src"


def raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_TRANSACTIONS)


def campaign_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CAMPAIGN_SOURCE)


def campaign_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CAMPAIGN_CHANGES)


def marital_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, MARITAL_SOURCE)


def education_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EDUCATION_SOURCE)


def all_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(
        transactions_raw=raw_transactions(spark, source_dir),
        campaign=campaign_source(spark, source_dir),
        marital_status=marital_source(spark, source_dir),
        education_status=education_source(spark, source_dir),
    )


def fresh_warehouse(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    """A new, empty warehouse for one run of ``job`` and the run's folder."""
    run_dir = new_run_dir(spark, job)
    return Warehouse(spark, f"{run_dir}/warehouse", BANKING_SPECS, f"{run_dir}/staging"), run_dir


def staged_tables(
    spark: SparkSession, source_dir: str, tables: list[str] | None, job: str, run_dir: str | None = None
) -> dict[str, DataFrame]:
    """Build and validate ``tables`` (default: all; and their parents) without writing any target.

    Returns the classified rows per table, staged under ``run_dir`` (default: a
    fresh run folder); the rows a load would keep have a NULL ``_rule``.
    """
    from ledgerloom.plans.load import stage_tables
    from ledgerloom.plans.specs import load_order

    run_dir = run_dir or new_run_dir(spark, job)
    order = load_order(BANKING_SPECS, tables)
    return stage_tables(spark, all_sources(spark, source_dir), order, f"{run_dir}/validated")


def built_table(spark: SparkSession, source_dir: str, table: str, job: str) -> DataFrame:
    """The rows a load of ``table`` would write (data columns only)."""
    from pyspark.sql import functions as F

    staged = staged_tables(spark, source_dir, [table], job)[table]
    return staged.where(F.col("_rule").isNull()).select(*BANKING_SPECS[table].column_names)
