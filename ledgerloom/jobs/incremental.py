"""Incremental campaign jobs: start from a full campaign load, then apply the change feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs._io import all_sources, campaign_changes, campaign_source, fresh_warehouse
from ledgerloom.plans import incremental, reconciliation
from ledgerloom.plans.load import run_load
from ledgerloom.settings import DEFAULT_LOAD_TS

DEFAULT_SINCE = _dt.datetime(2025, 4, 1, 0, 0, 0)


def _loaded(spark: SparkSession, source_dir: str, job: str, load_ts: _dt.datetime):
    warehouse, run_dir = fresh_warehouse(spark, job)
    run_load(spark, all_sources(spark, source_dir), warehouse, load_ts,
             [incremental.TABLE], run_dir=f"{run_dir}/full")
    return warehouse, run_dir


def campaign_incremental_load(
    spark: SparkSession,
    source_dir: str,
    since: _dt.datetime = DEFAULT_SINCE,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Rows appended to the loaded campaign table: new keys' newest versions since ``since``."""
    warehouse, run_dir = _loaded(spark, source_dir, "campaign_incremental_load", load_ts)
    return incremental.append_new_keys(
        spark, warehouse, campaign_changes(spark, source_dir), since, load_ts, f"{run_dir}/appended"
    )


def campaign_changed_rows(
    spark: SparkSession,
    source_dir: str,
    since: _dt.datetime = DEFAULT_SINCE,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Newest changed versions of campaign keys already loaded; the table is not modified."""
    warehouse, _ = _loaded(spark, source_dir, "campaign_changed_rows", load_ts)
    return incremental.changed_rows(campaign_changes(spark, source_dir), warehouse.read(incremental.TABLE), since)


def campaign_upsert_merge(
    spark: SparkSession,
    source_dir: str,
    since: _dt.datetime = DEFAULT_SINCE,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """The loaded campaign table after merging the change feed by key."""
    warehouse, _ = _loaded(spark, source_dir, "campaign_upsert_merge", load_ts)
    return incremental.merge_changes(spark, warehouse, campaign_changes(spark, source_dir), since, load_ts)


def campaign_source_reconciliation(
    spark: SparkSession,
    source_dir: str,
    since: _dt.datetime = DEFAULT_SINCE,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Campaign records that are missing from the merged table or differ from the source's newest version."""
    warehouse, _ = _loaded(spark, source_dir, "campaign_source_reconciliation", load_ts)
    changes = campaign_changes(spark, source_dir)
    incremental.merge_changes(spark, warehouse, changes, since, load_ts)
    return reconciliation.campaign_mismatches(warehouse, campaign_source(spark, source_dir).unionByName(changes))
