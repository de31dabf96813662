"""Change-feed loads: replays add nothing, progress is recorded, merges are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.jobs._io import all_sources, campaign_changes, fresh_warehouse
from ledgerloom.plans import incremental
from ledgerloom.plans.load import run_load

TS = dt.datetime(2025, 4, 1)
SINCE = dt.datetime(2025, 4, 1)


def loaded(spark, sf):
    warehouse, run_dir = fresh_warehouse(spark, "incremental_test")
    run_load(spark, all_sources(spark, sf), warehouse, TS, [incremental.TABLE], run_dir=run_dir)
    return warehouse, run_dir


def test_append_twice_appends_nothing_more(spark, sf_small):
    warehouse, run_dir = loaded(spark, sf_small)
    before = warehouse.read(incremental.TABLE).count()
    changes = campaign_changes(spark, sf_small)
    first = incremental.append_new_keys(spark, warehouse, changes, SINCE, TS, f"{run_dir}/a1").count()
    assert first > 0
    assert warehouse.read(incremental.TABLE).count() == before + first
    second = incremental.append_new_keys(spark, warehouse, changes, SINCE, TS, f"{run_dir}/a2").count()
    assert second == 0
    assert warehouse.read(incremental.TABLE).count() == before + first
    newest = changes.agg(F.max("updated_at")).first()[0]
    assert incremental.read_since(warehouse, SINCE) == newest
    keys = warehouse.read(incremental.TABLE).groupBy("loan_data_id").count().where("count > 1").count()
    assert keys == 0


def test_merge_is_idempotent(spark, sf_small):
    warehouse, _ = loaded(spark, sf_small)
    changes = campaign_changes(spark, sf_small)
    once = sorted(map(repr, incremental.merge_changes(spark, warehouse, changes, SINCE, TS).collect()))
    twice = sorted(map(repr, incremental.merge_changes(spark, warehouse, changes, SINCE, TS).collect()))
    assert once == twice
    assert len(once) == warehouse.read(incremental.TABLE).select("loan_data_id").distinct().count()


def test_changes_before_since_are_ignored(spark, sf_small):
    warehouse, _ = loaded(spark, sf_small)
    changes = campaign_changes(spark, sf_small)
    far_future = dt.datetime(2100, 1, 1)
    assert incremental.new_key_rows(changes, warehouse.read(incremental.TABLE), far_future).count() == 0
    assert incremental.changed_rows(changes, warehouse.read(incremental.TABLE), far_future).count() == 0


def test_rejected_changes_are_quarantined(spark, sf_small):
    warehouse, run_dir = loaded(spark, sf_small)
    changes = campaign_changes(spark, sf_small)
    incremental.merge_changes(spark, warehouse, changes, SINCE, TS)
    quarantined = warehouse.read(incremental.QUARANTINE_TABLE)
    assert quarantined.columns == ["table_name", "row_key", "rule", "row", "quarantined_at"]
    assert quarantined.where(~F.col("rule").isin("length", "foreign_key", "null_key", "repeated_key")).count() == 0
    applied = warehouse.read(incremental.TABLE).select("loan_data_id")
    rejected_keys = quarantined.select(F.col("row_key").cast("bigint").alias("loan_data_id"))
    chosen = incremental.latest_changes(changes, SINCE).select(F.col("loan_data_id").cast("bigint"))
    # A rejected change never replaces the row the table had.
    assert rejected_keys.join(chosen, "loan_data_id").count() == rejected_keys.count()
    assert applied.count() == applied.distinct().count()
