"""Incremental loads of the campaign table from its change feed.

A change feed may repeat rows exactly, carry several versions of a key, and
now and then two differing versions with the same ``updated_at``.  Per key the
newest version wins; a key whose newest time is ambiguous is left alone.  All
of it is aggregation (``operators.dedup.latest_unambiguous_version``): no
window, no collected group.

* ``append_new_keys`` appends versions of keys the target does not have yet and
  never rewrites existing files.  The anti join against the target makes a
  replay of the same changes add nothing.
* ``changed_rows`` returns the newest version of keys the target already has,
  for the caller to review or merge.
* ``merge_changes`` writes a new version of the table with new keys inserted and
  changed keys replaced.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import ntz_literal
from ledgerloom.operators.dedup import latest_unambiguous_version
from ledgerloom.operators.joins import join_small
from ledgerloom.plans import banking
from ledgerloom.plans.specs import MARKETING_CAMPAIGN_DEPOSIT
from ledgerloom.plans.validation import RULE_COL, classify, quarantine_rows
from ledgerloom.sinks.warehouse import Warehouse

KEY = "loan_data_id"
VERSION = "updated_at"
TABLE = MARKETING_CAMPAIGN_DEPOSIT.name
STATE_TABLE = "_state_campaign_since"
QUARANTINE_TABLE = "quarantine_changes"


def _quarantine(warehouse: Warehouse, classified: DataFrame, load_ts: _dt.datetime) -> None:
    """Append the change rows that break the table rules, with the rule, to a quarantine table."""
    rows = quarantine_rows(classified, MARKETING_CAMPAIGN_DEPOSIT).withColumn(
        "quarantined_at", ntz_literal(load_ts))
    rows.write.mode("append").parquet(warehouse.path(QUARANTINE_TABLE))


def latest_changes(changes: DataFrame, since: _dt.datetime, fall_back: bool = False) -> DataFrame:
    """Newest unambiguous version per key among changes with ``updated_at >= since``.

    The filter is on the bare column, so it is pushed into the Parquet scan.
    """
    recent = changes.where(F.col(VERSION) >= ntz_literal(since))
    payload = [c for c in changes.columns if c not in (KEY, VERSION)]
    chosen = latest_unambiguous_version(recent, KEY, VERSION, payload, fall_back=fall_back)
    return chosen.select(*changes.columns)


def _existing_keys(chosen: DataFrame, target: DataFrame) -> DataFrame:
    """Keys of ``chosen`` that the target already has.

    The change keys of a run are broadcast (after a size check) and the target
    is only scanned and probed, never shuffled; the result is at most as large
    as the changes.
    """
    chosen_keys = chosen.select(KEY).distinct()
    return join_small(target.select(F.col(KEY).cast("bigint").alias(KEY)), chosen_keys, on=KEY, how="left_semi")


def classify_campaign(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Mapped campaign rows classified against the warehouse's current lookups."""
    parents = {
        name: warehouse.read(name) for name in MARKETING_CAMPAIGN_DEPOSIT.parents
    }
    return classify(rows, MARKETING_CAMPAIGN_DEPOSIT, parents=parents)


def new_key_rows(changes: DataFrame, target: DataFrame, since: _dt.datetime) -> DataFrame:
    """Chosen change rows (source columns) of keys the target does not have."""
    chosen = latest_changes(changes, since).withColumn(KEY, F.col(KEY).cast("bigint"))
    return join_small(chosen, _existing_keys(chosen, target), on=KEY, how="left_anti")


def changed_rows(changes: DataFrame, target: DataFrame, since: _dt.datetime) -> DataFrame:
    """Newest version of keys the target already has, mapped, with ``change_updated_at``."""
    chosen = latest_changes(changes, since).withColumn(KEY, F.col(KEY).cast("bigint"))
    existing = join_small(chosen, _existing_keys(chosen, target), on=KEY, how="left_semi")
    mapped = banking.cast_to_spec(
        banking.map_campaign(existing).join(
            existing.select(KEY, F.col(VERSION).alias("change_updated_at")), on=KEY
        ),
        MARKETING_CAMPAIGN_DEPOSIT,
        extra=("change_updated_at",),
    )
    return mapped


def append_new_keys(
    spark: SparkSession,
    warehouse: Warehouse,
    changes: DataFrame,
    since: _dt.datetime,
    load_ts: _dt.datetime,
    staging: str,
) -> DataFrame:
    """Append the newest version of every new key that passes the table rules.

    Returns the appended rows (read back from a staged copy) and records the
    next ``since`` value: the newest ``updated_at`` seen, to be used inclusively.
    """
    target = warehouse.read(TABLE)
    rows = banking.map_campaign(new_key_rows(changes, target, since))
    classified = classify_campaign(rows, warehouse)
    classified.write.parquet(staging)
    staged_all = spark.read.parquet(staging)
    _quarantine(warehouse, staged_all, load_ts)
    staged = staged_all.where(F.col(RULE_COL).isNull()).drop(RULE_COL)
    audit = {"created_at": load_ts, "updated_at": load_ts}
    warehouse.append(TABLE, staged, audit)
    record_since(spark, warehouse, changes, since)
    return warehouse.conform(TABLE, staged, audit)


def record_since(spark: SparkSession, warehouse: Warehouse, changes: DataFrame, since: _dt.datetime) -> None:
    newest = changes.where(F.col(VERSION) >= ntz_literal(since)).agg(
        F.max(VERSION).alias("next_since"))
    state = newest.select(F.coalesce("next_since", ntz_literal(since)).alias("next_since"))
    state.write.mode("overwrite").parquet(warehouse.path(STATE_TABLE))


def read_since(warehouse: Warehouse, default: _dt.datetime) -> _dt.datetime:
    if not warehouse.exists(STATE_TABLE):
        return default
    row = warehouse.read(STATE_TABLE).first()
    return row["next_since"] if row is not None else default


def merge_changes(
    spark: SparkSession,
    warehouse: Warehouse,
    changes: DataFrame,
    since: _dt.datetime,
    load_ts: _dt.datetime,
) -> DataFrame:
    """Insert new keys and replace changed keys by their newest applicable version.

    Chosen versions that break the table rules are not applied (the key keeps
    its current row) and go to the ``quarantine_changes`` table with the rule.
    The old table stays readable until the merged one is complete.
    """
    target = warehouse.read(TABLE)
    chosen = latest_changes(changes, since).withColumn(KEY, F.col(KEY).cast("bigint"))
    classified = classify_campaign(banking.map_campaign(chosen), warehouse)
    staging = f"{warehouse.staging_root}/merge-{uuid.uuid4().hex[:12]}"
    classified.write.parquet(staging)
    classified = spark.read.parquet(staging)
    _quarantine(warehouse, classified, load_ts)
    applied = classified.where(F.col(RULE_COL).isNull()).drop(RULE_COL)
    audit = {"created_at": load_ts, "updated_at": load_ts}
    applied = warehouse.conform(TABLE, applied, audit)
    untouched = join_small(target, applied.select(KEY), on=KEY, how="left_anti")
    merged = untouched.unionByName(applied)
    warehouse.reload(TABLE, merged)
    return warehouse.read(TABLE)
