"""Corrections: transactions that were sent again with other values.

A plain load cannot tell which of several versions of a transaction is right and
sets the id aside.  Here the version in the id's last file wins, if that file holds
only one; it is appended to the transactions table, and the id leaves quarantine.
Ids that stay unclear, or whose customer the warehouse lacks, remain there for a
later run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_small
from ledgerloom.plans import banking
from ledgerloom.plans.load import QUARANTINE_TABLE
from ledgerloom.plans.specs import TRANSACTIONS
from ledgerloom.sinks.warehouse import Warehouse

ID = "transaction_id"
FILE = "source_file"


def latest_by_file(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Of each of ``ids`` the version in its last file, if that file holds one only.

    Returns the mapped columns, ``versions`` (distinct versions over all files) and
    ``source_file``.  Three aggregations: the versions with their last file, then their
    number per id and file, then the last file of each id.
    """
    columns = TRANSACTIONS.column_names
    sent = join_small(banking.map_transactions(raw, keep=(FILE,)), ids.select(ID).distinct(), on=ID, how="left_semi")
    versions = sent.groupBy(*columns).agg(F.max(FILE).alias(FILE))
    per_file = versions.groupBy(ID, FILE).agg(F.count("*").alias("here"), F.max(F.struct(*columns)).alias("row"))
    last = per_file.groupBy(ID).agg(F.sum("here").alias("versions"), F.max(F.struct(FILE, "here", "row")).alias("last"))
    return last.where("last.here = 1").select("last.row.*", "versions", f"last.{FILE}")


def append_corrections(warehouse: Warehouse, raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Append the settled corrections of the quarantined transaction ids; returns what was appended.

    The table's files are only added to.  Ids that the table already has are skipped, so a
    run repeated after a failure, or for no reason, appends nothing.  Then the appended
    ids are taken out of quarantine.
    """
    quarantine = warehouse.read(QUARANTINE_TABLE)
    repeated = "table_name = 'transactions' and rule = 'repeated_key'"
    ids = quarantine.where(repeated).select(F.col("row_key").alias(ID)).distinct()
    settled = latest_by_file(raw, ids)
    customers = warehouse.read("customers").select("customer_id").withColumn("known", F.lit(True))
    settled = settled.join(customers, "customer_id", "left").where("known or customer_id is null").drop("known")
    staged = f"{warehouse.staging_root}/corrections-{uuid.uuid4().hex[:12]}"
    settled.select(*TRANSACTIONS.column_names, "versions", FILE).write.parquet(staged)
    settled = warehouse.spark.read.parquet(staged)
    loaded = join_small(warehouse.read("transactions").select(ID), settled.select(ID), on=ID, how="left_semi")
    fresh = f"{staged}-new"
    join_small(settled, loaded.distinct(), on=ID, how="left_anti").write.parquet(fresh)
    appended = warehouse.spark.read.parquet(fresh)
    warehouse.append("transactions", appended, {"created_at": load_ts, "updated_at": load_ts})
    done = settled.select(F.col(ID).alias("row_key")).withColumn("settled", F.lit(True))
    rest = quarantine.join(done, "row_key", "left").where(f"settled is null or not ({repeated})").select(*quarantine.columns)
    warehouse.reload(QUARANTINE_TABLE, rest, stage=True)
    return appended
