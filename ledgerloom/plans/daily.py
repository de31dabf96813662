"""Daily incremental load of customers and transactions from newly landed rows.

After a full load, each day's new transaction rows update the warehouse without a
full rebuild:

* **customers** -- the chosen row of a customer is the greatest of its rows by
  (transaction date, time, id), whatever day it arrived, exactly as in the full
  load.  A side table keeps each customer's greatest row so far; it is append-only
  (one row per customer and day) and read as the greatest row per customer, so a
  day's update only appends.  Customers whose chosen row moved forward are
  rewritten in the customers table, the rest stay as they are.  After any number
  of days the table equals a full load over all rows.
* **transactions** -- the day's mapped rows, exact copies removed, are appended
  unless their id is NULL, repeated within the day with differing values, already
  in the table, or their customer is missing from the updated customers table.
  The table is never rewritten; set-aside rows go to the quarantine table.

Every comparison with a warehouse table broadcasts the day's keys (after a size
check) and probes the table, so the large tables are scanned, never shuffled.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import ntz_literal
from ledgerloom.operators.joins import join_small
from ledgerloom.plans import banking
from ledgerloom.plans.specs import CUSTOMERS, TRANSACTIONS
from ledgerloom.plans.validation import RULE_COL, classify, quarantine_rows
from ledgerloom.settings import materialize
from ledgerloom.sinks.warehouse import Warehouse

CUSTOMER_STATE_TABLE = "_state_customer_latest"
QUARANTINE_TABLE = "quarantine_daily"
LATEST_FIELDS = (
    "_order_date", "_order_time", "_order_id",
    "customer_dob", "cust_gender", "cust_location", "cust_account_balance",
)

DAILY_METRICS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_set_aside", T.LongType()),
])


def best_rows(raw: DataFrame) -> DataFrame:
    """(customer_id, latest): each customer's greatest raw row of ``raw`` (partial aggregate)."""
    rows = banking.customer_choice_rows(raw).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.max(F.struct(*[F.col(f) for f in LATEST_FIELDS])).alias("latest"))


def record_customer_state(warehouse: Warehouse, raw: DataFrame) -> None:
    """Append the greatest row per customer of ``raw`` to the customer state table."""
    best_rows(raw).write.mode("append").parquet(warehouse.path(CUSTOMER_STATE_TABLE))


def _customer_rows(latest: DataFrame) -> DataFrame:
    flat = latest.select("customer_id", "latest.*")
    return banking.map_customer_attributes(flat).withColumn("_rows", F.lit(1).cast("bigint"))


def apply_day(
    spark: SparkSession,
    warehouse: Warehouse,
    day_raw: DataFrame,
    load_ts: _dt.datetime,
) -> DataFrame:
    """Apply one day's raw rows; returns (table_name, rows_read, rows_written, rows_set_aside)."""
    audit = {"created_at": load_ts, "updated_at": load_ts}
    stamp = ntz_literal(load_ts)

    # --- customers: who moved forward today?
    day_best = materialize(best_rows(day_raw))
    state = warehouse.read(CUSTOMER_STATE_TABLE)
    before = join_small(state, day_best.select("customer_id"), on="customer_id", how="left_semi").groupBy(
        "customer_id").agg(F.max("latest").alias("before"))
    joined = day_best.join(before, on="customer_id", how="left")
    moved = materialize(
        joined.where(F.col("before").isNull() | (F.col("latest") > F.col("before"))).select("customer_id", "latest")
    )
    candidates = _customer_rows(moved).select(*CUSTOMERS.column_names, "_rows")
    classified = materialize(classify(candidates, CUSTOMERS, keys_unique=True))
    kept = classified.where(F.col(RULE_COL).isNull()).select(*CUSTOMERS.column_names)
    customers = join_small(warehouse.read("customers"), moved.select("customer_id"), on="customer_id",
                           how="left_anti")
    warehouse.reload("customers", customers.unionByName(warehouse.conform("customers", kept, audit)), stage=True)
    moved.write.mode("append").parquet(warehouse.path(CUSTOMER_STATE_TABLE))

    # --- transactions: append what is new and sound.
    versions = materialize(banking.transaction_versions(day_raw))
    day_ids = versions.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    loaded = join_small(warehouse.read("transactions").select("transaction_id"), day_ids,
                        on="transaction_id", how="left_semi").withColumn("__loaded", F.lit(True))
    day_customers = versions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    present = join_small(warehouse.read("customers").select("customer_id"), day_customers,
                         on="customer_id", how="left_semi").withColumn("__present", F.lit(True))
    repeated = (versions.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                .select("transaction_id", F.lit(True).alias("__repeated")))
    flagged = (
        join_small(join_small(join_small(versions, repeated, on="transaction_id", how="left"),
                              loaded, on="transaction_id", how="left"),
                   present, on="customer_id", how="left")
    )
    rule = (
        F.when(F.col("transaction_id").isNull(), F.lit("null_key"))
        .when(F.coalesce(F.col("__repeated"), F.lit(False)), F.lit("repeated_key"))
        .when(F.coalesce(F.col("__loaded"), F.lit(False)), F.lit("already_loaded"))
        .when(F.col("customer_id").isNotNull() & F.col("__present").isNull(), F.lit("foreign_key"))
    )
    txn = materialize(flagged.withColumn(RULE_COL, rule).select(*TRANSACTIONS.column_names, "_rows", RULE_COL))
    warehouse.append("transactions", txn.where(F.col(RULE_COL).isNull()), audit)

    # --- quarantine and counts
    set_aside = quarantine_rows(classified, CUSTOMERS).unionByName(quarantine_rows(txn, TRANSACTIONS))
    set_aside.withColumn("quarantined_at", stamp).write.mode("append").parquet(warehouse.path(QUARANTINE_TABLE))
    zero = F.lit(0).cast("bigint")

    def part(df: DataFrame, table: str, read, written, aside) -> DataFrame:
        return df.agg(
            F.lit(table).alias("table_name"), read.cast("bigint").alias("rows_read"),
            written.cast("bigint").alias("rows_written"), aside.cast("bigint").alias("rows_set_aside"))

    parts = [
        part(day_raw.where(F.col("customer_id").isNotNull()), "customers", F.count(F.lit(1)), zero, zero),
        part(classified, "customers", zero, F.count_if(F.col(RULE_COL).isNull()),
             F.count_if(F.col(RULE_COL).isNotNull())),
        part(txn, "transactions", F.coalesce(F.sum("_rows"), zero), F.count_if(F.col(RULE_COL).isNull()),
             F.count_if(F.col(RULE_COL).isNotNull())),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    metrics = stacked.groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_read", "rows_written", "rows_set_aside")])
    path = f"{warehouse.staging_root}/daily-metrics-{uuid.uuid4().hex[:12]}"
    metrics.write.parquet(path)
    return spark.read.parquet(path)
