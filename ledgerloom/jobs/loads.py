"""Warehouse loads: each table alone (with the parents it needs) and the full reload."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs._io import all_sources, fresh_warehouse, raw_transactions
from ledgerloom.plans import banking
from ledgerloom.plans.load import METRICS_TABLE, run_load
from ledgerloom.settings import DEFAULT_LOAD_TS
from ledgerloom.sinks.warehouse import CascadeRefused


def _load_one(spark: SparkSession, source_dir: str, table: str, load_ts: _dt.datetime) -> DataFrame:
    warehouse, run_dir = fresh_warehouse(spark, f"{table}_load")
    run_load(spark, all_sources(spark, source_dir), warehouse, load_ts, [table], run_dir=run_dir)
    return warehouse.read(table)


def customers_load(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Customers table: one row per customer id, from its latest transaction row."""
    return _load_one(spark, source_dir, "customers", load_ts)


def transactions_load(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Transactions table: mapped raw rows, copies removed, broken keys and orphans set aside."""
    return _load_one(spark, source_dir, "transactions", load_ts)


def campaign_deposit_load(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Deposit campaign table: money parsed, years derived, outcome columns renamed."""
    return _load_one(spark, source_dir, "marketing_campaign_deposit", load_ts)


def education_status_load(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Education lookup with its key, unique-value and length rules enforced."""
    return _load_one(spark, source_dir, "education_status", load_ts)


def marital_status_load(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Marital status lookup with its key, unique-value and length rules enforced."""
    return _load_one(spark, source_dir, "marital_status", load_ts)


def full_warehouse_reload(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Reload all five tables parents first; one row of counts per table."""
    return load_run_metrics(spark, source_dir, load_ts).drop("status", "error")


def load_run_metrics(spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per-table counts, status and error of a full reload, as written by the run itself."""
    warehouse, run_dir = fresh_warehouse(spark, "full_reload")
    run_load(spark, all_sources(spark, source_dir), warehouse, load_ts, run_dir=run_dir)
    return warehouse.read(METRICS_TABLE)


def transaction_corrections_load(
    spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Transactions sent again with other values, appended to the loaded table in their latest version."""
    from ledgerloom.plans.corrections import append_corrections

    warehouse, run_dir = fresh_warehouse(spark, "transaction_corrections_load")
    run_load(spark, all_sources(spark, source_dir), warehouse, load_ts, ["transactions"], run_dir=run_dir)
    return append_corrections(warehouse, raw_transactions(spark, source_dir), load_ts)


def warehouse_rollback(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    good_until: _dt.date = _dt.date(2025, 2, 28),
) -> DataFrame:
    """Customers after a full load of the files up to ``good_until``, a second one of all files, and its rollback."""
    warehouse, run_dir = fresh_warehouse(spark, "warehouse_rollback")
    every = all_sources(spark, source_dir)
    good = replace(every, transactions_raw=every.transactions_raw.where(_file_day() <= F.lit(good_until)))
    run_load(spark, good, warehouse, load_ts, run_dir=f"{run_dir}/good")
    run_load(spark, every, warehouse, load_ts, run_dir=f"{run_dir}/bad")
    warehouse.roll_back()
    return warehouse.read("customers").drop("created_at", "updated_at")


# ------------------------------------------------------------ table operations

def _file_day(column: str = "source_file"):
    """The day of a daily file, from its ``dt=YYYY-MM-DD`` folder."""
    return F.regexp_extract(F.col(column), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def append_rows(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    split_day: _dt.date = _dt.date(2025, 2, 14),
) -> DataFrame:
    """Append two batches of mapped transaction rows (files up to ``split_day``, then
    the rest, its columns in another order) to an empty table, by column name.

    The batches carry no audit columns, so both take the table default, the load
    time.  No de-duplication: the table ends as the union of both batches.
    """
    warehouse, _ = fresh_warehouse(spark, "append_rows")
    raw = raw_transactions(spark, source_dir)
    mapped = banking.map_transactions(raw, keep=("source_file",))
    day = _file_day()
    first = mapped.where(day <= F.lit(split_day)).drop("source_file")
    second = mapped.where(~(day <= F.lit(split_day)) | day.isNull()).drop("source_file")
    second = second.select(*reversed(second.columns))
    warehouse.create("transactions")
    defaults = {"created_at": load_ts, "updated_at": load_ts}
    warehouse.append("transactions", first, defaults)
    warehouse.append("transactions", second, defaults)
    return warehouse.read("transactions")


def reload_table(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    earlier_day: _dt.date = _dt.date(2025, 1, 31),
) -> DataFrame:
    """Reload the customers table twice over an earlier load; the table ends holding
    exactly the new rows, with its definition unchanged.

    The earlier contents are a load of the files up to ``earlier_day``.  The
    second reload reads its rows back from the target itself.
    """
    from ledgerloom.plans.load import Sources

    warehouse, run_dir = fresh_warehouse(spark, "reload_table")
    raw = raw_transactions(spark, source_dir)
    earlier = Sources(transactions_raw=raw.where(_file_day() <= F.lit(earlier_day)))
    run_load(spark, earlier, warehouse, load_ts, ["customers"], run_dir=f"{run_dir}/earlier")
    result = run_load(spark, Sources(transactions_raw=raw), warehouse, load_ts, ["customers"],
                      run_dir=f"{run_dir}/first")
    rows = result.staged["customers"].where(F.col("_rule").isNull())
    warehouse.reload("customers", rows, defaults={"created_at": load_ts, "updated_at": load_ts})
    warehouse.reload("customers", warehouse.read("customers"))
    return warehouse.read("customers")


def reload_with_cascade(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    cascade: bool = True,
) -> DataFrame:
    """Reload customers alone over a loaded warehouse; with ``cascade`` the
    transactions referring to it are emptied (not refilled), without it the
    reload is refused and nothing changes.  One row count per table."""
    warehouse, run_dir = fresh_warehouse(spark, "reload_with_cascade")
    result = run_load(spark, all_sources(spark, source_dir), warehouse, load_ts,
                      ["customers", "transactions"], run_dir=run_dir)
    rows = result.staged["customers"].where(F.col("_rule").isNull())
    try:
        warehouse.reload_cascade("customers", rows, cascade=cascade,
                                 defaults={"created_at": load_ts, "updated_at": load_ts})
    except CascadeRefused:
        pass
    counts = [
        warehouse.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in ("customers", "transactions")
    ]
    return counts[0].unionByName(counts[1])


def delete_with_cascade(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    born_before: _dt.date = _dt.date(1900, 1, 1),
) -> DataFrame:
    """Delete customers born before ``born_before`` and every transaction of theirs.

    Both tables are rewritten without the deleted rows; the deleted rows' keys
    are returned per table.
    """
    warehouse, run_dir = fresh_warehouse(spark, "delete_with_cascade")
    run_load(spark, all_sources(spark, source_dir), warehouse, load_ts,
             ["customers", "transactions"], run_dir=run_dir)
    doomed = warehouse.read("customers").where(F.col("birth_date") < F.lit(born_before))
    deleted = warehouse.delete_cascade("customers", doomed)
    parts = [
        deleted[t].select(F.lit(t).alias("table_name"), F.col(k).alias("row_key"))
        for t, k in (("customers", "customer_id"), ("transactions", "transaction_id"))
        if t in deleted
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _split_by_run(
    spark: SparkSession, raw: DataFrame, days: list[_dt.date], days_per_run: int, path: str
) -> DataFrame:
    """The rows of ``days``, written once to a folder per run (column ``__run``), so that each run reads only its own."""
    place = F.array_position(F.array(*[F.lit(d) for d in days]), F.col("__day"))
    rows = raw.where(F.col("__day") >= F.lit(days[0])).withColumn("__run", F.floor((place - 1) / days_per_run).cast("int"))
    rows.drop("__day").write.partitionBy("__run").parquet(path)
    return spark.read.schema(rows.drop("__day").schema).parquet(path)


def daily_incremental_load(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    first_day: _dt.date = _dt.date(2025, 2, 15),
    days_per_run: int = 7,
) -> DataFrame:
    """Full load of the files before ``first_day``, then the later files applied as
    incremental runs of ``days_per_run`` file days each; per run and table the rows
    read, written and set aside."""
    from ledgerloom.plans import daily
    from ledgerloom.plans.load import Sources

    warehouse, run_dir = fresh_warehouse(spark, "daily_incremental_load")
    raw = raw_transactions(spark, source_dir).withColumn("__day", _file_day())
    # Rows of a file outside the day folders belong to no later run.
    before = raw.where((F.col("__day") < F.lit(first_day)) | F.col("__day").isNull()).drop("__day")
    run_load(spark, Sources(transactions_raw=before), warehouse, load_ts, ["customers", "transactions"],
             run_dir=f"{run_dir}/full")
    daily.record_customer_state(warehouse, before)
    # The distinct file days (one per calendar day at most) decide the runs.
    days = sorted(r[0] for r in raw.where(F.col("__day") >= F.lit(first_day)).select("__day").distinct().collect())
    later = _split_by_run(spark, raw, days, days_per_run, f"{run_dir}/runs") if days else None
    results = []
    for run, start in enumerate(range(0, len(days), days_per_run)):
        run_days = days[start:start + days_per_run]
        run_raw = later.where(F.col("__run") == run).drop("__run")
        metrics = daily.apply_day(spark, warehouse, run_raw, load_ts)
        results.append(metrics.withColumn("run_first_day", F.lit(run_days[0])))
    if not results:
        return spark.createDataFrame([], "run_first_day date, table_name string, rows_read bigint, "
                                     "rows_written bigint, rows_set_aside bigint")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("run_first_day", "table_name", "rows_read", "rows_written", "rows_set_aside")
