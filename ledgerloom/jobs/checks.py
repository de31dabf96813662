"""Data quality checks over the sources and the built tables.

Every check is an aggregation or a join keyed on what it checks; results are
small (one row per offending key or text), and none of them collects a group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import format_hhmmss_time, is_valid_time_of_day
from ledgerloom.jobs._io import (
    built_table,
    campaign_source,
    education_source,
    marital_source,
    raw_transactions,
    staged_tables,
)
from ledgerloom.operators import constraints
from ledgerloom.operators.dedup import count_copies
from ledgerloom.operators.joins import join_small
from ledgerloom.operators.profiling import missing_value_report
from ledgerloom.plans import banking
from ledgerloom.plans.load import quarantine_frame
from ledgerloom.plans.specs import BANKING_SPECS, TRANSACTIONS
from ledgerloom.plans.validation import RULE_COL
from ledgerloom.settings import materialize, new_run_dir

LOOKUPS = (("marital_status", "marital_id"), ("education_status", "education_id"))


def _lookup_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"marital_status": marital_source(spark, source_dir),
            "education_status": education_source(spark, source_dir)}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ key rules

def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of each table as built, before any de-duplication."""
    raw = raw_transactions(spark, source_dir)
    lookups = _lookup_sources(spark, source_dir)
    keyed = [
        ("transactions", raw.select(F.col("transaction_id").alias("k"))),
        ("customers", raw.select(F.col("customer_id").alias("k"))),
        ("marketing_campaign_deposit",
         campaign_source(spark, source_dir).select(F.col("loan_data_id").cast("string").alias("k"))),
        *[(name, lookups[name].select(F.col(key).cast("string").alias("k"))) for name, key in LOOKUPS],
    ]
    found = [
        constraints.check_primary_key(df, ["k"]).select(
            F.lit(name).alias("table_name"), F.col("k").alias("key_value"),
            F.col("row_count").cast("bigint"),
        )
        for name, df in keyed
    ]
    return _union(found)


def check_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup values carried by more than one id, with those ids in ascending order.

    Lookups are small by nature, so listing a value's ids stays small.
    """
    lookups = _lookup_sources(spark, source_dir)
    found = []
    for name, key in LOOKUPS:
        df = lookups[name].where(F.col("value").isNotNull())
        found.append(
            df.groupBy("value").agg(
                F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.col(key).cast("int"))).alias("ids")
            ).where(F.col("n") > 1).select(F.lit(name).alias("table_name"), "value", "ids")
        )
    return _union(found)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows whose marital or education id no lookup row has; NULL passes."""
    campaign = campaign_source(spark, source_dir)
    lookups = _lookup_sources(spark, source_dir)
    found = []
    for name, key in LOOKUPS:
        orphans = constraints.check_foreign_key(campaign, lookups[name], [key])
        found.append(orphans.select(
            F.col("loan_data_id").cast("bigint"), F.lit(key).alias("fk_column"),
            F.col(key).cast("int").alias("fk_value"),
        ))
    return _union(found)


# ---------------------------------------------------------------- value rules

def check_gender_domain(spark: SparkSession, source_dir: str, allowed: Sequence[str] = ("M", "F")) -> DataFrame:
    """Raw gender codes outside ``allowed`` (exact text), with their row counts."""
    raw = raw_transactions(spark, source_dir)
    bad = constraints.check_domain(raw, "cust_gender", allowed)
    return bad.groupBy(F.col("cust_gender").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than the warehouse column limits, trailing spaces not counted."""
    raw = raw_transactions(spark, source_dir)
    customers = banking.map_customer_attributes(banking.latest_customer_rows(raw))
    return _text_lengths(spark, source_dir, customers)


def _text_lengths(spark: SparkSession, source_dir: str, customers: DataFrame) -> DataFrame:
    campaign = banking.map_campaign(campaign_source(spark, source_dir))
    lookups = _lookup_sources(spark, source_dir)
    parts = [
        ("customers", customers, F.col("customer_id"), BANKING_SPECS["customers"].max_lengths),
        ("marketing_campaign_deposit", campaign, F.col("loan_data_id").cast("string"),
         BANKING_SPECS["marketing_campaign_deposit"].max_lengths),
        *[(name, lookups[name], F.col(key).cast("string"), BANKING_SPECS[name].max_lengths)
          for name, key in LOOKUPS],
    ]
    found = []
    for name, df, key, limits in parts:
        keyed = df.withColumn("__row_key", key)
        over = constraints.check_length(keyed, dict(limits), keep=["__row_key"])
        found.append(over.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("__row_key").alias("row_key"), F.col("length").cast("int"),
        ))
    return _union(found)


def check_time_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw times whose HH:MM:SS form is missing or not a real time of day."""
    raw = raw_transactions(spark, source_dir).where(F.col("transaction_time").isNotNull())
    counts = raw.groupBy(F.col("transaction_time").alias("raw_text")).agg(F.count(F.lit(1)).alias("row_count"))
    formatted = counts.withColumn("formatted", format_hhmmss_time("raw_text"))
    return formatted.where(~is_valid_time_of_day("formatted")).select("raw_text", "formatted", "row_count")


def check_balance_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw balances that are negative, NaN or not numbers, judged from the text.

    Texts are grouped first, so each distinct text is judged once.
    """
    raw = raw_transactions(spark, source_dir).where(F.col("cust_account_balance").isNotNull())
    counts = raw.groupBy(F.col("cust_account_balance").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return constraints.check_range(counts, "raw_text", lo=0).select("raw_text", "problem", "row_count")


def check_customer_age(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date = _dt.date(2025, 12, 31),
    lo: int = 18,
    hi: int = 100,
) -> DataFrame:
    """Loaded customers whose age at ``as_of`` is below ``lo`` or above ``hi``."""
    customers = built_table(spark, source_dir, "customers", "check_customer_age")
    return _customer_age(customers, as_of, lo, hi)


def _customer_age(customers: DataFrame, as_of: _dt.date, lo: int, hi: int) -> DataFrame:
    found = constraints.check_age(customers, "birth_date", as_of, lo, hi)
    return found.select("customer_id", "birth_date", F.col("age").cast("int"))


def check_future_dates(spark: SparkSession, source_dir: str, max_year: int = 2025) -> DataFrame:
    """Transaction dates (every raw row) and loaded birth dates after ``max_year``."""
    raw = raw_transactions(spark, source_dir)
    customers = built_table(spark, source_dir, "customers", "check_future_dates")
    return _future_dates(raw, customers, max_year)


def _future_dates(raw: DataFrame, customers: DataFrame, max_year: int) -> DataFrame:
    txn = banking.map_transactions(raw)
    parts = [
        constraints.check_max_year(txn, "transaction_date", max_year).select(
            F.lit("transactions").alias("table_name"), F.lit("transaction_date").alias("column_name"),
            F.col("transaction_id").alias("row_key"), F.col("transaction_date").alias("value")),
        constraints.check_max_year(customers, "birth_date", max_year).select(
            F.lit("customers").alias("table_name"), F.lit("birth_date").alias("column_name"),
            F.col("customer_id").alias("row_key"), F.col("birth_date").alias("value")),
    ]
    return _union(parts)


def missing_customer_fields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded customers lacking a location or an account balance, and which."""
    customers = built_table(spark, source_dir, "customers", "missing_customer_fields")
    return missing_value_report(customers, ["customer_id"], ["location", "account_balance"])


# ------------------------------------------------------- repeats and conflicts

def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct mapped transaction rows, their copy counts, and whether their id conflicts."""
    mapped = banking.map_transactions(raw_transactions(spark, source_dir))
    # Read twice below (size check of the conflicting ids, then the join): computed once.
    versions = materialize(count_copies(mapped, TRANSACTIONS.column_names, "copies"))
    conflicting = (
        versions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("__v"))
        .where(F.col("__v") > 1).select("transaction_id", F.lit(True).alias("__c"))
    )
    flagged = join_small(versions, conflicting, on="transaction_id", how="left")
    return flagged.select(
        *TRANSACTIONS.column_names, F.col("copies").cast("bigint"),
        F.coalesce(F.col("__c"), F.lit(False)).alias("conflict"),
    )


def transaction_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids sent more than once: exact repeats versus corrections, and their files."""
    # Most ids come once, so combining rows before they are dealt out would only hold them in
    # memory; dealt out by id, versions and ids are counted in one sorted pass.
    raw = raw_transactions(spark, source_dir).where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    per_version = raw.groupBy(*banking.RAW_TRANSACTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("source_file").alias("lo"), F.max("source_file").alias("hi"))
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.min("lo").alias("first_file"), F.max("hi").alias("last_file"),
    )
    return per_id.where(F.col("raw_rows") > 1).select(
        "transaction_id", "raw_rows", "distinct_versions",
        F.when(F.col("distinct_versions") == 1, "repeat").otherwise("correction").alias("kind"),
        "first_file", "last_file",
    )


def _distinct_with_null(column: str) -> Column:
    c = F.col(column)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose raw rows disagree on birth date, gender, location or balance."""
    raw = raw_transactions(spark, source_dir).where(F.col("customer_id").isNotNull())
    attrs = ["customer_dob", "cust_gender", "cust_location", "cust_account_balance"]
    names = ["dob_values", "gender_values", "location_values", "balance_values"]
    # Distinct attribute rows first, then distinct (customer, attribute value) pairs: partial
    # aggregations that shrink a busy account to a few rows per task before anything is counted.
    distinct = raw.groupBy("customer_id", *attrs).agg(F.count(F.lit(1)).alias("n"))
    pairs = distinct.select("customer_id", "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("attr"), F.col(a).alias("value")) for i, a in enumerate(attrs)
    ]))).groupBy("customer_id", "attr", "value").agg(F.sum("n").alias("n"))
    per_customer = pairs.groupBy("customer_id").agg(
        *[F.count_if(F.col("attr") == i).cast("bigint").alias(n) for i, n in enumerate(names)],
        (F.sum(F.when(F.col("attr") == 0, F.col("n"))).cast("bigint")).alias("rows"),
    )
    cond = F.lit(False)
    for n in names:
        cond = cond | (F.col(n) >= 2)
    return per_customer.where(cond).select("customer_id", "rows", *names)


# ------------------------------------------------------------ preload checks

def preload_validation_quarantine(spark: SparkSession, source_dir: str, mode: str = "quarantine") -> DataFrame:
    """Every row the five-table load would set aside, with the first rule it breaks.

    Runs before any target write; the set-aside rows with all their columns go
    to a quarantine table under the run folder.  In ``fail`` mode any set-aside
    row raises instead.
    """
    run_dir = new_run_dir(spark, "preload_validation")
    staged = staged_tables(spark, source_dir, list(BANKING_SPECS), "preload_validation", run_dir)
    quarantine = quarantine_frame(staged)
    if mode != "quarantine":
        bad = {t: df.where(F.col(RULE_COL).isNotNull()).limit(1).count() for t, df in staged.items()}
        if any(bad.values()):
            raise RuntimeError(f"rows break the warehouse rules in {[t for t, n in bad.items() if n]}")
    path = f"{run_dir}/quarantine"
    quarantine.write.parquet(path)
    return spark.read.parquet(path).select("table_name", "row_key", "rule")




# ----------------------------------------------------------------- scorecard

def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings and affected rows per (check, table) across every check, default parameters.

    The customers table is built once: its staged rows serve the length check
    (every chosen row) and the age and date checks (the rows a load keeps).
    """
    raw = raw_transactions(spark, source_dir)
    staged = staged_tables(spark, source_dir, ["customers"], "quality_scorecard")["customers"]
    chosen = staged.where(F.col("customer_id").isNotNull())
    customers = staged.where(F.col(RULE_COL).isNull()).select(*BANKING_SPECS["customers"].column_names)

    def counted(name: str, df: DataFrame, table: Column | str, rows: Column | None) -> DataFrame:
        table_col = F.lit(table) if isinstance(table, str) else table
        weight = rows if rows is not None else F.lit(1)
        return df.groupBy(table_col.alias("table_name")).agg(
            F.count(F.lit(1)).cast("bigint").alias("findings"),
            F.sum(weight).cast("bigint").alias("affected_rows"),
        ).select(F.lit(name).alias("check_name"), "table_name", "findings", "affected_rows")

    parts = [
        counted("check_primary_key", check_primary_key(spark, source_dir), F.col("table_name"), F.col("row_count")),
        counted("check_unique_values", check_unique_values(spark, source_dir), F.col("table_name"), None),
        counted("check_foreign_keys", check_foreign_keys(spark, source_dir), "marketing_campaign_deposit", None),
        counted("check_gender_domain", check_gender_domain(spark, source_dir), "bank_txn_raw", F.col("row_count")),
        counted("check_text_lengths", _text_lengths(spark, source_dir, chosen), F.col("table_name"), None),
        counted("check_time_format", check_time_format(spark, source_dir), "bank_txn_raw", F.col("row_count")),
        counted("check_balance_range", check_balance_range(spark, source_dir), "bank_txn_raw", F.col("row_count")),
        counted("check_customer_age", _customer_age(customers, _dt.date(2025, 12, 31), 18, 100), "customers", None),
        counted("check_future_dates", _future_dates(raw, customers, 2025), F.col("table_name"), None),
    ]
    return _union(parts)
