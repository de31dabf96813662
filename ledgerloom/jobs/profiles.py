"""Exploration and profiling reports over the sources and the mapped tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import double_to_text, parse_day_first_date, recode_gender, text_to_double
from ledgerloom.jobs._io import (
    CAMPAIGN_CHANGES,
    CAMPAIGN_SOURCE,
    EDUCATION_SOURCE,
    MARITAL_SOURCE,
    RAW_LINES,
    RAW_TRANSACTIONS,
    campaign_source,
    raw_transactions,
)
from ledgerloom.operators import profiling
from ledgerloom.plans import banking
from ledgerloom.sources.tables import read_table

PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the four raw sources, with each table's row count."""
    names = (RAW_TRANSACTIONS, CAMPAIGN_SOURCE, MARITAL_SOURCE, EDUCATION_SOURCE)
    return _union([profiling.null_counts(read_table(spark, source_dir, n), n) for n in names])


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and each column's position, name and type for the six raw tables."""
    names = (RAW_TRANSACTIONS, RAW_LINES, CAMPAIGN_SOURCE, CAMPAIGN_CHANGES, MARITAL_SOURCE, EDUCATION_SOURCE)
    return _union([profiling.table_shape(read_table(spark, source_dir, n), n) for n in names])


def table_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw transaction rows in a repeatable order."""
    raw = raw_transactions(spark, source_dir)
    order = ["transaction_id", "source_file", *[c for c in raw.columns if c not in ("transaction_id", "source_file")]]
    return profiling.preview(raw, n, order)


def cleaned_transaction_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum and maximum of the mapped transaction columns and of birth dates."""
    raw = raw_transactions(spark, source_dir)
    mapped = banking.map_transactions(raw, keep=("customer_dob",)).select(
        "transaction_date", "transaction_time", "transaction_amount",
        parse_day_first_date("customer_dob").alias("birth_date"),
    )

    def render(name: str, value: Column) -> Column:
        if name == "transaction_amount":
            return double_to_text(value)
        return value.cast("string")

    return profiling.column_ranges(
        mapped, ["transaction_date", "transaction_time", "transaction_amount", "birth_date"], render
    )


def category_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned gender labels and previous campaign outcomes, with counts."""
    raw = raw_transactions(spark, source_dir)
    genders = profiling.distinct_values(raw.select(recode_gender("cust_gender").alias("gender")), "gender")
    outcomes = profiling.distinct_values(
        campaign_source(spark, source_dir).select(F.col("poutcome").alias("previous_campaign_outcome")),
        "previous_campaign_outcome",
    )
    return genders.unionByName(outcomes).select(
        "column_name", "value", F.col("row_count").cast("bigint")
    )


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of the numeric columns."""
    raw = raw_transactions(spark, source_dir)
    txn = raw.select(text_to_double("transaction_amount_inr").alias("transaction_amount"))
    cust = raw.select(text_to_double("cust_account_balance").alias("account_balance"))
    campaign = banking.map_campaign(campaign_source(spark, source_dir))
    campaign_cols = ["age", "balance", "duration", "duration_in_year", "campaign",
                     "days_since_last_campaign", "previous_campaign_contacts"]
    return _union([
        profiling.summary_stats(txn, "transactions", ["transaction_amount"]),
        profiling.summary_stats(cust, "customers", ["account_balance"]),
        profiling.summary_stats(campaign, "marketing_campaign_deposit", campaign_cols),
    ])


def approx_distinct_profile(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of every raw transaction column."""
    return profiling.approx_distinct(raw_transactions(spark, source_dir), rsd)


def approx_amount_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of mapped amounts and balances with a rank error of at most 1/accuracy."""
    raw = raw_transactions(spark, source_dir)
    values = raw.select(
        text_to_double("transaction_amount_inr").alias("transaction_amount"),
        text_to_double("cust_account_balance").alias("account_balance"),
    )
    return profiling.approx_percentiles(values, ["transaction_amount", "account_balance"], PERCENTILES, accuracy)
