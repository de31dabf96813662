"""Reports of the value conversions: each raw text once, with what it converts to.

Conversions run after grouping, once per distinct text rather than once per row,
and the grouping itself is a partial aggregation, so a text repeated on a third
of all rows costs one row per map task to shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import (
    combine_date_time,
    divide_and_round,
    format_date,
    format_hhmmss_time,
    normalize_text,
    parse_currency_int,
    parse_day_first_date,
    parse_money_decimal,
    recode_gender,
    replace_out_of_range,
    text_to_double,
)
from ledgerloom.jobs._io import campaign_changes, campaign_source, raw_transactions
from ledgerloom.operators.mapping import (
    add_audit_columns,
    conform_schema,
    derive_if_present,
    select_columns,
)
from ledgerloom.operators.profiling import single_value_counts, value_counts
from ledgerloom.plans.banking import DAYS_PER_YEAR, rename_to_warehouse
from ledgerloom.plans.specs import MARKETING_CAMPAIGN_DEPOSIT, TRANSACTIONS
from ledgerloom.settings import DEFAULT_LOAD_TS


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transaction rows with warehouse column names; values and rows untouched."""
    return rename_to_warehouse(raw_transactions(spark, source_dir))


def select_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five transaction columns of the renamed rows, in order, still as text."""
    renamed = rename_to_warehouse(raw_transactions(spark, source_dir))
    return select_columns(renamed, TRANSACTIONS.column_names)


def cast_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct amount and balance text with its double value and row count."""
    raw = raw_transactions(spark, source_dir)
    counts = value_counts(raw, ["transaction_amount_inr", "cust_account_balance"])
    return counts.select(
        "source_column", "raw_text", text_to_double("raw_text").alias("value"), "row_count"
    )


def _balance_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    both = campaign_source(spark, source_dir).select("balance").unionByName(
        campaign_changes(spark, source_dir).select("balance")
    )
    return both.select(F.col("balance").alias("balance_text")).distinct()


def parse_currency_int_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct campaign balance text with its whole-number value."""
    texts = _balance_texts(spark, source_dir)
    return texts.select("balance_text", parse_currency_int("balance_text").alias("value"))


def parse_money_decimal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct campaign balance text as an exact two-place decimal."""
    texts = _balance_texts(spark, source_dir)
    return texts.select("balance_text", parse_money_decimal("balance_text").alias("value"))


def duration_in_years(spark: SparkSession, source_dir: str, rounding: str = "half_up") -> DataFrame:
    """Each distinct contact duration with its whole number of years."""
    durations = campaign_source(spark, source_dir).select("duration").distinct()
    return durations.select(
        "duration", divide_and_round("duration", DAYS_PER_YEAR, rounding).alias("duration_in_year")
    )


def parse_transaction_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct transaction date text with its parsed date and row count."""
    counts = single_value_counts(raw_transactions(spark, source_dir), "transaction_date")
    return counts.select(
        "raw_text", parse_day_first_date("raw_text").alias("transaction_date"), "row_count"
    )


def parse_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct birth date text with its parsed date and row count."""
    counts = single_value_counts(raw_transactions(spark, source_dir), "customer_dob")
    return counts.select("raw_text", parse_day_first_date("raw_text").alias("birth_date"), "row_count")


def format_transaction_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct time text written HH:MM:SS, with its row count."""
    counts = single_value_counts(raw_transactions(spark, source_dir), "transaction_time")
    return counts.select("raw_text", format_hhmmss_time("raw_text").alias("transaction_time"), "row_count")


def normalize_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct gender code trimmed and lower-cased, with its row count."""
    counts = single_value_counts(raw_transactions(spark, source_dir), "cust_gender")
    return counts.select("raw_text", normalize_text("raw_text").alias("normalized"), "row_count")


def recode_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct gender code with its Male, Female or Other label."""
    counts = single_value_counts(raw_transactions(spark, source_dir), "cust_gender")
    return counts.select("raw_text", recode_gender("raw_text").alias("gender"), "row_count")


def derive_optional_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows plus a parsed ``customer_birth_date`` when the birth date column exists."""
    raw = raw_transactions(spark, source_dir)
    return derive_if_present(raw, "customer_dob", "customer_birth_date", parse_day_first_date)


def conform_to_target_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source campaign rows aligned by name with the warehouse table's columns and types."""
    return conform_schema(campaign_source(spark, source_dir), MARKETING_CAMPAIGN_DEPOSIT.data_schema)


def stamp_audit_columns(
    spark: SparkSession,
    source_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    keep_source_audit: bool = False,
) -> DataFrame:
    """Campaign keys with their audit timestamps for this run."""
    src = campaign_source(spark, source_dir)
    stamped = add_audit_columns(src, load_ts, keep_source=keep_source_audit)
    return stamped.select(F.col("loan_data_id").cast("bigint"), "created_at", "updated_at")


def combine_date_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (date, time) text pair joined into one timestamp."""
    raw = raw_transactions(spark, source_dir)
    pairs = raw.groupBy(
        F.col("transaction_date").alias("raw_date"), F.col("transaction_time").alias("raw_time")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    ts = combine_date_time(parse_day_first_date("raw_date"), format_hhmmss_time("raw_time"))
    return pairs.select("raw_date", "raw_time", ts.alias("transaction_ts"), "row_count")


def format_dates(spark: SparkSession, source_dir: str, pattern: str = "yyyy/MM/dd") -> DataFrame:
    """Each distinct birth and transaction date text rendered for reports."""
    raw = raw_transactions(spark, source_dir)
    texts = value_counts(raw, ["customer_dob", "transaction_date"])
    return texts.select(
        "source_column", "raw_text", format_date(parse_day_first_date("raw_text"), pattern).alias("formatted")
    )


def replace_invalid_birth_dates(
    spark: SparkSession,
    source_dir: str,
    lo: _dt.date = _dt.date(1900, 1, 1),
    hi: _dt.date = _dt.date(2025, 12, 31),
    replacement: _dt.date = _dt.date(1900, 1, 1),
) -> DataFrame:
    """Each distinct birth date text with its parsed date and the date after clean-up."""
    texts = raw_transactions(spark, source_dir).select(F.col("customer_dob").alias("raw_text")).distinct()
    parsed = texts.select("raw_text", parse_day_first_date("raw_text").alias("birth_date"))
    return parsed.select(
        "raw_text", "birth_date",
        replace_out_of_range("birth_date", lo, hi, replacement).alias("cleaned_birth_date"),
    )


