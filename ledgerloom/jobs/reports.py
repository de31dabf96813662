"""Reports over the loaded warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs._io import all_sources, built_table, staged_tables
from ledgerloom.operators.joins import join_small
from ledgerloom.plans.specs import BANKING_SPECS
from ledgerloom.settings import new_run_dir


def _kept(staged: dict[str, DataFrame], table: str) -> DataFrame:
    return staged[table].where(F.col("_rule").isNull()).select(*BANKING_SPECS[table].column_names)


def daily_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction date of the loaded transactions: transactions, distinct
    customers and total amount (NaN and infinite amounts left out of the total).

    Distinct customers per day come from a (day, customer) aggregation followed by
    a per-day one, both partial, so a busy customer is folded before each shuffle.
    """
    txn = _kept(staged_tables(spark, source_dir, ["transactions"], "daily_transaction_totals"), "transactions")
    amount = F.col("transaction_amount")
    finite = F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), amount)
    per_customer = txn.groupBy("transaction_date", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(finite).alias("amount"))
    return per_customer.groupBy("transaction_date").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count("customer_id").cast("bigint").alias("customers"),
        F.sum("amount").alias("total_amount"),
    )


def campaign_subscription_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposit subscriptions per marital status and education level of the loaded
    campaign table: contacts, subscriptions and the share subscribed.

    The lookups are joined by id after a size check allows broadcasting them, so
    the campaign rows are never shuffled for the join; a NULL id gives a NULL label.
    """
    tables = ["marketing_campaign_deposit", "marital_status", "education_status"]
    staged = staged_tables(spark, source_dir, tables, "campaign_subscription_rates")
    campaign = _kept(staged, "marketing_campaign_deposit")
    marital = _kept(staged, "marital_status").select("marital_id", F.col("value").alias("marital_status"))
    education = _kept(staged, "education_status").select(
        "education_id", F.col("value").alias("education_status"))
    labelled = (
        join_small(join_small(campaign, marital, on="marital_id", how="left"),
                   education, on="education_id", how="left")
    )
    return labelled.groupBy("marital_status", "education_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.count_if(F.col("subscribed_deposit")).cast("bigint").alias("subscribed"),
    ).withColumn("subscription_rate", F.col("subscribed") / F.col("contacts"))


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows behind every row that a full load sets aside, to fix and send again.

    Written as Parquet with one folder per table and rule, from which it is read back.
    """
    from ledgerloom.plans.quarantine import set_aside_sources

    path = new_run_dir(spark, "quarantine_report")
    staged = staged_tables(spark, source_dir, None, "quarantine_report", path)
    report = set_aside_sources(staged, all_sources(spark, source_dir))
    report.write.partitionBy("table_name", "rule").parquet(f"{path}/report")
    return spark.read.schema(report.schema).parquet(f"{path}/report").select(
        "table_name", "rule", "row_key", "source_values", "copies"
    )


def campaign_lead_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each loaded campaign contact to take the deposit, from what is known before the call."""
    from ledgerloom.plans.lead_scoring import contact_features, cross_fitted_scores

    path = new_run_dir(spark, "campaign_lead_scoring")
    contacts = built_table(spark, source_dir, "marketing_campaign_deposit", "campaign_lead_scoring")
    contact_features(contacts).write.parquet(f"{path}/features")
    return cross_fitted_scores(spark.read.parquet(f"{path}/features"), f"{path}/models")
