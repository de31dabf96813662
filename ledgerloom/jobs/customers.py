"""Jobs about customers: their history and their segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs._io import built_table, raw_transactions
from ledgerloom.operators.clustering import kmeans, standardized
from ledgerloom.plans.history import customer_versions
from ledgerloom.settings import new_run_dir

MEASURES = ("recency_days", "transactions", "total_amount")


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each customer's attributes with the days on which they held."""
    return customer_versions(raw_transactions(spark, source_dir))


def customer_activity(transactions: DataFrame) -> DataFrame:
    """Per customer: days since the last transaction (counted from the newest of all), transactions, total amount.

    Rows without a customer, a date or a finite amount are left out.
    """
    amount = F.col("transaction_amount")
    usable = transactions.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).where(
        (amount > float("-inf")) & (amount < float("inf"))
    )
    per_customer = usable.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last"), F.count("*").alias("transactions"), F.sum("transaction_amount").alias("total_amount")
    )
    newest = usable.agg(F.max("transaction_date")).first()[0]
    recency = F.date_diff(F.lit(newest).cast("date"), "last")
    return per_customer.select("customer_id", recency.alias("recency_days"), "transactions", "total_amount")


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they transact.

    Each measure x enters as sign(x) ln(1 + |x|), scaled over all customers.
    """
    path = new_run_dir(spark, "customer_segments")
    customer_activity(built_table(spark, source_dir, "transactions", "customer_segments")).write.parquet(f"{path}/activity")
    activity = spark.read.parquet(f"{path}/activity")
    scaled = [f"scaled_{c}" for c in MEASURES]
    values = activity.select(
        "*", *[(F.signum(c) * F.log1p(F.abs(F.col(c).cast("double")))).alias(s) for c, s in zip(MEASURES, scaled, strict=True)]
    )
    standardized(values, scaled).write.parquet(f"{path}/scaled")
    return kmeans(spark.read.parquet(f"{path}/scaled"), scaled, k).select("customer_id", *MEASURES, "segment")
