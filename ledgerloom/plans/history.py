"""Customer history: the versions of each customer's attributes over time.

A customer's state on a day comes from that day's last transaction row.  Equal
states in a row form one version, so the versions of a customer neither overlap
nor leave a gap, and the version valid on a day shows what the customers table
would hold had it been loaded from the rows dated up to that day.

Rows are first reduced to one per customer and day by an aggregation that every
map task computes in part.  The windows after it see at most one row per calendar
day of a customer, however many transactions an account has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans import banking

# In the order that decides between rows of the same date, time and transaction id.
STATE = ("account_balance", "location", "gender", "birth_date")


def daily_states(raw: DataFrame) -> DataFrame:
    """``customer_id``, ``day`` and the customer's ``state`` at the end of that day."""
    rows = banking.customer_choice_rows(raw).where("customer_id is not null and _order_date is not null")
    mapped = banking.map_customer_attributes(rows, keep=banking.CUSTOMER_ORDER)
    last = F.max(F.struct("_order_time", "_order_id", F.struct(*STATE).alias("state")))
    return mapped.groupBy("customer_id", F.col("_order_date").alias("day")).agg(last.getField("state").alias("state"))


def customer_versions(raw: DataFrame) -> DataFrame:
    """One row per version: ``valid_from``, ``valid_to`` (NULL for the newest) and the attributes."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    previous = F.lag("state").over(by_day)
    changed = daily_states(raw).withColumn("changed", previous.isNull() | ~F.col("state").eqNullSafe(previous))
    versions = changed.where("changed").withColumn("next", F.lead("day").over(by_day))
    return versions.select(
        "customer_id",
        F.col("day").alias("valid_from"),
        F.date_sub("next", 1).alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in ("birth_date", "gender", "location", "account_balance")],
    )


def customers_on(versions: DataFrame, day: _dt.date | Column) -> DataFrame:
    """The customers table as it stood at the end of ``day``."""
    at = day if isinstance(day, Column) else F.lit(day)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))
    return versions.where(valid).drop("valid_from", "valid_to")
