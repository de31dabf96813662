"""Tracing the rows that a load sets aside back to the source rows behind them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_small, key_set
from ledgerloom.plans import banking
from ledgerloom.plans.load import Sources
from ledgerloom.plans.specs import BANKING_SPECS, TableSpec
from ledgerloom.plans.validation import RULE_COL, row_key_text
from ledgerloom.settings import stored

SOURCE = "_source"


def _with_source(df: DataFrame) -> DataFrame:
    """Carry all columns of a source row along as text, in their order."""
    return df.withColumn(SOURCE, F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]))


def _rows_mapped_to(mapped: DataFrame, aside: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows whose mapped row is one of ``aside``; NULLs are equal, and so are NaNs."""
    row = F.struct(*[F.col(f"`{c}`") for c in spec.column_names])
    wanted = aside.select(row.alias("_row"), F.col(RULE_COL).alias("rule"), row_key_text(spec).alias("row_key")).distinct()
    sent = mapped.select(row.alias("_sent"), SOURCE)
    return sent.join(wanted, F.col("_sent").eqNullSafe(F.col("_row"))).select("rule", "row_key", SOURCE)


def _rows_with_ids_of(raw: DataFrame, aside: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows that lack an id or share one with a customer or transaction set aside.

    No other raw row can be behind those.  They are few, and stored: the raw rows are read
    once to find them, and only they are parsed and matched in full.
    """
    rows, found = raw, F.lit(False)
    for table, key in (("customers", "customer_id"), ("transactions", "transaction_id")):
        if table in aside:
            flag = f"_in_{table}"
            rows = join_small(rows, key_set(aside[table], [key]).withColumn(flag, F.lit(True)), on=key, how="left")
            found = found | F.col(key).isNull() | F.col(flag).isNotNull()
    return stored(rows.where(found).select(*raw.columns), "set_aside_raw_rows")


def _latest_rows_of(raw: DataFrame, aside: DataFrame) -> DataFrame:
    """Raw rows behind customers set aside: rows without an id, and all that tie as a customer's latest."""
    rules = aside.where("customer_id is not null").select("customer_id", F.col(RULE_COL).alias("rule")).distinct()
    own = join_small(banking.customer_choice_rows(raw).select("customer_id", *banking.CUSTOMER_ORDER), rules, on="customer_id", how="left_semi")
    order = F.struct(*banking.CUSTOMER_ORDER)
    latest = stored(own.groupBy("customer_id").agg(F.max(order).alias("_latest")).join(rules, "customer_id"), "set_aside_latest")
    # The order columns of a raw row are computed beside it, from the same text.
    sent = raw.where("customer_id is not null").select(
        "customer_id", SOURCE, F.col("transaction_id").alias("_order_id"),
        *[c.alias(n) for n, c in zip(("_order_date", "_order_time"), banking.transaction_columns()[2:4], strict=True)],
    )
    tied = join_small(sent, latest, on="customer_id", how="inner").where(order.eqNullSafe(F.col("_latest")))
    nameless = raw.where("customer_id is null").select(F.lit("null_key").alias("rule"), F.lit(None).cast("string").alias("row_key"), SOURCE)
    return tied.select("rule", F.col("customer_id").alias("row_key"), SOURCE).unionByName(nameless)


def set_aside_sources(
    staged: Mapping[str, DataFrame], sources: Sources, specs: Mapping[str, TableSpec] = BANKING_SPECS
) -> DataFrame:
    """Each distinct source row behind a row that ``staged`` sets aside, with its number of ``copies``.

    ``staged`` has the classified rows of the tables (see ``plans.load.stage_tables``).
    ``source_values`` lists all values of the source row as text, in column order.
    """
    # Stored, so that Spark knows how few they are and need not shuffle the source rows to find theirs.
    aside = {table: stored(rows.where(F.col(RULE_COL).isNotNull()), f"set_aside_{table}") for table, rows in staged.items()}
    raw = _with_source(_rows_with_ids_of(sources.transactions_raw, aside))
    mapped = {
        "transactions": banking.map_transactions(raw, keep=(SOURCE,)),
        "marketing_campaign_deposit": banking.map_campaign(_with_source(sources.campaign), keep=(SOURCE,)),
        "marital_status": banking.cast_to_spec(_with_source(sources.marital_status), specs["marital_status"], (SOURCE,)),
        "education_status": banking.cast_to_spec(_with_source(sources.education_status), specs["education_status"], (SOURCE,)),
    }
    found = []
    for table, rows in aside.items():
        traced = _latest_rows_of(raw, rows) if table == "customers" else _rows_mapped_to(mapped[table], rows, specs[table])
        found.append(traced.withColumn("table_name", F.lit(table)))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("table_name", "rule", "row_key", F.col(SOURCE).alias("source_values"))
        .agg(F.count("*").alias("copies"))
    )
