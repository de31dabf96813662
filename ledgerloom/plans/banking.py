"""The banking model: how each warehouse table is built from its raw source.

Raw transaction rows carry the daily CSV's columns in lower snake case
(``TransactionAmount (INR)`` is ``transaction_amount_inr``); see
``ledgerloom.sources.csv.standardize_header_names``.  Both the customers and the
transactions table come from these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    divide_and_round,
    format_hhmmss_time,
    parse_currency_int,
    parse_day_first_date,
    recode_gender,
    text_to_double,
)
from ledgerloom.operators.dedup import count_copies, latest_per_key
from ledgerloom.operators.mapping import MappingRules, apply_mapping, rename_columns
from ledgerloom.plans.specs import (
    CUSTOMERS,
    EDUCATION_STATUS,
    MARITAL_STATUS,
    MARKETING_CAMPAIGN_DEPOSIT,
    TRANSACTIONS,
    TableSpec,
)

# Columns of the raw transaction rows, in file order.
RAW_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_dob",
    "cust_gender",
    "cust_location",
    "cust_account_balance",
    "transaction_date",
    "transaction_time",
    "transaction_amount_inr",
)

# One rename rule set for every source: raw name -> warehouse name.  An entry
# whose column a source lacks is ignored.
WAREHOUSE_RENAMES = {
    "customer_dob": "birth_date",
    "cust_gender": "gender",
    "cust_location": "location",
    "cust_account_balance": "account_balance",
    "transaction_amount_inr": "transaction_amount",
    "pdays": "days_since_last_campaign",
    "previous": "previous_campaign_contacts",
    "poutcome": "previous_campaign_outcome",
}

DAYS_PER_YEAR = 365


def rename_to_warehouse(df: DataFrame) -> DataFrame:
    return rename_columns(df, WAREHOUSE_RENAMES)


# ---------------------------------------------------------------- transactions

def transaction_columns() -> list[Column]:
    """The five mapped transaction columns, as expressions over raw rows."""
    return [
        F.col("transaction_id"),
        F.col("customer_id"),
        parse_day_first_date("transaction_date").alias("transaction_date"),
        format_hhmmss_time("transaction_time").alias("transaction_time"),
        text_to_double("transaction_amount_inr").alias("transaction_amount"),
    ]


def map_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row mapped to the transactions columns (no row added or removed)."""
    return raw.select(*transaction_columns(), *[F.col(k) for k in keep])


def transaction_versions(raw: DataFrame) -> DataFrame:
    """Distinct mapped transaction rows with ``_rows`` = raw rows each stands for.

    Equal copies (NULLs equal, NaN equal) are removed by one aggregation.  The rows are
    dealt out by transaction id, so checking the ids afterwards needs no second shuffle.
    """
    return count_copies(map_transactions(raw).repartition("transaction_id"), TRANSACTIONS.column_names, "_rows")


# ------------------------------------------------------------------- customers

CUSTOMER_ORDER = ("_order_date", "_order_time", "_order_id")


def customer_choice_rows(raw: DataFrame) -> DataFrame:
    """Raw rows reduced to what choosing a customer's latest row needs."""
    return raw.select(
        F.col("customer_id"),
        parse_day_first_date("transaction_date").alias("_order_date"),
        format_hhmmss_time("transaction_time").alias("_order_time"),
        F.col("transaction_id").alias("_order_id"),
        "customer_dob",
        "cust_gender",
        "cust_location",
        "cust_account_balance",
    )


def map_customer_attributes(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw customer attributes to warehouse values."""
    return df.select(
        F.col("customer_id"),
        parse_day_first_date("customer_dob").alias("birth_date"),
        recode_gender("cust_gender").alias("gender"),
        F.col("cust_location").alias("location"),
        text_to_double("cust_account_balance").alias("account_balance"),
        *[F.col(k) for k in keep],
    )


def latest_customer_rows(raw: DataFrame, keep_nameless: bool = False) -> DataFrame:
    """One raw row per non-NULL customer id: its latest transaction.

    Latest by parsed transaction date, then formatted time, then transaction id,
    each descending with NULLs last.  Also returns ``_rows`` (the customer's raw
    rows) and the chosen row's ``_order_date``.  An aggregation, not a window:
    a merchant account holding a tenth of all rows is reduced map-side.

    With ``keep_nameless`` every row without a customer id is returned as well, unchanged.
    """
    named = F.col("customer_id").isNotNull()
    rows, keys = customer_choice_rows(raw), ["customer_id"]
    if keep_nameless:
        # Its own number keeps each row without an id apart from the others.
        rows, keys = rows.withColumn("_nameless", F.when(~named, F.monotonically_increasing_id())), [*keys, "_nameless"]
    else:
        rows = rows.where(named)
    return latest_per_key(
        rows,
        keys,
        [F.col(c) for c in CUSTOMER_ORDER],
        ["_order_date", "customer_dob", "cust_gender", "cust_location", "cust_account_balance"],
        extra_aggs=[F.count(F.lit(1)).alias("_rows")],
    )


def customer_candidates(raw: DataFrame) -> DataFrame:
    """Customers before set-aside: one row per customer id with ``_rows``, plus one
    row per raw row whose customer id is NULL (``_rows`` = 1)."""
    return map_customer_attributes(latest_customer_rows(raw, keep_nameless=True), keep=("_rows",))


# -------------------------------------------------------------------- campaign

CAMPAIGN_RULES = MappingRules(
    renames=WAREHOUSE_RENAMES,
    derived={"duration_in_year": lambda: divide_and_round("duration", DAYS_PER_YEAR, "half_up")},
    conversions={
        "balance": parse_currency_int,
        **{c: t for c, t in MARKETING_CAMPAIGN_DEPOSIT.columns if c not in ("balance", "duration_in_year")},
    },
)


def map_campaign(src: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Source campaign rows to the warehouse columns: balance parsed, years derived, renamed.

    ``keep`` names extra columns to carry along unchanged, after the mapped ones.
    """
    rules = MappingRules(
        renames=CAMPAIGN_RULES.renames,
        derived=CAMPAIGN_RULES.derived,
        conversions=CAMPAIGN_RULES.conversions,
        columns=[*MARKETING_CAMPAIGN_DEPOSIT.column_names, *keep],
    )
    return apply_mapping(src, rules)


def cast_to_spec(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the spec's columns in order, each cast to its declared type."""
    return df.select(
        *[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in spec.columns],
        *[F.col(f"`{c}`") for c in extra],
    )


# --------------------------------------------------------------------- lookups

def map_lookup(src: DataFrame, spec: TableSpec) -> DataFrame:
    """Lookup rows copied unchanged: id and value (no trimming or recasing)."""
    return cast_to_spec(src, spec)


LOOKUP_SPECS = {"marital_status": MARITAL_STATUS, "education_status": EDUCATION_STATUS}
