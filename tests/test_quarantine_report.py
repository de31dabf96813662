"""Source rows behind set-aside rows, against matching them in plain Python."""

from collections import Counter

import pytest

from ledgerloom.jobs import reports
from ledgerloom.jobs._io import all_sources, staged_tables
from ledgerloom.plans import banking
from ledgerloom.plans.load import Sources, stage_tables
from ledgerloom.plans.quarantine import set_aside_sources
from ledgerloom.plans.specs import BANKING_SPECS


def lowest_null(values):
    return [(v is not None, v) for v in values]


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else str(value)


def traced(spark, source_dir):
    sources = all_sources(spark, source_dir)
    staged = staged_tables(spark, source_dir, None, "test_quarantine_report")
    frames = {
        "transactions": (sources.transactions_raw, banking.map_transactions),
        "marketing_campaign_deposit": (sources.campaign, banking.map_campaign),
        "marital_status": (sources.marital_status, lambda df: banking.cast_to_spec(df, BANKING_SPECS["marital_status"])),
        "education_status": (sources.education_status, lambda df: banking.cast_to_spec(df, BANKING_SPECS["education_status"])),
    }
    out = Counter()
    for table, (raw, mapping) in frames.items():
        key = BANKING_SPECS[table].key[0]
        aside = {}
        for r in staged[table].where("_rule is not null").collect():
            aside[str([r[c] for c in BANKING_SPECS[table].column_names])] = (r["_rule"], as_text(r[key]))
        for source, row in zip(raw.coalesce(1).collect(), mapping(raw.coalesce(1)).collect(), strict=True):
            if str(list(row)) in aside:
                out[(table, *aside[str(list(row))], tuple(map(as_text, source)))] += 1
    raw = sources.transactions_raw.coalesce(1)
    rules = {r["customer_id"]: r["_rule"] for r in staged["customers"].where("_rule is not null and customer_id is not null").collect()}
    rows = [
        (r, lowest_null(m[c] for c in banking.CUSTOMER_ORDER))
        for r, m in zip(raw.collect(), banking.customer_choice_rows(raw).collect(), strict=True)
    ]
    latest = {}
    for r, order in rows:
        if r["customer_id"] in rules:
            latest[r["customer_id"]] = max(order, latest.get(r["customer_id"], order))
    for r, order in rows:
        if r["customer_id"] is None:
            out[("customers", "null_key", None, tuple(r))] += 1
        elif r["customer_id"] in rules and order == latest[r["customer_id"]]:
            out[("customers", rules[r["customer_id"]], r["customer_id"], tuple(r))] += 1
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_source_rows_and_copies_equal_plain_matching(spark, request, folder):
    source = request.getfixturevalue(folder)
    report = reports.quarantine_report(spark, source)
    found = {(r["table_name"], r["rule"], r["row_key"], tuple(r["source_values"])): r["copies"] for r in report.collect()}
    assert found == dict(traced(spark, source))
    assert {k[0] for k in found} >= {"transactions", "customers", "marketing_campaign_deposit", "marital_status"}
    assert any("table_name=transactions/rule=" in f for f in report.inputFiles())


CAMPAIGN_SCHEMA = ", ".join(f"`{c}` string" for c in (
    "loan_data_id", "age", "job", "marital_id", "education_id", "default", "balance", "housing", "loan", "contact", "day",
    "month", "duration", "campaign", "pdays", "previous", "poutcome", "subscribed_deposit"))
RAW_SCHEMA = ", ".join(f"{c} string" for c in (*banking.RAW_TRANSACTION_COLUMNS, "source_file"))


def raw_row(transaction, customer, amount="5.0", location="PUNE"):
    # Made-up transaction rows for the test.
    return (transaction, customer, "1/1/80", "M", location, "10.0", "2/1/25", "93015", amount, "part-0.csv")


@pytest.mark.parametrize("rows, expected", [
    ([
        raw_row("T1", "C1"),
        raw_row("T2", "C1"), raw_row("T2", "C1"), raw_row("T2", "C1", "6.0"),  # one id, two amounts
        raw_row(None, "C1"), raw_row(None, "C1"),
        raw_row("T3", None),
        raw_row("T4", "C2", location="x" * 300), raw_row("T5", "C2", location="x" * 300),  # too long a location
        raw_row(None, None),
    ], {
        ("transactions", "repeated_key", "T2", "5.0"): 2,
        ("transactions", "repeated_key", "T2", "6.0"): 1,
        ("transactions", "null_key", None, "5.0"): 3,
        ("transactions", "foreign_key", "T4", "5.0"): 1,
        ("transactions", "foreign_key", "T5", "5.0"): 1,
        ("customers", "null_key", None, "5.0"): 2,
        ("customers", "length", "C2", "5.0"): 1,
    }),
    ([raw_row("T1", "C1")], {}),
    ([], {}),
])
def test_missing_and_repeated_ids_are_traced_without_reading_the_source_again(spark, tmp_path, rows, expected):
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/raw")
    lookup = spark.createDataFrame([], "marital_id int, education_id int, value string")
    sources = Sources(spark.read.parquet(f"{tmp_path}/raw"), spark.createDataFrame([], CAMPAIGN_SCHEMA), lookup, lookup)
    staged = stage_tables(spark, sources, ["customers", "transactions"], f"{tmp_path}/staged")
    report = set_aside_sources(staged, sources)
    found = Counter()
    for r in report.collect():
        found[(r["table_name"], r["rule"], r["row_key"], r["source_values"][8])] += r["copies"]
    assert found == expected
    assert not any(f"{tmp_path}/raw/" in f for f in report.inputFiles())
