"""Physical plans: no Python evaluation, no all-pairs joins, no windows on business keys,
filters pushed into scans, and mapping steps without shuffles."""

import datetime as dt
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import checks, conversions, profiles
from ledgerloom.plans import banking, incremental, quarantine
from ledgerloom.plans.load import Sources, stage_tables
from ledgerloom.plans.specs import TRANSACTIONS
from ledgerloom.plans.validation import classify
from ledgerloom.sources.tables import read_table


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    conversions.cast_amounts, conversions.parse_birth_dates, conversions.combine_date_time_job,
    conversions.parse_currency_int_job, checks.check_balance_range, checks.transaction_id_conflicts,
    checks.customer_attribute_conflicts, checks.check_foreign_keys, checks.check_primary_key,
    profiles.summary_statistics, profiles.cleaned_transaction_ranges, profiles.approx_distinct_profile,
])
def test_jobs_stay_in_the_jvm(spark, sf_tiny, capsys, job):
    text = plan_text(job(spark, sf_tiny), capsys)
    assert not any(op in text for op in PYTHON_EVAL), text
    assert not any(op in text for op in ALL_PAIRS), text


def test_customer_choice_is_an_aggregate_not_a_window(spark, sf_tiny, capsys):
    text = plan_text(banking.latest_customer_rows(read_table(spark, sf_tiny, "bank_txn_raw")), capsys)
    assert "Window" not in text
    assert "partial_max" in text


def test_customers_and_rows_without_an_id_come_from_one_scan(spark, tmp_path, capsys):
    # Made-up transaction rows for the test.
    row = lambda transaction, customer, city: (transaction, customer, "1/1/80", "M", city, "10.0", "2/1/25", "93015", "5.0")
    rows = [row("T1", "C1", "PUNE"), row("T2", "C1", "GOA"), row("T3", None, "GOA"), row("T3", None, "GOA"), row(None, None, None)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in banking.RAW_TRANSACTION_COLUMNS)).write.parquet(f"{tmp_path}/raw")
    built = banking.customer_candidates(spark.read.parquet(f"{tmp_path}/raw"))
    found = sorted((str(r["customer_id"]), str(r["location"]), r["_rows"]) for r in built.collect())
    assert found == [("C1", "GOA", 2), ("None", "GOA", 1), ("None", "GOA", 1), ("None", "None", 1)]
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text(built, capsys), re.M)) == 1


def test_mapping_adds_no_shuffle(spark, sf_tiny, capsys):
    raw = read_table(spark, sf_tiny, "bank_txn_raw")
    for df in (banking.map_transactions(raw), banking.map_customer_attributes(raw),
               banking.map_campaign(read_table(spark, sf_tiny, "campaign_deposit_src"))):
        text = plan_text(df, capsys)
        assert "Exchange" not in text
        assert "* Project" in text  # the star marks a whole-stage code generation span


def test_change_filter_reaches_the_scan(spark, sf_tiny, capsys):
    changes = read_table(spark, sf_tiny, "campaign_deposit_changes")
    text = plan_text(incremental.latest_changes(changes, dt.datetime(2025, 4, 1)), capsys)
    assert "GreaterThanOrEqual(updated_at" in text


def test_scans_read_only_needed_columns(spark, sf_tiny, capsys):
    text = plan_text(conversions.cast_amounts(spark, sf_tiny), capsys)
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema == ["ReadSchema: struct<cust_account_balance:string,transaction_amount_inr:string>"]


def raw_rows(spark, n):
    return spark.range(n).select(*[F.col("id").cast("string").alias(c) for c in banking.RAW_TRANSACTION_COLUMNS])


def test_copies_and_repeated_ids_need_one_shuffle(spark, capsys):
    versions = banking.transaction_versions(raw_rows(spark, 100))
    text = plan_text(classify(versions, replace(TRANSACTIONS, foreign_keys=())), capsys)
    assert len(re.findall(r"^\([0-9]+\) Exchange", text, re.MULTILINE)) == 1, text


def test_few_set_aside_customers_are_found_without_shuffling_raw_rows(spark, capsys):
    raw = raw_rows(spark, 20_000)
    aside = raw.select("customer_id", F.lit("length").alias("_rule")).where("customer_id = '3'")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        found = quarantine._latest_rows_of(quarantine._with_source(raw), aside)
        assert "SortMergeJoin" not in plan_text(found, capsys)
        assert [r["row_key"] for r in found.collect()] == ["3"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def steps(text: str) -> list[str]:
    """Names of the plan's operators, the first to run first."""
    return re.findall(r"^\([0-9]+\) (\w+)", text, re.MULTILINE)


def write_raw_rows(spark, folder) -> str:
    raw_rows(spark, 100).withColumn("source_file", F.lit("a.csv")).write.parquet(f"{folder}/bank_txn_raw.parquet")
    return str(folder)


def test_id_conflicts_hold_no_rows_before_the_only_shuffle(spark, tmp_path, capsys):
    found = steps(plan_text(checks.transaction_id_conflicts(spark, write_raw_rows(spark, tmp_path)), capsys))
    assert found.count("Exchange") == 1, found
    assert not any("Aggregate" in s or s == "Sort" for s in found[:found.index("Exchange")]), found


def test_attribute_conflicts_split_rows_by_attribute_only_once_they_are_distinct(spark, tmp_path, capsys):
    found = steps(plan_text(checks.customer_attribute_conflicts(spark, write_raw_rows(spark, tmp_path)), capsys))
    assert found.index("Exchange") < found.index("Generate"), found


def test_a_load_keeps_no_copy_of_the_raw_rows(spark, tmp_path, monkeypatch):
    raw = raw_rows(spark, 100)
    kept = []
    persist = type(raw).persist
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    staged = stage_tables(spark, Sources(transactions_raw=raw), ["customers", "transactions"], str(tmp_path))
    assert staged["transactions"].count() == 100
    assert kept == []
