"""Jobs whose result is not one exact table: checked against brute-force numbers."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import conversions, loads, profiles
from ledgerloom.jobs.duckdb_sql import to_double
from ledgerloom.operators import constraints
from ledgerloom.operators.mapping import MappingRules, apply_mapping
from ledgerloom.operators.profiling import missing_value_report


def raw_path(sf):
    return os.path.join(sf, "bank_txn_raw.parquet")


def test_approx_distinct_within_five_percent_and_repeatable(spark, sf_small):
    first = {r["column_name"]: r["distinct_estimate"] for r in profiles.approx_distinct_profile(spark, sf_small).collect()}
    second = {r["column_name"]: r["distinct_estimate"] for r in profiles.approx_distinct_profile(spark, sf_small).collect()}
    assert first == second
    cols = list(first)
    exact = duckdb.sql(
        "SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols) + f" FROM read_parquet('{raw_path(sf_small)}')"
    ).fetchall()[0]
    for c, n in zip(cols, exact):
        assert abs(first[c] - n) <= 0.05 * n, (c, first[c], n)


def test_approx_percentiles_rank_error(spark, sf_small):
    got = profiles.approx_amount_percentiles(spark, sf_small).collect()
    assert len(got) == 10
    for column, source in (("transaction_amount", "transaction_amount_inr"), ("account_balance", "cust_account_balance")):
        values = sorted(
            v for (v,) in duckdb.sql(f"SELECT {to_double(source)} FROM read_parquet('{raw_path(sf_small)}')").fetchall()
            if v is not None and not math.isnan(v)
        )
        n = len(values)
        for r in (r for r in got if r["column_name"] == column):
            target = math.ceil(r["p"] * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
            assert ranks, (column, r)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (column, r["p"])


def test_table_shape(spark, sf_small):
    rows = {(r["table_name"], r["column_name"]): r for r in profiles.table_shape(spark, sf_small).collect()}
    assert rows[("bank_txn_raw", "transaction_amount_inr")]["data_type"] == "string"
    assert rows[("campaign_deposit_src", "loan_data_id")]["data_type"] == "bigint"
    assert rows[("campaign_deposit_src", "age")]["data_type"] == "int"
    assert rows[("campaign_deposit_src", "default")]["data_type"] == "boolean"
    assert rows[("campaign_deposit_src", "created_at")]["data_type"] == "timestamp_ntz"
    assert rows[("bank_txn_lines", "line_number")]["position"] == 2
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{raw_path(sf_small)}')").fetchall()[0][0]
    assert rows[("bank_txn_raw", "source_file")]["row_count"] == n


def test_load_run_metrics_statuses(spark, sf_tiny):
    rows = loads.load_run_metrics(spark, sf_tiny).collect()
    assert {r["table_name"] for r in rows} == {
        "education_status", "marital_status", "customers", "transactions", "marketing_campaign_deposit"}
    for r in rows:
        assert r["status"] == "loaded" and r["error"] is None
        assert r["rows_extracted"] == r["rows_loaded"] + r["rows_rejected"] + r["duplicates_removed"]


def test_reload_with_cascade(spark, sf_tiny):
    customers = loads.customers_load(spark, sf_tiny).count()
    transactions = loads.transactions_load(spark, sf_tiny).count()
    with_cascade = {r["table_name"]: r["row_count"] for r in loads.reload_with_cascade(spark, sf_tiny).collect()}
    assert with_cascade == {"customers": customers, "transactions": 0}
    refused = {r["table_name"]: r["row_count"] for r in loads.reload_with_cascade(spark, sf_tiny, cascade=False).collect()}
    assert refused == {"customers": customers, "transactions": transactions}


def test_duration_floor_and_audit_options(spark, sf_tiny):
    floor = {r["duration"]: r["duration_in_year"] for r in conversions.duration_in_years(spark, sf_tiny, rounding="floor").collect()}
    assert all(v == (d // 365 if d is not None else None) for d, v in floor.items())
    ts = dt.datetime(2030, 1, 1)
    kept = conversions.stamp_audit_columns(spark, sf_tiny, load_ts=ts, keep_source_audit=True)
    src = duckdb.sql(
        f"SELECT CAST(loan_data_id AS BIGINT), coalesce(created_at, TIMESTAMP '2030-01-01'), "
        f"coalesce(updated_at, TIMESTAMP '2030-01-01') FROM read_parquet('{os.path.join(sf_tiny, 'campaign_deposit_src.parquet')}')"
    ).fetchall()
    assert sorted(map(tuple, kept.collect())) == sorted(src)


def test_preview_is_repeatable_and_bounded(spark, sf_tiny):
    a = [tuple(r) for r in profiles.table_preview(spark, sf_tiny, n=7).collect()]
    b = [tuple(r) for r in profiles.table_preview(spark, sf_tiny, n=7).collect()]
    assert a == b and len(a) == 7
    everything = profiles.table_preview(spark, sf_tiny, n=10_000_000).count()
    assert everything == duckdb.sql(f"SELECT count(*) FROM read_parquet('{raw_path(sf_tiny)}')").fetchall()[0][0]


def test_apply_mapping_order(spark):
    df = spark.createDataFrame([("3", " x ", "zz")], "a string, b string, c string")
    rules = MappingRules(
        renames={"a": "n", "b": "s"},
        derived={"n2": lambda: F.col("n").cast("int") * 2},
        conversions={"n": "int"},
        columns=["n", "n2", "s"],
        clean={"s": F.trim},
    )
    out = apply_mapping(df, rules)
    assert out.columns == ["n", "n2", "s"]
    assert tuple(out.first()) == (3, 6, "x")
    with pytest.raises(ValueError):
        apply_mapping(df, MappingRules(columns=["missing"]))


def test_missing_value_report_and_range(spark):
    df = spark.createDataFrame(
        [("c1", None, 1.0), ("c2", "", None), ("c3", None, None), ("c4", "x", float("nan"))],
        "id string, loc string, bal double")
    got = {r["id"]: r["missing_fields"] for r in missing_value_report(df, ["id"], ["loc", "bal"]).collect()}
    assert got == {"c1": ["loc"], "c2": ["bal"], "c3": ["loc", "bal"]}
    texts = spark.createDataFrame([("-1",), ("nan",), ("$5",), ("0",), ("inf",), ("-inf",), (None,), ("",)], "t string")
    problems = {r["t"]: r["problem"] for r in constraints.check_range(texts, "t", lo=0).collect()}
    assert problems == {"-1": "negative", "nan": "nan", "$5": "unparseable", "-inf": "negative", "": "unparseable"}
