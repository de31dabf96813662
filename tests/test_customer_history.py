"""Customer versions against the customers table rebuilt day by day."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import customers as jobs
from ledgerloom.jobs._io import raw_transactions
from ledgerloom.plans import banking
from ledgerloom.plans.history import customer_versions, customers_on

RAW = ", ".join(f"{c} string" for c in (*banking.RAW_TRANSACTION_COLUMNS, "source_file"))


def greater(value):
    """Sort key with NULL lowest and NaN highest."""
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def state_key(row):
    return tuple(greater(row[c]) for c in ("birth_date", "gender", "location", "account_balance"))


def versions_by_brute_force(raw):
    """For every customer and day the state of the last row up to that day; equal neighbours are one version."""
    mapped = banking.map_customer_attributes(banking.customer_choice_rows(raw), keep=banking.CUSTOMER_ORDER).collect()
    order = ("_order_date", "_order_time", "_order_id", "account_balance", "location", "gender", "birth_date")
    by_customer = {}
    for r in mapped:
        if r["customer_id"] is not None and r["_order_date"] is not None:
            by_customer.setdefault(r["customer_id"], []).append(r)
    out = set()
    for customer, rows in by_customer.items():
        found = []
        for day in sorted({r["_order_date"] for r in rows}):
            last = max((r for r in rows if r["_order_date"] <= day), key=lambda r: [greater(r[c]) for c in order])
            if not found or found[-1][1] != state_key(last):
                found.append((day, state_key(last)))
        ends = [f - dt.timedelta(days=1) for f, _ in found[1:]] + [None]
        out |= {(customer, start, end, state) for (start, state), end in zip(found, ends, strict=True)}
    return out


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_versions_equal_rebuilding_every_day(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = jobs.customer_change_history(spark, source).collect()
    versions = {(r["customer_id"], r["valid_from"], r["valid_to"], state_key(r)) for r in found}
    # The busiest account is left to the next test: rebuilding each of its days takes long.
    raw = raw_transactions(spark, source)
    busiest = raw.where("customer_id is not null").groupBy("customer_id").count().orderBy(F.desc("count")).first()[0]
    expected = versions_by_brute_force(raw.where(F.col("customer_id") != busiest))
    assert {v for v in versions if v[0] != busiest} == expected and len(found) == len(versions)


def test_a_day_looks_like_a_build_from_the_rows_up_to_it(spark, sf_tiny):
    raw = raw_transactions(spark, sf_tiny)
    versions = customer_versions(raw).cache()
    for day in (dt.date(2024, 12, 20), dt.date(2025, 1, 31), dt.date(2025, 3, 31)):
        before = raw.where(banking.transaction_columns()[2] <= F.lit(day))
        built = banking.customer_candidates(before).where("customer_id is not null").drop("_rows")
        then = customers_on(versions, day)
        assert then.count() == built.count() > 0
        assert {(r["customer_id"], state_key(r)) for r in then.collect()} == {(r["customer_id"], state_key(r)) for r in built.collect()}


def test_earlier_state_returns_as_a_new_version(spark):
    rows = [
        (f"T{i}", "C1", "1/1/80", "M", place, balance, day, "120000", "5", "f")
        for i, (place, balance, day) in enumerate(
            [("A", "nan", "1/1/25"), ("A", "nan", "3/1/25"), ("B", None, "5/1/25"), ("A", "nan", "9/1/25"), ("Z", "1", "31/2/25")]
        )
    ]
    found = customer_versions(spark.createDataFrame(rows, RAW)).orderBy("valid_from").collect()
    days = [(r["location"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found]
    assert days == [("A", 1, 4), ("B", 5, 8), ("A", 9, None)]


def test_no_rows_no_versions(spark):
    assert customer_versions(spark.createDataFrame([], RAW)).collect() == []
