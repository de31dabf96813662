"""Corrections of transactions against a plain version, and their effect on the warehouse."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs._io import all_sources, fresh_warehouse, raw_transactions
from ledgerloom.plans import banking
from ledgerloom.plans.corrections import append_corrections
from ledgerloom.plans.load import run_load
from ledgerloom.settings import DEFAULT_LOAD_TS

COLUMNS = ("transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount")


def by_brute_force(raw, customers):
    files = {}
    for r in banking.map_transactions(raw, keep=("source_file",)).where("transaction_id is not null").collect():
        version = tuple(str(r[c]) for c in COLUMNS)
        files.setdefault(r["transaction_id"], {}).setdefault(version, set()).add(r["source_file"])
    out = {}
    for transaction, versions in files.items():
        last = max(f for own in versions.values() for f in own)
        latest = [v for v, own in versions.items() if last in own]
        if len(versions) > 1 and len(latest) == 1 and (latest[0][1] == "None" or latest[0][1] in customers):
            out[transaction] = (*latest[0], len(versions), last)
    return out


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_latest_versions_are_appended_once(spark, request, folder):
    source = request.getfixturevalue(folder)
    warehouse, run_dir = fresh_warehouse(spark, "test_corrections")
    run_load(spark, all_sources(spark, source), warehouse, DEFAULT_LOAD_TS, ["transactions"], run_dir=run_dir)
    raw = raw_transactions(spark, source)
    loaded = warehouse.read("transactions").count()
    files = set(warehouse.read("transactions").inputFiles())
    aside = warehouse.read("quarantine").where("table_name = 'transactions'").count()
    customers = {r[0] for r in warehouse.read("customers").select("customer_id").collect()}
    expected = by_brute_force(raw, customers)

    found = append_corrections(warehouse, raw, DEFAULT_LOAD_TS).collect()
    assert {r["transaction_id"]: (*(str(r[c]) for c in COLUMNS), r["versions"], r["source_file"]) for r in found} == expected
    assert len(found) == len(expected) > 0

    table = warehouse.read("transactions")
    assert table.count() == loaded + len(found) == table.select("transaction_id").distinct().count()
    assert files <= set(table.inputFiles())  # only added to
    rest = warehouse.read("quarantine").where("table_name = 'transactions'")
    left = rest.count()
    assert 0 < left < aside
    assert rest.where(F.col("row_key").isin(list(expected)) & (F.col("rule") == "repeated_key")).count() == 0

    assert append_corrections(warehouse, raw, DEFAULT_LOAD_TS).count() == 0
    assert warehouse.read("transactions").count() == loaded + len(found)
    assert warehouse.read("quarantine").where("table_name = 'transactions'").count() == left
