"""Warehouse writes: reload, append, cascade, staged overwrite, fail mode and metrics."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.load import METRICS_TABLE, QUARANTINE_TABLE, Sources, ValidationFailed, run_load
from ledgerloom.plans.specs import BANKING_SPECS, load_order
from ledgerloom.sinks.warehouse import CascadeRefused, NoEarlierState, Warehouse
from ledgerloom.sources.tables import read_table

TS = dt.datetime(2025, 4, 1)


@pytest.fixture()
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-wh-")
    return Warehouse(spark, f"{root}/wh", BANKING_SPECS, f"{root}/staging")


def customers_frame(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, birth_date date, gender string, location string, account_balance double")


def test_load_order_is_parents_first():
    order = load_order(BANKING_SPECS)
    assert order.index("customers") < order.index("transactions")
    assert order.index("marital_status") < order.index("marketing_campaign_deposit")
    assert load_order(BANKING_SPECS, ["transactions"]) == ["customers", "transactions"]


def test_append_by_name_with_defaults(spark, warehouse):
    a = spark.createDataFrame([("t1", "c1", None, "10:00:00", 1.0)],
                              "transaction_id string, customer_id string, transaction_date date, transaction_time string, transaction_amount double")
    b = a.select(*reversed(a.columns)).withColumn("transaction_id", F.lit("t2"))
    warehouse.append("transactions", a, {"created_at": TS, "updated_at": TS})
    warehouse.append("transactions", b, {"created_at": TS, "updated_at": TS})
    out = warehouse.read("transactions")
    assert out.schema == BANKING_SPECS["transactions"].schema
    assert sorted(r["transaction_id"] for r in out.collect()) == ["t1", "t2"]
    assert {r["created_at"] for r in out.collect()} == {TS}


def test_reload_from_itself_is_staged_and_keeps_rows(spark, warehouse):
    warehouse.reload("customers", customers_frame(spark, [("c1", None, "Male", "X", 1.0)]),
                     defaults={"created_at": TS, "updated_at": TS})
    warehouse.reload("customers", warehouse.read("customers"))
    warehouse.reload("customers", warehouse.read("customers").where("customer_id = 'c1'"))
    rows = warehouse.read("customers").collect()
    assert [r["customer_id"] for r in rows] == ["c1"]
    assert warehouse.read("customers").schema == BANKING_SPECS["customers"].schema


def test_reload_cascade_refuses_then_empties_children(spark, warehouse):
    cust = customers_frame(spark, [("c1", None, "Male", "X", 1.0)])
    warehouse.reload("customers", cust)
    txn = spark.createDataFrame([("t1", "c1")], "transaction_id string, customer_id string")
    warehouse.reload("transactions", txn)
    with pytest.raises(CascadeRefused):
        warehouse.reload_cascade("customers", cust)
    assert warehouse.read("transactions").count() == 1
    emptied = warehouse.reload_cascade("customers", cust, cascade=True)
    assert emptied == ["transactions"]
    assert warehouse.read("transactions").count() == 0
    assert warehouse.read("customers").count() == 1


def test_delete_cascade(spark, warehouse):
    warehouse.reload("customers", customers_frame(spark, [
        ("c1", dt.date(1880, 1, 1), "Male", "X", 1.0), ("c2", dt.date(1990, 1, 1), "Female", "Y", 2.0)]))
    warehouse.reload("transactions", spark.createDataFrame(
        [("t1", "c1"), ("t2", "c2"), ("t3", "c1")], "transaction_id string, customer_id string"))
    doomed = warehouse.read("customers").where(F.col("birth_date") < F.lit(dt.date(1900, 1, 1)))
    deleted = warehouse.delete_cascade("customers", doomed)
    assert sorted(r["transaction_id"] for r in deleted["transactions"].collect()) == ["t1", "t3"]
    assert [r["transaction_id"] for r in warehouse.read("transactions").collect()] == ["t2"]
    assert [r["customer_id"] for r in warehouse.read("customers").collect()] == ["c2"]


def test_fail_mode_stops_before_any_write_and_keeps_metrics(spark, warehouse, sf_tiny):
    sources = Sources(
        marital_status=read_table(spark, sf_tiny, "marital_status_src"),
        education_status=read_table(spark, sf_tiny, "education_status_src"),
        campaign=read_table(spark, sf_tiny, "campaign_deposit_src"),
    )
    with pytest.raises(ValidationFailed):
        run_load(spark, sources, warehouse, TS, ["marketing_campaign_deposit"], mode="fail")
    assert not warehouse.exists("marketing_campaign_deposit")
    assert not warehouse.exists("marital_status")
    metrics = {r["table_name"]: r for r in warehouse.read(METRICS_TABLE).collect()}
    assert any(m["status"] == "failed" and m["error"] for m in metrics.values())
    assert all(m["rows_loaded"] == 0 for m in metrics.values())
    assert warehouse.read(QUARANTINE_TABLE).count() > 0


def test_full_load_counts_add_up_and_rerun_is_identical(spark, warehouse, sf_tiny):
    from ledgerloom.jobs._io import all_sources

    result = run_load(spark, all_sources(spark, sf_tiny), warehouse, TS)
    for m in result.metrics:
        assert m.status == "loaded"
        assert m.rows_extracted == m.rows_loaded + m.rows_rejected + m.duplicates_removed
        assert warehouse.read(m.table_name).count() == m.rows_loaded
    first = {t: sorted(map(repr, warehouse.read(t).collect())) for t in BANKING_SPECS}
    run_load(spark, all_sources(spark, sf_tiny), warehouse, TS)
    second = {t: sorted(map(repr, warehouse.read(t).collect())) for t in BANKING_SPECS}
    assert first == second
    keys = warehouse.read("transactions").groupBy("transaction_id").count().where("count > 1").count()
    assert keys == 0
    orphans = warehouse.read("transactions").join(warehouse.read("customers"), "customer_id", "left_anti")
    assert orphans.where(F.col("customer_id").isNotNull()).count() == 0


def test_failure_is_reported_on_the_failing_table(spark, warehouse, sf_tiny):
    from ledgerloom.plans.load import TableStepFailed

    sources = Sources(
        transactions_raw=read_table(spark, sf_tiny, "bank_txn_raw").drop("customer_id"),
        marital_status=read_table(spark, sf_tiny, "marital_status_src"),
        education_status=read_table(spark, sf_tiny, "education_status_src"),
        campaign=read_table(spark, sf_tiny, "campaign_deposit_src"),
    )
    with pytest.raises(TableStepFailed):
        run_load(spark, sources, warehouse, TS)
    metrics = {r["table_name"]: r for r in warehouse.read(METRICS_TABLE).collect()}
    assert metrics["customers"]["status"] == "failed" and "customer_id" in metrics["customers"]["error"]
    assert metrics["education_status"]["status"] == "skipped"
    assert metrics["transactions"]["status"] == "skipped"
    assert all(m["rows_loaded"] == 0 for m in metrics.values())
    assert not warehouse.exists("education_status")


def full_sources(spark, source_dir, **changed):
    names = {"transactions_raw": "bank_txn_raw", "campaign": "campaign_deposit_src"}
    names |= {"marital_status": "marital_status_src", "education_status": "education_status_src"}
    return Sources(**{k: read_table(spark, source_dir, v) for k, v in names.items()} | changed)


def contents(warehouse):
    return {t: sorted(map(str, warehouse.read(t).drop("created_at", "updated_at").collect())) for t in BANKING_SPECS}


def test_load_that_fails_midway_leaves_every_table_as_it_was(spark, warehouse, sf_tiny, monkeypatch):
    half = read_table(spark, sf_tiny, "bank_txn_raw").where("source_file < 'incoming/new_bank_transaction/dt=2025-02-15'")
    run_load(spark, full_sources(spark, sf_tiny, transactions_raw=half), warehouse, TS)
    before, held = contents(warehouse), warehouse.read("customers")
    write = Warehouse._write

    def failing(self, table, *args):
        if table == "marketing_campaign_deposit":
            raise OSError("disk is full")  # made up for the test
        return write(self, table, *args)

    monkeypatch.setattr(Warehouse, "_write", failing)
    with pytest.raises(OSError):
        run_load(spark, full_sources(spark, sf_tiny), warehouse, TS)
    assert contents(warehouse) == before == contents(Warehouse(spark, warehouse.root, BANKING_SPECS))
    monkeypatch.undo()

    run_load(spark, full_sources(spark, sf_tiny), warehouse, TS)
    assert contents(warehouse) != before
    assert held.count() == len(before["customers"])  # a reader of the old version goes on
    warehouse.roll_back()
    assert contents(warehouse) == before == contents(Warehouse(spark, warehouse.root, BANKING_SPECS))


def test_rollback_goes_back_change_by_change_and_then_refuses(spark, warehouse):
    with pytest.raises(NoEarlierState):
        warehouse.roll_back()
    for name in ("c1", "c2", "c3"):
        warehouse.append("customers", customers_frame(spark, [(name, None, "Male", "X", 1.0)]))
    for left in (2, 1):
        warehouse.roll_back()
        assert warehouse.read("customers").count() == left
    with pytest.raises(NoEarlierState):
        warehouse.roll_back()
    assert warehouse.read("customers").count() == 1


def test_append_keeps_the_rows_of_a_plain_folder(spark, warehouse):
    old = warehouse.conform("customers", customers_frame(spark, [("c1", None, "Male", "X", 1.0)]))
    old.write.parquet(warehouse.path("customers"))
    warehouse.append("customers", customers_frame(spark, [("c2", None, "Male", "X", 1.0)]))
    assert {r["customer_id"] for r in warehouse.read("customers").collect()} == {"c1", "c2"}
