"""Daily incremental loads against a full load and a brute-force run-by-run simulation."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs._io import fresh_warehouse
from ledgerloom.jobs.duckdb_sql import CUSTOMERS_KEPT, CUSTOMERS_LOAD_SQL, TRANSACTIONS_LOAD_SQL, TXN_VERSIONS
from ledgerloom.plans import banking, daily
from ledgerloom.plans.load import Sources, run_load
from ledgerloom.sources.tables import read_table
from tests.compare import normalized

TS = dt.datetime(2025, 4, 1)
DAY = "TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"


def duck(raw_path, where, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bank_txn_raw AS SELECT * FROM read_parquet('{raw_path}') WHERE {where}")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_runs_match_full_load_and_simulation(spark, scale):
    from tests.conftest import data_root

    sf = os.path.join(data_root(), scale)
    raw_path = os.path.join(sf, "bank_txn_raw.parquet")
    first = dt.date(2025, 3, 1)
    raw = read_table(spark, sf, "bank_txn_raw")
    day = F.regexp_extract("source_file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    before = raw.where(day < F.lit(first))
    warehouse, run_dir = fresh_warehouse(spark, "daily_test")
    run_load(spark, Sources(transactions_raw=before), warehouse, TS, ["customers", "transactions"], run_dir=run_dir)
    daily.record_customer_state(warehouse, before)
    runs = [(dt.date(2025, 3, 1), dt.date(2025, 3, 10)), (dt.date(2025, 3, 11), dt.date(2025, 12, 31))]
    for lo, hi in runs:
        daily.apply_day(spark, warehouse, raw.where(day.between(F.lit(lo), F.lit(hi))), TS)

    # Customers equal a full load over every row.
    full = duck(raw_path, "true", CUSTOMERS_LOAD_SQL)
    assert normalized(warehouse.read("customers").collect()) == normalized(full)

    # Transactions follow the run-by-run rules.
    loaded = {r[0]: r for r in duck(raw_path, f"{DAY} < DATE '{first}'", TRANSACTIONS_LOAD_SQL)}
    expected = list(loaded.values())
    for lo, hi in runs:
        window = f"{DAY} <= DATE '{hi}'"
        present = {r[0] for r in duck(raw_path, window, f"SELECT customer_id FROM ({CUSTOMERS_KEPT})")}
        versions = duck(raw_path, f"{DAY} BETWEEN DATE '{lo}' AND DATE '{hi}'", TXN_VERSIONS)
        counts = {}
        for v in versions:
            counts[v[0]] = counts.get(v[0], 0) + 1
        for v in versions:
            tid, cid = v[0], v[1]
            if tid is None or counts[tid] > 1 or tid in loaded or (cid is not None and cid not in present):
                continue
            row = (*v[:5], TS, TS)
            loaded[tid] = row
            expected.append(row)
    got = warehouse.read("transactions").collect()
    assert normalized(got) == normalized(expected)
    ids = [r["transaction_id"] for r in got]
    assert len(ids) == len(set(ids))


def test_each_run_reads_only_its_own_rows(spark, tmp_path, monkeypatch):
    from ledgerloom.jobs import loads

    def row(n, day):
        file = f"incoming/new_bank_transaction/dt={day}/part-00000.csv"
        return (f"T{n}", f"C{n % 2}", "1/2/90", "F", "DELHI", "10.0", "1/2/25", "93015", "5.0", file)

    days = ["2025-02-01", "2025-02-15", "2025-02-16", "2025-02-16", "2025-02-20"]
    columns = [*banking.RAW_TRANSACTION_COLUMNS, "source_file"]
    rows = spark.createDataFrame([row(n, d) for n, d in enumerate(days)], ", ".join(f"{c} string" for c in columns))
    rows.write.parquet(f"{tmp_path}/bank_txn_raw.parquet")
    source_files = set(read_table(spark, str(tmp_path), "bank_txn_raw").inputFiles())
    read = []
    apply_day = daily.apply_day

    def recorded(spark, warehouse, day_raw, load_ts):
        read.append((set(day_raw.inputFiles()), sorted(r[0] for r in day_raw.select("transaction_id").collect())))
        return apply_day(spark, warehouse, day_raw, load_ts)

    monkeypatch.setattr(daily, "apply_day", recorded)
    result = loads.daily_incremental_load(spark, str(tmp_path), TS, days_per_run=2).where("table_name = 'transactions'")
    assert sorted(map(tuple, result.collect())) == [
        (dt.date(2025, 2, 15), "transactions", 3, 3, 0), (dt.date(2025, 2, 20), "transactions", 1, 1, 0)]
    assert [ids for _, ids in read] == [["T1", "T2", "T3"], ["T4"]]
    assert all(files and not files & source_files for files, _ in read)
