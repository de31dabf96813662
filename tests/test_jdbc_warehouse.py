"""The JDBC warehouse issues the writes a load needs (checked with a stand-in writer;
no database is started)."""

import datetime as dt
import tempfile

from ledgerloom.jobs._io import all_sources
from ledgerloom.plans.load import METRICS_TABLE, run_load
from ledgerloom.plans.specs import BANKING_SPECS
from ledgerloom.sinks import jdbc_warehouse
from ledgerloom.sinks.jdbc_warehouse import JdbcWarehouse
from ledgerloom.sources.jdbc import JdbcSource


def test_load_writes_parents_first_with_truncate(spark, sf_tiny, monkeypatch):
    calls = []

    def fake_write(df, source, table, mode="append", truncate=False, cascade_truncate=False, **kw):
        rows = df.count()
        calls.append((table, mode, truncate, cascade_truncate, rows, df.columns))

    monkeypatch.setattr(jdbc_warehouse.parquet_warehouse, "write_jdbc", fake_write)
    # Made-up connection settings for the test; nothing connects to them.
    source = JdbcSource(url="jdbc:postgresql://warehouse.invalid/dw", user="loader")
    warehouse = JdbcWarehouse(spark, source, BANKING_SPECS, tempfile.mkdtemp(prefix="ledgerloom-jdbc-"))
    result = run_load(spark, all_sources(spark, sf_tiny), warehouse, dt.datetime(2025, 4, 1))
    order = [c[0] for c in calls]
    assert order.index("customers") < order.index("transactions")
    assert order.index("marital_status") < order.index("marketing_campaign_deposit")
    by_table = {c[0]: c for c in calls}
    assert by_table["customers"][1:4] == ("overwrite", True, True)
    assert by_table["transactions"][1:4] == ("overwrite", True, False)
    for m in result.metrics:
        assert by_table[m.table_name][4] == m.rows_loaded
        assert by_table[m.table_name][5] == [f.name for f in BANKING_SPECS[m.table_name].schema.fields]
    assert warehouse.read(METRICS_TABLE).count() == 5
