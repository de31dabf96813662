"""Row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = (
    "bank_txn_raw",
    "bank_txn_lines",
    "campaign_deposit_src",
    "campaign_deposit_changes",
    "marital_status_src",
    "education_status_src",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(source_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    got = normalized(got_rows)
    exp = normalized(expected)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
