"""Table operators on small hand-made frames, checked against brute-force Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import constraints, profiling
from ledgerloom.operators.dedup import count_copies, latest_per_key, latest_unambiguous_version
from ledgerloom.operators.mapping import (
    add_audit_columns,
    cast_columns,
    conform_schema,
    derive_if_present,
    rename_columns,
    select_columns,
)
from ledgerloom.plans.specs import MARKETING_CAMPAIGN_DEPOSIT


def test_rename_is_simultaneous_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "b", "b": "a", "zzz": "y"})
    assert out.columns == ["b", "a", "c"]
    assert out.first() == (1, 2, 3)


def test_select_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="nope"):
        select_columns(df, ["a", "nope"])
    assert select_columns(df, ["a"]).columns == ["a"]


def test_cast_columns_and_derive_if_present(spark):
    df = spark.createDataFrame([("12", "x"), ("bad", None)], "n string, s string")
    out = cast_columns(df, {"n": "int", "s": lambda c: F.upper(c)})
    assert [tuple(r) for r in out.collect()] == [(12, "X"), (None, None)]
    same = derive_if_present(df, "missing", "out", lambda c: c)
    assert same.columns == df.columns
    added = derive_if_present(df, "n", "n2", lambda c: F.length(c))
    assert added.columns == ["n", "s", "n2"]


def test_conform_schema_by_name_ignoring_case(spark):
    df = spark.createDataFrame([(1, "$5", "7", "x")], "LOAN_DATA_ID long, balance string, Age string, extra string")
    out = conform_schema(df, MARKETING_CAMPAIGN_DEPOSIT.data_schema)
    row = out.first().asDict()
    assert out.columns == MARKETING_CAMPAIGN_DEPOSIT.column_names
    assert row["loan_data_id"] == 1 and row["age"] == 7 and row["balance"] is None
    assert row["duration_in_year"] is None


def test_add_audit_columns(spark):
    ts = dt.datetime(2025, 4, 1)
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), None)], "k int, created_at timestamp_ntz, updated_at timestamp_ntz")
    default = add_audit_columns(df, ts).first()
    assert default["created_at"] == ts and default["updated_at"] == ts
    kept = add_audit_columns(df, ts, keep_source=True).first()
    assert kept["created_at"] == dt.datetime(2024, 1, 1) and kept["updated_at"] == ts


def _rows_with_hot_key(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 20)}")
        day = None if rnd.random() < 0.1 else dt.date(2025, 1, rnd.randint(1, 5))
        tm = None if rnd.random() < 0.1 else f"{rnd.randint(0, 2):02d}:00:00"
        rows.append((key, day, tm, f"t{rnd.randint(0, 50)}", rnd.choice(["a", "b", None])))
    return rows


def test_latest_per_key_matches_brute_force(spark):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "k string, d date, t string, id string, v string").repartition(7)
    got = latest_per_key(df, ["k"], [F.col("d"), F.col("t"), F.col("id")], ["d", "t", "id", "v"],
                         extra_aggs=[F.count(F.lit(1)).alias("n")])
    got = {r["k"]: (r["d"], r["t"], r["id"], r["v"], r["n"]) for r in got.collect()}

    def sort_key(r):
        # descending with NULLs last == ascending with NULLs first, then take the max
        return tuple((x is not None, x) for x in (r[1], r[2], r[3], r[1], r[4]))

    expected = {}
    for k, grp in itertools.groupby(sorted(rows, key=lambda r: str(r[0])), key=lambda r: r[0]):
        grp = list(grp)
        best = max(grp, key=sort_key)
        expected[k] = (best[1], best[2], best[3], best[4], len(grp))
    assert got == expected


def test_count_copies_treats_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), ("a", 1.0)], "s string, x double")
    got = {(r["s"], r["copies"]) for r in count_copies(df).collect()}
    assert got == {(None, 2), ("a", 1)}


def test_latest_unambiguous_version(spark):
    t1, t2, t3 = (dt.datetime(2025, 4, d) for d in (1, 2, 3))
    rows = [
        (1, t1, "a"), (1, t2, "b"), (1, t2, "b"),           # repeat counts once -> b
        (2, t1, "a"), (2, t3, "x"), (2, t3, "y"),           # newest ambiguous
        (3, t3, "z"),
    ]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v string")
    strict = {r["k"]: r["v"] for r in latest_unambiguous_version(df, "k", "ts", ["v"]).collect()}
    assert strict == {1: "b", 3: "z"}
    fallback = {r["k"]: r["v"] for r in latest_unambiguous_version(df, "k", "ts", ["v"], fall_back=True).collect()}
    assert fallback == {1: "b", 2: "a", 3: "z"}


def test_key_and_value_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (2, None), (3, None)], "k int, v string")
    pk = {(r["k"], r["row_count"]) for r in constraints.check_primary_key(df, ["k"]).collect()}
    assert pk == {(1, 2), (None, 1)}
    uq = {(r["v"], r["row_count"]) for r in constraints.check_unique(df, ["v"]).collect()}
    assert uq == {("a", 2)}
    parent = spark.createDataFrame([(1,)], "k int")
    orphans = {r["k"] for r in constraints.check_foreign_key(df, parent, ["k"]).collect()}
    assert orphans == {2, 3}
    dom = [r["v"] for r in constraints.check_domain(df, "v", ["a"]).collect()]
    assert dom == ["b"]


def test_check_length_ignores_trailing_spaces(spark):
    df = spark.createDataFrame([("k1", "abc   "), ("k2", "abcd"), ("k3", None), ("k4", "ééééé")], "id string, s string")
    got = {(r["id"], r["length"]) for r in constraints.check_length(df, {"s": 3}, keep=["id"]).collect()}
    assert got == {("k2", 4), ("k4", 5)}


def test_csv_header_parsing_and_check(spark):
    # Made-up header lines for the test.
    lines = spark.createDataFrame([
        ("a.csv", 1, 'x,"y ""q""",z'),
        ("a.csv", 2, "1,2,3"),
        ("b.csv", 1, 'z,x,"y ""q"""'),
        ("c.csv", 1, "x,,w"),
    ], "source_file string, line_number long, line string")
    fields = lines.where("line_number = 1").select("source_file", constraints.csv_fields(F.col("line")).alias("f"))
    parsed = {r["source_file"]: r["f"] for r in fields.collect()}
    assert parsed["a.csv"] == ["x", 'y "q"', "z"]
    assert parsed["c.csv"] == ["x", "", "w"]
    problems = {tuple(r) for r in constraints.check_header(lines, ["x", 'y "q"', "z"]).collect()}
    assert problems == {("c.csv", 'y "q"', "missing"), ("c.csv", "z", "missing"),
                        ("c.csv", "", "unexpected"), ("c.csv", "w", "unexpected")}


def test_profiles_on_odd_frame(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, ""), (float("inf"), "a")], "x double, s string")
    nulls = {r["column_name"]: (r["null_count"], r["row_count"]) for r in profiling.null_counts(df, "t").collect()}
    assert nulls == {"x": (1, 4), "s": (1, 4)}
    empty = profiling.null_counts(df.limit(0), "t").collect()
    assert {r["null_count"] for r in empty} == {0}
    stats = profiling.summary_stats(df, "t", ["x"]).first()
    assert stats["count"] == 1 and stats["mean"] == 1.0 and stats["stddev"] is None
    shape = [(r["position"], r["column_name"], r["data_type"], r["row_count"])
             for r in profiling.table_shape(df, "t").orderBy("position").collect()]
    assert shape == [(1, "x", "double", 4), (2, "s", "string", 4)]


def test_dedup_by_key_keeps_one_whole_row(spark):
    rows = [("a", dt.date(2025, 1, 2), 1), ("a", dt.date(2025, 1, 3), 2), ("a", None, 3),
            ("b", None, 4), ("b", None, 5), (None, dt.date(2025, 1, 1), 6)]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    from ledgerloom.operators.dedup import dedup_by_key

    got = {r["k"]: (r["d"], r["v"]) for r in dedup_by_key(df, ["k"], [F.col("d")]).collect()}
    assert got == {"a": (dt.date(2025, 1, 3), 2), "b": (None, 5), None: (dt.date(2025, 1, 1), 6)}
    assert dedup_by_key(df, ["k"], [F.col("d")]).columns == df.columns


def test_format_age_and_year_checks(spark):
    df = spark.createDataFrame(
        [("c1", "09:30:15", dt.date(1880, 1, 1)), ("c2", "25:61:99", dt.date(2010, 6, 1)),
         ("c3", None, None), ("c4", "9:30", dt.date(2026, 1, 1))],
        "id string, t string, b date")
    bad_times = sorted(r["id"] for r in constraints.check_format(df, "t", r"^\d{2}:\d{2}:\d{2}$").collect())
    assert bad_times == ["c4"]
    ages = {r["id"]: r["age"] for r in constraints.check_age(df, "b", dt.date(2025, 12, 31)).collect()}
    assert ages == {"c1": 145, "c2": 15, "c4": -1}
    late = [r["id"] for r in constraints.check_max_year(df, "b", 2025).collect()]
    assert late == ["c4"]


def test_csv_fields_split_like_the_csv_module(spark):
    import csv

    long = "x" * 10_000
    lines = [",a,b", "a,,b", "a,b,", ",,", "", '"",a', f'"{long}",b', f'a,"{long}"",{long}"', '"a,b","c ""d""",e', "a b , c"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", constraints.csv_fields(df["line"]).alias("f")).collect()}
    assert got == {i: next(csv.reader([line]), None) or [""] for i, line in enumerate(lines)}


def test_joins_follow_sizes_at_run_time(spark):
    from ledgerloom.operators.joins import join_small

    big, small = spark.range(100), spark.range(10)
    joined = join_small(big, small, on="id", how="left_semi")
    assert joined.count() == 10
    assert "ResolvedHint" not in joined._jdf.queryExecution().analyzed().toString()
