"""The merged campaign table against the source, compared record by record in plain Python."""

import pytest

from ledgerloom.jobs import incremental, loads
from ledgerloom.jobs._io import campaign_changes, campaign_source
from ledgerloom.operators.compare import compare_by_key
from ledgerloom.plans import banking
from ledgerloom.plans.specs import MARKETING_CAMPAIGN_DEPOSIT as SPEC

COLUMNS = [c for c in SPEC.column_names if c != "loan_data_id"]


def expected(spark, source):
    warehouse = {r["loan_data_id"]: r for r in incremental.campaign_upsert_merge(spark, source).collect()}
    every = campaign_source(spark, source).unionByName(campaign_changes(spark, source)).coalesce(1)
    versions = {}
    for raw, row in zip(every.collect(), banking.map_campaign(every).collect(), strict=True):
        versions.setdefault(raw["loan_data_id"], {}).setdefault(raw["updated_at"], {})[str(raw)] = row
    lookups = [
        (key, {r[key] for r in load(spark, source).collect()})
        for key, load in (("marital_id", loads.marital_status_load), ("education_id", loads.education_status_load))
    ]
    out = {}
    for record in (versions.keys() | warehouse.keys()) - {None}:
        clear = {t: v for t, v in versions.get(record, {}).items() if len(v) == 1}
        if not clear:
            if record in warehouse:
                out[record] = ("ambiguous", None, None)
            continue
        newest = max(clear, key=lambda t: (t is not None, t))
        row = next(iter(clear[newest].values()))
        broken = any(len((row[c] or "").rstrip(" ")) > n for c, n in SPEC.max_lengths.items())
        broken |= any(row[key] is not None and row[key] not in ids for key, ids in lookups)
        if record not in warehouse:
            out[record] = ("missing", None, broken)
        elif differing := [c for c in COLUMNS if row[c] != warehouse[record][c]]:
            out[record] = ("different", differing, broken)
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_mismatches_equal_plain_comparison(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = incremental.campaign_source_reconciliation(spark, source).collect()
    assert {r["loan_data_id"]: (r["problem"], r["differing_columns"], r["breaks_rules"]) for r in found} == expected(spark, source)
    assert len(found) == len({r["loan_data_id"] for r in found})


def test_nulls_match_and_missing_rows_are_told_apart(spark):
    left = spark.createDataFrame([(1, None, "a"), (2, 5, "b"), (3, 1, "c"), (5, None, None)], "k int, x int, y string")
    right = spark.createDataFrame([(1, None, "a"), (2, None, "B"), (4, 1, "c"), (5, None, None)], "k int, x int, y string")
    found = {r["k"]: (r["problem"], r["differing_columns"]) for r in compare_by_key(left, right, "k", ["x", "y"]).collect()}
    assert found == {2: ("different", ["x", "y"]), 3: ("only_left", None), 4: ("only_right", None)}
