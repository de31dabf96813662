"""Comparison of the loaded campaign table with the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.compare import DIFFERENT, ONLY_LEFT, ONLY_RIGHT, compare_by_key
from ledgerloom.operators.dedup import latest_unambiguous_version
from ledgerloom.plans import banking
from ledgerloom.plans.incremental import KEY, TABLE, VERSION, classify_campaign
from ledgerloom.plans.specs import MARKETING_CAMPAIGN_DEPOSIT
from ledgerloom.plans.validation import RULE_COL
from ledgerloom.sinks.warehouse import Warehouse

# What a mismatch means when the source stands left and the warehouse right.
PROBLEMS = {ONLY_LEFT: "missing", ONLY_RIGHT: "ambiguous", DIFFERENT: "different"}


def newest_source_versions(versions: DataFrame) -> DataFrame:
    """Each record's newest version whose time no differing version shares, mapped to the warehouse columns.

    Rows without an id name no record and are left out.
    """
    payload = [c for c in versions.columns if c not in (KEY, VERSION)]
    newest = latest_unambiguous_version(versions.where(F.col(KEY).isNotNull()), KEY, VERSION, payload, fall_back=True)
    return banking.map_campaign(newest.select(*versions.columns))


def campaign_mismatches(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """One row per record on which the written campaign table and the source do not agree.

    ``versions`` holds every version of the source's records.  ``problem`` is ``missing``
    (the warehouse lacks it), ``ambiguous`` (only the warehouse has it, as the source has
    no clear version) or ``different``, with the ``differing_columns``.  ``breaks_rules``
    tells whether the table's rules would set the source's version aside.
    """
    source = newest_source_versions(versions)
    columns = [c for c in MARKETING_CAMPAIGN_DEPOSIT.column_names if c != KEY]
    found = compare_by_key(source, warehouse.read(TABLE), KEY, columns)
    in_question = source.join(found.where(F.col("problem") != ONLY_RIGHT).select(KEY), KEY, "left_semi")
    broken = classify_campaign(in_question, warehouse).where(F.col(RULE_COL).isNotNull()).select(KEY, F.lit(True).alias("broken"))
    problem = F.create_map(*[F.lit(x) for pair in PROBLEMS.items() for x in pair])[F.col("problem")]
    return found.join(broken, KEY, "left").select(
        KEY,
        problem.alias("problem"),
        "differing_columns",
        F.when(F.col("problem") != ONLY_RIGHT, F.coalesce("broken", F.lit(False))).alias("breaks_rules"),
    )
