"""Customer segments and lead scores: quality on all rows, and what may not sway them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import customers, reports
from ledgerloom.jobs._io import built_table
from ledgerloom.operators.clustering import kmeans
from ledgerloom.plans.lead_scoring import contact_features, cross_fitted_scores
from ledgerloom.settings import new_run_dir


def lloyd(points, k, rng, steps=100):
    means = points[rng.choice(len(points), k, replace=False)]
    for _ in range(steps):
        own = ((points[:, None] - means[None]) ** 2).sum(2).argmin(1)
        means = np.array([points[own == i].mean(0) if (own == i).any() else means[i] for i in range(k)])
    return ((points - means[own]) ** 2).sum()


def test_segments_are_as_tight_as_the_best_of_twenty_starts(spark, sf_small):
    rows = customers.customer_segments(spark, sf_small).collect()
    raw = np.array([[r["recency_days"], r["transactions"], r["total_amount"]] for r in rows], float)
    points = np.sign(raw) * np.log1p(np.abs(raw))
    points = (points - points.mean(0)) / points.std(0)
    own = np.array([r["segment"] for r in rows])
    means = np.array([points[own == i].mean(0) for i in range(5)])
    distances = ((points[:, None] - means[None]) ** 2).sum(2)
    assert set(own) == set(range(5))
    assert (distances.argmin(1) != own).mean() <= 0.01
    rng = np.random.default_rng(1)
    best = min(lloyd(points, 5, rng) for _ in range(20))
    assert distances[np.arange(len(own)), own].sum() <= 1.2 * best


def test_few_different_customers_and_none(spark):
    rows = spark.createDataFrame([(f"c{i}", float(i % 3), 1.0) for i in range(12)], "customer_id string, x double, y double")
    assert kmeans(rows, ["x", "y"], 5).select("segment").distinct().count() == 3
    assert kmeans(rows, ["x", "y"], 3).groupBy("segment").agg(F.count_distinct("x").alias("n")).where("n > 1").count() == 0
    assert kmeans(rows.limit(0), ["x", "y"], 3).count() == 0


@pytest.fixture(scope="module")
def contacts(spark, sf_small):
    return built_table(spark, sf_small, "marketing_campaign_deposit", "test_lead_scoring").cache()


def test_scores_are_calibrated_and_no_worse_than_the_last_outcome_alone(spark, sf_small, contacts):
    scores = {r["loan_data_id"]: r["score"] for r in reports.campaign_lead_scoring(spark, sf_small).collect()}
    rows = contacts.collect()
    assert scores.keys() == {r["loan_data_id"] for r in rows} and all(0 <= s <= 1 for s in scores.values())
    known = [r for r in rows if r["subscribed_deposit"] is not None]
    groups = {}
    for r in known:
        groups.setdefault(r["previous_campaign_outcome"], []).append(r["subscribed_deposit"])
    loss = lambda p, yes: -math.log(max(1e-12, p if yes else 1 - p))
    share = lambda values: sum(values) / len(values)
    own = share([loss(scores[r["loan_data_id"]], r["subscribed_deposit"]) for r in known])
    by_outcome = share([loss(share(groups[r["previous_campaign_outcome"]]), r["subscribed_deposit"]) for r in known])
    assert own <= 1.1 * by_outcome
    assert abs(share([scores[r["loan_data_id"]] for r in known]) - share([r["subscribed_deposit"] for r in known])) <= 0.02


def test_neither_the_call_nor_the_own_outcome_sways_a_score(spark, contacts):
    """Durations are replaced and one fold's outcomes are turned around, made up for the test."""
    path = new_run_dir(spark, "test_lead_scoring")
    own = F.pmod(F.xxhash64("loan_data_id"), F.lit(5)) == 2
    turned = contacts.withColumns({
        "duration": F.lit(9), "duration_in_year": F.lit(None).cast("int"),
        "subscribed_deposit": F.when(own, ~F.col("subscribed_deposit")).otherwise(F.col("subscribed_deposit")),
    })
    scores = []
    for name, table in (("as-is", contacts), ("turned", turned)):
        contact_features(table).write.parquet(f"{path}/{name}")
        features = spark.read.parquet(f"{path}/{name}")
        scores.append({r[0]: r[1] for r in cross_fitted_scores(features, f"{path}/{name}-models").where(own).collect()})
    assert scores[0].keys() == scores[1].keys() and all(abs(scores[0][k] - scores[1][k]) < 1e-3 for k in scores[0])


def test_without_known_outcomes_every_row_still_has_a_score(spark, contacts):
    unknown = contacts.limit(20).withColumn("subscribed_deposit", F.lit(None).cast("boolean"))
    found = cross_fitted_scores(contact_features(unknown), new_run_dir(spark, "test_lead_scoring")).collect()
    assert len(found) == 20 and {r["score"] for r in found} == {0.5}
