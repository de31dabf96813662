"""Scores of campaign contacts: how likely each is to take the deposit.

Every row is scored by a logistic regression fitted on the other folds, so no row
has a say in its own score.  Only what is known before the call is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY, LABEL = "loan_data_id", "subscribed_deposit"

# Known before the call; its duration is not.
CATEGORIES = (
    "job", "marital_id", "education_id", "default", "housing", "loan", "contact", "day", "month",
    "previous_campaign_outcome",
)
NUMBERS = ("age", "balance", "campaign", "days_since_last_campaign", "previous_campaign_contacts")


def contact_features(contacts: DataFrame) -> DataFrame:
    """Per row of the campaign table its key, its outcome as ``label`` and one hashed vector.

    A missing value is a category of its own.
    """
    text = lambda c: F.coalesce(F.lower(F.trim(F.col(f"`{c}`").cast("string"))), F.lit("missing"))
    small = lambda c: F.signum(c) * F.log1p(F.abs(F.col(c).cast("double")))
    columns = {f"_{c}": text(c) for c in CATEGORIES}
    columns |= {f"_{c}": F.coalesce(small(c), F.lit(0.0)) for c in NUMBERS}
    columns |= {f"_{c}_missing": F.col(c).isNull().cast("string") for c in NUMBERS}
    rows = contacts.select(KEY, F.col(LABEL).cast("double").alias("label"), *[v.alias(k) for k, v in columns.items()])
    hashed = FeatureHasher(inputCols=list(columns), outputCol="features", numFeatures=1 << 12).transform(rows)
    return hashed.select(KEY, "label", "features")


def cross_fitted_scores(features: DataFrame, model_dir: str, folds: int = 5, regularization: float = 2e-3) -> DataFrame:
    """``loan_data_id`` and ``score`` for every row of ``features`` (see ``contact_features``).

    A row's fold follows from its key.  Rows without a known outcome are scored, not
    learned from.  Where the other folds know one outcome only, or none, the score is
    their smoothed share.  ``features`` is read several times per fold, so pass a written table.
    The models are kept under ``model_dir`` and read back from there, as a freshly fitted
    one holds on to its session and cannot be sent to tasks.
    """
    rows = features.withColumn("fold", F.pmod(F.xxhash64(KEY), F.lit(folds)).cast("int"))
    known = rows.where("label is not null")
    taken = {r["fold"]: (r["yes"], r["n"]) for r in known.groupBy("fold").agg(F.sum("label").alias("yes"), F.count("*").alias("n")).collect()}
    learner = LogisticRegression(regParam=regularization, elasticNetParam=1.0, maxIter=50)
    scored = []
    for fold in range(folds):
        yes, n = (sum(t[i] for f, t in taken.items() if f != fold) for i in (0, 1))
        own = rows.where(F.col("fold") == fold)
        if 0 < yes < n:
            path = f"{model_dir}/without-fold-{fold}"
            learner.fit(known.where(F.col("fold") != fold)).save(path)
            own = LogisticRegressionModel.load(path).transform(own)
            score = vector_to_array("probability")[1]
        else:
            score = F.lit((yes + 1) / (n + 2))
        scored.append(own.select(KEY, score.alias("score")))
    return reduce(DataFrame.union, scored)
