"""Predict the risk that a charge never syncs to the ledger, given its warehouse, type and hour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck.operators.joins import union_by_name
from ledgercheck.operators.sync import DIMENSION_COLUMNS
from ledgercheck.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 14


def train(outcomes: DataFrame, l2_penalty: float = 5.0) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of ``get_sync_outcomes``.

    Documents with the same features and outcome are pre-aggregated into one weighted row, so the
    history is scanned once and iteration cost does not grow with it. ``l2_penalty`` is the
    precision of each coefficient's prior: it shrinks rare feature values towards the overall rate
    and has less effect as the data grows.
    """
    # A pseudocount of 0.5 per class keeps the fit defined when the history has only one class.
    prior = outcomes.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("missing"), F.lit(0.5).alias("count")
    )
    outcome_counts = materialize(
        union_by_name(outcomes.groupBy(*DIMENSION_COLUMNS, "missing").count(), prior)
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=l2_penalty / outcome_counts.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return regression.fit(
        _hash_features(outcome_counts).withColumn(
            "label", F.col("missing").cast("double")
        )
    )


def score(model: LogisticRegressionModel, documents: DataFrame) -> DataFrame:
    """Add ``risk`` to rows with the feature columns, treating null or unseen values as average."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_hash_features(documents)).select(
        *documents.columns, risk.alias("risk")
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(DIMENSION_COLUMNS),
        categoricalCols=list(DIMENSION_COLUMNS),
        outputCol="features",
    )
    return hasher.transform(df)
