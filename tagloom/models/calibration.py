"""Calibrate scores to probabilities with isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagloom.scratch import materialize


def calibrate(score_counts: DataFrame) -> DataFrame:
    """Add an isotonic least-squares ``probability`` column to ``verdicts.labelled_score_counts``.

    Fitting each score's malicious rate, weighted by its IP count, is equivalent to fitting on one
    row per IP.
    """
    training_df = materialize(score_counts).withColumns(
        {
            "features": col("score").cast("double"),
            "label": col("n_malicious") / col("n_ips"),
        }
    )
    model = IsotonicRegression(weightCol="n_ips", predictionCol="probability").fit(
        training_df
    )
    return model.transform(training_df).drop("features", "label")
