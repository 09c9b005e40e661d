"""Fits for training sets with faults: wrong labels, and features that depend on each other."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vecpipe.operators.independent_features import independent_columns, solve_scaled
from vecpipe.operators.least_squares import weights_frame
from vecpipe.operators.robust_least_squares import fit_robust
from vecpipe.plans.random_fft import train_statistics
from vecpipe.plans.standard import STANDARD_RECIPE
from vecpipe.plans.tuning import stored_training_set


def robust_least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the standard recipe that wrongly labeled training scans bend less.

    Scans far from their target count in proportion to the distance, not to its square.
    Returns (feature_idx, class_label, weight).
    """
    return weights_frame(spark, fit_robust(stored_training_set(spark, data_dir), STANDARD_RECIPE))


def fit_without_dependent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit of the standard recipe on those features that do not depend on earlier ones.

    Returns (feature_idx, kept, weights) for every feature, with weights of 0 for those left
    out. It works for any training set, also one on which the plain fit fails.
    """
    ata, atb, n = train_statistics(spark, data_dir)
    kept = independent_columns(ata, n)
    weights = np.zeros_like(atb)
    if kept.any():
        weights[kept] = solve_scaled(ata[np.ix_(kept, kept)], atb[kept])
    rows = [(i, bool(k), w.tolist()) for i, (k, w) in enumerate(zip(kept, weights, strict=True))]
    return spark.createDataFrame(rows, "feature_idx int, kept boolean, weights array<double>")
