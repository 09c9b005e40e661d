"""Class probabilities of new scans, matched to how often held-out scans are right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.operators.isotonic import isotonic_steps, probabilities_column
from vecpipe.plans.standard import STANDARD_RECIPE, clean_split, fit_standard


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(example_id, probabilities) of new scans, one probability per class.

    A class's score becomes the share of held-out scans with about that score that are of the
    class, by isotonic regression; the shares of a scan are scaled to sum to 1. Fails without
    held-out scans.
    """
    model = fit_standard(spark, data_dir)
    test = clean_split(spark, data_dir, "test").select("label", model.scores_column("features").alias("scores"))
    judged = test.select("label", F.posexplode("scores").alias("k", "score"))
    steps = isotonic_steps(judged.select("k", "score", (F.col("label") == F.col("k") + 1).alias("hit")), STANDARD_RECIPE.num_classes)
    new = clean_split(spark, data_dir, "score").select("example_id", model.scores_column("features").alias("scores"))
    return new.select("example_id", probabilities_column("scores", steps).alias("probabilities"))
