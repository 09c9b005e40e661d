"""Jobs that choose scans for people to look at: uncertain predictions and doubtful labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecpipe.functions.vectors import argmax_class
from vecpipe.operators.informative_rows import most_informative
from vecpipe.operators.least_squares import LinearModel, empty_statistics, recipe_statistics
from vecpipe.operators.solve import solve_least_squares
from vecpipe.plans.diagnostics import ranked_classes
from vecpipe.plans.random_fft import RIDGE_LAMBDA, train_statistics
from vecpipe.plans.standard import STANDARD_RECIPE, clean_split, fit_standard, predictions
from vecpipe.plans.tuning import stored_examples
from vecpipe.sources.storage import new_work_dir

# Highest share of wrong classes, in percent, among predictions accepted without review.
MAX_WRONG_PERCENT = 2
FOLDS = 5
SCANS_TO_LABEL = 100


def accept_threshold(judged: DataFrame, max_wrong_percent: float = MAX_WRONG_PERCENT) -> float | None:
    """Smallest margin t such that rows with ``margin >= t`` are ``wrong`` rarely enough.

    None when there is no such margin. Rows are counted per margin, sorted into ranges of
    margins, and summed from the highest margin down: first over whole ranges, of which
    there are as many as partitions, then within each.
    """
    counts = judged.groupBy("margin").agg(F.count("*").alias("n"), F.sum("wrong").alias("n_wrong"))
    ranges = counts.repartitionByRange(F.desc("margin")).withColumn("part", F.spark_partition_id()).checkpoint()
    higher = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("part").agg(F.sum("n").alias("n"), F.sum("n_wrong").alias("n_wrong")).select(
        "part", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_before") for c in ("n", "n_wrong")]
    )
    down = Window.partitionBy("part").orderBy(F.desc("margin")).rowsBetween(Window.unboundedPreceding, 0)
    n, n_wrong = (F.sum(c).over(down) + F.col(f"{c}_before") for c in ("n", "n_wrong"))
    sums = ranges.join(before, "part").select("margin", n.alias("n"), n_wrong.alias("n_wrong"))
    return sums.where(F.col("n_wrong") * 100 <= F.col("n") * max_wrong_percent).agg(F.min("margin")).first()[0]


def route_unlabeled_scans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify new scans and send uncertain ones to review.

    A scan is accepted when the gap between its two highest scores is one above which the
    held-out examples are wrong at most ``MAX_WRONG_PERCENT`` percent of the time. The
    table at ``out_dir`` (a new folder) is partitioned by ``route``: ``accept`` holds the
    predictions to use, ``review`` the scans for people to classify.
    """
    model = fit_standard(spark, data_dir)
    ranked = ranked_classes()
    margin = ranked[0]["score"] - ranked[1]["score"]
    test = clean_split(spark, data_dir, "test").select("features", "label")
    threshold = accept_threshold(predictions(model, test).select(margin.alias("margin"), "wrong"))
    new = clean_split(spark, data_dir, "score").select("example_id", "features")
    routed = predictions(model, new, label=None).select(
        "example_id", F.col("predicted").alias("predicted_label"), margin.alias("margin"),
        F.lit(threshold).cast("double").alias("threshold"),
    ).withColumn("route", F.when(F.col("margin") >= F.col("threshold"), "accept").otherwise("review"))
    out_dir = out_dir or new_work_dir(spark, "routed_scans")
    routed.write.mode("errorifexists").partitionBy("route").parquet(out_dir)
    return spark.read.schema(routed.schema).parquet(out_dir)


def suspect_train_labels(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Training examples that look like another class than the one they are labeled with.

    Each example is scored by a model fitted without its fold. It is suspect when another
    class scores highest, and at least as high as that class scores on average for the
    examples labeled with it.
    """
    recipe = STANDARD_RECIPE
    fold = F.pmod("example_id", F.lit(folds))
    train = clean_split(spark, data_dir, "train").select(
        "example_id", "label", "features", "source_file", "line_no", fold.alias("fold")
    )
    stats = recipe_statistics(train, recipe, group="fold")
    weights = []
    for own in range(folds):
        rest = [empty_statistics(recipe), *(s for f, s in stats.items() if f != own)]
        weights.append(solve_least_squares(*(sum(parts) for parts in zip(*rest, strict=True))))
    # One pass scores every fold's model side by side; a row keeps the scores of its own.
    everywhere = LinearModel(np.hstack(weights), recipe).scores_column("features")
    classes = recipe.num_classes
    scores = F.slice("all_scores", (F.col("fold") * classes + 1).cast("int"), classes)
    scored = train.withColumn("all_scores", everywhere).withColumn("scores", scores).select(
        "example_id", F.col("label").cast("int").alias("label"), argmax_class("scores").alias("suggested_label"),
        F.element_at("scores", F.col("label").cast("int")).alias("label_score"),
        F.array_max("scores").alias("suggested_score"), "source_file", "line_no",
    ).checkpoint()
    levels = scored.groupBy(F.col("label").alias("suggested_label")).agg(F.avg("label_score").alias("level"))
    suspect = (F.col("suggested_label") != F.col("label")) & (F.col("suggested_score") >= F.col("level"))
    return scored.join(F.broadcast(levels), "suggested_label").where(suspect).select(
        "example_id", "label", "suggested_label", "label_score", "suggested_score", "source_file", "line_no"
    )


def scans_to_label_next(spark: SparkSession, data_dir: str, count: int = SCANS_TO_LABEL) -> DataFrame:
    """The new scans that would teach the model most if people labeled them: (example_id, rank, gain).

    Scans are chosen one after another, each for how much it adds to what the training scans
    and those chosen before tell about the weights; ``gain`` says by which share.
    """
    ata, _, _ = train_statistics(spark, data_dir)
    new = stored_examples(spark, data_dir, "score", "example_id", "features")
    chosen = most_informative(new, STANDARD_RECIPE, ata + RIDGE_LAMBDA * np.eye(len(ata)), count)
    rows = [(example, rank, gain) for rank, (example, gain) in enumerate(chosen, 1)]
    return spark.createDataFrame(rows, "example_id long, rank int, gain double")
