"""Promoting a refitted model: it joins the registry when it beats the best registered one."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.vectors import argmax_class, misclassified
from vecpipe.operators.least_squares import LinearModel
from vecpipe.plans.standard import clean_split, fit_standard
from vecpipe.plans.stored_models import load_model, model_leaderboard
from vecpipe.sources.storage import new_work_dir
from vecpipe.sources.tables import read_table, table_path

REGISTRY_TABLES = ("stored_models", "model_weights")


def copy_registry(spark: SparkSession, data_dir: str, registry_dir: str) -> None:
    """Writes the registry of a data folder to a new folder, to which models can be added."""
    for name in REGISTRY_TABLES:
        read_table(spark, data_dir, name).write.parquet(table_path(registry_dir, name))


def register_model(spark: SparkSession, registry_dir: str, model: LinearModel, note: str) -> int:
    """Adds a fitted model to a registry and returns its new id.

    Rows are only appended. The weights come first: until its registry row is written, the
    model does not exist for readers, and a run that fails in between uses up its id.
    """
    models, weights = (read_table(spark, registry_dir, name) for name in REGISTRY_TABLES)
    ids = models.select("model_id").union(weights.select("model_id"))
    model_id = (ids.agg(F.max("model_id")).first()[0] or 0) + 1
    cells = model.weights_frame(spark).withColumn("model_id", F.lit(model_id).cast("bigint"))
    cells.select(*weights.columns).write.mode("append").parquet(table_path(registry_dir, "model_weights"))
    recipe = model.recipe
    row = (
        model_id, f"refit-{model_id}", recipe.seed, recipe.width, recipe.num_classes, recipe.floor, recipe.alpha,
        datetime.now(timezone.utc), note,
    )
    columns = (
        "model_id bigint, model_name string, sign_key bigint, input_width int, n_classes int, "
        "rectifier_floor double, rectifier_alpha double, created_at timestamp, note string"
    )
    entry = spark.createDataFrame([row], columns).select(*models.columns)
    entry.write.mode("append").parquet(table_path(registry_dir, "stored_models"))
    return model_id


def promote_refitted_model(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Refits the standard recipe and registers it if it errs less than the best registered model.

    Both are compared on the same clean held-out examples. The registry at ``registry_dir``
    holds ``stored_models`` and ``model_weights``; without one, a copy of the data folder's
    is made and extended. A rerun on unchanged data meets its own model as the best one,
    which it does not beat, and so registers nothing.

    Returns one row: ``champion_id``, ``n_rows``, ``champion_wrong``, ``challenger_wrong``,
    ``only_champion_wrong``, ``only_challenger_wrong`` and ``promoted``. Without a usable
    registered model the champion's columns are NULL and the new model is registered.
    Raises, registering nothing, on a singular fit or without held-out examples.
    """
    if registry_dir is None:
        registry_dir = new_work_dir(spark, "model_registry")
        copy_registry(spark, data_dir, registry_dir)
    challenger = fit_standard(spark, data_dir)
    board = model_leaderboard(spark, data_dir, registry_dir).filter("status = 'ok'")
    best = board.orderBy("error_percent", "model_id").first()
    champion = load_model(spark, registry_dir, F.col("model_id") == best.model_id) if best else None

    def wrong(model: LinearModel):
        return misclassified(argmax_class(model.scores_column("features")), F.col("label")).cast("int")

    test = clean_split(spark, data_dir, "test").select("features", "label")
    rows = test.select(
        wrong(challenger).alias("new"), (wrong(champion) if champion else F.lit(None).cast("int")).alias("old")
    )
    counts = rows.agg(
        F.count("*").alias("n_rows"), F.sum("old").alias("champion_wrong"), F.sum("new").alias("challenger_wrong"),
        F.sum((F.col("old") > F.col("new")).cast("int")).alias("only_champion_wrong"),
        F.sum((F.col("new") > F.col("old")).cast("int")).alias("only_challenger_wrong"),
    ).first()
    if not counts.n_rows:
        raise ValueError("no held-out examples to compare the models on")
    promoted = champion is None or counts.challenger_wrong < counts.champion_wrong
    if promoted:
        register_model(spark, registry_dir, challenger, f"{counts.challenger_wrong} of {counts.n_rows} held-out scans wrong")
    return spark.createDataFrame(
        [(best.model_id if best else None, *counts, promoted)],
        "champion_id bigint, n_rows bigint, champion_wrong bigint, challenger_wrong bigint, "
        "only_champion_wrong bigint, only_challenger_wrong bigint, promoted boolean",
    )
