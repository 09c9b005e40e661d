"""Scoring with registered models: one model over all clean scans, and a leaderboard.

A registered model is a row of ``stored_models`` (sign seed, input width,
class count, rectifier floor and shift) plus its weight cells in
``model_weights``. Spark checks the registry; the weights of one group of models
at a time are read on the Spark driver and shipped to executors inside the
scoring closures.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.functions.kernels import fft_half_real, padded_width, rectify
from vecpipe.operators.evaluation import error_percent_column, model_error_counts
from vecpipe.operators.least_squares import LinearModel
from vecpipe.plans.standard import clean_split, predictions
from vecpipe.sources.examples import EXAMPLE_WIDTH
from vecpipe.sources.storage import new_work_dir
from vecpipe.sources.tables import read_table

STANDARD_MODEL_NAME = "glyph-linear-00"

# Models scored together in one pass over the examples; a larger registry is
# scored in several passes so each task's closure stays small.
MODELS_PER_PASS = 64


@dataclass
class StoredModel:
    model_id: int
    model_name: str
    sign_key: int
    input_width: int
    n_classes: int
    floor: float
    alpha: float
    weights: np.ndarray | None
    missing_cells: int

    @property
    def recipe(self) -> RandomFFTRecipe:
        return RandomFFTRecipe(self.input_width, self.sign_key, self.floor, self.alpha, self.n_classes)


def checked_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with ``missing_cells``, the weight cells that its shape asks for and lacks."""
    registry = read_table(spark, data_dir, "stored_models").select(
        "model_id", "model_name", "sign_key", "input_width", "n_classes", "rectifier_floor", "rectifier_alpha",
        # Features: half of the smallest power of two that is at least the input width.
        F.expr("IF(input_width > 1, shiftleft(1, length(bin(input_width - 1)) - 1), 0)").alias("p"),
    )
    present = (
        read_table(spark, data_dir, "model_weights")
        .join(registry.select("model_id", "p", "n_classes"), "model_id")
        .filter(F.col("feature_idx").between(0, F.col("p") - 1) & F.col("class_label").between(1, F.col("n_classes")))
        .dropDuplicates(["model_id", "feature_idx", "class_label"])
        .groupBy("model_id").agg(F.count(F.lit(1)).alias("cells"))
    )
    missing = F.col("p") * F.col("n_classes") - F.coalesce("cells", F.lit(0))
    return registry.join(present, "model_id", "left").withColumn("missing_cells", missing).drop("p", "cells")


def _stored(row) -> StoredModel:
    return StoredModel(row.model_id, row.model_name, row.sign_key, row.input_width, row.n_classes,
                       row.rectifier_floor, row.rectifier_alpha, None, row.missing_cells)


def with_weights(spark: SparkSession, data_dir: str, models: list[StoredModel]) -> list[StoredModel]:
    """The given models with their dense weight matrices (at most one chunk of models at a time)."""
    ids = [m.model_id for m in models]
    cells = (
        read_table(spark, data_dir, "model_weights")
        .filter(F.col("model_id").isin(*ids))
        .dropDuplicates(["model_id", "feature_idx", "class_label"])
        .select("model_id", "feature_idx", "class_label", "weight")
        .toArrow()
    )
    mid = cells.column("model_id").to_numpy()
    fi = cells.column("feature_idx").to_numpy()
    cl = cells.column("class_label").to_numpy()
    wv = cells.column("weight").to_numpy()
    out = []
    for m in models:
        p, k = padded_width(m.input_width) // 2, m.n_classes
        sel = (mid == m.model_id) & (fi >= 0) & (fi < p) & (cl >= 1) & (cl <= k)
        w = np.zeros((p, k))
        w[fi[sel], cl[sel] - 1] = wv[sel]
        out.append(StoredModel(m.model_id, m.model_name, m.sign_key, m.input_width, m.n_classes,
                               m.floor, m.alpha, w, m.missing_cells))
    return out


def load_model(spark: SparkSession, registry_dir: str, which: Column) -> LinearModel:
    """The one registered model that meets a condition; raises when it is missing or incomplete."""
    found = [_stored(r) for r in checked_registry(spark, registry_dir).filter(which).take(2)]
    if len(found) != 1:
        raise ValueError(f"expected one registered model, found {len(found)}")
    model = found[0]
    if model.missing_cells:
        raise ValueError(f"model {model.model_name!r} lacks {model.missing_cells} weight cells")
    model = with_weights(spark, registry_dir, [model])[0]
    return LinearModel(model.weights, model.recipe)


def stored_model(spark: SparkSession, registry_dir: str, name: str = STANDARD_MODEL_NAME) -> LinearModel:
    """The registered model ``name`` as a scorer."""
    return load_model(spark, registry_dir, F.col("model_name") == name)


def score_with_stored_model(
    spark: SparkSession, data_dir: str, name: str = STANDARD_MODEL_NAME, registry_dir: str | None = None
) -> DataFrame:
    """Scores and predicted class of every clean example under one registered model.

    The registry is that of the data folder unless ``registry_dir`` names another.
    """
    model = stored_model(spark, registry_dir or data_dir, name)
    examples = clean_split(spark, data_dir, None).select("example_id", "split", "features")
    scored = predictions(model, examples, label=None)
    return scored.select("example_id", "split", "scores", F.col("predicted").alias("predicted_label"))


class SignedFFT:
    """One batch under several sign sequences; models that follow one another share its FFT."""

    def __init__(self, batch: np.ndarray, signs: dict[int, np.ndarray]):
        self.batch, self.signs, self.key, self.values = batch, signs, None, None

    def under(self, key: int) -> np.ndarray:
        if key != self.key:
            self.key, self.values = key, fft_half_real(self.batch * self.signs[key])
        return self.values


def _error_counts(examples: DataFrame, models: list[StoredModel]) -> DataFrame:
    """``(model_id, n_rows, n_wrong)`` of several models in one pass, pre-aggregated per task."""
    width = models[0].input_width
    signs = {m.sign_key: RandomFFTRecipe(width, m.sign_key).sign_blocks()[0] for m in models}

    def finish(m: StoredModel):
        key, floor, alpha = m.sign_key, m.floor, m.alpha
        return lambda batch: rectify(batch.under(key), floor, alpha)

    finished = {m.model_id: (finish(m), m.weights) for m in sorted(models, key=lambda m: m.sign_key)}
    counts = model_error_counts(examples, lambda x: SignedFFT(x, signs), finished, width)
    return counts.withColumnRenamed("model_key", "model_id")


def model_leaderboard(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Every registered model evaluated on the clean held-out examples and ranked by error.

    The registry is that of the data folder unless ``registry_dir`` names another. Spark checks the registry and ranks it. The models that can be evaluated pass through
    the Spark driver a few at a time; each such group is scored in one pass over the test
    rows, and its counts go to a table.
    """
    status = (
        F.when(F.col("input_width") != EXAMPLE_WIDTH, "width_mismatch")
        .when(F.col("missing_cells") > 0, "incomplete").otherwise("ok")
    )
    registry_dir = registry_dir or data_dir
    registry = checked_registry(spark, registry_dir).withColumn("status", status).checkpoint()
    test = clean_split(spark, data_dir, "test")
    out_dir, schema = new_work_dir(spark, "model_leaderboard"), "model_id bigint, n_rows bigint, n_wrong bigint"
    counts = spark.createDataFrame([], schema)
    usable = registry.filter("status = 'ok'").orderBy("sign_key", "model_id").toLocalIterator()
    while rows := list(islice(usable, MODELS_PER_PASS)):
        models = with_weights(spark, registry_dir, [_stored(r) for r in rows])
        _error_counts(test, models).write.mode("append").parquet(out_dir)
        counts = spark.read.schema(schema).parquet(out_dir)
    ok = F.col("status") == "ok"
    board = registry.join(counts, "model_id", "left").select(
        "model_id", "model_name", "status",
        *[F.when(ok, F.coalesce(c, F.lit(0).cast("bigint"))).alias(c) for c in ("n_rows", "n_wrong")],
    ).withColumn("error_percent", error_percent_column(F.col("n_wrong"), F.col("n_rows")))
    known = F.col("error_percent").isNotNull()
    rank = F.rank().over(Window.partitionBy(known).orderBy("error_percent"))
    return board.withColumn("rank", F.when(known, rank))
