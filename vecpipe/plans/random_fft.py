"""Jobs of the standard random-FFT recipe: features, normal equations, fits, evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.operators.evaluation import error_summary
from vecpipe.operators.least_squares import (
    empty_statistics,
    matrix_cells_frame,
    recipe_statistics,
)
from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.normal_equations import cells_of, collect_statistics, normal_equation_rows
from vecpipe.operators.solve import solve_least_squares, spectrum
from vecpipe.plans.standard import (
    STANDARD_RECIPE,
    clean_split,
    fit_standard,
    predictions,
    standard_predictions,
)

# Ridge term of the regularized fit: large enough to make any training set solvable.
RIDGE_LAMBDA = 1e6


def featurize(examples: DataFrame, recipe: RandomFFTRecipe = STANDARD_RECIPE, out: str = "features") -> DataFrame:
    """Replace raw ``features`` by the recipe's featurized vector."""
    return examples.withColumn(out, recipe.features_column("features"))


def train_statistics(spark: SparkSession, data_dir: str, recipe: RandomFFTRecipe = STANDARD_RECIPE):
    train = clean_split(spark, data_dir, "train").select("features", "label")
    return recipe_statistics(train, recipe).get(0, empty_statistics(recipe))


def random_fft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean example featurized by the standard recipe: ``(example_id, split, features)``."""
    clean = clean_split(spark, data_dir, None).select("example_id", "split", "features")
    return featurize(clean)


def train_statistics_cells(spark: SparkSession, data_dir: str, recipe: RandomFFTRecipe = STANDARD_RECIPE):
    """Summed statistics of the clean train rows as full-matrix cells, and the row count.

    The packed statistics (a fixed p^2 / 2 + pK values) are checkpointed once
    to the shared checkpoint folder, then expanded to cells by Spark.
    """
    train = clean_split(spark, data_dir, "train").select(
        "features", label_indicators("label", recipe.num_classes).alias("target")
    )
    packed = normal_equation_rows(train, "features", "target", recipe.featurizer(), recipe.width).checkpoint()
    n_row = packed.filter(F.col("m") == 2).select(F.col("vals")[0].alias("n")).first()
    n = int(round(n_row.n)) if n_row else 0
    cells = cells_of(packed)
    mirrored = cells.filter((F.col("matrix") == "ata") & (F.col("i") < F.col("j"))).select(
        "grp", "matrix", F.col("j").alias("i"), F.col("i").alias("j"), "value"
    )
    full = cells.filter(F.col("matrix") != "n").unionByName(mirrored)
    return full, n


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentered Gram matrix A^T A of the featurized clean train rows, ``(i, j, value)``."""
    cells, _ = train_statistics_cells(spark, data_dir)
    return cells.filter(F.col("matrix") == "ata").select("i", "j", "value")


def cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """A^T B of featurized clean train rows and their label indicators, ``(i, j, value)``."""
    recipe = STANDARD_RECIPE
    train = clean_split(spark, data_dir, "train").select(
        "features", label_indicators("label", recipe.num_classes).alias("target")
    )
    rows = normal_equation_rows(train, "features", "target", recipe.featurizer(), recipe.width, gram=False)
    return cells_of(rows.filter(F.col("m") == 1)).select("i", "j", "value")


def normal_equation_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """A^T A and A^T B cells of the clean train rows, each carrying the row count."""
    cells, n = train_statistics_cells(spark, data_dir)
    return cells.select("matrix", "i", "j", "value", F.lit(n).cast("bigint").alias("n_rows"))


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of the two-column target ``[label, 1]`` on the featurized clean train rows.

    Shows that the solver takes any vector target. Raises on a singular system.
    """
    recipe = STANDARD_RECIPE
    train = clean_split(spark, data_dir, "train").select(
        "features", F.array(F.col("label"), F.lit(1.0)).alias("target")
    )
    rows = normal_equation_rows(train, "features", "target", recipe.featurizer(), recipe.width)
    stats = collect_statistics(rows)
    ata, atb, n = stats.get(0, (np.zeros((recipe.feature_width,) * 2), np.zeros((recipe.feature_width, 2)), 0))
    return matrix_cells_frame(spark, solve_least_squares(ata, atb, n))


def random_fft_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the standard recipe fitted on clean train rows: ``(feature_idx, class_label, weight)``."""
    return fit_standard(spark, data_dir).weights_frame(spark)


def ridge_least_squares_fit(spark: SparkSession, data_dir: str, ridge: float = RIDGE_LAMBDA) -> DataFrame:
    """Weights solving ``(A^T A + lambda I) W = A^T B``; defined for any number of rows."""
    ata, atb, n = train_statistics(spark, data_dir)
    from vecpipe.operators.least_squares import weights_frame

    return weights_frame(spark, solve_least_squares(ata, atb, n, ridge))


def normal_matrix_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, extreme eigenvalues, numerical rank and condition of the train A^T A."""
    ata, _, n = train_statistics(spark, data_dir)
    info = spectrum(ata)
    return spark.createDataFrame(
        [(n, info["largest"], info["smallest"], info["rank"], info["condition"])],
        "n_rows bigint, largest double, smallest double, rank int, condition double",
    )


def random_fft_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the standard recipe: ``(n_rows, n_wrong, error_percent)``."""
    return error_summary(standard_predictions(spark, data_dir, "test"))


def train_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error side by side, one row per split."""
    return error_summary(standard_predictions(spark, data_dir, ["train", "test"]), "split")


def classify_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and top score of every clean scan awaiting a class."""
    model = fit_standard(spark, data_dir)
    unlabeled = clean_split(spark, data_dir, "score").filter(F.col("label").isNull())
    scored = predictions(model, unlabeled.select("example_id", "features"), label=None)
    return scored.select(
        "example_id",
        F.col("predicted").alias("predicted_label"),
        F.array_max("scores").alias("top_score"),
    )
