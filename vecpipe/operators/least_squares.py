"""Multi-output least squares over a DataFrame, and the fitted linear model.

The fit is one distributed pass (``normal_equation_rows``) followed by a solve
on the Spark driver whose cost depends on the feature width only. There is no
intercept; the target is any vector column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.featurize import LinearScorer, RandomFFTRecipe
from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.normal_equations import collect_statistics, normal_equation_rows
from vecpipe.operators.solve import solve_least_squares

WEIGHT_SCHEMA = "feature_idx int, class_label int, weight double"


@dataclass
class LinearModel:
    """Weights W (p x K) and the recipe that turns raw rows into the p features."""

    weights: np.ndarray
    recipe: RandomFFTRecipe | None = None

    @property
    def num_classes(self) -> int:
        return int(self.weights.shape[1])

    def scorer(self) -> LinearScorer:
        if self.recipe is None:
            return LinearScorer(self.weights)
        return LinearScorer(self.weights, self.recipe.featurizer(), self.recipe.width)

    def scores_column(self, features) -> Column:
        """Raw class scores of each row, featurizing raw input first when a recipe is set."""
        return self.scorer().scores_column(features)

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        """``(feature_idx, class_label, weight)`` with 1-based class labels."""
        return weights_frame(spark, self.weights)


def weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    p, k = weights.shape
    i, j = np.divmod(np.arange(p * k), k)
    import pandas as pd

    pdf = pd.DataFrame({"feature_idx": i.astype("int32"), "class_label": (j + 1).astype("int32"),
                        "weight": weights.reshape(-1).astype("float64")})
    return spark.createDataFrame(pdf, WEIGHT_SCHEMA)


def matrix_cells_frame(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """``(i, j, value)`` cells of a small dense matrix, 0-based."""
    import pandas as pd

    p, k = matrix.shape
    i, j = np.divmod(np.arange(p * k), k)
    pdf = pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"),
                        "value": matrix.reshape(-1).astype("float64")})
    return spark.createDataFrame(pdf, "i int, j int, value double")


def recipe_statistics(
    examples: DataFrame,
    recipe: RandomFFTRecipe,
    features: str = "features",
    label: str = "label",
    group: str | None = None,
) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """``(A^T A, A^T B, n)`` per group with A the featurized rows and B the label indicators."""
    prepared = examples.select(
        F.col(features).alias("features"),
        label_indicators(label, recipe.num_classes).alias("target"),
        *([F.col(group).alias("grp")] if group else []),
    )
    rows = normal_equation_rows(
        prepared, "features", "target", recipe.featurizer(), recipe.width,
        group="grp" if group else None,
    )
    return collect_statistics(rows)


def empty_statistics(recipe: RandomFFTRecipe) -> tuple[np.ndarray, np.ndarray, int]:
    p, k = recipe.feature_width, recipe.num_classes
    return np.zeros((p, p)), np.zeros((p, k)), 0


def fit_recipe(
    examples: DataFrame,
    recipe: RandomFFTRecipe = RandomFFTRecipe(),
    features: str = "features",
    label: str = "label",
    ridge: float = 0.0,
) -> LinearModel:
    """Featurize with ``recipe`` and fit W against the label indicators.

    Raises ``SingularNormalMatrixError`` when A^T A cannot be inverted (and
    ``ridge`` is 0).
    """
    stats = recipe_statistics(examples, recipe, features, label)
    ata, atb, n = stats.get(0, empty_statistics(recipe))
    return LinearModel(solve_least_squares(ata, atb, n, ridge), recipe)


def fit_vectors(examples: DataFrame, features: str, target: str, ridge: float = 0.0) -> LinearModel:
    """Least squares of any vector target on already-built feature vectors."""
    stats = collect_statistics(normal_equation_rows(examples, features, target))
    if 0 not in stats:
        solve_least_squares(np.zeros((0, 0)), np.zeros((0, 0)), 0, ridge)
    ata, atb, n = stats[0]
    return LinearModel(solve_least_squares(ata, atb, n, ridge))
