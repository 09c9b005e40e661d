"""Least squares in which rows far from their target count less.

With r the distance of a row's scores from its target, its loss is r^2 up to a bend and
grows in proportion to r beyond it. The fit is a series of weighted least-squares fits;
each takes one pass over the rows, which weighs a row by how far the fit before missed it.

The residuals of a weighted fit, times their weights, are orthogonal to all features. That
makes them, scaled down to the steepest slope of the loss, a point of the dual problem and
so gives a lower bound of the least possible loss. The series stops when the loss is
provably close enough to it.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.arrays import to_matrix
from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.independent_features import solve_scaled
from vecpipe.operators.normal_equations import PACKED_SCHEMA, packed_batch, sum_packed_rows

BEND = 0.25
MAX_PASSES = 200


def _weights(distance: np.ndarray, bend: float) -> np.ndarray:
    return np.minimum(1.0, bend / np.maximum(distance, 1e-12))


def weighted_pass(
    examples: DataFrame, recipe: RandomFFTRecipe, w: np.ndarray, before: np.ndarray | None, bend: float
) -> tuple[np.ndarray, np.ndarray, int, float, float]:
    """``(A^T D A, A^T D B, n, loss, bound)`` with D the weights that the fit ``w`` gives the rows.

    ``bound`` is a lower bound of the least possible loss, if ``w`` is the weighted fit that
    followed ``before``; without ``before`` it is 0.
    """
    featurize, width = recipe.featurizer(), recipe.width
    p = recipe.feature_width

    def partials(batches):
        ata, atb, sums, steepest = np.zeros((p, p)), np.zeros_like(w), np.zeros(4), 0.0
        for batch in batches:
            a = featurize(to_matrix(batch.column(0), width, "robust_fit"))
            b = to_matrix(batch.column(1), None, "robust_fit target")
            if not len(a):
                continue
            residual = a @ w - b
            r = np.linalg.norm(residual, axis=1)
            weight = _weights(r, bend)[:, None]
            ata += a.T @ (weight * a)
            atb += a.T @ (weight * b)
            sums[:2] += len(a), np.where(r <= bend, r * r, 2 * bend * r - bend * bend).sum()
            if before is not None:
                slope = 2 * _weights(np.linalg.norm(a @ before - b, axis=1), bend)[:, None] * residual
                sums[2:] += -(slope * b).sum(), (slope * slope).sum() / 4
                steepest = max(steepest, np.linalg.norm(slope, axis=1).max())
        if sums[0]:
            # Sums are added up over the tasks; each task's steepest slope has a key of its own.
            keys = [(0, 0, i) for i in range(p)] + [(0, 1, i) for i in range(p)]
            keys += [(0, 2, 0), (0, 3, TaskContext.get().partitionId())]
            yield packed_batch(keys, [*(ata[i, i:] for i in range(p)), *atb, sums, np.array([steepest])])

    rows = examples.select("features", label_indicators("label", recipe.num_classes).alias("target"))
    table = sum_packed_rows(rows.mapInArrow(partials, PACKED_SCHEMA)).select("m", "i", F.col("vals")).toArrow()
    ata, atb, sums, steepest = np.zeros((p, p)), np.zeros_like(w), np.zeros(4), 0.0
    for m, i, vals in zip(table["m"].to_pylist(), table["i"].to_pylist(), table["vals"], strict=True):
        vals = vals.values.to_numpy()
        if m == 0:
            ata[i, i:] = ata[i:, i] = vals
        elif m == 1:
            atb[i] = vals
        elif m == 2:
            sums = vals
        else:
            steepest = max(steepest, vals[0])
    scale = min(1.0, 2 * bend / steepest) if steepest else 0.0
    return ata, atb, int(sums[0]), float(sums[1]), float(scale * sums[2] - scale * scale * sums[3])


def fit_robust(
    examples: DataFrame, recipe: RandomFFTRecipe, bend: float = BEND, slack: float = 1e-3, slack_per_row: float = 1e-6
) -> np.ndarray:
    """W whose loss is at most ``1 + slack`` times the least possible, plus ``slack_per_row`` a row.

    ``examples`` (features, label) is read once per pass, so it should be a stored table. Any
    number of rows will do, and features may depend on each other; without rows W is 0.
    """
    w, before, best = np.zeros((recipe.feature_width, recipe.num_classes)), None, 0.0
    for _ in range(MAX_PASSES):
        ata, atb, n, loss, bound = weighted_pass(examples, recipe, w, before, bend)
        best = max(best, bound)
        if loss <= (1 + slack) * best + slack_per_row * n:
            return w
        w, before = solve_scaled(ata, atb), w
    raise RuntimeError(f"the robust fit did not come within {slack:.1%} of its least loss in {MAX_PASSES} passes")
