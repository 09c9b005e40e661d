"""The twenty-block fit and the leave-one-out choice of the ridge term against direct solutions."""

import numpy as np
import pytest
from brute_force import indicators

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.operators.leave_one_out import leave_one_out_errors

SMALL = RandomFFTRecipe(width=20, blocks=3, num_classes=4)


def made_up_examples(spark, n: int, scale: float = 1.0):
    rng = np.random.default_rng(n)
    x, label = scale * rng.random((n, 20)), rng.integers(1, 5, n)
    rows = [(a.tolist(), float(c)) for a, c in zip(x, label, strict=True)]
    return x, label, spark.createDataFrame(rows, "features array<double>, label double").repartition(3)


def objective(a, b, w, ridge):
    return ((a @ w - b) ** 2).sum() + ridge * (w * w).sum()


@pytest.mark.parametrize("n", [1, 12, 90])
def test_leave_one_out_equals_refits(spark, n):
    x, label, examples = made_up_examples(spark, n)
    a, b, ridges = SMALL.featurizer()(x), indicators(label, 4), [0.01, 3.0]
    found = {r.ridge: r for r in leave_one_out_errors(examples, SMALL, a.T @ a, a.T @ b, ridges).collect()}
    for ridge in ridges:
        scores = []
        for k in range(n):
            rest = np.arange(n) != k
            scores.append(a[k] @ np.linalg.solve(a[rest].T @ a[rest] + ridge * np.eye(48), a[rest].T @ b[rest]))
        scores = np.array(scores)
        assert found[ridge].n_rows == n and found[ridge].n_wrong == (scores.argmax(axis=1) + 1 != label).sum()
        assert found[ridge].squared_error == pytest.approx(((scores - b) ** 2).sum(), rel=1e-6)
