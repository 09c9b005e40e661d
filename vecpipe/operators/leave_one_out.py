"""Exact leave-one-out errors of ridge least squares, without refits.

With H = (A^T A + ridge I)^-1, a row a with target b and fitted scores s = a W gets the
scores (s - h b) / (1 - h) from the fit without it, where h = a H a^T is its leverage. One
eigendecomposition of A^T A gives leverages and scores for every ridge strength, so all
strengths share one pass over the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.arrays import to_matrix
from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.functions.kernels import first_argmax
from vecpipe.functions.vectors import label_indicators

ROUNDING = 1e-12  # of a row's own share, below which the share of all others is rounding


def leave_one_out_errors(
    examples: DataFrame, recipe: RandomFFTRecipe, ata: np.ndarray, atb: np.ndarray, ridges: list[float]
) -> DataFrame:
    """(ridge, n_rows, n_wrong, squared_error) of every row scored by the fit on all others.

    ``ata`` and ``atb`` are the sums over exactly these ``examples`` (features, label), and
    all ``ridges`` are positive. ``squared_error`` is summed over rows and classes. Each task
    passes on one row per strength; without examples there are none.
    """
    values, vectors = np.linalg.eigh(ata)
    projected = vectors.T @ atb
    shrunk = [1 / (np.maximum(values, 0) + ridge) for ridge in ridges]
    featurize, width = recipe.featurizer(), recipe.width

    def count(batches):
        found = np.zeros((len(ridges), 2))
        n_rows = 0
        for batch in batches:
            a = featurize(to_matrix(batch.column(0), width, "leave_one_out")) @ vectors
            b = to_matrix(batch.column(1), None, "leave_one_out target")
            if not len(a):
                continue
            n_rows += len(a)
            squares, label = a * a, b.argmax(axis=1)
            for k, weight in enumerate(shrunk):
                leverage = (squares @ weight)[:, None]
                fitted, own = a @ (weight[:, None] * projected), leverage * b
                others = fitted - own
                others[np.abs(others) <= ROUNDING * np.abs(own)] = 0  # as when there are no other rows
                scores = others / (1 - leverage)
                found[k] += (first_argmax(scores) != label).sum(), ((scores - b) ** 2).sum()
        if n_rows:
            columns = [ridges, [n_rows] * len(ridges), found[:, 0].astype(np.int64), found[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ridge", "n_rows", "n_wrong", "squared_error"])

    rows = examples.select("features", label_indicators("label", recipe.num_classes).alias("target"))
    counted = rows.mapInArrow(count, "ridge double, n_rows long, n_wrong long, squared_error double")
    return counted.groupBy("ridge").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_wrong", "squared_error")))
