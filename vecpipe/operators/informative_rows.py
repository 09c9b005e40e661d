"""Greedy choice of the rows that would tell a least-squares fit most.

The information of a fit is M = A^T A + ridge I. A row a raises its determinant by the
factor 1 + a^T M^-1 a; that gain never rises as other rows are added. So one pass over all
candidates bounds the gains of later choices: rows are chosen from the best ones of the
pass for as long as one of them beats every row left out, and only then is there another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.arrays import as_array, to_matrix
from vecpipe.functions.featurize import RandomFFTRecipe, evaluated_once

CONTENDERS = 1000  # best rows of a pass, whose features come to the Spark driver
TIE = 1e-9  # gains this close, relative to the higher one, are equal


def most_informative(
    candidates: DataFrame, recipe: RandomFFTRecipe, information: np.ndarray, count: int,
    id_col: str = "example_id", contenders: int = CONTENDERS,
) -> list[tuple[int, float]]:
    """The ``count`` rows chosen one after another for the highest gain: (id, gain) in order.

    ``candidates`` (id, features) has unique ids and is read several times, so it should be a
    stored table. ``information`` must be positive definite. Of equal gains the lowest id
    is chosen. Returns all candidates if there are fewer.
    """
    featurize, width = recipe.featurizer(), recipe.width
    information, chosen = information.copy(), []
    while len(chosen) < count:
        whiten = np.linalg.inv(np.linalg.cholesky(information)).T

        @F.arrow_udf("double")
        def gain(vectors: pa.Array) -> pa.Array:
            a = featurize(to_matrix(as_array(vectors), width, "most_informative")) @ whiten
            return pa.array((a * a).sum(axis=1))

        left = candidates.where(~F.col(id_col).isin([row for row, _ in chosen])) if chosen else candidates
        gains = left.select(id_col, evaluated_once(gain)("features").alias("gain"))
        best = gains.orderBy(F.desc("gain"), id_col).limit(contenders).collect()
        if not best:
            break
        others = best[-1].gain if len(best) == contenders else -1.0
        if others >= best[0].gain * (1 - TIE):  # more equal rows than contenders
            best = gains.where(F.col("gain") >= best[0].gain * (1 - TIE)).orderBy(id_col).limit(1).collect()
        table = candidates.where(F.col(id_col).isin([r[id_col] for r in best])).select(id_col, "features").toArrow()
        ids = table[id_col].to_numpy()
        a = featurize(to_matrix(table["features"].combine_chunks(), width, "most_informative"))
        kernel = (a @ whiten) @ (a @ whiten).T
        open_rows, first = np.ones(len(ids), bool), True
        while open_rows.any() and len(chosen) < count:
            gain_now = np.where(open_rows, np.diag(kernel), -1.0)
            top = gain_now.max()
            if not first and top * (1 - TIE) <= others:
                break
            tied = np.flatnonzero(open_rows & (gain_now >= top * (1 - TIE)))
            row = tied[ids[tied].argmin()]
            chosen.append((int(ids[row]), float(kernel[row, row])))
            information += np.outer(a[row], a[row])
            kernel -= np.outer(kernel[:, row], kernel[row]) / (1 + kernel[row, row])
            open_rows[row], first = False, False
    return chosen
