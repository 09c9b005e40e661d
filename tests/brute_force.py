"""Independent NumPy versions of the recipe, for checking the Spark jobs.

The DFT is written as direct cosine sums and the fit as ``lstsq``, so neither
shares code with the library beyond the sign generator.
"""

from __future__ import annotations

import numpy as np

from conftest import duck
from vecpipe.functions.signs import sign_vector
from vecpipe.plans.examples import CLEAN_EXAMPLES_SQL


def cosine_features(x: np.ndarray, signs: np.ndarray, floor=0.0, alpha=0.0, rectified=True) -> np.ndarray:
    d = x.shape[1]
    n = 1 << (d - 1).bit_length()
    c = np.cos(2 * np.pi * np.outer(np.arange(d), np.arange(n // 2)) / n)
    y = (x * signs) @ c
    return np.maximum(floor, y - alpha) if rectified else y


def indicators(labels: np.ndarray, k: int = 10) -> np.ndarray:
    b = -np.ones((len(labels), k))
    b[np.arange(len(labels)), labels.astype(int) - 1] = 1.0
    return b


class BruteForce:
    def __init__(self, data_dir: str):
        df = duck(data_dir).execute(
            f"SELECT example_id, split, label, features, writer_id, source_file, captured_at, received_at "
            f"FROM {CLEAN_EXAMPLES_SQL} c ORDER BY example_id"
        ).df()
        self.df = df
        self.x = np.stack(df.features.values).astype(float)
        self.signs = sign_vector(0, 784)
        self.a = cosine_features(self.x, self.signs)
        self.split = df.split.values
        self.label = df.label.values.astype(float)
        tr = self.split == "train"
        self.ata = self.a[tr].T @ self.a[tr]
        self.atb = self.a[tr].T @ indicators(self.label[tr])
        self.w = np.linalg.lstsq(self.a[tr], indicators(self.label[tr]), rcond=None)[0]
        self.scores = self.a @ self.w
        self.pred = self.scores.argmax(axis=1) + 1

    def rows(self, split):
        return self.split == split if isinstance(split, str) else np.isin(self.split, split)
