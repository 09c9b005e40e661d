"""Solving the normal equations on the Spark driver.

The inputs are p x p and p x K matrices whose size is fixed by the model, so
a dense NumPy solve is O(p^3) whatever the number of training rows.
"""

from __future__ import annotations

import numpy as np

# An eigenvalue of A^T A at or below this fraction of the largest one counts as zero.
RANK_TOLERANCE = 1e-12


class SingularNormalMatrixError(ValueError):
    """The normal matrix A^T A cannot be inverted: too few rows or dependent columns."""


def spectrum(ata: np.ndarray) -> dict:
    """Largest and smallest eigenvalue, numerical rank and condition number."""
    p = ata.shape[0]
    if p == 0:
        return {"largest": None, "smallest": None, "rank": 0, "condition": None}
    eig = np.linalg.eigvalsh(ata)
    largest, smallest = float(eig[-1]), float(eig[0])
    cutoff = RANK_TOLERANCE * largest
    rank = int((eig > cutoff).sum()) if largest > 0 else 0
    condition = largest / smallest if largest > 0 and smallest > cutoff else None
    return {"largest": largest, "smallest": smallest, "rank": rank, "condition": condition}


def solve_least_squares(ata: np.ndarray, atb: np.ndarray, n_rows: int, ridge: float = 0.0) -> np.ndarray:
    """W solving ``(A^T A + ridge I) W = A^T B``.

    Without a ridge term an empty table, fewer rows than features or a
    numerically singular A^T A raises ``SingularNormalMatrixError``. With a
    positive ridge term every input has a solution, and an empty one gives 0.
    """
    p = ata.shape[0]
    if ridge < 0:
        raise ValueError("ridge term must be >= 0")
    if ridge > 0:
        return np.linalg.solve(ata + ridge * np.eye(p), atb) if p else np.zeros_like(atb)
    if n_rows == 0 or p == 0:
        raise SingularNormalMatrixError("least squares: no training rows")
    if n_rows < p:
        raise SingularNormalMatrixError(
            f"least squares: {n_rows} rows cannot determine {p} weights per class"
        )
    info = spectrum(ata)
    if info["condition"] is None:
        raise SingularNormalMatrixError(
            f"least squares: A^T A is singular (rank {info['rank']} of {p})"
        )
    return np.linalg.solve(ata, atb)


def try_solve(ata, atb, n_rows, ridge: float = 0.0):
    """The solution, or None when the system is singular."""
    try:
        return solve_least_squares(ata, atb, n_rows, ridge)
    except SingularNormalMatrixError:
        return None
