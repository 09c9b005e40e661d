"""Which features of a fit depend on earlier ones, found from A^T A alone."""

from __future__ import annotations

import numpy as np

# Squared distance from the earlier features, as a share of its squared length, at or
# below which a feature counts as dependent.
DEPENDENT = 1e-8


def independent_columns(ata: np.ndarray, n_rows: int, dependent: float = DEPENDENT) -> np.ndarray:
    """True for each column of A that is no linear combination of the kept ones before it.

    Cholesky factorization in column order, on columns scaled to length 1: the pivot of a
    column is its squared distance from the kept ones before it. Columns whose pivot is too
    small are passed over. ``n_rows`` rows keep at most that many columns.
    """
    length = np.sqrt(np.diag(ata))
    scale = np.divide(1.0, length, out=np.zeros_like(length), where=length > 0)
    rest = ata * scale * scale[:, None]
    kept = np.zeros(len(ata), bool)
    for j in range(len(ata)):
        if kept.sum() == n_rows:
            break
        if rest[j, j] > dependent:
            kept[j] = True
            column = rest[j:, j] / np.sqrt(rest[j, j])
            rest[j:, j:] -= np.outer(column, column)
    return kept


def solve_scaled(ata: np.ndarray, atb: np.ndarray) -> np.ndarray:
    """A solution of A^T A W = A^T B, also where A^T A is singular.

    Columns are first scaled to length 1, so that only their directions matter.
    """
    length = np.sqrt(np.diag(ata))
    scale = np.divide(1.0, length, out=np.zeros_like(length), where=length > 0)[:, None]
    return scale * np.linalg.lstsq(ata * scale * scale.T, scale * atb, rcond=1e-13)[0]
