"""NumPy kernels run on executors, one call per Arrow batch.

These hold the arithmetic of the featurizing recipe. Spark decides where the
batches run; nothing here touches more than one batch at a time.
"""

from __future__ import annotations

import numpy as np


def padded_width(d: int) -> int:
    """Smallest power of two >= d, from the integer bit length (exact for any d)."""
    if d < 1:
        raise ValueError(f"vector width must be >= 1, got {d}")
    return 1 << (d - 1).bit_length()


def fft_half_real(x: np.ndarray) -> np.ndarray:
    """Real parts of the first N/2 DFT bins of each row, zero-padded to N.

    ``y[k] = sum_j x[j] cos(2 pi j k / N)`` for k < N/2, unscaled; the Nyquist
    bin and the imaginary parts are dropped. A width of 1 gives no bins.
    """
    n, d = x.shape
    size = padded_width(d)
    if size == 1:
        return np.zeros((n, 0), dtype=np.float64)
    y = np.fft.rfft(x, n=size, axis=1).real[:, : size // 2]
    if np.isnan(y).any():
        raise ValueError("fft_features: NaN in transform output")
    return np.ascontiguousarray(y)


def rectify(x: np.ndarray, floor: float, alpha: float) -> np.ndarray:
    """``max(floor, x - alpha)`` elementwise; NaN propagates."""
    return np.maximum(floor, x - alpha)


def random_fft_block(x: np.ndarray, signs: np.ndarray, floor: float, alpha: float) -> np.ndarray:
    """One featurizing block: sign flip, real FFT half-spectrum, rectifier."""
    if x.shape[1] != signs.shape[0]:
        raise ValueError(
            f"random_sign: input width {x.shape[1]} does not match sign width {signs.shape[0]}"
        )
    return rectify(fft_half_real(x * signs), floor, alpha)


def first_argmax(scores: np.ndarray) -> np.ndarray:
    """0-based index of the first highest score per row; NaN or empty raises."""
    if scores.shape[1] == 0:
        raise ValueError("argmax_classify: empty score vector")
    if np.isnan(scores).any():
        raise ValueError("argmax_classify: NaN score")
    return scores.argmax(axis=1)
