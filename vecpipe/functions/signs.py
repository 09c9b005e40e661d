"""Seeded +1/-1 sign vectors.

The signs come from the 48-bit linear congruential generator published with
``java.util.Random``: a caller-facing seed first seeds one generator, whose
first 64-bit draw seeds a second generator, and sign ``j`` is the ``j``-th
boolean draw of that second generator. A shorter vector is therefore always a
prefix of a longer one, and every row and split shares the same vector.

The vector has one entry per input column, so it is bounded by the model
width, not by the data, and is computed once on the Spark driver.
"""

from __future__ import annotations

import numpy as np

# Constants of the published java.util.Random generator: multiplier, increment
# and the 48-bit state mask.
LCG_MULTIPLIER = 0x5DEECE66D
LCG_INCREMENT = 0xB
LCG_MASK = (1 << 48) - 1


def _signed(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def _initial_state(seed: int) -> int:
    return (seed ^ LCG_MULTIPLIER) & LCG_MASK


def _step(state: int) -> int:
    return (state * LCG_MULTIPLIER + LCG_INCREMENT) & LCG_MASK


def derived_seed(seed: int) -> int:
    """First 64-bit draw of a generator seeded with ``seed`` (a signed long)."""
    state = _step(_initial_state(seed))
    high = _signed(state >> 16, 32)
    state = _step(state)
    low = _signed(state >> 16, 32)
    return _signed((high << 32) + low, 64)


def sign_vector(seed: int, width: int) -> np.ndarray:
    """The ``width`` signs (as float64 +1.0/-1.0) drawn for ``seed``."""
    if width < 0:
        raise ValueError(f"sign vector width must be >= 0, got {width}")
    state = _initial_state(derived_seed(int(seed)))
    out = np.empty(width, dtype=np.float64)
    for j in range(width):
        state = _step(state)
        out[j] = 1.0 if (state >> 47) & 1 else -1.0
    return out
