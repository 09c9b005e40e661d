"""Column functions over ``array<double>`` vectors, built from Spark built-ins.

Each takes and returns a ``Column`` so it composes into any ``select``. Guards
are part of the output expression (``raise_error``), so Catalyst cannot prune
them away, and a failing row fails the job instead of yielding a plausible
wrong value (``zip_with`` would pad a short row with NULL, an out-of-range
label would otherwise encode as all -1).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from vecpipe.functions.signs import sign_vector


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_indicators(label, num_classes: int = 10) -> Column:
    """K values of -1.0 with +1.0 at 0-based position ``trunc(label) - 1``.

    Labels are 1-based; a fractional label truncates toward zero (2.9 is class
    2). A label outside ``[1, K + 1)`` raises. NULL stays NULL.
    """
    label = _col(label)
    k = int(num_classes)
    cls = label.cast("int")
    vec = F.concat(
        F.array_repeat(F.lit(-1.0), cls - 1),
        F.array(F.lit(1.0)),
        F.array_repeat(F.lit(-1.0), F.lit(k) - cls),
    )
    in_range = (label >= 1.0) & (label < float(k + 1))
    return (
        F.when(label.isNull(), F.lit(None).cast("array<double>"))
        .when(in_range, vec)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"label_indicators: label outside [1, {k + 1}): "),
                                   label.cast("string")))
        )
    )


def _width_guard(vec: Column, width: int, what: str, out: Column) -> Column:
    return (
        F.when(vec.isNull(), F.lit(None).cast("array<double>"))
        .when(F.size(vec) == F.lit(width), out)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what}: expected width {width}, got "),
                                   F.size(vec).cast("string")))
        )
    )


def elementwise_product(vec, weights: Sequence[float]) -> Column:
    """``y[j] = x[j] * w[j]`` for a constant vector ``w``; a width mismatch raises."""
    vec = _col(vec)
    w = [float(v) for v in np.asarray(weights, dtype=np.float64)]
    prod = F.zip_with(vec, F.array(*[F.lit(v) for v in w]), lambda a, b: a * b)
    return _width_guard(vec, len(w), "elementwise_product", prod)


def random_sign(vec, seed: int = 0, width: int = 784) -> Column:
    """Multiply by the seeded +1/-1 vector shared by every row (see ``signs``)."""
    return elementwise_product(vec, sign_vector(seed, width))


def rectify(vec, floor: float = 0.0, alpha: float = 0.0) -> Column:
    """``max(floor, x - alpha)`` per element: the shift comes before the floor.

    With both parameters 0 this is a ReLU. NaN propagates; a NULL element raises
    because ``greatest`` would silently replace it with the floor.
    """
    vec = _col(vec)
    fl, al = float(floor), float(alpha)
    out = F.transform(
        vec,
        lambda e: F.when(e.isNull(), F.raise_error(F.lit("rectify: NULL element")))
        .otherwise(F.greatest(F.lit(fl), e - F.lit(al))),
    )
    return F.when(vec.isNull(), F.lit(None).cast("array<double>")).otherwise(out)


def argmax_class(scores) -> Column:
    """1-based position of the first highest score; empty or NaN-holding vectors raise."""
    scores = _col(scores)
    top = F.array_max(scores)
    return (
        F.when(scores.isNull(), F.lit(None).cast("int"))
        .when(F.size(scores) == 0, F.raise_error(F.lit("argmax_classify: empty score vector")))
        .when(F.isnan(top), F.raise_error(F.lit("argmax_classify: NaN score")))
        .otherwise(F.array_position(scores, top).cast("int"))
    )


def misclassified(prediction, label) -> Column:
    """1.0 when the predicted class differs from the label compared as doubles, else 0.0."""
    return (_col(prediction).cast("double") != _col(label).cast("double")).cast("double")


def second_highest(scores) -> Column:
    """Highest score among all positions but the first highest one (ties keep the top value)."""
    scores = _col(scores)
    top_pos = argmax_class(scores)
    rest = F.filter(scores, lambda _s, i: i != top_pos - 1)
    return F.array_max(rest)
