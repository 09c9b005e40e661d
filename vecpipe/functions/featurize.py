"""Arrow-batched column functions: FFT features, the random-FFT recipe, linear scores.

The FFT and the matrix products are O(d log d) and O(p K) per row; written as
nested ``transform``/``aggregate`` lambdas they run interpreted and Catalyst may
inline the sign flip into every bin. Here each runs as one NumPy call per Arrow
batch inside an ``arrow_udf``, so Spark still plans, partitions and pipelines
the work, and Python touches whole batches only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecpipe.functions.arrays import as_array, from_matrix, list_lengths, to_matrix
from vecpipe.functions.kernels import fft_half_real, padded_width, random_fft_block
from vecpipe.functions.signs import sign_vector


VECTOR_TYPE = T.ArrayType(T.DoubleType())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_by_width(column, fn, what: str, width: int | None = None) -> pa.Array:
    """Apply a dense ``matrix -> matrix`` kernel to a list column, one call per row width.

    Rows of each width form one matrix; NULL rows stay NULL. The blocks are
    concatenated and put back in row order with one ``take``, so no step runs
    per row. With ``width`` set, every non-NULL row must have that width.
    """
    column = as_array(column)
    n = len(column)
    if n == 0:
        return pa.array([], type=pa.list_(pa.float64()))
    lengths = list_lengths(column)
    if column.null_count == 0 and (lengths == lengths[0]).all():
        return from_matrix(fn(to_matrix(column, width or int(lengths[0]), what)))
    pieces, order = [], []
    for w in np.unique(lengths[lengths >= 0]):
        if width is not None and w != width:
            raise ValueError(f"{what}: expected width {width}, got a row of width {int(w)}")
        idx = np.flatnonzero(lengths == w)
        pieces.append(from_matrix(fn(to_matrix(column.take(pa.array(idx)), int(w), what))))
        order.append(idx)
    nulls = np.flatnonzero(lengths < 0)
    if len(nulls):
        pieces.append(pa.nulls(len(nulls), type=pa.list_(pa.float64())))
        order.append(nulls)
    combined = pa.concat_arrays(pieces)
    inverse = np.empty(n, dtype=np.int64)
    inverse[np.concatenate(order)] = np.arange(n)
    return combined.take(pa.array(inverse))


def _fft_rows(vectors) -> pa.Array:
    lengths = list_lengths(vectors)
    if (lengths == 0).any():
        raise ValueError("fft_features: empty vector")
    return map_by_width(vectors, fft_half_real, "fft_features")


def evaluated_once(udf):
    """The UDF marked so Catalyst never copies it into a pushed-down filter.

    The kernels are pure, but a filter on a UDF's output is pushed below the
    projection that computes it only through deterministic projections; a
    pushed filter would evaluate the whole FFT or parse a second time. Marked
    this way, each row runs the kernel once, and a lost shuffle reruns its
    whole stage, which stays correct.
    """
    return udf.asNondeterministic()


@F.arrow_udf(VECTOR_TYPE)
def _fft_udf(vectors: pa.Array) -> pa.Array:
    return _fft_rows(vectors)


_fft_udf = evaluated_once(_fft_udf)


def fft_features(vec) -> Column:
    """Real parts of the first N/2 DFT bins after zero-padding to N = 2^ceil(log2 d).

    Rows may differ in width (784 gives 512 values, 785 gives 1024, 1 gives
    none). NaN in the output raises; NULL stays NULL.
    """
    return _fft_udf(_col(vec))


@dataclass(frozen=True)
class RandomFFTRecipe:
    """Featurizing recipe: per block, seeded sign flip, real FFT half-spectrum, rectifier.

    All blocks draw their signs from one generator seeded with ``seed``: block
    ``b`` uses signs ``b * width`` to ``(b + 1) * width - 1`` of its sequence, so
    the first block is the single-block recipe and the others are independent
    flips. The outputs of the blocks are concatenated in order. The defaults are
    the standard single block: seed 0, 784 inputs, 512 outputs, ReLU, 10 classes.
    """

    width: int = 784
    seed: int = 0
    floor: float = 0.0
    alpha: float = 0.0
    num_classes: int = 10
    blocks: int = 1

    @property
    def block_width(self) -> int:
        return padded_width(self.width) // 2

    @property
    def feature_width(self) -> int:
        return self.block_width * self.blocks

    def sign_blocks(self) -> np.ndarray:
        return sign_vector(self.seed, self.width * self.blocks).reshape(self.blocks, self.width)

    def featurizer(self):
        """A picklable ``matrix -> matrix`` kernel carrying the signs with it."""
        signs = self.sign_blocks()
        floor, alpha = float(self.floor), float(self.alpha)

        def featurize(x: np.ndarray) -> np.ndarray:
            blocks = [random_fft_block(x, s, floor, alpha) for s in signs]
            return blocks[0] if len(blocks) == 1 else np.hstack(blocks)

        return featurize

    def features_column(self, vec) -> Column:
        """The featurized vector of each row, as one Arrow batch call."""
        featurize = self.featurizer()
        width = self.width

        @F.arrow_udf(VECTOR_TYPE)
        def random_fft(vectors: pa.Array) -> pa.Array:
            return _apply_dense(vectors, width, featurize, "random_fft_features")

        return evaluated_once(random_fft)(_col(vec))


def _apply_dense(vectors, width, fn, what) -> pa.Array:
    """Run a dense kernel over a list column of one width; NULL rows map to NULL."""
    return map_by_width(vectors, fn, what, width)


@dataclass
class LinearScorer:
    """Raw class scores ``s = f(x) W`` with a fixed p x K weight matrix.

    ``featurizer`` maps raw input rows to the p features (identity when None).
    W is bounded by the model shape, not by the data, and travels inside the
    UDF closure to every task.
    """

    weights: np.ndarray
    featurizer: object = None
    input_width: int | None = None
    name: str = field(default="linear_scores")

    def scores_column(self, vec) -> Column:
        w = np.ascontiguousarray(self.weights, dtype=np.float64)
        featurize = self.featurizer
        width = self.input_width if featurize is not None else w.shape[0]
        what = self.name

        def kernel(x: np.ndarray) -> np.ndarray:
            a = featurize(x) if featurize is not None else x
            if a.shape[1] != w.shape[0]:
                raise ValueError(f"{what}: features have width {a.shape[1]}, weights {w.shape[0]}")
            return a @ w

        @F.arrow_udf(VECTOR_TYPE)
        def scores(vectors: pa.Array) -> pa.Array:
            return _apply_dense(vectors, width, kernel, what)

        return evaluated_once(scores)(_col(vec))

