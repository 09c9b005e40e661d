"""vecpipe: featurize and classify large tables of numeric vectors on Spark.

Seeded random sign flips, real FFT features and rectification turn raw vectors
into features; a multi-output least-squares fit computed in one distributed
pass turns them into a linear classifier, which is scored and evaluated as
ordinary DataFrame operations.

Executor-side kernels are pickled by value, so Python workers need only the
third-party libraries (NumPy, PyArrow), not this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
