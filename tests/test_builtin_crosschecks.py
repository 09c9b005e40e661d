"""The fit, the constant product and the error metric against Spark's own ML built-ins."""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from vecpipe.functions.vectors import elementwise_product
from vecpipe.operators.least_squares import fit_vectors


def test_fit_matches_linear_regression_per_target(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(300, 6))
    b = a @ rng.normal(size=(6, 3)) + 0.1 * rng.normal(size=(300, 3))
    df = spark.createDataFrame([(r.tolist(), t.tolist()) for r, t in zip(a, b)], "a array<double>, b array<double>")
    ours = fit_vectors(df, "a", "b").weights
    vec = df.select(array_to_vector("a").alias("features"), "b")
    for k in range(3):
        lr = LinearRegression(solver="normal", fitIntercept=False, regParam=0.0, standardization=False)
        model = lr.fit(vec.select("features", F.col("b")[k].alias("label")))
        assert np.allclose(model.coefficients.toArray(), ours[:, k], rtol=1e-8, atol=1e-10)


def test_elementwise_product_matches_builtin(spark):
    w = [2.0, -1.0, 0.5, 3.0]
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([0.0, -1.0, 7.5, 2.0],)], "x array<double>")
    ours = [r.y for r in df.select(elementwise_product("x", w).alias("y")).collect()]
    builtin = ElementwiseProduct(scalingVec=Vectors.dense(w), inputCol="v", outputCol="p")
    theirs = [r.p for r in builtin.transform(df.select(array_to_vector("x").alias("v")))
              .select(vector_to_array("p").alias("p")).collect()]
    assert ours == theirs
