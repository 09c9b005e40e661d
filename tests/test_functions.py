"""Small exact cases of the column functions, including the failure cases."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vecpipe.functions.featurize import fft_features
from vecpipe.functions.kernels import padded_width
from vecpipe.functions.vectors import (
    argmax_class,
    elementwise_product,
    label_indicators,
    misclassified,
    random_sign,
    rectify,
    second_highest,
)


def one(spark, column, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(column(F.col("x")).alias("y")).first().y


def test_label_indicators(spark):
    assert one(spark, lambda c: label_indicators(c, 3), 2.0, "double") == [-1.0, 1.0, -1.0]
    assert one(spark, lambda c: label_indicators(c, 3), 2.9, "double") == [-1.0, 1.0, -1.0]
    assert one(spark, lambda c: label_indicators(c, 3), None, "double") is None
    for bad in (0.0, 4.0, 0.5, float("nan")):
        with pytest.raises(PySparkException):
            one(spark, lambda c: label_indicators(c, 3), bad, "double")


def test_elementwise_product(spark):
    assert one(spark, lambda c: elementwise_product(c, [2, -1, 0.5]), [1.0, 2.0, 3.0], "array<double>") == [2, -2, 1.5]
    with pytest.raises(PySparkException):
        one(spark, lambda c: elementwise_product(c, [1.0]), [1.0, 2.0], "array<double>")
    assert one(spark, lambda c: elementwise_product(c, [1.0]), None, "array<double>") is None


def test_random_sign(spark):
    assert one(spark, lambda c: random_sign(c, 0, 4), [1.0, 2.0, 3.0, 4.0], "array<double>") == [-1, -2, 3, -4]
    twice = spark.createDataFrame([([1.5, -2.0, 3.0, 0.0],)], "x array<double>").select(
        random_sign(random_sign("x", 0, 4), 0, 4).alias("y")).first().y
    assert twice == [1.5, -2.0, 3.0, 0.0]


@pytest.mark.parametrize(
    "x, expected",
    [
        ([1.0, 2.0, 3.0, 4.0], [10.0, -2.0]),
        ([1.0, 2.0, 3.0], [6.0, -2.0]),
        ([1.0, 2.0, 3.0, 4.0, 5.0], [15.0, -5.414214, 3.0, -2.585786]),
        ([1.0, -1.0, 1.0, -1.0], [0.0, 0.0]),
        ([0.0, 1.0, 0.0, -1.0], [0.0, 0.0]),
        ([7.0], []),
    ],
)
def test_fft_features_cases(spark, x, expected):
    got = one(spark, fft_features, x, "array<double>")
    assert np.allclose(got, expected, atol=1e-6)


def test_fft_features_mixed_widths_and_nulls(spark):
    rows = [([1.0, 2.0, 3.0, 4.0],), (None,), ([1.0, 2.0, 3.0, 4.0, 5.0],), ([7.0],)]
    got = [r.y for r in spark.createDataFrame(rows, "x array<double>").select(fft_features("x").alias("y")).collect()]
    assert got[1] is None
    assert np.allclose(got[0], [10, -2]) and len(got[2]) == 4 and got[3] == []


def test_fft_matches_cosine_sums(spark):
    rng = np.random.default_rng(3)
    for d in (5, 49, 64, 784, 785):
        x = rng.integers(0, 256, d).astype(float)
        n = padded_width(d)
        k = np.arange(n // 2)
        direct = (x[None, :] * np.cos(2 * math.pi * np.outer(k, np.arange(d)) / n)).sum(axis=1)
        got = np.array(one(spark, fft_features, x.tolist(), "array<double>"))
        assert got.shape == (n // 2,)
        assert np.max(np.abs(got - direct)) <= 1e-9 * np.abs(x).sum()
        assert got[0] == pytest.approx(x.sum())


def test_fft_rejects_nan(spark):
    with pytest.raises(PySparkException):
        one(spark, fft_features, [1.0, float("nan")], "array<double>")


def test_rectify(spark):
    assert one(spark, rectify, [-1.0, 0.0, 2.0], "array<double>") == [0.0, 0.0, 2.0]
    assert one(spark, lambda c: rectify(c, 0.5, 1.0), [-1.0, 1.0, 3.0], "array<double>") == [0.5, 0.5, 2.0]
    assert math.isnan(one(spark, rectify, [float("nan")], "array<double>")[0])
    with pytest.raises(PySparkException):
        one(spark, rectify, [1.0, None], "array<double>")


def test_argmax_and_wrong(spark):
    df = spark.createDataFrame(
        [([1.0, 3.0, 3.0], 2.0), ([1.0, 3.0, 3.0], 3.0), ([1.0, 3.0, 3.0], 2.5)], "s array<double>, label double"
    )
    rows = df.select(argmax_class("s").alias("p"), misclassified(argmax_class("s"), F.col("label")).alias("w")).collect()
    assert [(r.p, r.w) for r in rows] == [(2, 0.0), (2, 1.0), (2, 1.0)]
    assert one(spark, second_highest, [1.0, 3.0, 3.0], "array<double>") == 3.0
    assert one(spark, second_highest, [5.0, 3.0, 1.0], "array<double>") == 3.0
    for bad in ([], [1.0, float("nan")]):
        with pytest.raises(PySparkException):
            one(spark, argmax_class, bad, "array<double>")
