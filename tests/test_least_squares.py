"""Normal equations, the least-squares solve and the ml stages on small exact inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecpipe.operators.least_squares import fit_vectors
from vecpipe.operators.normal_equations import collect_statistics, normal_equation_cells
from vecpipe.operators.solve import SingularNormalMatrixError, solve_least_squares, spectrum

A = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
B = [[1.0, -1.0], [-1.0, 1.0], [1.0, -1.0]]


def frame(spark, a=A, b=B, parts=None):
    df = spark.createDataFrame(list(zip(a, b)), "a array<double>, b array<double>")
    return df.repartition(parts) if parts else df


def test_gram_and_cross_product(spark):
    ata, atb, n = collect_statistics(normal_equation_cells(frame(spark), "a", "b"))[0]
    assert np.array_equal(ata, [[2, 1], [1, 2]])
    assert np.array_equal(atb, [[2, -2], [0, 0]])
    assert n == 3


def test_few_rows_are_featurized_at_once(spark):
    rows = spark.range(3000).select(F.array(F.col("id") % 3 + 1.0, F.lit(1.0)).alias("a"), F.array(F.lit(2.0)).alias("b"))

    def doubled(x):
        assert len(x) <= 1024
        return 2 * x

    ata, atb, n = collect_statistics(normal_equation_cells(rows.coalesce(1), "a", "b", doubled))[0]
    assert n == 3000 and np.array_equal(ata, [[56000, 24000], [24000, 12000]]) and np.array_equal(atb, [[24000], [12000]])


def test_fit_and_scores(spark):
    model = fit_vectors(frame(spark), "a", "b")
    assert np.allclose(model.weights, [[4 / 3, -4 / 3], [-2 / 3, 2 / 3]])
    scores = frame(spark).select(model.scores_column("a").alias("s")).collect()
    assert np.allclose([r.s for r in scores], [[4 / 3, -4 / 3], [-2 / 3, 2 / 3], [2 / 3, -2 / 3]])


def test_partitioning_changes_only_rounding(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=(200, 6)).tolist()
    b = rng.normal(size=(200, 3)).tolist()
    one = collect_statistics(normal_equation_cells(frame(spark, a, b).coalesce(1), "a", "b"))[0]
    # more partitions than rows in some of them, so several are empty
    many = collect_statistics(normal_equation_cells(frame(spark, a, b, parts=250), "a", "b"))[0]
    assert np.allclose(one[0], many[0], rtol=1e-12, atol=1e-9)
    assert np.allclose(one[1], many[1], rtol=1e-12, atol=1e-9)
    assert one[2] == many[2] == 200
    w = solve_least_squares(*one)
    resid = np.asarray(a).T @ (np.asarray(a) @ w - np.asarray(b))
    assert np.abs(resid).max() < 1e-9


def test_singular_and_underdetermined_fail(spark):
    with pytest.raises(SingularNormalMatrixError):
        fit_vectors(frame(spark, [[1.0, 1.0], [2.0, 2.0]], [[1.0], [2.0]]), "a", "b")
    with pytest.raises(SingularNormalMatrixError):
        fit_vectors(frame(spark, [[1.0, 2.0, 3.0]], [[1.0]]), "a", "b")
    with pytest.raises(SingularNormalMatrixError):
        fit_vectors(frame(spark).filter(F.lit(False)), "a", "b")


def test_ridge_solves_any_system():
    ata = np.array([[1.0, 1.0], [1.0, 1.0]])
    atb = np.array([[1.0], [1.0]])
    w = solve_least_squares(ata, atb, 1, ridge=1.0)
    assert np.allclose((ata + np.eye(2)) @ w, atb)
    assert np.array_equal(solve_least_squares(np.zeros((2, 2)), np.zeros((2, 1)), 0, ridge=5.0), np.zeros((2, 1)))
    info = spectrum(ata)
    assert info["rank"] == 1 and info["condition"] is None
