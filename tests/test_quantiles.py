"""Ranks of the approximate feature quantiles, and how little they are read off."""

import numpy as np

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.plans import approximate


def test_points_stand_for_all_rows(spark, monkeypatch):
    """Few values a feature keep every rank within 1%; the vectors are made up."""
    monkeypatch.setattr(approximate, "QUANTILE_ROWS", 1000)
    recipe = RandomFFTRecipe(width=8, floor=float("-inf"))
    x = np.random.default_rng(4).integers(0, 256, (5300, 8)).astype(float)
    rows = spark.createDataFrame([(v,) for v in x.tolist()], "features array<double>").repartition(2)
    found = approximate.quantile_points(rows, recipe).toPandas()
    values = recipe.featurizer()(x)
    assert len(found) <= 4 * 256 * 8
    for feature, points in found.groupby("feature_idx"):
        points = points.sort_values("value")
        below = np.searchsorted(np.sort(values[:, feature]), points.value)
        assert points.weight.sum() == 5300 and np.isin(points.value, values[:, feature]).all()
        assert np.abs(below - points.weight.cumsum()).max() <= 0.01 * 5300
