"""Routing of uncertain scans and doubtful labels, against NumPy."""

import numpy as np
import pytest

from brute_force import BruteForce, indicators
from vecpipe.plans import review


@pytest.fixture(scope="module")
def ref(sf001):
    return BruteForce(sf001)


def smallest_margin(margin, wrong, percent=2):
    good = [t for t in np.unique(margin) if 100 * wrong[margin >= t].sum() <= percent * (margin >= t).sum()]
    return min(good, default=None)


def test_accept_threshold(spark):
    rng = np.random.default_rng(5)
    for n, share in ((2000, 0.2), (300, 0.02), (50, 1.0)):
        margin = np.round(rng.exponential(size=n), 2)
        wrong = (rng.random(n) < share * np.exp(-margin)) | (share == 1.0)
        rows = spark.createDataFrame([(float(m), float(w)) for m, w in zip(margin, wrong)], "margin double, wrong double")
        assert review.accept_threshold(rows) == smallest_margin(margin, wrong)
    assert review.accept_threshold(rows.limit(0)) is None


def test_route_unlabeled_scans(spark, sf001, ref, scratch):
    top = np.sort(ref.scores, axis=1)
    margin = top[:, -1] - top[:, -2]
    test, new = ref.rows("test"), ref.rows("score")
    want = smallest_margin(margin[test], (ref.pred != ref.label)[test])
    got = review.route_unlabeled_scans(spark, sf001, f"{scratch}/routed").toPandas().set_index("example_id").sort_index()
    assert list(got.index) == list(ref.df.example_id[new])
    assert (got.predicted_label == ref.pred[new]).all()
    assert np.allclose(got.margin, margin[new], atol=1e-8) and np.allclose(got.threshold, want, atol=1e-8)
    assert ((got.route == "accept") == (margin[new] >= want)).all()
    assert set(got.route) == {"accept", "review"}


def test_suspect_train_labels(spark, sf001, ref):
    train = ref.rows("train")
    ids, a, label = ref.df.example_id.values[train], ref.a[train], ref.label[train].astype(int)
    scores = np.zeros((len(ids), 10))
    for fold in range(5):
        own = ids % 5 == fold
        w = np.linalg.lstsq(a[~own], indicators(label[~own]), rcond=None)[0]
        scores[own] = a[own] @ w
    level = np.array([scores[label == c, c - 1].mean() for c in range(1, 11)])
    best = scores.argmax(axis=1)
    suspect = (best + 1 != label) & (scores.max(axis=1) >= level[best])
    got = review.suspect_train_labels(spark, sf001).toPandas().set_index("example_id").sort_index()
    assert list(got.index) == list(ids[suspect]) and suspect.any()
    assert (got.suggested_label == best[suspect] + 1).all() and (got.label == label[suspect]).all()
    assert np.allclose(got.label_score, scores[suspect, label[suspect] - 1], atol=1e-7)
    assert np.allclose(got.suggested_score, scores.max(axis=1)[suspect], atol=1e-7)
