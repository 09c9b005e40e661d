"""The robust fit, the fit without dependent features, class probabilities and the choice of scans to label."""

import numpy as np
import pytest
from brute_force import BruteForce, indicators

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.operators import isotonic
from vecpipe.operators.independent_features import independent_columns
from vecpipe.operators.informative_rows import most_informative
from vecpipe.operators.robust_least_squares import BEND, fit_robust
from vecpipe.plans import probabilities, review, robust_fits
from vecpipe.plans.random_fft import RIDGE_LAMBDA

SMALL = RandomFFTRecipe(width=20, num_classes=4)


@pytest.fixture(scope="module")
def ref(sf001):
    return BruteForce(sf001)


@pytest.fixture(scope="module")
def few(sf0001):
    """Fewer training scans than features."""
    return BruteForce(sf0001)


def made_up_examples(spark, n: int):
    """Rows made up for the test, whose label mostly follows from the first values."""
    rng = np.random.default_rng(n)
    x = rng.random((n, 20))
    label = np.where(rng.random(n) < 0.1, rng.integers(1, 5, n), x[:, :4].argmax(axis=1) + 1) if n else np.zeros(0)
    rows = [(k, a.tolist(), float(c)) for k, (a, c) in enumerate(zip(x, label, strict=True))]
    return x, label, spark.createDataFrame(rows, "example_id long, features array<double>, label double").repartition(3)


def robust_loss(a, b, w):
    r = np.linalg.norm(a @ w - b, axis=1)
    return np.where(r <= BEND, r * r, 2 * BEND * r - BEND**2).sum()


def least_robust_loss(a, b):
    """By many plain reweighted fits."""
    weight = np.ones(len(a))
    for _ in range(40):
        root = np.sqrt(weight)[:, None]
        w = np.linalg.lstsq(root * a, root * b, rcond=None)[0]
        weight = np.minimum(1, BEND / np.maximum(np.linalg.norm(a @ w - b, axis=1), 1e-12))
    return robust_loss(a, b, w)


@pytest.mark.parametrize("n", [0, 1, 9, 20, 500])
def test_robust_fit_is_near_its_best(spark, n):
    x, label, examples = made_up_examples(spark, n)
    w = fit_robust(examples, SMALL)
    if n == 0:
        assert w.shape == (16, 4) and not w.any()
        return
    a, b = SMALL.featurizer()(x), indicators(label, 4)
    assert robust_loss(a, b, w) <= 1.001 * least_robust_loss(a, b) + 1e-6 * n


def test_robust_fit_job(spark, sf001, ref):
    got = robust_fits.robust_least_squares_fit(spark, sf001).toPandas().sort_values(["feature_idx", "class_label"])
    train = ref.rows("train")
    a, b = ref.a[train], indicators(ref.label[train])
    assert len(got) == 5120
    assert robust_loss(a, b, got.weight.to_numpy().reshape(512, 10)) <= 1.001 * least_robust_loss(a, b)


def independent_by_projection(a):
    """Squared distance of each column from all kept ones before it, by projection on the rows."""
    basis, kept = np.zeros((len(a), 0)), []
    for column in a.T:
        rest = column - basis @ (basis.T @ column)
        rest -= basis @ (basis.T @ rest)
        kept.append(bool(rest @ rest > 1e-8 * (column @ column)))
        if kept[-1]:
            basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    return np.array(kept)


def test_independent_columns():
    rng = np.random.default_rng(3)
    a = rng.random((40, 9)) * 10.0 ** rng.integers(-3, 4, 9)
    a[:, 2], a[:, 5], a[:, 7] = 0, a[:, 0] - 3 * a[:, 1], 2 * a[:, 6]
    assert independent_columns(a.T @ a, 40).tolist() == independent_by_projection(a).tolist()
    assert np.flatnonzero(~independent_columns(a.T @ a, 40)).tolist() == [2, 5, 7]
    assert independent_columns(a[:3].T @ a[:3], 3).sum() == 3
    assert not independent_columns(np.zeros((9, 9)), 0).any()


@pytest.mark.parametrize("size", ["few", "ref"])
def test_fit_without_dependent_features(spark, sf001, sf0001, request, size):
    brute = request.getfixturevalue(size)
    got = robust_fits.fit_without_dependent_features(spark, sf0001 if size == "few" else sf001).toPandas().sort_values("feature_idx")
    train = brute.rows("train")
    a, b = brute.a[train], indicators(brute.label[train])
    kept, w = got.kept.to_numpy(), np.stack(got.weights)
    assert (kept == independent_by_projection(a)).all() and kept.sum() == min(len(a), 512)
    assert not w[~kept].any()
    best = ((a[:, kept] @ np.linalg.lstsq(a[:, kept], b, rcond=None)[0] - b) ** 2).sum()
    assert ((a @ w - b) ** 2).sum() <= best + 1e-6 * (b * b).sum()


def pooled_one_by_one(score, hit):
    """Isotonic regression of one list, a score at a time."""
    blocks = []
    for s in np.unique(score):
        blocks.append([s, (score == s).sum(), hit[score == s].sum()])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, n, hits = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += hits
    return np.array([b[0] for b in blocks]), np.array([b[2] / b[1] for b in blocks])


def value_at(steps, score):
    return steps[1][np.maximum(np.searchsorted(steps[0], score, side="right") - 1, 0)]


@pytest.mark.parametrize("max_blocks", [1 << 20, 5])
def test_isotonic_steps_equal_one_list(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(isotonic, "MAX_BLOCKS", max_blocks)
    rng = np.random.default_rng(11)
    k, score = rng.integers(0, 3, 3000), np.round(rng.normal(size=3000), 2)
    hit = rng.random(3000) < 1 / (1 + np.exp(-score * k))
    rows = [(int(c), float(s), bool(h)) for c, s, h in zip(k, score, hit, strict=True)]
    judged = spark.createDataFrame(rows, "k int, score double, hit boolean").repartition(7)
    for c, (lowest, value) in enumerate(isotonic.isotonic_steps(judged, 3)):
        want = pooled_one_by_one(score[k == c], hit[k == c])
        assert np.array_equal(lowest, want[0]) and np.allclose(value, want[1])
    with pytest.raises(ValueError, match="without judged examples"):
        isotonic.isotonic_steps(judged, 4)


def test_class_probabilities(spark, sf001, ref):
    got = probabilities.class_probabilities(spark, sf001).toPandas().set_index("example_id").sort_index()
    test, new = ref.rows("test"), ref.rows("score")
    steps = [pooled_one_by_one(ref.scores[test, c], ref.label[test] == c + 1) for c in range(10)]
    want = np.stack([value_at(steps[c], ref.scores[new, c]) for c in range(10)], axis=1)
    total = want.sum(axis=1, keepdims=True)
    want = np.where(total > 0, want / np.where(total > 0, total, 1), 0.1)
    assert list(got.index) == list(ref.df.example_id[new])
    assert np.allclose(np.stack(got.probabilities), want, atol=1e-9)


def greedy(ids, a, information, count):
    inverse, chosen, left = np.linalg.inv(information), [], list(np.argsort(ids))
    while left and len(chosen) < count:
        gain = np.einsum("ij,jk,ik->i", a[left], inverse, a[left])
        at = int(np.flatnonzero(gain >= gain.max() * (1 - 1e-9))[0])
        row = left.pop(at)
        chosen.append((int(ids[row]), gain[at]))
        step = inverse @ a[row]
        inverse -= np.outer(step, step) / (1 + gain[at])
    return chosen


@pytest.mark.parametrize("contenders", [2, 7, 1000])
def test_most_informative_equals_greedy_choice(spark, contenders):
    x, _, examples = made_up_examples(spark, 60)
    twice = examples.selectExpr("example_id + 100 AS example_id", "features", "label")
    found = most_informative(examples.union(twice), SMALL, 0.3 * np.eye(16), 12, contenders=contenders)
    a = SMALL.featurizer()(np.vstack([x, x]))
    want = greedy(np.append(np.arange(60), np.arange(60) + 100), a, 0.3 * np.eye(16), 12)
    assert [i for i, _ in found] == [i for i, _ in want]
    assert np.allclose([g for _, g in found], [g for _, g in want])
    assert len(most_informative(examples.limit(3), SMALL, np.eye(16), 25)) == 3
    assert most_informative(examples.limit(0), SMALL, np.eye(16), 25) == []


def test_scans_to_label_next(spark, sf001, ref):
    got = review.scans_to_label_next(spark, sf001).orderBy("rank").collect()
    new = ref.rows("score")
    want = greedy(ref.df.example_id.to_numpy()[new], ref.a[new], ref.ata + RIDGE_LAMBDA * np.eye(512), 100)
    assert [r.example_id for r in got] == [i for i, _ in want]
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert np.allclose([r.gain for r in got], [g for _, g in want], rtol=1e-7)
