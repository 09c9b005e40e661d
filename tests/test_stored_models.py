"""Registered models: scoring one model and the leaderboard, against NumPy."""

import numpy as np

from brute_force import BruteForce, cosine_features
from conftest import duck
from vecpipe.functions.signs import sign_vector
from vecpipe.plans import stored_models


def registry(data_dir):
    con = duck(data_dir)
    models = con.execute("SELECT * FROM stored_models").df()
    cells = con.execute("SELECT * FROM model_weights").df()
    return models, cells


def dense(cells, model_id, p, k):
    c = cells[cells.model_id == model_id]
    w = np.full((p, k), np.nan)
    w[c.feature_idx.values, c.class_label.values - 1] = c.weight.values
    return w


def test_score_with_stored_model(spark, sf001):
    ref = BruteForce(sf001)
    models, cells = registry(sf001)
    m = models[models.model_name == "glyph-linear-00"].iloc[0]
    a = cosine_features(ref.x, sign_vector(int(m.sign_key), 784), m.rectifier_floor, m.rectifier_alpha)
    s = a @ dense(cells, m.model_id, 512, 10)
    got = stored_models.score_with_stored_model(spark, sf001).toPandas().set_index("example_id").sort_index()
    assert list(got.index) == list(ref.df.example_id)
    scores = np.stack(got.scores.values)
    assert (np.abs(scores - s) <= 1e-9 * np.abs(s).max(axis=1, keepdims=True)).all()
    assert (got.predicted_label.values == s.argmax(axis=1) + 1).all()


def test_leaderboard(spark, sf001):
    ref = BruteForce(sf001)
    te = ref.rows("test")
    models, cells = registry(sf001)
    board = stored_models.model_leaderboard(spark, sf001).toPandas().set_index("model_id")
    assert len(board) == len(models)
    errors = {}
    for m in models.itertuples():
        row = board.loc[m.model_id]
        if m.input_width != 784:
            assert row.status == "width_mismatch"
            continue
        w = dense(cells, m.model_id, 512, 10)
        if np.isnan(w).any():
            assert row.status == "incomplete" and np.isnan(row.error_percent)
            continue
        a = cosine_features(ref.x[te], sign_vector(int(m.sign_key), 784), m.rectifier_floor, m.rectifier_alpha)
        wrong = int(((a @ w).argmax(axis=1) + 1 != ref.label[te]).sum())
        assert row.status == "ok" and (row.n_rows, row.n_wrong) == (te.sum(), wrong)
        errors[m.model_id] = row.error_percent
    for mid, e in errors.items():
        assert board.loc[mid, "rank"] == 1 + sum(1 for v in errors.values() if v < e)
