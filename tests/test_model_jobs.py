"""Model jobs of the standard recipe against the brute-force NumPy version at sf0.01."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute_force import BruteForce, cosine_features, indicators
from vecpipe.operators.normal_equations import normal_equation_rows
from vecpipe.plans import approximate, diagnostics, random_fft


@pytest.fixture(scope="module")
def ref(sf001):
    return BruteForce(sf001)


def by_id(df):
    return df.toPandas().set_index("example_id").sort_index()


def weights_matrix(pdf, p=512, k=10):
    w = np.full((p, k), np.nan)
    w[pdf.feature_idx.values, pdf.class_label.values - 1] = pdf.weight.values
    return w


def test_random_fft_features(spark, sf001, ref):
    got = by_id(random_fft.random_fft_features(spark, sf001))
    assert list(got.index) == list(ref.df.example_id)
    feats = np.stack(got.features.values)
    tol = 1e-9 * np.abs(ref.x).sum(axis=1, keepdims=True)
    assert (np.abs(feats - ref.a) <= tol).all()
    assert (feats >= 0).all()


def test_normal_equation_sums(spark, sf001, ref):
    pdf = random_fft.normal_equation_sums(spark, sf001).toPandas()
    assert (pdf.n_rows == (ref.split == "train").sum()).all()
    ata = pdf[pdf.matrix == "ata"]
    m = np.zeros((512, 512))
    m[ata.i, ata.j] = ata.value
    scale = np.sqrt(np.outer(np.diag(ref.ata), np.diag(ref.ata)))
    assert (np.abs(m - ref.ata) <= 1e-9 * scale + 1e-9).all()
    atb = pdf[pdf.matrix == "atb"]
    c = np.zeros((512, 10))
    c[atb.i, atb.j] = atb.value
    assert np.allclose(c, ref.atb, rtol=1e-9, atol=1e-6)


def test_gram_matrix(spark, sf001, ref):
    pdf = random_fft.gram_matrix(spark, sf001).toPandas()
    assert len(pdf) == 512 * 512
    m = np.zeros((512, 512))
    m[pdf.i, pdf.j] = pdf.value
    scale = np.sqrt(np.outer(np.diag(ref.ata), np.diag(ref.ata)))
    assert (np.abs(m - ref.ata) <= 1e-9 * scale + 1e-9).all()


def test_cross_product(spark, sf001, ref):
    pdf = random_fft.cross_product(spark, sf001).toPandas()
    assert len(pdf) == 512 * 10
    m = np.zeros((512, 10))
    m[pdf.i, pdf.j] = pdf.value
    assert np.allclose(m, ref.atb, rtol=1e-9, atol=1e-6)


def test_cross_product_leaves_out_the_gram_matrix(spark):
    rows = spark.createDataFrame([([1.0, 2.0], [3.0]), ([4.0, 5.0], [6.0])], "a array<double>, b array<double>")
    found = normal_equation_rows(rows, "a", "b", gram=False).collect()
    assert {(r.m, r.i, tuple(r.vals)) for r in found} == {(1, 0, (27.0,)), (1, 1, (36.0,)), (2, 0, (2.0,))}


def test_random_fft_fit(spark, sf001, ref):
    w = weights_matrix(random_fft.random_fft_fit(spark, sf001).toPandas())
    assert (np.abs(w - ref.w) <= 1e-6 * np.abs(ref.w).max(axis=0)).all()


def test_least_squares_fit_law(spark, sf001, ref):
    pdf = random_fft.least_squares_fit(spark, sf001).toPandas()
    w = np.zeros((512, 2))
    w[pdf.i, pdf.j] = pdf.value
    tr = ref.rows("train")
    a, b = ref.a[tr], np.stack([ref.label[tr], np.ones(tr.sum())], axis=1)
    want = np.linalg.lstsq(a, b, rcond=None)[0]
    assert (np.abs(w - want) <= 1e-6 * np.abs(want).max(axis=0)).all()


def test_evaluate_and_train_test(spark, sf001, ref):
    te = ref.rows("test")
    wrong = int((ref.pred[te] != ref.label[te]).sum())
    row = random_fft.random_fft_evaluate(spark, sf001).first()
    assert (row.n_rows, row.n_wrong) == (te.sum(), wrong)
    assert row.error_percent == pytest.approx(100 * wrong / te.sum())
    tt = {r.split: r for r in random_fft.train_test_error(spark, sf001).collect()}
    tr = ref.rows("train")
    assert tt["test"].n_wrong == wrong
    assert tt["train"].n_wrong == int((ref.pred[tr] != ref.label[tr]).sum())


def test_diagnostics_agree(spark, sf001, ref):
    te = ref.rows("test")
    wrong = int((ref.pred[te] != ref.label[te]).sum())
    per_class = diagnostics.per_class_error(spark, sf001).toPandas()
    assert per_class.n_wrong.sum() == wrong and per_class.n_rows.sum() == te.sum()
    cm = diagnostics.confusion_matrix(spark, sf001).toPandas()
    assert len(cm) == 100 and cm.n_examples.sum() == te.sum()
    assert cm[cm.label == cm.predicted].n_examples.sum() == te.sum() - wrong
    mis = diagnostics.misclassified_examples(spark, sf001).toPandas()
    assert len(mis) == wrong
    assert set(mis.example_id) == set(ref.df.example_id[te][ref.pred[te] != ref.label[te]])
    margin = diagnostics.score_margin(spark, sf001).toPandas()
    assert (margin.margin >= 0).all() and len(margin) == te.sum()
    top = diagnostics.top_k_predictions(spark, sf001).toPandas()
    first = top[top["rank"] == 1].set_index("example_id").sort_index()
    rows = ref.rows(["test", "score"])
    assert list(first.index) == list(ref.df.example_id[rows])
    assert (first.class_label.values == ref.pred[rows]).all()
    assert (top.groupby("example_id")["rank"].count() == 3).all()
    by_writer = diagnostics.error_by_writer(spark, sf001).toPandas()
    assert by_writer.n_rows.sum() == te.sum() and by_writer.writer_id.isna().sum() <= 1
    by_file = diagnostics.error_by_source_file(spark, sf001).toPandas()
    assert by_file.n_rows.sum() == te.sum() and by_file.n_wrong.sum() == wrong


def test_fit_residuals_and_one_vs_rest(spark, sf001, ref):
    res = diagnostics.fit_residuals(spark, sf001).toPandas().set_index(["split", "class_label"])
    assert len(res) == 20
    for split in ("train", "test"):
        rows = ref.rows(split)
        want = np.sqrt(((ref.scores[rows] - indicators(ref.label[rows])) ** 2).mean(axis=0))
        got = res.loc[split].sort_index().rmse.values
        assert np.allclose(got, want, rtol=1e-9)
    assert (res.loc["train"].rmse <= 1.0).all()
    ovr = diagnostics.one_vs_rest_error(spark, sf001).toPandas().sort_values("class_label")
    te = ref.rows("test")
    t = indicators(ref.label[te])
    s = ref.scores[te]
    want = ((s > 0) & (t < 0)) | ((s <= 0) & (t > 0))
    assert ovr.n_wrong.tolist() == want.sum(axis=0).tolist()
    assert ovr.n_positive.tolist() == (t > 0).sum(axis=0).tolist()


def test_classify_unlabeled(spark, sf001, ref):
    got = by_id(random_fft.classify_unlabeled(spark, sf001))
    rows = ref.rows("score")
    assert (got.predicted_label.values == ref.pred[rows]).all()
    assert np.allclose(got.top_score.values, ref.scores[rows].max(axis=1), rtol=1e-9)


def test_ridge_and_condition(spark, sf001, ref):
    w = weights_matrix(random_fft.ridge_least_squares_fit(spark, sf001).toPandas())
    want = np.linalg.solve(ref.ata + 1e6 * np.eye(512), ref.atb)
    assert (np.abs(w - want) <= 1e-6 * np.abs(want).max(axis=0)).all()
    cond = random_fft.normal_matrix_condition(spark, sf001).first()
    eig = np.linalg.eigvalsh(ref.ata)
    assert cond.largest == pytest.approx(eig[-1], rel=1e-9)
    assert cond.smallest == pytest.approx(eig[0], rel=1e-3)
    assert cond.rank == 512


def test_approximate_jobs(spark, sf001, ref):
    tr = ref.rows("train")
    raw = cosine_features(ref.x[tr], ref.signs, rectified=False)
    n = raw.shape[0]
    q = approximate.approx_feature_quantiles(spark, sf001).toPandas()
    assert len(q) == 1536
    for _, r in q.sample(60, random_state=1).iterrows():
        col = np.sort(raw[:, int(r.feature_idx)])
        lo = np.searchsorted(col, r.value, side="left")
        hi = np.searchsorted(col, r.value, side="right")
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
    sample = approximate.approx_error_percent(spark, sf001).first()
    n_test = ref.rows("test").sum()
    assert abs(sample.n_sampled - 0.1 * n_test) <= 3 * np.sqrt(0.09 * n_test)
    w = weights_matrix(approximate.sketched_least_squares(spark, sf001).toPandas())
    b = indicators(ref.label[tr])
    best = np.linalg.norm(ref.a[tr] @ ref.w - b) ** 2
    assert np.linalg.norm(ref.a[tr] @ w - b) ** 2 <= 1.1 * best


def test_error_by_capture_month(spark, sf001, ref):
    got = diagnostics.error_by_capture_month(spark, sf001).toPandas()
    te = ref.rows("test")
    months = pd.to_datetime(ref.df.captured_at[te]).dt.tz_convert("UTC").dt.strftime("%Y-%m")
    wrong = pd.Series(ref.pred[te] != ref.label[te], index=months.index)
    want = wrong.groupby(months).agg(["count", "sum"])
    got_months = pd.to_datetime(got.month).dt.strftime("%Y-%m")
    assert dict(zip(got_months, got.n_rows)) == want["count"].to_dict()
    assert dict(zip(got_months, got.n_wrong)) == want["sum"].astype(int).to_dict()


def test_writer_drift_adds_up(spark, sf001, ref):
    drift = diagnostics.writer_drift(spark, sf001).toPandas()
    by_writer = diagnostics.error_by_writer(spark, sf001).toPandas()
    te = ref.rows("test")
    assert drift.n_rows.sum() == te.sum()
    assert drift.n_wrong.sum() == by_writer.n_wrong.sum()
    summed = drift.groupby(drift.writer_id.fillna(-1)).n_rows.sum().sort_index()
    direct = by_writer.set_index(by_writer.writer_id.fillna(-1)).n_rows.sort_index()
    assert summed.tolist() == direct.tolist()


def test_fit_and_evaluate_on_odd_rows(spark, odd):
    ref = BruteForce(odd)
    w = weights_matrix(random_fft.random_fft_fit(spark, odd).toPandas())
    assert (np.abs(w - ref.w) <= 1e-6 * np.abs(ref.w).max(axis=0)).all()
    te = ref.rows("test")
    row = random_fft.random_fft_evaluate(spark, odd).first()
    assert (row.n_rows, row.n_wrong) == (te.sum(), int((ref.pred[te] != ref.label[te]).sum()))
    feats = random_fft.random_fft_features(spark, odd).select("example_id").toPandas()
    assert feats.example_id.is_unique and len(feats) == len(ref.df)


def test_model_learns(spark, sf001):
    # ten classes: guessing gives about 90% error
    test_error = random_fft.random_fft_evaluate(spark, sf001).first().error_percent
    assert test_error < 20


def test_jobs_read_a_registered_validated_table(spark, sf001, scratch):
    from vecpipe.plans.standard import register_validated_examples, unregister_validated_examples
    from vecpipe.sources.examples import write_validated_examples
    from vecpipe.sources.tables import read_table

    raw = random_fft.random_fft_evaluate(spark, sf001).first()
    write_validated_examples(read_table(spark, sf001, "scan_examples"), f"{scratch}/validated")
    register_validated_examples(spark, sf001, f"{scratch}/validated")
    try:
        df = diagnostics.per_class_error(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
        assert df.toPandas().n_wrong.sum() == raw.n_wrong
        assert random_fft.random_fft_evaluate(spark, sf001).first() == raw
    finally:
        unregister_validated_examples(spark, sf001)


def test_validated_table_is_refused_once_examples_arrive(spark, odd, scratch):
    from vecpipe.plans.standard import clean_split, register_validated_examples, unregister_validated_examples
    from vecpipe.sources.examples import write_validated_examples
    from vecpipe.sources.tables import read_table

    rows = read_table(spark, odd, "scan_examples")
    rows.write.parquet(f"{scratch}/scan_examples.parquet")
    write_validated_examples(rows, f"{scratch}/validated")
    register_validated_examples(spark, scratch, f"{scratch}/validated")
    try:
        assert clean_split(spark, scratch, "train").count() > 0
        more = rows.limit(1).withColumn("example_id", F.lit(-1).cast("bigint"))  # made up for the test
        more.write.mode("append").parquet(f"{scratch}/scan_examples.parquet")
        with pytest.raises(ValueError, match="changed"):
            clean_split(spark, scratch, "train")
        with pytest.raises(ValueError, match="lacks"):
            register_validated_examples(spark, scratch, f"{scratch}/validated")
    finally:
        unregister_validated_examples(spark, scratch)
