"""Jobs that change stored models and scans: promoting a refit and forgetting a writer."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute_force import BruteForce, indicators
from conftest import duck
from vecpipe.operators.solve import SingularNormalMatrixError
from vecpipe.plans import forgetting, promotion, random_fft, stored_models


@pytest.fixture(scope="module")
def ref(sf001):
    return BruteForce(sf001)


def matrix(weights):
    pdf = weights.toPandas()
    assert len(pdf) == 5120
    w = np.full((512, 10), np.nan)
    w[pdf.feature_idx.values, pdf.class_label.values - 1] = pdf.weight.values
    return w


def close(found, want):
    return (np.abs(found - want) <= 1e-6 * np.abs(want).max(axis=0)).all()


def test_first_model_of_a_registry_is_promoted_and_scores_alike(spark, sf001, ref, scratch):
    for name in promotion.REGISTRY_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    row = promotion.promote_refitted_model(spark, sf001, scratch).first()
    assert row.promoted and row.champion_id is row.champion_wrong is row.only_champion_wrong is row.only_challenger_wrong is None
    name = spark.read.parquet(f"{scratch}/stored_models.parquet").first().model_name
    found = stored_models.score_with_stored_model(spark, sf001, name, scratch).toPandas().set_index("example_id").sort_index()
    assert np.allclose(np.stack(found.scores.values), ref.scores, atol=1e-6)


def test_a_singular_refit_registers_nothing(spark, sf0001, scratch):
    promotion.copy_registry(spark, sf0001, scratch)
    count = spark.read.parquet(f"{scratch}/stored_models.parquet").count()
    few = f"{scratch}/few"
    spark.read.parquet(f"{sf0001}/scan_examples.parquet").limit(200).write.parquet(f"{few}/scan_examples.parquet")
    with pytest.raises(SingularNormalMatrixError):
        promotion.promote_refitted_model(spark, few, scratch)
    assert spark.read.parquet(f"{scratch}/stored_models.parquet").count() == count


def test_forgetting_a_writer(spark, sf001, ref, scratch):
    writer = forgetting.WRITER_ID
    assert duck(sf001).execute(f"SELECT count(*) FROM scan_examples WHERE writer_id = {writer}").fetchone()[0] > 0
    forgetting.build_scan_store(spark, spark.read.parquet(f"{sf001}/scan_examples.parquet"), scratch)
    assert close(matrix(forgetting.stored_weights(spark, scratch)), matrix(random_fft.random_fft_fit(spark, sf001)))

    left = ref.rows("train") & (ref.df.writer_id != writer).fillna(True).values.astype(bool)
    want = np.linalg.lstsq(ref.a[left], indicators(ref.label[left]), rcond=None)[0]
    assert close(matrix(forgetting.forget_writer(spark, sf001, writer, scratch)), want)
    # Forgetting again, or a writer without scans, changes nothing.
    assert close(matrix(forgetting.forget_writer(spark, sf001, writer, scratch)), want)
    assert close(matrix(forgetting.forget_writer(spark, sf001, -1, scratch)), want)

    newest = forgetting.generations(spark, scratch)[-1]
    assert len(forgetting.superseded_generations(spark, scratch)) == 3
    examples = spark.read.parquet(f"{newest}/examples")
    assert examples.where(F.col("writer_id") == writer).isEmpty() and not examples.where("writer_id IS NULL").isEmpty()
    predicted = spark.read.parquet(f"{newest}/predictions")
    assert predicted.count() == ((ref.df.writer_id != writer).fillna(True)).sum()


def test_a_store_keeps_its_model_when_too_few_rows_are_left(spark, sf001, scratch):
    scan = spark.read.parquet(f"{sf001}/scan_examples.parquet").withColumn("writer_id", F.lit(7).cast("bigint"))
    forgetting.build_scan_store(spark, scan, scratch)
    with pytest.raises(SingularNormalMatrixError):
        forgetting.forget(spark, scratch, 7)
    assert len(forgetting.generations(spark, scratch)) == 1
