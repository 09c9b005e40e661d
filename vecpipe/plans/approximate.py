"""Approximate jobs: feature quantiles, sampled held-out error, sketched least squares."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecpipe.functions.arrays import as_array, to_matrix
from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.evaluation import error_summary
from vecpipe.operators.least_squares import weights_frame
from vecpipe.operators.normal_equations import PACKED_SCHEMA, packed_batch, sum_packed_rows
from vecpipe.operators.solve import SingularNormalMatrixError
from vecpipe.plans.standard import STANDARD_RECIPE, clean_split, fit_standard, predictions

QUANTILES = (0.01, 0.5, 0.99)
# Rows that a task sorts at a time, and the values per feature that stand for them: the
# rank of a quantile is off by at most 1 / (2 * QUANTILE_POINTS) of the rows.
QUANTILE_ROWS = 16_384
QUANTILE_POINTS = 256
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17
# Rows of the CountSketch: residual is about (1 + p / rows) times the optimum.
SKETCH_ROWS = 8192
SKETCH_SEED = 29


def quantile_points(examples: DataFrame, recipe: RandomFFTRecipe) -> DataFrame:
    """(feature_idx, value, weight): values at even ranks that stand for ``weight`` rows each."""
    featurize, width = recipe.featurizer(), recipe.width

    def points(parts: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.sort(np.vstack(parts).T, axis=1)
        features, n = columns.shape
        edges = np.unique(np.arange(QUANTILE_POINTS + 1) * n // QUANTILE_POINTS)
        weight = np.diff(edges)
        values = columns[:, edges[:-1] + weight // 2]
        index = np.repeat(np.arange(features, dtype=np.int32), len(weight))
        columns = [pa.array(index), pa.array(values.ravel()), pa.array(np.tile(weight, features))]
        return pa.RecordBatch.from_arrays(columns, ["feature_idx", "value", "weight"])

    def summarize(batches):
        parts, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), QUANTILE_ROWS):
                parts.append(featurize(to_matrix(batch.column(0).slice(start, QUANTILE_ROWS), width, "quantile_points")))
                n += len(parts[-1])
                if n >= QUANTILE_ROWS:
                    yield points(parts)
                    parts, n = [], 0
        if n:
            yield points(parts)

    return examples.select("features").mapInArrow(summarize, "feature_idx int, value double, weight long")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of every pre-rectifier feature of the train rows.

    Tasks sort thousands of rows at a time and pass on a few values per feature with the
    number of rows each stands for; the quantiles are read off the running sums.
    """
    recipe = STANDARD_RECIPE
    unrectified = RandomFFTRecipe(recipe.width, recipe.seed, float("-inf"), 0.0)
    points = quantile_points(clean_split(spark, data_dir, "train"), unrectified)
    per_feature = Window.partitionBy("feature_idx")
    up_to = per_feature.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = points.select(
        "feature_idx", "value", F.sum("weight").over(up_to).alias("rank"), F.sum("weight").over(per_feature).alias("n")
    )
    found = [F.min(F.when(F.col("rank") >= q * F.col("n"), F.col("value"))) for q in QUANTILES]
    pairs = [F.struct(F.lit(q).alias("q"), value.alias("value")) for q, value in zip(QUANTILES, found, strict=True)]
    return ranked.groupBy("feature_idx").agg(F.array(*pairs).alias("pairs")).select("feature_idx", F.inline("pairs"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of ``key``.

    Unlike ``DataFrame.sample`` after a shuffle, the choice does not depend on
    row order within a partition, so a retried task keeps the same rows.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return df.filter(draw < fraction)


def approx_error_percent(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """Held-out error estimated on a Bernoulli sample of the clean test rows.

    Only the sampled rows are featurized and scored.
    """
    model = fit_standard(spark, data_dir)
    test = clean_split(spark, data_dir, "test").select("example_id", "label", "features")
    sampled = bernoulli_sample(test, "example_id", fraction, seed)
    return error_summary(predictions(model, sampled)).withColumnRenamed("n_rows", "n_sampled")


def sketch_rows(examples: DataFrame, recipe=STANDARD_RECIPE, rows: int = SKETCH_ROWS,
                seed: int = SKETCH_SEED) -> DataFrame:
    """CountSketch ``S [A | B]``: each row is added with a random sign into one of ``rows`` buckets.

    Bucket and sign come from hashes of ``example_id``, so they do not depend
    on partitioning. Each task emits one packed row per bucket it touched
    (``i`` is the bucket, ``vals`` the p + K summed values); the packed rows are
    summed per bucket on the reduce side.
    """
    bucket = F.pmod(F.xxhash64(F.col("example_id"), F.lit(seed)), F.lit(rows))
    sign = F.when(F.pmod(F.xxhash64(F.col("example_id"), F.lit(seed + 1)), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    prepared = examples.select(
        "features", label_indicators("label", recipe.num_classes).alias("target"),
        bucket.alias("bucket"), sign.alias("sign"),
    )
    featurize = recipe.featurizer()
    width = recipe.width

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a = featurize(to_matrix(batch.column(0), width, "sketched_least_squares"))
            b = to_matrix(batch.column(1), None, "sketched_least_squares target")
            ab = np.hstack([a, b]) * as_array(batch.column(3)).to_numpy(zero_copy_only=False)[:, None]
            keys = as_array(batch.column(2)).to_numpy(zero_copy_only=False)
            order = np.argsort(keys, kind="stable")
            uniq, starts = np.unique(keys[order], return_index=True)
            summed = np.add.reduceat(ab[order], starts, axis=0)
            for k, row in zip(uniq.tolist(), summed):
                if k in acc:
                    acc[k] += row
                else:
                    acc[k] = row
        if acc:
            yield packed_batch([(0, 0, int(k)) for k in acc], list(acc.values()))

    return sum_packed_rows(prepared.mapInArrow(partial, PACKED_SCHEMA))


def sketched_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares solved on a CountSketch of the featurized train rows instead of all rows.

    The sketch has a fixed number of rows whatever the training set size; its
    solution's residual is within a few percent of the exact fit's.
    """
    recipe = STANDARD_RECIPE
    train = clean_split(spark, data_dir, "train").select("example_id", "features", "label")
    table = sketch_rows(train, recipe).toArrow()
    p = recipe.feature_width
    vals = as_array(table.column("vals"))
    if not len(vals):
        raise SingularNormalMatrixError("sketched least squares: no training rows")
    sketch = vals.flatten().to_numpy(zero_copy_only=False).reshape(len(vals), -1)
    w, *_ = np.linalg.lstsq(sketch[:, :p], sketch[:, p:], rcond=None)
    return weights_frame(spark, w)
