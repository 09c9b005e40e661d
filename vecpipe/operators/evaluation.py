"""Scoring rows with a linear model and summarizing classification errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.vectors import argmax_class, misclassified


def error_percent_column(n_wrong: Column, n_rows: Column) -> Column:
    """``100 * n_wrong / n_rows``, NULL for no rows."""
    return F.try_divide(n_wrong.cast("double") * 100.0, n_rows.cast("double"))


def with_predictions(scored: DataFrame, scores: str = "scores", label: str | None = "label") -> DataFrame:
    """Append ``predicted`` (first highest score, 1-based) and, with a label, ``wrong``."""
    out = scored.withColumn("predicted", argmax_class(scores))
    if label is not None:
        out = out.withColumn("wrong", misclassified(F.col("predicted"), F.col(label)))
    return out


def error_summary(predictions: DataFrame, *keys: str) -> DataFrame:
    """``n_rows, n_wrong, error_percent`` overall or per key, from a ``wrong`` column."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("wrong").cast("bigint").alias("n_wrong")]
    grouped = predictions.groupBy(*keys).agg(*aggs)
    if not keys:
        grouped = grouped.select(
            "n_rows", F.coalesce(F.col("n_wrong"), F.lit(0).cast("bigint")).alias("n_wrong")
        )
    return grouped.withColumn("error_percent", error_percent_column(F.col("n_wrong"), F.col("n_rows")))


def model_error_counts(
    examples: DataFrame,
    base,
    models: dict,
    input_width: int,
    row_group: str | None = None,
) -> DataFrame:
    """``(model_key, n_rows, n_wrong)`` of several linear models in one pass over the examples.

    ``base`` is a NumPy kernel shared by all models (for example sign flip and
    FFT), computed once per batch (without ``row_group`` it may return anything that
    ``post`` understands); ``models`` maps a key to ``(post, W)`` where
    ``post`` finishes the features (for example a rectifier) and ``W`` is the
    weight matrix, or None for a model that could not be fitted (its rows are
    counted, its errors are NULL). Without ``row_group`` every row is scored by
    every model; with it, a row is scored only by the model whose key equals
    its group. Counts are summed per task before the shuffle, so the shuffle
    carries one row per task and model.
    """
    import numpy as np
    import pyarrow as pa

    from vecpipe.functions.arrays import as_array, to_matrix

    keys = list(models)

    def count(batches):
        totals = {k: [0, 0] for k in keys}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = to_matrix(batch.column(0), input_width, "model_error_counts")
            label = as_array(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.float64)
            group = as_array(batch.column(2)).to_numpy(zero_copy_only=False) if row_group else None
            y = base(x)
            for k in keys:
                post, w = models[k]
                yk, lk = (y, label) if group is None else (y[group == k], label[group == k])
                totals[k][0] += len(lk)
                if w is None or len(lk) == 0:
                    continue
                scores = post(yk) @ w
                if np.isnan(scores).any():
                    raise ValueError("model_error_counts: NaN score")
                totals[k][1] += int(((scores.argmax(axis=1) + 1).astype(np.float64) != lk).sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([totals[k][0] for k in keys], pa.int64()),
             pa.array([totals[k][1] for k in keys], pa.int64())],
            names=["model_key", "n_rows", "n_wrong"],
        )

    cols = [F.col("features"), F.col("label")]
    if row_group:
        cols.append(F.col(row_group))
    counts = (
        examples.select(*cols)
        .mapInArrow(count, "model_key bigint, n_rows bigint, n_wrong bigint")
        .groupBy("model_key")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_wrong").alias("n_wrong"))
    )
    unfitted = [k for k in keys if models[k][1] is None]
    if unfitted:
        counts = counts.withColumn(
            "n_wrong", F.when(F.col("model_key").isin(*unfitted), F.lit(None)).otherwise(F.col("n_wrong"))
        )
    return counts
