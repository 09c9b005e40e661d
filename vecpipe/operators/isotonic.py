"""Isotonic regression of hits on scores, for any number of rows.

The best non-decreasing fit is constant on blocks of neighbouring scores. Rows are counted
per score and sorted into ranges; each range pools its own blocks, and the blocks of all
ranges are pooled again. Pooling in parts gives the same blocks as pooling one list, since
rows that share a block within a part share one in the whole.

What is left is small: blocks have different means, all fractions of whole numbers, so N
rows leave at most about N^(2/3) blocks, and usually far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.featurize import VECTOR_TYPE, map_by_width

BLOCK_COLUMNS = ["k", "score", "n", "hits"]
# Blocks that the Spark driver pools last; more are first pooled in fewer ranges.
MAX_BLOCKS = 1 << 20

Blocks = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def pooled(k: np.ndarray, score: np.ndarray, n: np.ndarray, hits: np.ndarray) -> Blocks:
    """Joins neighbours of one class k until the share of hits rises from block to block.

    Blocks come sorted by k and score; ``score`` is the lowest of a block. Every pass joins
    whole runs of shares that do not rise.
    """
    while True:
        share = hits / n
        joined = (k[1:] == k[:-1]) & (share[1:] <= share[:-1])
        if not joined.any():
            return k, score, n, hits
        first = np.flatnonzero(np.append(True, ~joined))
        k, score, n, hits = k[first], score[first], np.add.reduceat(n, first), np.add.reduceat(hits, first)


def _pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = None
    for batch in batches:
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if len(rows[0]):
            blocks = pooled(*(rows if blocks is None else map(np.append, blocks, rows)))
    if blocks is not None:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in blocks], BLOCK_COLUMNS)


def isotonic_steps(judged: DataFrame, classes: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per class the steps of its best non-decreasing function: lowest scores and values.

    ``judged`` holds (k, score, hit): a class from 0, its score of some example, and
    whether that example is of the class. Raises ``ValueError`` for a class without rows.
    """
    counts = judged.groupBy("k", "score").agg(F.count("*").alias("n"), F.sum(F.col("hit").cast("long")).alias("hits"))
    schema = "k int, score double, n long, hits long"

    def pool(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("k", "score").mapInArrow(_pool_range, schema).checkpoint()

    blocks = pool(counts.select(F.col("k").cast("int"), "score", "n", "hits").repartitionByRange("k", "score"))
    left, before = blocks.count(), None
    while left > MAX_BLOCKS and left != before:
        blocks = pool(blocks.repartitionByRange(-(-left // MAX_BLOCKS), "k", "score"))
        left, before = blocks.count(), left
    table = blocks.toArrow().sort_by([("k", "ascending"), ("score", "ascending")])
    k, score, n, hits = pooled(*(table[name].to_numpy() for name in BLOCK_COLUMNS))
    steps = [(score[k == c], (hits / n)[k == c]) for c in range(classes)]
    if any(len(lowest) == 0 for lowest, _ in steps):
        raise ValueError("isotonic regression: a class without judged examples")
    return steps


def probabilities_column(scores: str, steps: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """Class probabilities of a column of class scores: each class's step, scaled to sum to 1.

    A score below all steps gets the first. Where every class has the value 0, all are
    equally likely.
    """

    def kernel(rows: np.ndarray) -> np.ndarray:
        found = np.empty_like(rows)
        for c, (lowest, value) in enumerate(steps):
            found[:, c] = value[np.maximum(np.searchsorted(lowest, rows[:, c], side="right") - 1, 0)]
        total = found.sum(axis=1, keepdims=True)
        return np.divide(found, total, out=np.full_like(found, 1 / len(steps)), where=total > 0)

    @F.arrow_udf(VECTOR_TYPE)
    def probabilities(column: pa.Array) -> pa.Array:
        return map_by_width(column, kernel, "class_probabilities", len(steps))

    return probabilities(F.col(scores))
