"""Quality grades of documents by ordinal regression on hashed text features.

A cumulative-link model: one weight per hashed feature gives a document its score, and
ordered thresholds between the grades turn the score into the probability of each grade
or better. All grades share the weights, so ratings of any grade teach all others. Most
weights are zero: the many words that say nothing about a grade do not drown the few that do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecpipe.llm.text import BYTE_CODES, hashed_words, mix, text_slices

FEATURE_BITS = 18
# Rated documents that the model is fitted on at most, drawn by a hash of their ids.
MAX_RATED = 12_000
BEGINNING = 5  # bytes
STEPS = 200
PENALTY = 3e-4  # of the sum of absolute weights, against the mean log likelihood
PAIRS_AT_ONCE = 1 << 20  # (text, feature) pairs that a step of the fit adds up at a time


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: which of 2^18 hashed features each text of a batch has.

    Features are its words and their beginnings with A-Z as a-z, the words' last two bytes
    as written, and how often it repeats its beginnings on average.
    """
    words = hashed_words(texts)
    first, last, data = words.first, words.last, words.data
    starts = np.zeros(len(first), np.uint64)
    for k in range(BEGINNING):
        code = BYTE_CODES[data[np.minimum(first + k, last)]] * np.uint64(2 * k + 1)
        starts += np.where(first + k <= last, code, 0)
    ends = data[last].astype(np.uint64) + np.uint64(256) * np.where(last > first, data[last - 1], 0).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), words.counts)

    def distinct(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        buckets = mix(values) >> np.uint64(64 - FEATURE_BITS)
        return np.unique((rows.astype(np.uint64) << np.uint64(FEATURE_BITS)) | buckets)

    whole = distinct(text, words.hashes + np.uint64(1 << 41))

    begun = distinct(text, starts)
    kinds = np.bincount((begun >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=len(texts))
    repeats = np.where(kinds > 0, 2 * np.log2(np.maximum(words.counts, 1) / np.maximum(kinds, 1)), -1)
    level = distinct(np.arange(len(texts)), repeats.astype(np.int64).astype(np.uint64) + np.uint64(1 << 40))
    pairs = np.unique(np.concatenate([whole, begun, distinct(text, ends + np.uint64(1 << 20)), level]))
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Feature weights, and thresholds between neighbouring grades in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: Column) -> Column:
        weights = self.weights.astype(np.float32)

        @F.arrow_udf(T.DoubleType())
        def scores(texts: pa.Array) -> pa.Array:
            found = []
            for start, stop in text_slices(texts, 1 << 20):
                row, feature = features(texts.slice(start, stop - start))
                found.append(np.bincount(row, weights[feature], minlength=stop - start))
            return pa.array(np.concatenate(found) if found else [], pa.float64())

        return scores(text)

    def at_least(self, score: Column, grade: int) -> Column:
        """Probability of ``grade`` or better."""
        return 1 / (1 + F.exp(float(self.thresholds[grade - 1]) - score))

    def expected(self, score: Column) -> Column:
        """Mean of the grade under the model."""
        return sum((self.at_least(score, grade) for grade in range(1, len(self.thresholds) + 1)), F.lit(0.0))


def fit_grades(row: np.ndarray, feature: np.ndarray, grade: np.ndarray, grades: int) -> GradeModel:
    """Maximum likelihood with a penalty on absolute weights, by proximal Adam on all examples."""
    n = len(grade)
    if not n:
        return GradeModel(np.zeros(1 << FEATURE_BITS), np.zeros(grades - 1))
    # An example moves the mean likelihood by at most 1/n per unit of weight, so the penalty
    # holds the weights of rarer features at zero.
    used = np.flatnonzero(np.bincount(feature, minlength=1 << FEATURE_BITS) > PENALTY * n)
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    feature, size = place[feature], len(used)
    kept = feature >= 0
    row, feature = row[kept], feature[kept]

    def summed(to: np.ndarray, values: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(length)
        for k in range(0, len(to), PAIRS_AT_ONCE):
            part = slice(k, k + PAIRS_AT_ONCE)
            total += np.bincount(to[part], values[at[part]], minlength=length)
        return total

    below = np.array([(grade < k).sum() + 1.0 for k in range(1, grades)]) / (n + 2)
    values = np.concatenate([np.zeros(size), np.log(below / (1 - below))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[:size], values[size:]
        score = summed(row, weights, feature, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = logistic(edges[grade] - score), logistic(edges[grade + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (slope_high - slope_low) / n
        by_edge = np.bincount(grade, slope_low, minlength=grades)[1:] - np.bincount(grade, slope_high, minlength=grades)[:-1]
        slope = np.concatenate([summed(feature, by_score, row, size), by_edge / n])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = 0.1 * (1 - step / (STEPS + 1)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values = values - rate * mean / (1 - 0.9**step)
        values[:size] = np.sign(values[:size]) * np.maximum(np.abs(values[:size]) - PENALTY * rate[:size], 0)
        values[size:] = np.maximum.accumulate(values[size:])
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = values[:size]
    return GradeModel(weights, values[size:])


def fit_quality(docs: DataFrame, ratings: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fits grades 0 .. ``grades``-1 of rated documents.

    ``ratings`` has (id, grade). At most ``MAX_RATED`` ratings are used; ratings without a
    grade or a document are not. Without any, every probability is one half.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("rated_id"))
    rated = rated.agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("rated_id"), "rated_id").limit(MAX_RATED)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), 1 << 20):
                row, feature = features(batch.column(1).slice(start, stop - start))
                offsets = np.searchsorted(row, np.arange(stop - start + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(offsets, feature.astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), found], ["grade", "features"])

    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(rated), F.col("text_id") == F.col("rated_id"))
    table = rows.select(F.col("grade").cast("int"), "text").mapInArrow(extract, "grade int, features array<int>").toArrow()
    found = table["features"].combine_chunks()
    row = np.repeat(np.arange(len(table), dtype=np.int32), found.value_lengths().to_numpy())
    return fit_grades(row, found.flatten().to_numpy(), table["grade"].to_numpy().astype(np.int64), grades)
