"""Reproducible shuffle of documents into shards of equal counts.

Documents get global row numbers 0 .. n-1, and a keyed permutation of 0 .. n-1 deals
the numbers to shards and slots. Both directions are formulas: the place of a row
follows from its number, and the row in a place from shard and slot, so a loader can
fetch any slot without an index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered within hash ranges of their keys; a range's rows are sorted in one task.
NUMBERING_RANGES = 4096
FEISTEL_ROUNDS = 4
MAX_WALK = 64


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("long"))


def _halves(n: int) -> tuple[int, int]:
    """Two factors whose product is at least n and exceeds it by less than the first."""
    a = max(1, math.isqrt(max(0, n - 1)) + 1)
    return a, max(1, -(-n // a))


def _pass(x: Column, n: int, seed: int, backwards: bool) -> Column:
    """One run of the Feistel network over 0 .. a*b-1."""
    a, b = _halves(n)
    left, right = _div(x, b), F.pmod(x, F.lit(b).cast("long"))
    rounds = range(FEISTEL_ROUNDS)
    for k in reversed(rounds) if backwards else rounds:
        word = F.xxhash64(F.lit(seed), F.lit(k), right if k % 2 == 0 else left)
        step = F.pmod(word, F.lit(a if k % 2 == 0 else b).cast("long"))
        step = -step if backwards else step
        if k % 2 == 0:
            left = F.pmod(left + step, F.lit(a).cast("long"))
        else:
            right = F.pmod(right + step, F.lit(b).cast("long"))
    return left * F.lit(b).cast("long") + right


def permuted(x: Column, n: int, seed: int = 0, backwards: bool = False) -> Column:
    """A keyed permutation of 0 .. n-1 (or its inverse) applied to ``x``.

    The network permutes slightly more than n numbers; one that lands at n or above is
    permuted again until it is below n, which keeps the whole one to one. Under 1 in
    sqrt(n) numbers need that at all.
    """
    a, b = _halves(n)
    once = _pass(x, n, seed, backwards)
    walk = min(a * b - n, MAX_WALK)
    if not walk:
        return once
    steps = F.sequence(F.lit(1), F.lit(walk))
    again = F.aggregate(
        steps, once, lambda y, _: F.when(y < n, y).otherwise(_pass(y, n, seed, backwards))
    )
    return again


def shard_and_slot(row_number: Column, n: int, shards: int, seed: int = 0) -> tuple[Column, Column]:
    """Place of a global row number among n rows."""
    place = permuted(row_number, n, seed)
    return F.pmod(place, F.lit(shards).cast("long")), _div(place, shards)


def row_number_at(shard: Column, slot: Column, n: int, shards: int, seed: int = 0) -> Column:
    """Global row number in a place: the inverse of ``shard_and_slot``."""
    return permuted(slot.cast("long") * shards + shard, n, seed, backwards=True)


def numbered(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Adds ``row_number``, 0 .. n-1 without gaps, which depends on the keys' values alone.

    Rows are sorted within hash ranges of their keys, and each range starts where the
    one before ends. ``rows`` is read twice. Returns the rows and n.
    """
    span = F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_RANGES))
    rows = rows.withColumn("_range", span)
    counts = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    starts = starts.checkpoint()
    total = starts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    joined = rows.withColumn("_place", place).join(F.broadcast(starts.drop("_n")), "_range")
    return joined.withColumn("row_number", F.col("_start") + F.col("_place") - 1).drop("_range", "_place", "_start"), total


def sharded(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Deals documents to ``shards`` shards in a random order that a rerun repeats.

    Returns a row per input row: id, ``size`` (bytes of the text and 16 for its frame),
    ``text_crc32``, ``row_number``, ``shard``, ``slot`` (0, 1, ... within the shard).
    Counts of shards differ by one at most. NULL ids are numbered like others; equal rows
    get different places.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).checkpoint()
    rows, total = numbered(rows, ["id", "text_crc32", "size"])
    shard, slot = shard_and_slot(F.col("row_number"), max(1, total), shards, seed)
    return rows.select(
        F.col("id").alias(id_col), "size", "text_crc32", "row_number",
        shard.cast("int").alias("shard"), slot.cast("long").alias("slot"),
    )
