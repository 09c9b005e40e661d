"""Mixing sources to target weights: how often each document enters the mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecpipe.llm.columns import unused_names
from vecpipe.llm.text import word_count

# Keys are sorted within this many ranges of a source, each in one task.
KEY_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    ``sizes`` has (source, source_size). Sources in order of their names, NULL last, take
    the weights in turn. No target exceeds ``most`` times its source; what is left over
    goes to the others by weight. That makes each target the smaller of its limit and
    weight x level, and sorted by limit / weight the level follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    rows = rows.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    rows = rows.withColumn("level", (total - full) / open_weight).withColumn("step", F.row_number().over(by_level))
    reached = F.when(F.col("level") <= F.col("full_at"), F.struct("step", "level"))
    level = F.min(reached).over(everything)["level"]
    target = F.least("limit", F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return rows.select("source", "source_size", target.alias("target"))


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Draws a mix of ``share`` times all words, with sources at their target weights.

    Within a source, documents are sorted by a random key (a hash of id and size) and
    taken until the running sum of words meets the target exactly; when the target
    exceeds the source, whole passes over it come first. Running sums are made of sums
    over ranges of keys, so a source of any size is spread over many tasks.

    Returns a row per input row: id, ``size`` in words, ``source_size``, ``target`` of the
    source, ``taken`` (words, repeats counted; the last document of a source may be taken
    in part) and ``copies`` (how often it enters when documents stay whole). NULL is a
    source of its own. Equal rows are drawn one by one.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 1)
    rows = rows.withColumn("key", key).withColumn("range", F.shiftright("key", 63 - KEY_RANGE_BITS)).checkpoint()

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    starts = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("in_source"), F.col("range").alias("in_range"), "words_before", "source_size", "target"
    )

    in_order = Window.partitionBy("source", "range").orderBy("key", "id", "size")
    sums = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range"))
    rows = rows.withColumn("sum_before", sums).join(starts, same)

    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("passes", passes.cast("long"))
    left = budget - F.col("passes") * F.col("source_size") - F.col("words_before") - F.col("sum_before")
    part = F.greatest(F.lit(0), F.least(left, F.col("size")))
    whole = (left > 0) & (2 * left >= F.col("size"))
    return rows.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + part).cast("long").alias("taken"),
        (F.col("passes") + whole.cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, whole, each as often as it enters; all columns stay.

    Rows that share an id are one document here and enter equally often.
    """
    mixed_id, times, copy = added = unused_names(docs, "_mixed_id", "_copies", "_copy")
    copies = mixed(docs, id_col=id_col, **settings).groupBy(F.col(id_col).alias(mixed_id)).agg(F.max("copies").alias(times))
    rows = docs.join(copies.where(F.col(times) > 0), F.col(id_col).eqNullSafe(F.col(mixed_id)))
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), times))).drop(*added)
