"""Typed labeled examples: validation, quarantine and the clean example set.

``scan_examples`` holds one row per loaded glyph scan, some loaded twice (the
copies are identical, so ``example_id`` identifies a row). A row is *clean*
when its features are a full-width vector of finite numbers and its label is a
whole class number, or NULL on rows awaiting a class. Every model job works on
the distinct clean rows; the rest go to a quarantine with the first reason that
applies.

Deduplication is a ``dropDuplicates`` on ``example_id`` after the rows were dealt
out by that key. It sorts the rows of a task in memory, so it runs on shuffle
partitions, whose number the session sets, and not on splits of the table: a
Parquet split holds many times its size in vectors. All copies of one scan meet
in one task, which spills if they are very many. This happens before
featurization, on the raw rows, where shuffle compression pays off most (the
raw grey levels are mostly zero), with vectors of whole numbers held as short
integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLE_WIDTH = 784
NUM_CLASSES = 10

# Quarantine reasons, in the order they are tested.
REASONS = ("null_features", "width", "not_finite", "null_label", "label_range")


def not_finite(features) -> Column:
    """True when a vector holds a NULL, NaN or infinite element.

    Built from codegen'd array built-ins rather than a per-element lambda:
    ``array_contains(v, NaN)`` is true with a NaN, NULL (unknown) with a NULL
    element and no NaN, false otherwise; infinities show up as the extremes.
    """
    f = F.col(features) if isinstance(features, str) else features
    nan_or_null = F.coalesce(F.array_contains(f, F.lit(float("nan"))), F.lit(True))
    infinite = (F.array_max(f) == float("inf")) | (F.array_min(f) == float("-inf"))
    return nan_or_null | F.coalesce(infinite, F.lit(False))


def unclean_reason(width: int = EXAMPLE_WIDTH, num_classes: int = NUM_CLASSES) -> Column:
    """The first quarantine reason of a ``scan_examples`` row, NULL when clean."""
    f, label, split = F.col("features"), F.col("label"), F.col("split")
    whole_labels = [float(c) for c in range(1, num_classes + 1)]
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != width, F.lit("width"))
        .when(not_finite(f), F.lit("not_finite"))
        .when(label.isNull() & (split != "score"), F.lit("null_label"))
        .when(label.isNotNull() & ~label.isin(*whole_labels), F.lit("label_range"))
    )


def unclean_examples(scan: DataFrame, width: int = EXAMPLE_WIDTH) -> DataFrame:
    """Quarantine: one row per distinct unclean example, ``(example_id, split, reason)``."""
    return (
        scan.select("example_id", "split", unclean_reason(width).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["example_id"])
    )


def clean_examples(scan: DataFrame, splits=None, width: int = EXAMPLE_WIDTH) -> DataFrame:
    """The distinct clean rows, every column kept, optionally limited to some splits.

    The split filter and the columns later selected reach the Parquet scan, so
    a job that needs three columns of the train rows reads and shuffles only those.
    """
    rows = scan
    if splits is not None:
        rows = rows.filter(F.col("split").isin(*([splits] if isinstance(splits, str) else splits)))
    return distinct_examples(rows.filter(unclean_reason(width).isNull()))


def _packed(rows: DataFrame) -> DataFrame:
    """Vectors of whole numbers as short integers in ``whole_features``, all others as they are."""
    features = F.col("features")
    whole = features.try_cast("array<smallint>")
    is_whole = F.coalesce(whole.cast("array<double>") == features, F.lit(False))
    return rows.withColumns({"features": F.when(~is_whole, features), "whole_features": F.when(is_whole, whole)})


def _unpacked(rows: DataFrame) -> DataFrame:
    features = F.coalesce("features", F.col("whole_features").cast("array<double>"))
    return rows.withColumn("features", features).drop("whole_features")


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.repartition("example_id").dropDuplicates(["example_id"])


def distinct_examples(scan: DataFrame) -> DataFrame:
    """Every row once, clean or not (copies share their ``example_id``)."""
    if "features" not in scan.columns:
        return scan.dropDuplicates(["example_id"])
    return _unpacked(_distinct(_packed(scan)))


def write_validated_examples(scan: DataFrame, out_dir: str, width: int = EXAMPLE_WIDTH) -> str:
    """Validate and deduplicate once, writing every distinct row with its reason.

    The table at ``out_dir`` (a new folder; an existing one is an error) is
    partitioned by ``clean`` and ``split``: the ``clean=false`` part is the
    quarantine, the ``clean=true`` part the clean examples every model job can
    read without deduplicating again (a job that needs only the train rows
    reads only that partition). One pass, one shuffle, one write. A partitioned
    write takes its rows in order; they are sorted before their vectors take
    their full size again.
    """
    rows = _distinct(_packed(scan.withColumn("reason", unclean_reason(width))))
    # Folders of a missing and an empty split are the same; only a column without NULL keeps its order.
    keys = {"clean": F.col("reason").isNull(), "split": F.coalesce("split", F.lit(""))}
    (
        _unpacked(rows.withColumns(keys).sortWithinPartitions("clean", "split"))
        .write.mode("errorifexists")
        .partitionBy("clean", "split")
        .parquet(out_dir)
    )
    return out_dir


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """Quarantine of a validated table: ``(example_id, split, reason)``."""
    clean = F.col("clean").cast("boolean")
    return spark.read.parquet(out_dir).filter(~clean).select("example_id", "split", "reason")


def read_clean_examples(spark, out_dir: str, splits=None) -> DataFrame:
    """Clean examples of a validated table, with partition pruning on ``split``."""
    rows = spark.read.parquet(out_dir).filter(F.col("clean").cast("boolean"))
    if splits is not None:
        rows = rows.filter(F.col("split").isin(*([splits] if isinstance(splits, str) else splits)))
    return rows.drop("clean", "reason")
