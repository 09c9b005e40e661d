"""Exact deduplication: one document of each text stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecpipe.llm.columns import unused_names
from vecpipe.llm.text import SPACES


def normalized(text: Column) -> Column:
    """The text with each run of spaces as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def content_hash(content: Column) -> Column:
    """128-bit hash of a normalized text."""
    return F.unhex(F.md5(content))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_of=content_hash) -> DataFrame:
    """For every document, which one of its equals stays.

    Texts meet by their 128-bit hash and are then grouped by their bytes, so texts whose
    hashes collide stay apart. Only the groups of two and more go back to the documents.
    Copies collapse before the shuffle; no task gets a whole group of copies.

    Returns a row per input row: id, ``keep_id`` (smallest id of the equal texts),
    ``group_size`` (rows with the text), ``kept``, ``text_sha256`` of the normalized text.
    A NULL id sorts after all others; equal rows under one id share their result.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("content"))
    rows = rows.withColumn("hash", hash_of(F.col("content")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
        .where("size > 1")
        .select("hash", F.sha2("content", 256).alias("sha"), "first_id", "size")
    )
    rows = rows.select("id", "hash", F.sha2("content", 256).alias("sha"))
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return rows.join(groups, ["hash", "sha"], "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row for each text, that with the smallest id; all columns stay.

    Of rows that also share the id, any one stays.
    """

    def named(id_column: Column) -> Column:
        return F.coalesce(id_column.cast("string"), F.lit(""))

    sha, name = key = unused_names(docs, "_sha", "_id")
    kept = exact_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col("text_sha256").alias(sha), named(F.col(id_col)).alias(name))
    rows = docs.withColumns({sha: F.sha2(normalized(F.col(text_col)), 256), name: named(F.col(id_col))})
    return rows.join(kept, key, "left_semi").dropDuplicates(key).drop(*key)
