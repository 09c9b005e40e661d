"""Jobs over the typed example table: quarantine of unusable rows, class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecpipe.sources.examples import (
    clean_examples,
    read_quarantine,
    unclean_examples,
    write_validated_examples,
)
from vecpipe.sources.storage import new_work_dir
from vecpipe.sources.tables import read_table

# SQL (DuckDB dialect) of the first quarantine reason of a scan_examples row;
# NULL when the row is clean.
UNCLEAN_REASON_SQL = """CASE
  WHEN features IS NULL THEN 'null_features'
  WHEN len(features) <> 784 THEN 'width'
  WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
  WHEN label IS NULL AND split <> 'score' THEN 'null_label'
  WHEN label IS NOT NULL AND label NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'label_range'
END"""

# The distinct clean rows of scan_examples, as a SQL subquery.
CLEAN_EXAMPLES_SQL = f"""(SELECT DISTINCT ON (example_id) * FROM scan_examples
  WHERE ({UNCLEAN_REASON_SQL}) IS NULL ORDER BY example_id)"""

# One row per distinct unclean example with its first reason.
UNCLEAN_EXAMPLES_SQL = f"""SELECT DISTINCT example_id, split, {UNCLEAN_REASON_SQL} AS reason
FROM scan_examples WHERE ({UNCLEAN_REASON_SQL}) IS NOT NULL"""

# Clean examples per split and class, with the class share of the split.
CLASS_BALANCE_SQL = f"""SELECT split, CAST(label AS INTEGER) AS label, COUNT(*) AS n_examples,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY split) AS share
FROM {CLEAN_EXAMPLES_SQL} GROUP BY split, label"""


def class_balance_of(clean: DataFrame) -> DataFrame:
    """Clean examples per ``(split, label)`` and the share of the split they make up."""
    counts = clean.groupBy("split", F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n_examples")
    )
    per_split = Window.partitionBy("split")
    return counts.withColumn(
        "share", F.col("n_examples") / F.sum("n_examples").over(per_split)
    )


def validate_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of ``scan_examples``: ``(example_id, split, reason)`` per unclean example.

    Writes the validated table (quarantine and clean examples, see
    ``write_validated_examples``) under ``out_dir`` and returns its quarantine.
    """
    out_dir = out_dir or new_work_dir(spark, "validated_examples")
    write_validated_examples(read_table(spark, data_dir, "scan_examples"), out_dir)
    return read_quarantine(spark, out_dir)


def quarantine_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine computed without writing anything: only unclean rows are shuffled."""
    return unclean_examples(read_table(spark, data_dir, "scan_examples"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean examples per split and class label, with shares summing to 1 per split."""
    clean = clean_examples(read_table(spark, data_dir, "scan_examples"))
    return class_balance_of(clean.select("example_id", "split", "label"))


# Rows loaded per source file, distinct examples among them and the extra copies.
DUPLICATE_LOAD_REPORT_SQL = """SELECT source_file, COUNT(*) AS n_rows, COUNT(DISTINCT example_id) AS n_examples,
  COUNT(*) - COUNT(DISTINCT example_id) AS n_extra_copies
FROM scan_examples GROUP BY source_file"""


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows loaded, distinct examples, and copies loaded more than once.

    Counted in two partial aggregates (per example, then per file), so a file
    or an example with many copies is reduced before each shuffle.
    """
    per_example = read_table(spark, data_dir, "scan_examples").groupBy("source_file", "example_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_example.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_examples")
    ).withColumn("n_extra_copies", F.col("n_rows") - F.col("n_examples"))
