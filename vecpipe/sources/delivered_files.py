"""Reading delivered text files into numbered lines.

Spark reads large files in splits. A line's number is its place within its split plus
the lines of the file's earlier splits, so a file of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_files(spark: SparkSession, paths) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the given files or folders.

    Lines end with a line feed, a carriage return or both in that order. A byte-order mark
    at the start of a file is dropped. The files are read twice, first to count the lines
    of each split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(splits, ["file_name", "split"]).select("file_name", number.cast("int").alias("line_no"), "line")
