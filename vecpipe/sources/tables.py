"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder
given by the caller. Reads are lazy: callers select columns and filter, and
Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
