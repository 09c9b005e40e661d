"""Streaming ingest of delivered CSV lines into an examples table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.sources.csv_lines import line_reason, parse_lines, role_of
from vecpipe.streaming.common import file_stream, read_batches, run_until_caught_up, write_batch

EXAMPLES_SCHEMA = "file_name string, line_no int, role string, label double, features array<double>"
QUARANTINE_SCHEMA = "file_name string, line_no int, reason string, n_fields int"


def ingest_stream(spark: SparkSession, landing_dir: str, work_dir: str, schema,
                  max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Parse arriving lines once each (by ``file_name, line_no``) into examples and quarantine."""
    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    distinct = stream.dropDuplicates(["file_name", "line_no"])
    parsed = parse_lines(distinct).select(
        "file_name", "line_no", "n_fields", "label", "features",
        role_of().alias("role"), line_reason().alias("reason"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reason").isNull()).select(
            "file_name", "line_no", "role", "label", "features"), f"{work_dir}/examples", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason", "n_fields"), f"{work_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(parsed, f"{work_dir}/checkpoint", handle, state_partitions=state_partitions)


def ingested_examples(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/examples", EXAMPLES_SCHEMA).drop("batch")


def ingested_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch")
