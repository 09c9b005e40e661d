"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runs.

Sources are file streams over a landing folder where new Parquet files appear.
Sinks are ``foreachBatch`` writers that put every attempt at a micro-batch in
its own ``batch=<id>/attempt=<id>`` folder; nothing is ever overwritten or
deleted. Readers take one committed attempt per batch, so a batch replayed
after a failure or restart is counted once. Progress and
operator state (deduplication keys, running aggregates) live in the query's
checkpoint folder, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vecpipe.sources.storage import attempt_id, committed_folders, path_exists, write_committed


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one attempt at a micro-batch to a new ``table_dir/batch=<id>/attempt=<id>`` folder."""
    write_committed(df, f"{table_dir}/batch={batch_id}/attempt={attempt_id()}")


def committed_batches(spark: SparkSession, table_dir: str, batch: int | str = "*") -> list[str]:
    """One committed attempt folder per batch (or of one batch): the first one that committed."""
    chosen: dict[str, str] = {}
    for folder in committed_folders(spark, f"{table_dir}/batch={batch}/attempt=*"):
        batch = folder.rsplit("/", 2)[-2]
        if batch not in chosen or folder < chosen[batch]:
            chosen[batch] = folder
    return sorted(chosen.values())


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of a table written by ``write_batch``, one attempt per batch (empty before the first)."""
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    folders = committed_batches(spark, table_dir) if path_exists(spark, table_dir) else []
    if not folders:
        return spark.createDataFrame([], f"batch bigint, {schema}")
    rows = spark.read.option("basePath", table_dir).parquet(*folders)
    return rows.select(F.col("batch").cast("bigint"), *names)


def read_version(spark: SparkSession, table_dir: str, schema: str,
                 batch: int | None = None) -> tuple[DataFrame, int | None]:
    """Rows and batch id of one version of a table whose every batch replaces the one before.

    Reads the version that ``batch`` wrote, or the newest one. Only that version's folder is
    opened, and with a ``batch`` only it is listed, so the cost stays the same however many
    batches came before. Without such a version: no rows and None.
    """
    folders = committed_batches(spark, table_dir, "*" if batch is None else batch)
    if not folders:
        return spark.createDataFrame([], schema), None
    number = {int(folder.rsplit("/", 2)[-2].removeprefix("batch=")): folder for folder in folders}
    newest = max(number)
    return spark.read.schema(schema).parquet(number[newest]), newest


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str,
                        handle_batch: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append", state_partitions: int | None = None) -> None:
    """Process everything that has landed, then stop; a later call resumes from the checkpoint.

    ``state_partitions`` sets how many partitions the query's state (dedup
    keys, aggregates) is spread over when the query first starts; Spark keeps
    that number in the checkpoint for every restart. The session setting is
    restored afterwards.
    """
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(int(state_partitions)))
    try:
        writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
        query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if state_partitions:
            spark.conf.set(key, previous)
    if query.exception() is not None:
        raise query.exception()
