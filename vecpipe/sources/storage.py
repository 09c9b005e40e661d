"""Work folders for tables a job writes: under the cluster's shared checkpoint folder.

Jobs that materialize intermediate or durable tables write them below
``spark.checkpoint.dir``, which a cluster points at shared storage. The setting
is read from the session; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` (created by the first write)."""
    return f"{checkpoint_root(spark)}/vecpipe/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_state(spark: SparkSession, path: str) -> str:
    """Size, file count and change time of a table's files, which differ once rows were loaded."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(hadoop_path)
    changed = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{content.getLength()} bytes, {content.getFileCount()} files, changed {changed}"


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write job committed (they hold ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern.rstrip("/") + "/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(glob)
    if found is None:
        return []
    return sorted(str(status.getPath().getParent().toString()) for status in found)


def write_committed(rows: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write a new folder that ``committed_folders`` finds once its job committed.

    The marker is asked for explicitly, so a session that turns it off for its other
    tables still gets one here; a committer that leaves none is an error, because
    readers would take the folder for unfinished.
    """
    writer = rows.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.parquet(folder)
    if not path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        raise RuntimeError(f"the output committer left no _SUCCESS marker in {folder}")


def attempt_id() -> str:
    """A new id that sorts by creation time."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # anything but a folder without files
            raise
        return None
