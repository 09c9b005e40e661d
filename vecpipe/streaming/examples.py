"""Streaming jobs over arriving typed examples.

Every job deduplicates on ``example_id`` with Spark's streaming
``dropDuplicates``: the keys seen so far are operator state in the checkpoint,
so a row loaded twice, in one batch or across batches and restarts, is
processed once. (On a large deployment the state store should be RocksDB.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.evaluation import error_percent_column, with_predictions
from vecpipe.operators.least_squares import LinearModel, weights_frame
from vecpipe.operators.normal_equations import (
    cells_of,
    collect_statistics,
    normal_equation_rows,
    sum_packed_rows,
)
from vecpipe.operators.solve import try_solve
from vecpipe.sources.examples import unclean_reason
from vecpipe.streaming.common import file_stream, read_batches, read_version, run_until_caught_up, write_batch

QUARANTINE_SCHEMA = "example_id bigint, split string, reason string"


def _clean_stream(stream: DataFrame, splits=None) -> DataFrame:
    rows = stream.filter(unclean_reason().isNull())
    if splits is not None:
        rows = rows.filter(F.col("split").isin(*splits))
    return rows.dropDuplicates(["example_id"])


def validate_stream(spark: SparkSession, landing_dir: str, work_dir: str, schema,
                    max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Route arriving examples: unclean rows to ``quarantine`` with a reason, clean rows to ``clean``."""
    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    keyed = stream.dropDuplicates(["example_id"]).withColumn("reason", unclean_reason())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reason").isNotNull()).select("example_id", "split", "reason"),
                    f"{work_dir}/quarantine", batch_id)
        write_batch(batch.filter(F.col("reason").isNull()).drop("reason"), f"{work_dir}/clean", batch_id)
        batch.unpersist()

    run_until_caught_up(keyed, f"{work_dir}/checkpoint", handle, state_partitions=state_partitions)


def stream_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch")


SUMS_SCHEMA = "grp bigint, m tinyint, i int, vals array<double>"


def _row_count(packed: DataFrame) -> int:
    row = packed.filter(F.col("m") == 2).select(F.col("vals")[0].alias("n")).first()
    return int(round(row.n)) if row else 0


def normal_equations_stream(spark: SparkSession, landing_dir: str, work_dir: str, schema,
                            recipe: RandomFFTRecipe = RandomFFTRecipe(),
                            max_files_per_trigger: int | None = None, refit: bool = False,
                            state_partitions: int | None = None) -> None:
    """Keep A^T A, A^T B and n of the clean train rows as versioned running sums.

    After batch ``b`` the table ``sums/batch=b`` holds the packed statistics
    (2p + 1 rows, see ``normal_equation_rows``) of every row seen so far: the
    previous version plus this batch's statistics, added by the packed-row
    reducer. Every batch opens only the version that the batch before it wrote. A
    replayed batch recomputes its version from that one, so no row is counted twice. With ``refit``, each batch that brought
    train rows also publishes the weights solved from the new sums under
    ``models/batch=b``.
    """
    stream = _clean_stream(file_stream(spark, landing_dir, schema, max_files_per_trigger), ["train"])
    sums_dir, models_dir = f"{work_dir}/sums", f"{work_dir}/models"

    def handle(batch: DataFrame, batch_id: int) -> None:
        prepared = batch.select("features", label_indicators("label", recipe.num_classes).alias("target"))
        fresh = normal_equation_rows(prepared, "features", "target", recipe.featurizer(), recipe.width)
        previous, _ = read_version(spark, sums_dir, SUMS_SCHEMA, batch_id - 1)
        write_batch(sum_packed_rows(previous.unionByName(fresh)), sums_dir, batch_id)
        if refit:
            current, _ = read_version(spark, sums_dir, SUMS_SCHEMA, batch_id)
            stats = collect_statistics(current)
            n_before = _row_count(previous)
            if 0 in stats and stats[0][2] > n_before:
                ata, atb, n = stats[0]
                w = try_solve(ata, atb, n)
                if w is not None:
                    write_batch(weights_frame(spark, w).withColumn("n_rows", F.lit(n).cast("bigint")),
                                models_dir, batch_id)

    run_until_caught_up(stream, f"{work_dir}/checkpoint", handle, state_partitions=state_partitions)


def current_sums(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest running sums as full matrices: ``(matrix, i, j, value, n_rows)``."""
    packed, _ = read_version(spark, f"{work_dir}/sums", SUMS_SCHEMA)
    n = _row_count(packed)
    cells = cells_of(packed)
    mirrored = cells.filter((F.col("matrix") == "ata") & (F.col("i") < F.col("j"))).select(
        "grp", "matrix", F.col("j").alias("i"), F.col("i").alias("j"), "value"
    )
    full = cells.filter(F.col("matrix") != "n").unionByName(mirrored)
    return full.select("matrix", "i", "j", "value", F.lit(n).cast("bigint").alias("n_rows"))


def served_model(spark: SparkSession, work_dir: str) -> DataFrame:
    """Weights of the newest refitted model with its version and training row count."""
    schema = "feature_idx int, class_label int, weight double, n_rows bigint"
    weights, version = read_version(spark, f"{work_dir}/models", schema)
    return weights.select(F.lit(version).cast("bigint").alias("model_version"), "*")


def classify_stream(spark: SparkSession, landing_dir: str, work_dir: str, schema, model: LinearModel,
                    splits=("score",), max_files_per_trigger: int | None = None,
                    state_partitions: int | None = None) -> None:
    """Write one prediction per arriving clean example of ``splits``."""
    stream = _clean_stream(file_stream(spark, landing_dir, schema, max_files_per_trigger), list(splits))
    scored = with_predictions(stream.withColumn("scores", model.scores_column("features")), label=None)
    out = scored.select("example_id", "scores", F.col("predicted").alias("predicted_label"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/predictions", batch_id)

    run_until_caught_up(out, f"{work_dir}/checkpoint", handle, state_partitions=state_partitions)


def stream_predictions(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(
        spark, f"{work_dir}/predictions", "example_id bigint, scores array<double>, predicted_label int"
    ).drop("batch")


def daily_error_stream(spark: SparkSession, landing_dir: str, work_dir: str, schema, model: LinearModel,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> None:
    """Error per UTC capture day of arriving clean test rows, updated when late rows arrive.

    The per-day counts are a streaming aggregate kept in the checkpoint's state
    store; each batch writes the days it changed, and the newest write of a day
    is its current figure. No watermark drops late rows.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    stream = _clean_stream(file_stream(spark, landing_dir, schema, max_files_per_trigger), ["test"])
    scored = with_predictions(stream.withColumn("scores", model.scores_column("features")))
    day = F.to_date(F.to_utc_timestamp(F.col("captured_at"), zone))
    per_day = scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("wrong").cast("bigint").alias("n_wrong")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/days", batch_id)

    run_until_caught_up(per_day, f"{work_dir}/checkpoint", handle, output_mode="update",
                        state_partitions=state_partitions)


def daily_error(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current figures per capture day: the newest written row of each day."""
    updates = read_batches(spark, f"{work_dir}/days", "day date, n_rows bigint, n_wrong bigint")
    newest = updates.groupBy("day").agg(F.max_by(F.struct("n_rows", "n_wrong"), "batch").alias("r"))
    return newest.select(
        "day", "r.n_rows", "r.n_wrong",
        error_percent_column(F.col("r.n_wrong"), F.col("r.n_rows")).alias("error_percent"),
    )
