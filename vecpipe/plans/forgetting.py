"""Forgetting a writer: their scans leave the stored data and the model's training sums.

A scan store is a folder of generations. A generation holds the validated examples (clean
ones and quarantine), the summed statistics of the clean train rows, the predictions and
the weights. The weights are written last, and a generation counts only once they are
complete, so a failed run leaves the model of the generation before.

Forgetting writes a new generation. Only the writer's own train rows are featurized; their
share is subtracted from the stored sums. Generations are never deleted here:
``superseded_generations`` names those that the store's owner should delete to be rid of
the writer's scans for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.least_squares import WEIGHT_SCHEMA, LinearModel, empty_statistics
from vecpipe.operators.normal_equations import collect_statistics, normal_equation_rows, sum_packed_rows
from vecpipe.operators.solve import solve_least_squares
from vecpipe.plans.standard import STANDARD_RECIPE, predictions, scan_examples
from vecpipe.sources.examples import read_clean_examples, write_validated_examples
from vecpipe.sources.storage import attempt_id, committed_folders, new_work_dir, write_committed

# The writer whose scans are removed unless another is named.
WRITER_ID = 4400000017


def generations(spark: SparkSession, store_dir: str) -> list[str]:
    """Folders of the complete generations, oldest first."""
    return [folder.removesuffix("/weights") for folder in committed_folders(spark, f"{store_dir}/generation=*/weights")]


def superseded_generations(spark: SparkSession, store_dir: str) -> list[str]:
    """Complete generations that a newer one has replaced."""
    return generations(spark, store_dir)[:-1]


def stored_weights(spark: SparkSession, store_dir: str) -> DataFrame:
    """Weights of the newest generation."""
    return spark.read.schema(WEIGHT_SCHEMA).parquet(f"{generations(spark, store_dir)[-1]}/weights")


def _train_sums(train: DataFrame) -> DataFrame:
    recipe = STANDARD_RECIPE
    rows = train.select("features", label_indicators("label", recipe.num_classes).alias("target"))
    return normal_equation_rows(rows, "features", "target", recipe.featurizer(), recipe.width)


def _fit_generation(spark: SparkSession, folder: str) -> None:
    """Predictions and weights of a generation from its sums; raises when they are singular."""
    recipe = STANDARD_RECIPE
    sums = collect_statistics(spark.read.parquet(f"{folder}/sums")).get(0, empty_statistics(recipe))
    model = LinearModel(solve_least_squares(*sums), recipe)
    clean = read_clean_examples(spark, f"{folder}/examples").select("example_id", "split", "features")
    scored = predictions(model, clean, label=None).select("example_id", "split", "predicted")
    scored.write.parquet(f"{folder}/predictions")
    write_committed(model.weights_frame(spark), f"{folder}/weights")


def build_scan_store(spark: SparkSession, scan: DataFrame, store_dir: str) -> None:
    """First generation of a store, from all loaded scans."""
    folder = f"{store_dir}/generation={attempt_id()}"
    write_validated_examples(scan, f"{folder}/examples")
    _train_sums(read_clean_examples(spark, f"{folder}/examples", "train")).write.parquet(f"{folder}/sums")
    _fit_generation(spark, folder)


def forget(spark: SparkSession, store_dir: str, writer_id: int) -> None:
    """New generation of a store without any scan of one writer.

    Scans of unknown writers stay. Forgetting a writer again, or one without scans, leaves
    data and model as they are but for rounding.
    """
    old, new = generations(spark, store_dir)[-1], f"{store_dir}/generation={attempt_id()}"
    theirs = F.col("writer_id").eqNullSafe(F.lit(writer_id))
    left = spark.read.parquet(f"{old}/examples").filter(~theirs)
    left.write.partitionBy("clean", "split").parquet(f"{new}/examples")
    share = _train_sums(read_clean_examples(spark, f"{old}/examples", "train").filter(theirs))
    share = share.withColumn("vals", F.transform("vals", lambda value: -value))
    sum_packed_rows(spark.read.parquet(f"{old}/sums").unionByName(share)).write.parquet(f"{new}/sums")
    _fit_generation(spark, new)


def forget_writer(spark: SparkSession, data_dir: str, writer_id: int = WRITER_ID, store_dir: str | None = None) -> DataFrame:
    """Weights of the standard recipe as if one writer's scans had never been loaded.

    Works on the scan store at ``store_dir``; without one, a store of the data folder's
    scans is built first. Raises when the remaining train rows cannot determine a model.
    """
    if store_dir is None:
        store_dir = new_work_dir(spark, "scan_store")
        build_scan_store(spark, scan_examples(spark, data_dir), store_dir)
    forget(spark, store_dir, writer_id)
    return stored_weights(spark, store_dir)
