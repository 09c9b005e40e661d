"""The standard recipe on clean examples, shared by the model jobs.

Standard recipe: signs seeded with 0 over 784 inputs, real FFT half-spectrum
(512 features), ReLU, least squares against +1/-1 indicators of 10 classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.operators.evaluation import with_predictions
from vecpipe.operators.least_squares import LinearModel, fit_recipe
from vecpipe.sources.examples import clean_examples, read_clean_examples
from vecpipe.sources.storage import table_state
from vecpipe.sources.tables import read_table, table_path

STANDARD_RECIPE = RandomFFTRecipe()


def scan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_examples")


# Session setting naming the validated table registered for a data folder.
VALIDATED_SETTING = "vecpipe.validatedExamples"
# Session setting with the state of the raw table when its validated table was registered.
VALIDATED_STATE_SETTING = "vecpipe.validatedState"


def register_validated_examples(spark: SparkSession, data_dir: str, validated_dir: str) -> None:
    """Let every job of this session read the clean examples of ``data_dir`` from a validated table.

    ``validated_dir`` holds the output of ``write_validated_examples`` for the
    same ``scan_examples``. Jobs then read the clean rows of the splits they need
    by partition pruning, without deduplicating the raw table again. A validated table
    that lacks examples of the raw one is refused, here and whenever a job finds that the
    raw table has changed since.
    """
    state = table_state(spark, table_path(data_dir, "scan_examples"))
    validated = spark.read.parquet(validated_dir).select("example_id")
    if not scan_examples(spark, data_dir).select("example_id").join(validated, "example_id", "left_anti").isEmpty():
        raise ValueError(f"{validated_dir} lacks examples of {data_dir}; validate them again")
    spark.conf.set(f"{VALIDATED_SETTING}.{data_dir}", validated_dir)
    spark.conf.set(f"{VALIDATED_STATE_SETTING}.{data_dir}", state)


def unregister_validated_examples(spark: SparkSession, data_dir: str) -> None:
    spark.conf.unset(f"{VALIDATED_SETTING}.{data_dir}")


def clean_split(spark: SparkSession, data_dir: str, splits) -> DataFrame:
    """Distinct clean examples of ``splits``: from a registered validated table, else from the raw table."""
    validated = spark.conf.get(f"{VALIDATED_SETTING}.{data_dir}", None)
    if validated:
        state = table_state(spark, table_path(data_dir, "scan_examples"))
        if state != spark.conf.get(f"{VALIDATED_STATE_SETTING}.{data_dir}"):
            raise ValueError(f"{data_dir} has changed since {validated} was registered; validate it again")
        return read_clean_examples(spark, validated, splits)
    return clean_examples(scan_examples(spark, data_dir), splits)


def fit_standard(spark: SparkSession, data_dir: str, recipe: RandomFFTRecipe = STANDARD_RECIPE) -> LinearModel:
    """W fitted on the clean train examples."""
    train = clean_split(spark, data_dir, "train").select("features", "label")
    return fit_recipe(train, recipe)


def predictions(model: LinearModel, examples: DataFrame, label: str | None = "label") -> DataFrame:
    """Examples with ``scores``, ``predicted`` and (given a label) ``wrong``."""
    scored = examples.withColumn("scores", model.scores_column("features"))
    return with_predictions(scored, "scores", label)


def standard_predictions(spark: SparkSession, data_dir: str, splits, columns=()) -> DataFrame:
    """Clean examples of ``splits`` scored by the standard model fitted on train."""
    model = fit_standard(spark, data_dir)
    examples = clean_split(spark, data_dir, splits).select(
        "example_id", "split", "label", "features", *columns
    )
    has_label = F.col("label").isNotNull()
    out = predictions(model, examples, "label")
    return out.withColumn("wrong", F.when(has_label, F.col("wrong")))
