"""Diagnostics of the fitted standard model on held-out (and other) clean examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.vectors import label_indicators
from vecpipe.operators.evaluation import error_percent_column, error_summary
from vecpipe.plans.standard import standard_predictions

TOP_K = 3


def ranked_classes(scores: str = "scores") -> Column:
    """Classes sorted by score descending, equal scores lower class first: array<struct<score, class_label>>."""
    keyed = F.transform(F.col(scores), lambda s, i: F.struct(s.alias("score"), (-(i + 1)).alias("neg_class")))
    ordered = F.sort_array(keyed, asc=False)
    return F.transform(
        ordered, lambda e: F.struct(e["score"].alias("score"), (-e["neg_class"]).alias("class_label"))
    )


def per_class_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per true class."""
    preds = standard_predictions(spark, data_dir, "test")
    return error_summary(preds.withColumn("label", F.col("label").cast("int")), "label")


def confusion_matrix(spark: SparkSession, data_dir: str, num_classes: int = 10) -> DataFrame:
    """Held-out counts for every (label, predicted) pair, zero-filled."""
    preds = standard_predictions(spark, data_dir, "test")
    counts = preds.groupBy(F.col("label").cast("int").alias("label"), "predicted").agg(
        F.count(F.lit(1)).alias("n_examples")
    )
    grid = spark.range(1, num_classes + 1).select(
        F.col("id").cast("int").alias("label"),
        F.explode(F.sequence(F.lit(1), F.lit(num_classes))).alias("predicted"),
    )
    return (
        grid.join(F.broadcast(counts), ["label", "predicted"], "left")
        .select("label", "predicted", F.coalesce("n_examples", F.lit(0)).cast("bigint").alias("n_examples"))
    )


def score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between the top two class scores of each held-out example."""
    preds = standard_predictions(spark, data_dir, "test").withColumn("ranked", ranked_classes())
    top = F.col("ranked")[0]["score"]
    second = F.col("ranked")[1]["score"]
    return preds.select(
        "example_id", "label", "predicted",
        top.alias("top_score"), second.alias("second_score"), (top - second).alias("margin"),
    )


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out examples predicted wrongly, with their scores and provenance."""
    preds = standard_predictions(spark, data_dir, "test", ["writer_id", "source_file", "line_no"])
    return preds.filter(F.col("wrong") == 1.0).select(
        "example_id", "label", "predicted",
        F.element_at("scores", F.col("label").cast("int")).alias("label_score"),
        F.array_max("scores").alias("top_score"),
        "writer_id", "source_file", "line_no",
    )


def top_k_predictions(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest-scoring classes of every held-out and unlabeled example, ranked."""
    preds = standard_predictions(spark, data_dir, ["test", "score"])
    top = preds.select("example_id", F.posexplode(F.slice(ranked_classes(), 1, k)).alias("pos", "c"))
    return top.select(
        "example_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.class_label").cast("int").alias("class_label"), F.col("c.score").alias("score"),
    )


def _per_class(preds: DataFrame, num_classes: int) -> DataFrame:
    """One row per (example, class) with its score and +1/-1 target."""
    pairs = F.arrays_zip(F.col("scores").alias("score"), label_indicators("label", num_classes).alias("target"))
    return preds.select("split", F.posexplode(pairs).alias("pos", "st")).select(
        "split", (F.col("pos") + 1).cast("int").alias("class_label"),
        F.col("st.score").alias("score"), F.col("st.target").alias("target"),
    )


def fit_residuals(spark: SparkSession, data_dir: str, num_classes: int = 10) -> DataFrame:
    """RMSE of the fitted scores against the +1/-1 targets per split and class."""
    cells = _per_class(standard_predictions(spark, data_dir, ["train", "test"]), num_classes)
    return cells.groupBy("split", "class_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg((F.col("score") - F.col("target")) ** 2)).alias("rmse"),
    )


def one_vs_rest_error(spark: SparkSession, data_dir: str, num_classes: int = 10) -> DataFrame:
    """Per class, how often the sign of the held-out score disagrees with the one-vs-rest target."""
    cells = _per_class(standard_predictions(spark, data_dir, "test"), num_classes)
    wrong = ((F.col("score") > 0) & (F.col("target") < 0)) | ((F.col("score") <= 0) & (F.col("target") > 0))
    out = cells.groupBy("class_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("target") > 0).cast("long")).alias("n_positive"),
        F.sum(wrong.cast("long")).alias("n_wrong"),
    )
    return out.withColumn("error_percent", error_percent_column(F.col("n_wrong"), F.col("n_rows")))


def error_by_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per writer; unknown writers form one group with a NULL id."""
    preds = standard_predictions(spark, data_dir, "test", ["writer_id"])
    return error_summary(preds, "writer_id")


def error_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per source file name as stored."""
    preds = standard_predictions(spark, data_dir, "test", ["source_file"])
    return error_summary(preds, "source_file")


def error_by_capture_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per UTC calendar month of capture, to watch for drift in the scans."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    preds = standard_predictions(spark, data_dir, "test", ["captured_at"])
    month = F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp("captured_at", zone)), zone)
    return error_summary(preds.withColumn("month", month), "month")


def writer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per writer and UTC capture month, to see whether a writer's glyphs drift.

    Unknown writers form one group with a NULL id. A writer holding a large
    share of the rows is reduced by partial aggregation before the shuffle.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    preds = standard_predictions(spark, data_dir, "test", ["writer_id", "captured_at"])
    month = F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp("captured_at", zone)), zone)
    return error_summary(preds.withColumn("month", month), "writer_id", "month")
