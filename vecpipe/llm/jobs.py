"""Jobs over the tables of a data folder: each applies one operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.llm.class_lm import class_scores
from vecpipe.llm.divergence import source_divergence
from vecpipe.llm.exact_dedup import exact_copies
from vecpipe.llm.mixing import mixed
from vecpipe.llm.near_dedup import near_copies
from vecpipe.llm.packing import packed, read_ranks
from vecpipe.llm.quality import GradeModel, fit_quality
from vecpipe.llm.search import ranked_documents
from vecpipe.llm.sharding import sharded
from vecpipe.llm.simhash_dedup import simhash_groups
from vecpipe.llm.url_filter import judged_urls
from vecpipe.sources.tables import read_table

SHARDS = 40
GRADES = 3
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

# Hosts and folders whose pages are blocked or allowed.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal counts."""
    rows = sharded(read_table(spark, data_dir, "documents"), SHARDS)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of its sources at target weights."""
    return mixed(read_table(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judged_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose pairs of neighbouring words are 80% alike."""
    return near_copies(read_table(spark, data_dir, "documents"), width=2)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = packed(read_table(spark, data_dir, "documents"), ranks, length=SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades from the labels: 0 for toxic texts, 1 for others of low quality, 2 for good texts."""
    labels = read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def good_enough(model: GradeModel, score: Column) -> Column:
    """Whether a document is at least as likely good as toxic or of low quality."""
    return model.at_least(score, GRADES - 1) >= 0.5


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, quality_ratings(spark, data_dir), GRADES)
    return docs.select("doc_id", model.score(F.col("text")).alias("score")).select(
        "doc_id", "score", model.expected(F.col("score")).alias("expected_grade"),
        model.at_least(F.col("score"), 1).alias("p_not_toxic"),
        model.at_least(F.col("score"), 2).alias("p_good"),
        good_enough(model, F.col("score")).alias("kept"),
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return class_scores(read_table(spark, data_dir, "documents"), held_out=held_out)


def group_simhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms are typical of each."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
