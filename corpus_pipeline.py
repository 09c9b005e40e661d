"""From raw documents to packed training sequences.

Toxic and low-quality documents go, then exact copies and near copies; the sources are mixed to
their target weights, and the mix is packed into token sequences. Each stage takes the
documents that the one before kept and returns documents, the last one pieces of
sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecpipe.llm.exact_dedup import drop_exact_copies
from vecpipe.llm.jobs import GRADES, SEQUENCE_TOKENS, TOKENIZER_FILE, good_enough, quality_ratings
from vecpipe.llm.mixing import mixed_documents
from vecpipe.llm.near_dedup import drop_near_copies
from vecpipe.llm.packing import packed, read_ranks
from vecpipe.llm.quality import fit_quality
from vecpipe.sources.storage import new_work_dir
from vecpipe.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are at least as likely good as toxic or of low quality."""
    model = fit_quality(docs, quality_ratings(spark, data_dir), GRADES)
    return docs.where(good_enough(model, model.score(F.col("text"))))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80% alike."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of one length."""
    return packed(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)), length=SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, each written before the next."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
