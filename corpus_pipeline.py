"""Prepares a document corpus for training: keeps texts in a known language, one of each group of
exact and near copies and none that holds benchmark items, and encodes what is left.

``run`` stores every stage's result in the session's checkpoint folder before the next one reads
it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetadesk.llm import bpe, contamination, exact_copies, language, similar_sets
from thetadesk.llm.jobs import tokenizer_file
from thetadesk.sources.sinks import checkpointed
from thetadesk.sources.tables import read_table


def bound_batches(spark: SparkSession) -> None:
    """Spark hands rows to Python in batches of up to 64 MB, which executor and Python worker both
    hold in each task. Whole texts need no more than 4 MB at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language, learned from the labelled ones, is determined."""
    bound_batches(spark)
    return language.keep_identified(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no other one equals but for white space, and one of each group that does."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return similar_sets.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    bound_batches(spark)
    return contamination.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text that they decode to."""
    bound_batches(spark)
    encoded = bpe.encode(docs, bpe.load_vocabulary(spark, tokenizer_file()))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of one data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), required=True)
    return docs
