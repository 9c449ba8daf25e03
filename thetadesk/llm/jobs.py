"""Jobs that apply the corpus operators to the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetadesk.llm import bpe, contamination, exact_copies, filter_audit, importance, language, licenses, repeated_spans, similar_sets, token_counts, toxicity, urls
from thetadesk.llm.batches import fold
from thetadesk.sources.tables import read_table


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of four folds in five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(fold("doc_id", 5) != 0)
    model = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.predict(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents of three folds in four."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(fold("doc_id", 4) != 2))
    return language.predict(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and expressions of every document. ``score`` is 1 with a tagged
    expression, else it nears 1 with the number of notices."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda x: x["phrase"].isin(list(licenses.BASE_PHRASES)))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("notices.label", "identifiers")).alias("labels"),
        F.when(F.size("expressions") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size("notices"))).alias("score"),
        "accepted",
    )


#: Pages that the crawl keeps or leaves out, by domain and start of the path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "key string, verdict string")
    return urls.judge(read_table(spark, data_dir, "pages"), rules)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = bpe.load_vocabulary(spark, vocabulary_path or tokenizer_file())
    return digest_tokens(bpe.encode(read_table(spark, data_dir, "documents"), vocabulary))


def digest_tokens(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row for each document and item."""
    return contamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays and the group size for every document."""
    return exact_copies.group_copies(read_table(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_sets.find_classes(read_table(spark, data_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of the rest."""
    found = repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of the filters."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_texts(read_table(spark, data_dir, "documents"), labels)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    drawn = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def count_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens."""
    vocabulary = bpe.load_vocabulary(spark, vocabulary_path or tokenizer_file())
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
