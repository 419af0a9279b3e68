"""Vectorising jobs: vocabularies, TF-IDF matrices, word-cloud weights and dataset profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import terms as tm
from litscope.operators import wordcloud
from litscope.operators.cleaning import stop_list_words
from litscope.plans.corpus import cleaned_corpus
from litscope.session import scratch_dir
from litscope.sources.tables import read_table

MAX_FEATURES = 1000


def title_terms(spark: SparkSession, base_dir: str, stop_list: str | None = None) -> DataFrame:
    """(record_id, dataset, terms) of every cleaned title, optionally without a stop list's words."""
    stop = stop_list_words(read_table(spark, base_dir, "stop_words"), stop_list) if stop_list else None
    return tm.doc_terms(cleaned_corpus(spark, base_dir), "CleanedTitle", stop)


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.fit_vocabulary(title_terms(spark, base_dir), MAX_FEATURES)


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    terms = title_terms(spark, base_dir)
    return tm.tfidf(terms, tm.fit_vocabulary(terms, MAX_FEATURES)).select(
        "record_id", "dataset", "term_index", "term", "weight"
    )


def vocabulary_listing(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return fit_vocabulary(spark, base_dir).where(F.col("term_index") < n).select("dataset", "term_index", "term")


def vectorize_summary(terms: DataFrame, vocab: DataFrame, weights: DataFrame) -> DataFrame:
    """Per dataset: documents, vocabulary size, non-zeros, first 20 terms; fails on an empty vocabulary."""
    docs = tm.corpus_sizes(terms)
    v = vocab.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("vocab_size"),
        F.sort_array(F.collect_list(F.when(F.col("term_index") < 20, F.struct("term_index", "term")))).alias("_t"),
    )
    nnz = weights.groupBy("dataset").agg(F.count(F.lit(1)).alias("nnz"))
    out = docs.join(v, "dataset", "left").join(nnz, "dataset", "left")
    size = F.coalesce(F.col("vocab_size"), F.lit(0))
    checked = F.when(
        size == 0, F.raise_error(F.concat(F.lit("empty vocabulary for dataset "), F.col("dataset")))
    ).otherwise(size)
    return out.select(
        "dataset", "n_docs", checked.cast("int").alias("vocab_size"),
        F.coalesce("nnz", F.lit(0)).cast("long").alias("nnz"),
        F.array_join(F.transform("_t", lambda s: s["term"]), ", ").alias("top_terms"),
    )


def vectorize_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit vocabularies, build TF-IDF matrices, write both, and report their shapes.

    The tables go to ``out_dir``, or to the checkpoint folder without it.
    """
    terms = title_terms(spark, base_dir)
    vocab = tm.fit_vocabulary(terms, MAX_FEATURES)
    weights = tm.tfidf(terms, vocab)
    folder = out_dir or scratch_dir(spark, "vectors")
    written = {"vocabulary": vocab.select("dataset", "term", "term_index"), "tfidf": weights.select("dataset", "record_id", "term_index", "weight")}
    for name, table in written.items():
        table.write.mode("overwrite").partitionBy("dataset").parquet(os.path.join(folder, name))
    vocab, weights = (spark.read.parquet(os.path.join(folder, name)) for name in written)
    return vectorize_summary(terms, vocab, weights)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: rows, vocabulary size and distinct field labels among its records."""
    records = read_table(spark, base_dir, "paper_records").select("record_id", "dataset")
    labels = read_table(spark, base_dir, "paper_labels").select("record_id", "field")
    rows = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    classes = records.join(labels, "record_id").groupBy("dataset").agg(F.count_distinct("field").alias("n_classes"))
    vocab = fit_vocabulary(spark, base_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_features"))
    return rows.join(vocab, "dataset", "left").join(classes, "dataset", "left").select(
        "dataset", "n_rows",
        F.coalesce("n_features", F.lit(0)).cast("int").alias("n_features"),
        F.coalesce("n_classes", F.lit(0)).cast("int").alias("n_classes"),
    )


def word_cloud_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    stop = stop_list_words(read_table(spark, base_dir, "stop_words"), "cloud")
    return wordcloud.word_cloud_weights(cleaned_corpus(spark, base_dir), stop)
