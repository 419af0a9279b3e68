"""Corpus jobs over the stored tables, each a function of a session and the tables' folder."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.llm import jaccard_join, language_spans, line_quality, packing, personal_data, pieces, repeated_passages, sharding, vector_copies, whitening


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards with near-equal bytes; equal texts share a shard."""
    placed = sharding.assign_shards(read_documents(spark, tables_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    rated = line_quality.judge_quality(read_documents(spark, tables_dir))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", F.size("frequent_lines").alias("n_frequent_lines"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packing plan of all documents into sequences of 8,192, 16,384 or 32,768 byte-level tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir))


def label_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language and language spans of every document.

    A quarter of the documents, chosen by id, is held out from training, so that
    the labels can be judged on it.
    """
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_spans.train(docs.where(~held_out))
    labelled = language_spans.label_languages(docs, model)
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, with the outcome of decoding them again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(read_documents(spark, tables_dir), model)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "round_trip", "ids")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.learn_from(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    joined = jaccard_join.join_similar(read_documents(spark, tables_dir), words=3, similarity=Fraction(9, 10))
    return joined.select("doc_id", "n_shingles", "component_id")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that a document with a smaller id holds."""
    return repeated_passages.report_repeats(read_documents(spark, tables_dir))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal directions, scaled to unit variance."""
    whitened = whitening.whiten(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")), components=4)
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def link_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_copies.link_copies(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")))
