"""Term statistics: vocabularies, IDF and L2-normalised TF-IDF weights per corpus.

A corpus is a group of documents (by default one per dataset).  Term counts
are folded per document first, so term and document frequencies come from
one aggregation without ``count(distinct)``.  Vocabularies are bounded by
``max_features`` per corpus, which bounds what the weighting join moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litscope.functions import text as tx


def doc_terms(docs: DataFrame, text_col: str, stop_words: Iterable[str] | None = None,
              ngrams: int = 1, key: str = "record_id", by: str = "dataset") -> DataFrame:
    """(key, by, terms) with the vectorizer's terms of ``text_col``; stop words removed before n-grams."""
    terms: Column = tx.unigrams(text_col)
    if stop_words:
        stop = sorted(set(stop_words))
        terms = F.filter(terms, lambda t: ~t.isin(stop))
    cols = [key] + ([by] if by else [])
    out = docs.select(*cols, terms.alias("terms"))
    if ngrams == 2:
        out = out.withColumn("terms", tx.ngrams_1_2("terms"))
    return out


def term_stats(terms: DataFrame, key: str = "record_id", by: str = "dataset") -> DataFrame:
    """(by, term, tf, df): corpus occurrences and documents containing the term.

    Per-document counts come first (a document's tokens are folded where they
    are), then one aggregation by term gives both totals.
    """
    counts = term_counts(terms, key, by)
    return counts.groupBy(by, "term").agg(F.sum("count").alias("tf"), F.count(F.lit(1)).alias("df"))


def corpus_sizes(docs: DataFrame, by: str = "dataset") -> DataFrame:
    return docs.groupBy(by).agg(F.count(F.lit(1)).alias("n_docs"))


def fit_vocabulary(terms: DataFrame, max_features: int = 1000, key: str = "record_id", by: str = "dataset") -> DataFrame:
    """(by, term, term_index, tf, df, idf) of the ``max_features`` most frequent terms per corpus.

    Ties in frequency go to the smaller term; kept terms are indexed in term
    order; idf = ln((1 + N) / (1 + df)) + 1 with N counting empty documents.
    The ``row_number() <= max_features`` filter becomes a window group limit,
    so every map task trims its share before the per-corpus shuffle.
    """
    from litscope.session import allow_group_limit

    allow_group_limit(terms.sparkSession, max_features)
    stats = term_stats(terms, key, by)
    top = Window.partitionBy(by).orderBy(F.col("tf").desc(), F.col("term"))
    kept = stats.withColumn("_r", F.row_number().over(top)).where(F.col("_r") <= max_features).drop("_r")
    idx = Window.partitionBy(by).orderBy("term")
    kept = kept.withColumn("term_index", (F.row_number().over(idx) - 1).cast("int"))
    sizes = corpus_sizes(terms, by)
    return kept.join(sizes, by).select(
        by, "term", "term_index", "tf", "df",
        (F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def term_counts(terms: DataFrame, key: str = "record_id", by: str = "dataset") -> DataFrame:
    """(key, by, term, count) per document.

    Documents are hash-partitioned by key once; counting, weighting and the
    per-document norm then reuse that partitioning without another shuffle.
    """
    return (
        terms.repartition(key)
        .select(key, by, F.explode("terms").alias("term"))
        .groupBy(key, by, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tfidf(terms: DataFrame, vocab: DataFrame, key: str = "record_id", by: str = "dataset") -> DataFrame:
    """(key, by, term_index, term, weight): count * idf over kept terms, L2-normalised per document.

    The vocabulary side is at most ``max_features`` rows per corpus; AQE turns
    the join into a broadcast when its measured size allows.
    """
    counts = term_counts(terms, key, by)
    raw = counts.join(vocab.select(by, "term", "term_index", "idf"), [by, "term"]).select(
        key, by, "term_index", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, by, "term_index", "term", (F.col("raw") / norm).alias("weight"))
