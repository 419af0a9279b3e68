"""Title-clustering jobs: LSA points, k-means fits, k sweeps and the whole clustering run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import cluster as cu
from litscope.operators import terms as tm
from litscope.operators import vectors as vo
from litscope.operators.cleaning import stop_list_words
from litscope.plans.corpus import cleaned_corpus
from litscope.session import reuse_stage, scratch_dir
from litscope.sources import csv_io
from litscope.sources.tables import read_table, table_path

MAX_FEATURES = 1000


def lsa_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cleaned records, TF-IDF weights, LSA points) with the vectorizer stop list removed."""
    cleaned = cleaned_corpus(spark, base_dir)
    stop = stop_list_words(read_table(spark, base_dir, "stop_words"), "vectorizer")
    terms = tm.doc_terms(cleaned, "CleanedTitle", stop)
    vocab = tm.fit_vocabulary(terms, MAX_FEATURES)
    weights = tm.tfidf(terms, vocab)
    svd = cu.top_singular_vectors(weights, vocab)
    points = cu.lsa_projection(terms, weights, svd)
    return cleaned, weights, points


def _inputs(base_dir: str) -> list[str]:
    return [table_path(base_dir, t) for t in ("paper_records", "stop_words", "lexicon")]


def lsa_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """LSA points of every record (x0, y0, x, y), written once per run."""
    return reuse_stage(spark, "lsa-points", _inputs(base_dir), (MAX_FEATURES,), lambda: lsa_inputs(spark, base_dir)[2])


def lsa_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return lsa_points(spark, base_dir).select("record_id", "dataset", "x", "y")


def sweep_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """k sweep scores per dataset, written once per run."""
    return reuse_stage(spark, "sweep", _inputs(base_dir), (MAX_FEATURES,), lambda: cu.sweep(lsa_projection(spark, base_dir)))


def explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, weights, _ = lsa_inputs(spark, base_dir)
    return cu.explained_variance(lsa_points(spark, base_dir), weights)


def kmeans_fit(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    points = lsa_projection(spark, base_dir)
    ks = points.select("dataset").distinct().withColumn("k", F.lit(k))
    assigned, _ = cu.fit_kmeans(points, ks)
    return assigned.select("record_id", "dataset", F.col("cluster").cast("int"))


def sweep_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return sweep_scores(spark, base_dir)


def best_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return cu.best_k(sweep_scores(spark, base_dir), lsa_projection(spark, base_dir))


def compare_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    return cu.compare_datasets(best_k(spark, base_dir))


def _final_fit(spark: SparkSession, base_dir: str):
    cleaned = cleaned_corpus(spark, base_dir)
    points = lsa_projection(spark, base_dir)
    best = cu.best_k(sweep_scores(spark, base_dir), points)
    assigned, cents = cu.fit_kmeans(points, best.select("dataset", F.col("best_k").alias("k")))
    return cleaned, assigned, cents


def cluster_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole clustering run; each cleaned title gets its cluster of the best-k final fit.

    The labelled titles (per dataset), the cluster sizes and the final model
    (centroids) go to ``out_dir``, or to the checkpoint folder without it.
    """
    cleaned, assigned, cents = _final_fit(spark, base_dir)
    out = assigned.join(cleaned.select("record_id", "CleanedTitle"), "record_id").select(
        "record_id", "dataset", "CleanedTitle", F.col("cluster").cast("int").alias("Cluster")
    )
    folder = out_dir or scratch_dir(spark, "title-clusters")
    csv_io.write_records(out, os.path.join(folder, "titles"), ["record_id", "CleanedTitle", "Cluster"], partition_by="dataset")
    cluster_sizes(assigned, cents).write.mode("overwrite").parquet(os.path.join(folder, "sizes"))
    cents.write.mode("overwrite").parquet(os.path.join(folder, "model"))
    return out


def cluster_sizes(assigned: DataFrame, cents: DataFrame) -> DataFrame:
    """Size and percentage of every cluster 0..k-1 of each dataset's final fit."""
    for_ds = assigned.select("dataset", "k").distinct()
    grid = for_ds.select("dataset", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster"))
    counts = assigned.groupBy("dataset", "cluster").agg(F.count(F.lit(1)).alias("size"))
    total = assigned.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    per = grid.join(counts, ["dataset", "cluster"], "left").join(total, "dataset")
    size = F.coalesce("size", F.lit(0)).cast("long")
    return per.select("dataset", F.col("cluster").cast("int"), size.alias("size"), (F.lit(100.0) * size / F.col("_n")).alias("pct"))


def final_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and percentage of every cluster of each dataset's final title clustering."""
    _, assigned, cents = _final_fit(spark, base_dir)
    return cluster_sizes(assigned, cents)


def cluster_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter-plot data: each record's 2-D point and cluster, plus one row per centroid."""
    _, assigned, cents = _final_fit(spark, base_dir)
    pts = assigned.select(
        "dataset", F.lit("point").alias("kind"), "record_id", F.col("cluster").cast("int"), "x", "y"
    )
    cen = cents.select(
        "dataset", F.lit("centroid").alias("kind"), F.lit(None).cast("long").alias("record_id"),
        F.col("cluster").cast("int"), F.col("cx").alias("x"), F.col("cy").alias("y"),
    )
    return pts.unionByName(cen)


def silhouette_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the clusters of each dataset's final title clustering next to its exact silhouette."""
    _, assigned, _ = _final_fit(spark, base_dir)
    sizes = assigned.groupBy("dataset", F.col("cluster").cast("int").alias("Cluster")).agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(cu.circle_silhouette(assigned).select("dataset", "silhouette"), "dataset", "left")
