"""Jobs over a labelled vector table (id, embedding, label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions import vectors as vf
from litscope.operators import vectors as vo
from litscope.sources.tables import read_table


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings")


def l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    df = embeddings(spark, base_dir)
    return df.select("vec_id", vf.l2_normalize("embedding").alias("unit"), vf.norm("embedding").alias("norm"))


def embedding_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return vo.embedding_stats(embeddings(spark, base_dir))


def cluster_distribution(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return vo.cluster_distribution(embeddings(spark, base_dir), k)


def topic_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return vo.topic_confidence(embeddings(spark, base_dir)).select("vec_id", "topic", "confidence", "mean_confidence")


def silhouette_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of the label clustering of all non-null vectors."""
    df = embeddings(spark, base_dir).where(F.col("embedding").isNotNull())
    dense, _ = vo.dense_labels(df, "label")
    points = dense.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vec"),
        F.array(F.col("_idx")).alias("labels"),
    )
    return vo.silhouette(points).select("silhouette", "n_points", "n_clusters")


# Equivalent SQL (DuckDB dialect, tables as views under their own names) stating
# what the vector-table jobs return, used by the tests to check them.
L2_NORMALIZE_SQL = """
SELECT vec_id,
       CASE WHEN embedding IS NULL THEN NULL
            WHEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) = 0
            THEN list_transform(embedding, lambda x: 0.0::DOUBLE)
            ELSE list_transform(embedding, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(embedding, lambda y: y::DOUBLE * y))))
       END AS unit,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS norm
FROM embeddings
"""

EMBEDDING_STATS_SQL = """
WITH v AS (SELECT embedding FROM embeddings WHERE embedding IS NOT NULL),
e AS (SELECT unnest(embedding)::DOUBLE AS x FROM v)
SELECT (SELECT max(len(embedding)) FROM v)::INT AS dim, (SELECT count(*) FROM v) AS n_vectors,
       avg(x) AS mean, stddev_samp(x) AS std
FROM e
"""

CLUSTER_DISTRIBUTION_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM embeddings GROUP BY label),
t AS (SELECT count(*) AS total FROM embeddings)
SELECT k::INT AS cluster, coalesce(c.n, 0) AS size, 100.0 * coalesce(c.n, 0) / t.total AS pct
FROM (SELECT unnest(range(10)) AS k) g LEFT JOIN c ON c.label = g.k, t
"""

TOPIC_CONFIDENCE_SQL = """
WITH m AS (SELECT label, unnest(range(len(embedding))) AS i, unnest(embedding)::DOUBLE AS x
           FROM embeddings WHERE embedding IS NOT NULL AND label IS NOT NULL AND label <> -1),
c AS (SELECT label, list(avg_x ORDER BY i) AS centroid FROM (SELECT label, i, avg(x) AS avg_x FROM m GROUP BY label, i)
      GROUP BY label),
s AS (
  SELECT e.vec_id, e.label AS topic,
    CASE WHEN e.label IS NULL OR e.label = -1 OR e.embedding IS NULL OR c.centroid IS NULL THEN 0.0
         WHEN list_dot_product(e.embedding::DOUBLE[], e.embedding::DOUBLE[]) = 0
              OR list_dot_product(c.centroid, c.centroid) = 0 THEN 0.0
         ELSE greatest(0.0, least(1.0, list_dot_product(e.embedding::DOUBLE[], c.centroid)
              / sqrt(list_dot_product(e.embedding::DOUBLE[], e.embedding::DOUBLE[]))
              / sqrt(list_dot_product(c.centroid, c.centroid)))) END AS confidence
  FROM embeddings e LEFT JOIN c ON e.label = c.label
)
SELECT vec_id, topic, confidence, avg(confidence) OVER () AS mean_confidence FROM s
"""

SILHOUETTE_SCORE_SQL = """
WITH p AS (SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
sizes AS (SELECT label, count(*) AS n FROM p GROUP BY label),
d AS (SELECT a.vec_id, a.label AS own, b.label AS other, sum(list_distance(a.v, b.v)) AS dsum
      FROM p a JOIN p b ON true GROUP BY a.vec_id, a.label, b.label),
per AS (
  SELECT d.vec_id,
    max(CASE WHEN d.other IS NOT DISTINCT FROM d.own THEN d.dsum / nullif(s.n - 1, 0) END) AS a,
    max(CASE WHEN d.other IS NOT DISTINCT FROM d.own THEN s.n END) AS n_own,
    min(CASE WHEN d.other IS DISTINCT FROM d.own THEN d.dsum / s.n END) AS b
  FROM d JOIN sizes s ON s.label IS NOT DISTINCT FROM d.other GROUP BY d.vec_id
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN
         avg(CASE WHEN n_own <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END)
       END AS silhouette,
       count(*) AS n_points, (SELECT count(*) FROM sizes)::INT AS n_clusters
FROM per
"""
