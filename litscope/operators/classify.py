"""Field classification of paper records: split, TF-IDF features, random forests, metrics.

The split is a hash of the record id and a seed, so membership never depends
on partitioning or on other rows.  Features are built with MLlib
transformers from a vocabulary the caller fitted (at most ``max_features``
terms, so the IDF vector handed to ``ElementwiseProduct`` is bounded), and
all evaluation is plain aggregation over (label, prediction) rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.operators.forest import RandomForest

# Deepest tree; an "unlimited" depth request is mapped to it.
MAX_TREE_DEPTH = 30


def test_flag(key: Column | str, test_size: float = 0.2, seed: int = 42) -> Column:
    """True for about ``test_size`` of keys: a uniform hash of (key, seed) below the threshold."""
    k = F.col(key) if isinstance(key, str) else key
    u = F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return u < F.lit(test_size)


@dataclass(frozen=True)
class FeatureSpace:
    """Vocabulary terms (in index order) and their IDF weights."""

    terms: list[str]
    idf: list[float]

    @staticmethod
    def from_vocabulary(vocab: DataFrame, max_terms: int = 1000) -> FeatureSpace:
        """Read a fitted vocabulary (term, term_index, idf); its size is checked before collecting."""
        if vocab.limit(max_terms + 1).count() > max_terms:
            raise ValueError(f"vocabulary larger than {max_terms} terms")
        rows = vocab.select("term", "term_index", "idf").orderBy("term_index").collect()
        if not rows:
            raise ValueError("empty vocabulary: no document has a term")
        return FeatureSpace([r["term"] for r in rows], [float(r["idf"]) for r in rows])


def feature_stages(space: FeatureSpace, terms_col: str = "terms", out: str = "features") -> list:
    """Term counts over the vocabulary, times IDF, L2-normalised: sparse TF-IDF vectors."""
    return [
        CountVectorizerModel.from_vocabulary(space.terms, inputCol=terms_col, outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(space.idf), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol=out),
    ]


def forest(n_estimators: int = 100, max_depth: int | None = None, seed: int = 42,
           label: str = "label", features: str = "features") -> RandomForest:
    """Gini forest with bootstrap samples and square-root feature sampling; None depth = deepest."""
    return RandomForest(n_estimators, tree_depth(max_depth), seed, label, features)


def tree_depth(max_depth: int | None) -> int:
    return min(int(max_depth or MAX_TREE_DEPTH), MAX_TREE_DEPTH)


def fit_pipeline(train: DataFrame, space: FeatureSpace, n_estimators: int = 100, max_depth: int | None = None,
                 seed: int = 42) -> PipelineModel:
    data = train.withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=[*feature_stages(space), forest(n_estimators, max_depth, seed)]).fit(data)


def predictions(model: PipelineModel, test: DataFrame, key: str = "record_id") -> DataFrame:
    out = model.transform(test.withColumn("label", F.col("label").cast("double")))
    return out.select(key, F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """(label, prediction, count) for every pair of classes seen as label or prediction."""
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    classes = pred.select(F.explode(F.array("label", "prediction")).alias("c")).agg(
        F.sort_array(F.collect_set("c")).alias("cs")
    )
    grid = classes.select(F.explode("cs").alias("label"), "cs").select("label", F.explode("cs").alias("prediction"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1; undefined ratios count as 0."""
    actual = pred.groupBy(F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("label") == F.col("prediction")).alias("tp")
    )
    predicted = pred.groupBy(F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("npred"))
    per = actual.join(predicted, "c", "left")
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("npred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    per = per.select("support", "tp", p.alias("p"), r.alias("r"), f1.alias("f1"))
    n = F.sum("support")
    return per.agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("p") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("r") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
        n.cast("long").alias("n"),
    )
