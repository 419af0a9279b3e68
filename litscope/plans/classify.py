"""Field-classifier jobs: split, forest predictions, metrics, grid search, saved models."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions import text as tx
from litscope.operators import classify as cl
from litscope.operators import stats
from litscope.operators import terms as tm
from litscope.operators.label_audit import judge_labels
from litscope.plans.corpus import cleaned_corpus
from litscope.session import materialize, reuse_model, reuse_stage, scratch_dir
from litscope.sources.tables import read_table, table_path

MAX_FEATURES = 1000
TREES = (10, 50, 100)
DEPTHS = (0, 5, 10)


def split_train_test(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    labels = read_table(spark, base_dir, "paper_labels")
    return labels.select("record_id", cl.test_flag("record_id", test_size, seed).alias("is_test"))


def _inputs(base_dir: str) -> list[str]:
    return [table_path(base_dir, t) for t in ("paper_records", "paper_labels", "stop_words", "lexicon")]


def labelled_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled records with their Content terms and split flag, written once for repeated fits."""
    return reuse_stage(spark, "labelled-terms", _inputs(base_dir), (), lambda: _labelled_terms(spark, base_dir))


def _labelled_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = read_table(spark, base_dir, "paper_labels").select("record_id", F.col("field").alias("label"))
    cleaned = cleaned_corpus(spark, base_dir)
    content = F.concat(F.col("CleanedTitle"), F.lit(" "), F.col("CleanedAbstract"))
    docs = labels.join(cleaned.select("record_id", content.alias("Content")), "record_id")
    return docs.select(
        "record_id", "label", tx.unigrams("Content").alias("terms"), cl.test_flag("record_id").alias("is_test"),
        F.lit("labelled").alias("corpus"),
    )


def feature_space(data: DataFrame) -> cl.FeatureSpace:
    vocab = tm.fit_vocabulary(data.select("record_id", "corpus", "terms"), MAX_FEATURES, by="corpus")
    return cl.FeatureSpace.from_vocabulary(vocab, MAX_FEATURES)


def _fit(spark: SparkSession, base_dir: str, trees: int = 100, depth: int | None = None):
    """Labelled data, feature space and the forest fitted on the training rows (fitted once per run)."""
    data = labelled_terms(spark, base_dir)

    def fit():
        space = feature_space(data)
        return space, cl.fit_pipeline(data.where(~F.col("is_test")), space, trees, depth)

    space, model = reuse_model(spark, "forest", _inputs(base_dir), (trees, depth), fit)
    return data, space, model


def random_forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the test records, written once per run: reports read them several times, and every tree is deep."""
    def predict():
        data, _, model = _fit(spark, base_dir)
        return cl.predictions(model, data.where(F.col("is_test")))

    return reuse_stage(spark, "predictions", _inputs(base_dir), (), predict)


def write_predictions(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit the forest, write test predictions and save the fitted pipeline beside them."""
    data, _, model = _fit(spark, base_dir)
    pred = cl.predictions(model, data.where(F.col("is_test")))
    pred.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.classification_metrics(random_forest_predict(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.confusion_matrix(random_forest_predict(spark, base_dir))


def grid_search_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine forests on one split; metrics of each on the test rows; the best model saved (without ``out_dir``, in the checkpoint folder)."""
    if out_dir is None:
        return reuse_stage(spark, "grid", _inputs(base_dir), (TREES, DEPTHS), lambda: _grid(spark, base_dir, scratch_dir(spark, "grid-model")))
    return _grid(spark, base_dir, out_dir)


def _grid(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Metrics of the grid.

    A tree depends neither on how many others there are nor, above it, on the
    depth limit.  So the largest forest holds the trees of all nine.
    """
    data, _, model = _fit(spark, base_dir, max(TREES))
    *stages, forest = model.stages
    grid = [(t, d) for t in TREES for d in DEPTHS]
    test = PipelineModel(stages=stages).transform(data.where(F.col("is_test")))
    pred = materialize(forest.compare(test, [(t, cl.tree_depth(d)) for t, d in grid]).select("label", "predictions"), "grid-predictions")
    rows = []
    for i, (trees, depth) in enumerate(grid):
        m = cl.classification_metrics(pred.select("label", F.col("predictions")[i].alias("prediction"))).first()
        rows.append((trees, depth, m["accuracy"], m["precision"], m["recall"], m["f1"]))
    trees, depth, *_ = max(rows, key=lambda r: r[2] or 0.0)
    best = PipelineModel(stages=[*stages, forest.limited(trees, cl.tree_depth(depth))])
    best.write().overwrite().save(os.path.join(out_dir, "best_model"))
    return spark.createDataFrame(
        rows, "n_estimators int, max_depth int, accuracy double, precision double, recall double, f1 double"
    )


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    grid = grid_search_classifier(spark, base_dir)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("accuracy").desc(), F.col("f1").desc(), "n_estimators", "max_depth")
    return grid.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "n_estimators", "max_depth", "accuracy", "precision", "recall", "f1"
    )


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each vocabulary term in the fitted forest, largest first."""
    _, space, model = _fit(spark, base_dir)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(t, float(v)) for t, v in zip(space.terms, imp)]
    from pyspark.sql import Window

    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "importance")


def save_topic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the forest pipeline, save it, load it back and compare predictions on the test rows."""
    data, _, model = _fit(spark, base_dir)
    path = os.path.join(scratch_dir(spark, "forest-model"), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = random_forest_predict(spark, base_dir).withColumnRenamed("prediction", "prediction_fitted")
    b = materialize(cl.predictions(loaded, data.where(F.col("is_test"))).select("record_id", F.col("prediction").alias("prediction_loaded")), "loaded-predictions")
    return a.join(b, "record_id").withColumn("same", F.col("prediction_fitted") == F.col("prediction_loaded"))


def label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled record with the field that all other labelled records suggest for its content, and whether they differ."""
    content = stats.build_content(cleaned_corpus(spark, base_dir))
    labels = read_table(spark, base_dir, "paper_labels").select("record_id", F.col("field").cast("int").alias("label"))
    labelled = labels.join(content, "record_id")
    return judge_labels(labelled.withColumn("terms", tx.unigrams("Content")), text="Content")
