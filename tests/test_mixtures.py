"""Topic mixtures: their laws, and how well their topics gather the records of a field."""

import os

from pyspark.sql import functions as F

from litscope.operators import mixtures
from litscope.plans import topic_model


def test_mixtures_follow_the_fields(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.1")
    got = topic_model.lda_topics(spark, tables, str(tmp_path / "model")).join(topic_model.content_records(spark, tables).select("record_id", "Content"), "record_id")
    got.write.parquet(str(tmp_path / "mixtures"))
    got = spark.read.parquet(str(tmp_path / "mixtures"))
    assert got.count() == got.select("record_id").distinct().count() == topic_model.content_records(spark, tables).count()
    placed = got.where("Topic >= 0")
    total = F.aggregate("mixture", F.lit(0.0), lambda a, b: a + b)
    assert placed.where((F.size("mixture") != 20) | (F.abs(total - 1) > 1e-6) | (F.array_max("mixture") != F.col("mixture")[F.col("Topic")])).count() == 0
    assert got.where("Topic = -1 and (mixture is not null or words is not null)").count() == 0
    assert got.groupBy("Topic").agg(F.count_distinct("words").alias("n")).where("n > 1").count() == 0
    assert got.groupBy("Content").agg((F.max(F.col("mixture")[0]) - F.min(F.col("mixture")[0])).alias("apart")).where("apart > 0.01").count() == 0
    labels = spark.read.parquet(os.path.join(tables, "paper_labels.parquet")).select("record_id", "field")
    cells = placed.join(labels, "record_id").groupBy("Topic", "field").count().groupBy("Topic").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    share = cells.agg(F.sum("most") / F.sum("all")).first()[0]
    assert share >= 0.75, share


def test_nothing_to_fit(spark, tmp_path):
    columns = "record_id long, terms array<string>"
    assert not mixtures.fit_mixtures(spark.createDataFrame([], columns), str(tmp_path))
    assert not mixtures.fit_mixtures(spark.createDataFrame([(1, []), (2, None), (3, ["once"])], columns), str(tmp_path))


def test_texts_without_terms_have_no_topic(spark, tmp_path):
    rows = [(i, ["red", "blue"] if i % 2 else ["one", "two", "two"]) for i in range(8)] + [(8, None), (9, []), (10, ["unseen"])]
    texts = spark.createDataFrame(rows, "record_id long, terms array<string>")
    assert mixtures.fit_mixtures(texts, str(tmp_path), topics=2, largest_share=0.5)
    got = {r["record_id"]: r for r in mixtures.describe(texts, str(tmp_path)).collect()}
    assert len(got) == 11 and all(got[i]["Topic"] == -1 and got[i]["mixture"] is None and got[i]["words"] is None for i in (8, 9, 10))
    assert all(got[i]["Topic"] >= 0 and got[i]["mixture"] == got[i % 2]["mixture"] for i in range(8))
