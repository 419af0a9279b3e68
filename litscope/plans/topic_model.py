"""Topic-modelling jobs: embeddings, reduction, density topics, merging, maps and the whole topic run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions import text as tx
from litscope.functions import vectors as vf
from litscope.operators import density as dn
from litscope.operators import embed as em
from litscope.operators import mixtures, neighbours
from litscope.operators import topics as tp
from litscope.operators.density_model import TopicModel
from litscope.plans.corpus import cleaned_corpus
from litscope.session import materialize, reuse_stage, scratch_dir
from litscope.sources.tables import read_table, table_path
from litscope.sources import csv_io, json_io

MIN_TOPIC_SIZE = 10


def _inputs(base_dir: str) -> list[str]:
    return [table_path(base_dir, t) for t in ("paper_records", "stop_words", "lexicon")]


def content_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned records with Content (the cleaned table is shared by the jobs of a run)."""
    cleaned = cleaned_corpus(spark, base_dir)
    return cleaned.withColumn("Content", F.concat(F.col("CleanedTitle"), F.lit(" "), F.col("CleanedAbstract")))


def embed_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned title encoded in batches of 16 and mean-pooled over its word pieces."""
    cleaned = cleaned_corpus(spark, base_dir).select("record_id", "dataset", "CleanedTitle")
    return em.embed(cleaned, "CleanedTitle").select("record_id", "dataset", "embedding")


def embedding_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five cleaned titles per dataset (50 characters) with the first 10 values of their vectors."""
    from litscope.operators import stats

    cleaned = cleaned_corpus(spark, base_dir).select("record_id", "dataset", "CleanedTitle")
    first = stats.first_rows(cleaned, 5).drop("rank")
    return stats.vector_preview(em.embed(first, "CleanedTitle"), "CleanedTitle", "embedding")


def mean_pool(spark: SparkSession, base_dir: str, batch_size: int = 16) -> DataFrame:
    """Each cleaned title's vector as the plain mean over its padded batch.

    Titles are grouped into batches of 16 in record-id order; every title is
    padded to its batch's longest piece count and all positions, padding
    included, are averaged.
    """
    from pyspark.sql import Window

    from litscope.operators.collect import number_sorted

    cleaned = cleaned_corpus(spark, base_dir).select("record_id", "CleanedTitle")
    sized = cleaned.withColumn("_n", em.piece_count(F.col("CleanedTitle")))
    numbered = number_sorted(sized, "record_id", "_i").withColumn("_batch", F.floor(F.col("_i") / batch_size))
    padded = numbered.withColumn("positions", F.max("_n").over(Window.partitionBy("_batch")))
    return em.padded_mean(padded, "CleanedTitle", "positions").select("record_id", "embedding", "positions")


def token_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return em.token_length_stats(cleaned_corpus(spark, base_dir), "CleanedTitle")


def content_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with their Content embedding, written once per run (several later stages read it)."""
    return reuse_stage(spark, "content-embeddings", _inputs(base_dir), (),
                       lambda: em.embed(content_records(spark, base_dir), "Content"))


def reduce_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    emb = content_embeddings(spark, base_dir)
    return dn.reduce_embeddings(emb).select("record_id", "dataset", "reduced")


def _with_topics(spark: SparkSession, base_dir: str, name: str, records: DataFrame, build) -> DataFrame:
    """The records with the ``Topic`` that ``build`` gives them; only ids and topics are written, once per run."""
    topics = reuse_stage(spark, name, _inputs(base_dir), (MIN_TOPIC_SIZE,), lambda: build().select("record_id", "Topic").distinct())
    return records.drop("Topic").join(topics, "record_id", "left").withColumn("Topic", F.coalesce("Topic", F.lit(dn.OUTLIER)))


def _density(spark: SparkSession, base_dir: str) -> DataFrame:
    records = content_embeddings(spark, base_dir)

    def build():
        reduced = materialize(dn.reduce_embeddings(records).select("record_id", "reduced"), "reduced")
        return dn.density_topics(reduced, min_topic_size=MIN_TOPIC_SIZE)

    return _with_topics(spark, base_dir, "density", records, build)


def density_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _density(spark, base_dir).select("record_id", "dataset", "Topic")


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    topics = _density(spark, base_dir)

    def build():
        return dn.merge_topics(topics.select("record_id", "Topic"), materialize(tp.term_scores(topics), "term-scores"))

    return _with_topics(spark, base_dir, "merged", content_embeddings(spark, base_dir), build)


def label_new_records(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Topics of earlier and newly landed records by a model that was fitted on the earlier ones' vectors and saved.

    The bulk records with a vector are fitted; the model and the topics' names go
    to ``model_dir`` (without it, to the checkpoint folder) and are read back to
    label these and the recent records.  ``confidence`` is the cosine of a vector
    to the mean of its topic's fitted vectors, at least 0.
    """
    folder = model_dir or scratch_dir(spark, "topic-model")
    datasets = read_table(spark, base_dir, "paper_records").select("record_id", "dataset").where(F.col("dataset").isin("metadata_bulk", "metadata_recent"))
    records = read_table(spark, base_dir, "record_vectors").select("record_id", "vector").join(datasets, "record_id")
    records = materialize(records.select("record_id", "vector", (F.col("dataset") == "metadata_recent").alias("is_new")), "vectors")
    earlier = records.where("not is_new")
    fitted = TopicModel.fit(earlier, min_topic_size=MIN_TOPIC_SIZE)
    fitted.save(folder)
    named = content_records(spark, base_dir).select("record_id", "Content").join(fitted.assign(earlier), "record_id")
    tp.topic_info(named, tp.class_tfidf(named, 4)).write.mode("overwrite").parquet(os.path.join(folder, "names"))

    model = TopicModel.load(spark, folder)
    names = spark.read.parquet(os.path.join(folder, "names")).select("Topic", F.col("Name").alias("TopicName"))
    labelled = model.assign(records).join(model.topics.select("Topic", "centroid"), "Topic", "left").join(names, "Topic", "left")
    near = F.least(F.greatest(vf.cosine("vector", "centroid"), F.lit(0.0)), F.lit(1.0))
    scored = materialize(labelled.select("record_id", "is_new", "Topic", "TopicName", F.coalesce(near, F.lit(0.0)).alias("confidence")), "labelled")
    mean = scored.where("not is_new").agg(F.avg("confidence")).first()[0]
    return scored.withColumn("mean_confidence", F.lit(mean).cast("double"))


def related_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every record with a vector, the ten other papers closest to it in meaning."""
    return neighbours.related(read_table(spark, base_dir, "record_vectors"))


def lda_topics(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each record's content as a mixture of 20 topics; the model is saved to ``model_dir``, or to the checkpoint folder without it."""
    folder = model_dir or scratch_dir(spark, "topic-mixtures")
    texts = materialize(content_records(spark, base_dir).select("record_id", tx.unigrams("Content").alias("terms")), "content-terms")
    if mixtures.fit_mixtures(texts, folder):
        return mixtures.describe(texts, folder)
    return texts.select("record_id", F.lit(-1).alias("Topic"), F.lit(None).cast("array<double>").alias("mixture"), F.lit(None).cast("string").alias("words"))


def merge_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged(spark, base_dir).select("record_id", "dataset", "Topic")


def topic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = _merged(spark, base_dir)
    words = tp.topic_words(tp.class_tfidf(merged, 10), 5, ", ")
    return dn.topic_map(merged, words)


def topic_modeling(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole topic run: topic records (cleaned record, Content, Topic, TopicName).

    With ``out_dir`` it also writes the topic records (CSV and JSON Lines),
    the topic info table and the titles of every topic.
    """
    merged = _merged(spark, base_dir)
    info = materialize(tp.topic_info(merged, tp.class_tfidf(merged, 10)), "topic-info")
    named = tp.attach_topic_names(merged, info)
    out = named.select(
        "record_id", "dataset", "Title", "Authors", "CleanedTitle", "CleanedAuthors", "Content", "Topic", "TopicName"
    )
    if out_dir:
        cols = ["Title", "Authors", "CleanedTitle", "CleanedAuthors", "Content", "Topic", "TopicName"]
        csv_io.write_records(out, os.path.join(out_dir, "records_with_topics"), cols, quote_all=True, partition_by="dataset")
        json_io.write_json_lines(out, os.path.join(out_dir, "records_with_topics_json"), cols)
        info.write.mode("overwrite").parquet(os.path.join(out_dir, "topic_info"))
        csv_io.write_records(out, os.path.join(out_dir, "titles_all"), ["CleanedTitle", "TopicName"])
    return out


def topic_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per density topic: records, labelled records, the most common field label and its share.

    A quality signal for the density topics: fields are independent labels,
    so a high share means a topic gathers records of one field.
    """
    topics = _merged(spark, base_dir).select("record_id", "Topic")
    labels = read_table(spark, base_dir, "paper_labels").select("record_id", "field")
    sizes = topics.groupBy("Topic").agg(F.count(F.lit(1)).alias("records"))
    per_field = topics.join(labels, "record_id").groupBy("Topic", "field").agg(F.count(F.lit(1)).alias("n"))
    best = per_field.groupBy("Topic").agg(
        F.sum("n").alias("labelled"),
        F.max_by("field", F.struct("n", -F.col("field"))).alias("top_field"),
        F.max("n").alias("top_n"),
    )
    return sizes.join(best, "Topic", "left").select(
        "Topic", "records", F.coalesce("labelled", F.lit(0)).alias("labelled"), "top_field",
        F.when(F.col("labelled") > 0, F.col("top_n") / F.col("labelled")).alias("top_share"),
    )
