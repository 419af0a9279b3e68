"""Topic report jobs over records labelled with a topic (field labels; -1 for unlabelled)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import stats
from litscope.operators import topics as tp
from litscope.plans.corpus import cleaned_corpus
from litscope.session import materialize, reuse_stage, scratch_dir
from litscope.sources import csv_io
from litscope.sources.tables import read_table, table_path


def labelled_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned records with Content and Topic (the record's field label, or -1).

    Written once to the checkpoint folder: the term extraction over long
    contents then reads finished text instead of re-running the cleaning
    expressions inside its own projections.
    """
    cleaned = cleaned_corpus(spark, base_dir)
    content = F.concat(F.col("CleanedTitle"), F.lit(" "), F.col("CleanedAbstract")).alias("Content")
    docs = cleaned.select("record_id", "dataset", "CleanedTitle", content)
    return reuse_stage(
        spark, "labelled", _inputs(base_dir), (), lambda: tp.with_topics(docs, read_table(spark, base_dir, "paper_labels"))
    )


def _inputs(base_dir: str) -> list[str]:
    return [table_path(base_dir, t) for t in ("paper_records", "paper_labels", "stop_words", "lexicon")]


def class_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best class TF-IDF terms per topic (computed once per run and shared by the topic reports)."""
    return reuse_stage(spark, "class-tfidf", _inputs(base_dir), (10,),
                       lambda: tp.class_tfidf(labelled_records(spark, base_dir), 10))


def _info(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    return tp.topic_info(docs, class_tfidf(spark, base_dir))


def topic_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return _info(spark, base_dir, labelled_records(spark, base_dir))


def topic_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = class_tfidf(spark, base_dir).where(F.col("Topic") != tp.OUTLIER)
    return tp.topic_words(scores, 5, ", ")


def topic_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    records = read_table(spark, base_dir, "paper_records").select("record_id")
    docs = tp.with_topics(records, read_table(spark, base_dir, "paper_labels"))
    return tp.topic_distribution(docs).select("Topic", "count", "pct", "n_topics")


def titles_by_topic(spark: SparkSession, base_dir: str, topic: int | str = 3, out_dir: str | None = None) -> DataFrame:
    """CleanedTitle and TopicName of one topic's records ('all' keeps every record), also written as header CSV.

    The file goes to ``out_dir``, or to the checkpoint folder without it.
    """
    docs = labelled_records(spark, base_dir)
    named = tp.attach_topic_names(docs, _info(spark, base_dir, docs))
    if str(topic) != "all":
        named = named.where(F.col("Topic") == int(topic))
    named = materialize(named.select("record_id", "CleanedTitle", "TopicName"), "topic-titles")
    csv_io.write_records(named, out_dir or scratch_dir(spark, "titles-by-topic"), ["CleanedTitle", "TopicName"])
    return named


def attach_topic_names(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = labelled_records(spark, base_dir)
    return tp.attach_topic_names(docs, _info(spark, base_dir, docs)).select("record_id", "Topic", "TopicName")


# Equivalent SQL (DuckDB dialect) for the topic shares of labelled records.
TOPIC_DISTRIBUTION_SQL = """
WITH t AS (SELECT coalesce(l.field, -1)::INT AS topic FROM paper_records r LEFT JOIN paper_labels l USING (record_id)),
c AS (SELECT topic, count(*) AS n FROM t GROUP BY topic)
SELECT topic AS "Topic", n AS count, 100.0 * n / (SELECT count(*) FROM t) AS pct,
       (SELECT count(*) FROM c WHERE topic <> -1)::INT AS n_topics
FROM c WHERE topic <> -1
"""


def topic_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled topic and year: records, share of the year's records, change against the year before, best terms."""
    labels = read_table(spark, base_dir, "paper_labels").select("record_id", F.col("field").alias("Topic"))
    cleaned = cleaned_corpus(spark, base_dir).where("Year is not null")
    dated = cleaned.join(labels, "record_id").select("Topic", "Year", F.concat("CleanedTitle", F.lit(" "), "CleanedAbstract").alias("Content"))
    return tp.topic_trends(materialize(dated, "dated-topics"))
