"""Texts as mixtures of topics, by latent Dirichlet allocation."""

from __future__ import annotations

import os

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.session import materialize

#: Most terms of a model, and fewest texts that a term of it stands in.
TERMS, FEWEST = 20_000, 3


def without_nulls(texts: DataFrame, terms: str) -> DataFrame:
    return texts.withColumn(terms, F.coalesce(F.col(terms), F.array().cast("array<string>")))


def fit_mixtures(texts: DataFrame, folder: str, topics: int = 20, terms: str = "terms", passes: int = 10, largest_share: float = 0.2, seed: int = 42) -> bool:
    """Fit a model to the texts' ``terms`` and save it to ``folder``; false, with nothing saved, if no term qualifies.

    Terms in more than ``largest_share`` of the texts say little and are left out.
    Every step of the fit reads a tenth of the texts, so ``passes`` passes take ten times as many steps.
    """
    count = texts.count()
    held = texts.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").count()
    known = held.where((F.col("count") >= FEWEST) & (F.col("count") <= max(FEWEST, largest_share * count)))
    vocabulary = [r["term"] for r in known.orderBy(F.desc("count"), "term").limit(TERMS).collect()]
    if not vocabulary:
        return False
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms, outputCol="counts")
    counts = materialize(counter.transform(without_nulls(texts, terms)).select("counts"), "term-counts")
    model = LDA(k=topics, featuresCol="counts", topicDistributionCol="shares", optimizer="online", subsamplingRate=0.1, maxIter=10 * passes,
                learningOffset=10.0, learningDecay=0.6, optimizeDocConcentration=True, seed=seed).fit(counts)
    counter.write().overwrite().save(os.path.join(folder, "terms"))
    model.write().overwrite().save(os.path.join(folder, "topics"))
    return True


def describe(texts: DataFrame, folder: str, key: str = "record_id", terms: str = "terms") -> DataFrame:
    """(key, Topic, mixture, words) of every text by the model saved in ``folder``.

    ``Topic`` is the place of the largest share, the first on a tie, and ``words``
    are its ten most probable terms.  Texts without a term of the model, null ones
    among them, get Topic -1 and no mixture or words.
    """
    counter = CountVectorizerModel.load(os.path.join(folder, "terms")).setInputCol(terms)
    model = LocalLDAModel.load(os.path.join(folder, "topics"))
    best = [(r["topic"], ", ".join(counter.vocabulary[i] for i in r["termIndices"])) for r in model.describeTopics(10).collect()]
    words = texts.sparkSession.createDataFrame(best, "Topic int, words string")
    shares = vector_to_array("shares")
    mixed = model.transform(counter.transform(without_nulls(texts.select(key, terms), terms))).select(key, F.when(F.aggregate(shares, F.lit(0.0), lambda a, b: a + b) > 0, shares).alias("mixture"))
    placed = mixed.withColumn("Topic", F.coalesce(F.array_position("mixture", F.array_max("mixture")).cast("int") - 1, F.lit(-1)))
    return placed.join(words, "Topic", "left").select(key, "Topic", "mixture", "words")
