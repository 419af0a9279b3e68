"""Ranked search in a collection of texts by an inverted index.

Each posting holds a term's share in its text's unit-length TF-IDF vector, so a
text's cosine with a query is a sum over the query's terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scores equal after rounding to so many places are ties.
PLACES = 9


def build_index(texts: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """(postings, terms) of texts given as (key, terms).

    Postings are (term, key, impact); terms are (term, idf), with
    idf = ln((1 + N) / (1 + df)) + 1 over all N texts, empty ones included.
    """
    counts = texts.select(key, F.explode("terms").alias("term")).groupBy(key, "term").agg(F.count("*").alias("count"))
    total = texts.count()
    terms = counts.groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counts.join(terms, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("weight"))
    lengths = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, key).select("term", key, (F.col("weight") / F.col("length")).alias("impact")), terms


def search(queries: DataFrame, postings: DataFrame, terms: DataFrame, top: int = 10, key: str = "record_id") -> DataFrame:
    """(query, rank, key, score): the ``top`` texts nearest to each query (query, terms), ties by smaller key.

    A term's ``top``-th best posting alone gives a score that the last listed text
    reaches at least.  Texts that hold only terms too weak to reach it together
    are never looked at.
    """
    asked = queries.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count("*").alias("count"))
    asked = asked.join(terms, "term").select("query", "term", (F.col("count") * F.col("idf")).alias("weight"))
    asked = asked.withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("query"))))
    found = postings.join(asked.select("term").distinct(), "term", "left_semi")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("term").orderBy(F.desc("impact")))).where(F.col("place") <= top)
    bounds = best.groupBy("term").agg(F.max("impact").alias("most"), F.max(F.when(F.col("place") == top, F.col("impact"))).alias("sure"))
    rising = Window.partitionBy("query").orderBy("reach", "term")
    planned = asked.join(bounds, "term").withColumn("reach", F.col("weight") * F.col("most")).withColumn("together", F.sum("reach").over(rising))
    least = F.coalesce(F.max(F.col("weight") * F.col("sure")).over(Window.partitionBy("query")), F.lit(0.0))
    planned = planned.withColumn("leads", F.col("together") >= least - 2 * 10.0 ** -PLACES)
    candidates = planned.where("leads").join(found, "term").select("query", key).distinct()
    scores = planned.join(found, "term").join(candidates, ["query", key], "left_semi").groupBy("query", key).agg(F.sum(F.col("weight") * F.col("impact")).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", PLACES)), key)
    return scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query", "rank", key, "score")
