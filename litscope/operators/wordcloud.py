"""Word-cloud weights: word and collocation frequencies scaled to the largest.

Words are runs starting with a word character and continuing with word
characters or apostrophes; a final 's is dropped, numbers and stop words are
removed, a plural ending in s (not ss) is folded into its singular when both
occur, and adjacent word pairs without stop words become collocations when
their Dunning log-likelihood score exceeds the threshold; a collocation's
count is then taken from both of its words.  Pairs never span records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ll(k: Column, n: Column, x: Column) -> Column:
    """Binomial log likelihood k*ln(x) + (n-k)*ln(1-x), with x clipped away from 0 and 1."""
    return F.log(F.greatest(x, F.lit(1e-10))) * k + F.log(F.greatest(F.lit(1.0) - x, F.lit(1e-10))) * (n - k)


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's likelihood-ratio score of a bigram; 0 when a word fills the whole corpus."""
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    s = _ll(c12, c1, p) + _ll(c2 - c12, n - c1, p) - _ll(c12, c1, p1) - _ll(c2 - c12, n - c1, p2)
    return F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(F.lit(-2.0) * s)


def _fold_plurals(counts: DataFrame, key: str, by: str) -> DataFrame:
    """(by, key, form, count) -> (by, key, std, count): plurals merged into an existing singular."""
    k = F.col(key)
    singular = F.when(k.endswith("s") & ~k.endswith("ss"), F.substr(k, F.lit(1), F.length(k) - 1))
    keys = counts.select(by, F.col(key).alias("_s")).distinct()
    cand = counts.withColumn("_s", singular)
    joined = cand.join(keys.withColumn("_has", F.lit(True)), [by, "_s"], "left")
    return joined.select(
        by, key, F.when(F.col("_has"), F.col("_s")).otherwise(F.col(key)).alias("std"), "count"
    )


def word_cloud_weights(docs: DataFrame, stop_words: Iterable[str], text_col: str = "CleanedTitle",
                       by: str = "dataset", max_words: int = 200, threshold: float = 30.0) -> DataFrame:
    """(by, word, count, weight) of the ``max_words`` heaviest words and collocations per group."""
    stop = sorted({w.lower() for w in stop_words})
    words = F.transform(
        F.regexp_extract_all(F.col(text_col), F.lit(r"[\p{L}\p{N}_][\p{L}\p{N}_']+"), 0),
        lambda w: F.when(F.lower(w).endswith("'s"), F.substr(w, F.lit(1), F.length(w) - 2)).otherwise(w),
    )
    words = F.filter(words, lambda w: ~w.rlike(r"^\p{Nd}+$"))
    base = docs.select(by, words.alias("w"))
    n = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = F.filter(
        F.zip_with(F.slice("w", 1, n), F.slice("w", 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: ~F.lower(p["a"]).isin(stop) & ~F.lower(p["b"]).isin(stop),
    )
    base = base.select(by, F.filter("w", lambda x: ~F.lower(x).isin(stop)).alias("u"), pairs.alias("p"))

    uni = base.select(by, F.explode("u").alias("word")).groupBy(by, "word").agg(F.count(F.lit(1)).alias("count"))
    n_words = uni.groupBy(by).agg(F.sum("count").alias("n"))
    uni = _fold_plurals(uni, "word", by).groupBy(by, "std").agg(F.sum("count").alias("count"))

    bi = base.select(by, F.explode("p").alias("p")).select(
        by, F.concat(F.col("p.a"), F.lit(" "), F.col("p.b")).alias("word"),
        F.col("p.a").alias("a"), F.col("p.b").alias("b"),
    ).groupBy(by, "word", "a", "b").agg(F.count(F.lit(1)).alias("count"))
    # Each word of a pair takes the standard (singular) form the unigram folding chose.
    std_map = _fold_plurals(
        base.select(by, F.explode("u").alias("word")).distinct().withColumn("count", F.lit(0)), "word", by
    ).select(by, "word", "std")
    bi = (
        bi.join(std_map.withColumnRenamed("word", "a").withColumnRenamed("std", "sa"), [by, "a"], "left")
        .join(std_map.withColumnRenamed("word", "b").withColumnRenamed("std", "sb"), [by, "b"], "left")
    )
    bi_folded = _fold_plurals(bi.select(by, "word", "count"), "word", by).groupBy(by, "std").agg(
        F.sum("count").alias("count"), F.min("word").alias("_w")
    )
    pair_words = bi.groupBy(by, "word").agg(F.min("sa").alias("sa"), F.min("sb").alias("sb"))
    bi_folded = bi_folded.join(pair_words.withColumnRenamed("word", "_w"), [by, "_w"], "left")

    c1 = uni.select(by, F.col("std").alias("sa"), F.col("count").alias("c1"))
    c2 = uni.select(by, F.col("std").alias("sb"), F.col("count").alias("c2"))
    scored = (
        bi_folded.join(c1, [by, "sa"], "left").join(c2, [by, "sb"], "left").join(n_words, by)
        .withColumn("score", collocation_score(F.col("count"), F.col("c1"), F.col("c2"), F.col("n")))
    )
    colloc = scored.where(F.col("score") > threshold).select(by, "std", "sa", "sb", "count")
    minus = colloc.select(by, F.explode(F.array("sa", "sb")).alias("std"), "count").groupBy(by, "std").agg(
        F.sum("count").alias("_minus")
    )
    adjusted = uni.join(minus, [by, "std"], "left").select(
        by, F.col("std").alias("word"), (F.col("count") - F.coalesce("_minus", F.lit(0))).alias("count")
    )
    allw = adjusted.unionByName(colloc.select(by, F.col("std").alias("word"), "count")).where(F.col("count") > 0)
    from litscope.session import allow_group_limit

    allow_group_limit(docs.sparkSession, max_words)
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("word"))
    top = allw.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_words)
    return top.select(
        by, "word", F.col("count").cast("long").alias("count"),
        (F.col("count") / F.max("count").over(Window.partitionBy(by))).alias("weight"),
    )
