"""Finding wrong class labels: each text is judged by a classifier fitted to all other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts with a term that every class is taken to have besides its own, and terms of the language.
PRIOR, LANGUAGE_TERMS = 0.05, 50_000


def judge_labels(records: DataFrame, key: str = "record_id", label: str = "label", text: str = "text", terms: str = "terms") -> DataFrame:
    """(key, label, predicted, suspect) of every row; ``predicted`` is the likeliest label by all other texts.

    A naive Bayes classifier only needs sums: how many texts of a class hold a
    term.  So one pass counts for all rows, and each text's own share is taken off
    before it is judged; nothing is fitted anew.  Rows with equal ``text`` are
    taken off together.  A label that only these rows have can't be predicted, and
    if no other row is left, ``predicted`` is null and the row is no suspect.
    Rows without terms get the commonest label of the others.  Ties go to the
    smallest label.  Rows with a null label are left out; a null text is an empty one.

    The table of classes travels with every text, so classes should number
    thousands at most.
    """
    rows = records.where(F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
        F.array_distinct(F.coalesce(F.col(terms), F.array().cast("array<string>"))).alias("terms"))
    texts = (rows.groupBy("digest", "label").agg(F.count("*").alias("n"), F.first("terms").alias("terms"))
             .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("own"), F.first("terms").alias("terms")))
    own = F.coalesce(F.try_element_at("own", F.col("class")), F.lit(0))

    postings = texts.select("digest", "own", F.explode("terms").alias("term"))
    holders = postings.select("term", F.explode("own").alias("class", "n")).groupBy("term", "class").agg(F.sum("n").alias("holders"))
    evidence = (postings.join(holders, "term").groupBy("digest", "class")
                .agg(F.sum(F.log1p((F.col("holders") - own) / PRIOR)).alias("evidence"))
                .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("class", "evidence"))).alias("evidence")))

    sizes = (texts.select(F.explode("own").alias("class", "n"), F.size("terms").alias("length"))
             .groupBy("class").agg(F.sum("n").alias("texts"), F.sum(F.col("n") * F.col("length")).alias("terms")))
    classes = sizes.agg(F.collect_list(F.struct("class", "texts", "terms")).alias("classes")).withColumn("one", F.lit(1))

    def score(each):
        mine = F.coalesce(F.try_element_at("own", each["class"]), F.lit(0))
        length = F.size("terms")
        others = each["texts"] - mine
        found = F.coalesce(F.try_element_at("evidence", each["class"]), F.lit(0.0))
        total = F.log(each["terms"] - mine * length + PRIOR * LANGUAGE_TERMS)
        return F.when(others > 0, F.struct((-F.round(F.log(others) + found - length * total, 6)).alias("cost"), each["class"].alias("class")))

    judged = (texts.join(evidence, "digest", "left").withColumn("one", F.lit(1)).join(F.broadcast(classes), "one")
              .select("digest", F.array_min(F.transform("classes", score))["class"].alias("predicted")))
    return rows.select("key", "label", "digest").join(judged, "digest").select(
        F.col("key").alias(key), F.col("label").alias(label), "predicted", F.coalesce(F.col("predicted") != F.col("label"), F.lit(False)).alias("suspect"))
