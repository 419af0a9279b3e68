"""One entry per paper from the records of several collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.operators.components import connected_components

FIELDS = ["Title", "Abstract", "Authors", "Venue", "Publisher", "Year", "DOI"]
SPACE = r"[\s\x1c-\x1f]"


def first_surname(authors: Column) -> Column:
    """Last word of an author line's first name, in lower case; '' if there is none."""
    first = F.regexp_replace(authors, rf"(?Us)(?:[,;…]|\.\.|(?<={SPACE})-).*", "")
    return F.lower(F.regexp_extract(first, rf"(?U)([^\s\x1c-\x1f]+){SPACE}*$", 1))


def same_papers(records: DataFrame) -> DataFrame:
    """(node, component) of the records that share a DOI, or cleaned title and first surname, with another one.

    Each record is tied to the smallest one with its DOI or title, so a paper with
    very many records makes as many links, not as many as it has pairs.
    """
    surname = first_surname(F.col("Authors"))
    by_doi = F.when(F.col("DOI") != "", F.struct(F.lower("DOI").alias("a"), F.lit(None).cast("string").alias("b")))
    by_title = F.when((F.col("CleanedTitle") != "") & (surname != ""), F.struct(F.col("CleanedTitle").alias("a"), surname.alias("b")))
    keys = records.select("record_id", F.explode(F.array_compact(F.array(by_doi, by_title))).alias("key")).select(
        "record_id", "key.a", F.coalesce("key.b", F.lit("")).alias("b"))
    lowest = keys.groupBy("a", "b").agg(F.min("record_id").alias("lowest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return connected_components(keys.join(lowest, ["a", "b"]).select(F.col("record_id").alias("a"), F.col("lowest").alias("b")))


def merge_records(records: DataFrame) -> DataFrame:
    """One row per paper: its smallest record_id, its records and datasets, and the best value of each field.

    ``records`` has record_id (unique), dataset, CleanedTitle and ``FIELDS``.  A
    field comes from the record with most fields that has it, the smallest
    record_id of several; null and '' count as missing.
    """
    papers = same_papers(records)
    has = {f: F.coalesce(F.col(f).cast("string") != "", F.lit(False)) for f in FIELDS}
    rank = F.struct(sum(has[f].cast("int") for f in FIELDS).alias("fields"), (-F.col("record_id")).alias("first"))
    placed = records.join(papers.withColumnRenamed("node", "record_id"), "record_id", "left").withColumn("rank", rank)
    best = [F.max_by(f, F.when(has[f], F.col("rank"))).alias(f) for f in FIELDS]
    return (placed.groupBy(F.coalesce("component", "record_id").alias("paper"))
            .agg(F.count("*").alias("n_records"), F.count_distinct("dataset").alias("n_datasets"), *best)
            .withColumnRenamed("paper", "record_id"))
