"""Profiles of authors: papers, co-authors and active years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import strip_ws


def author_profiles(papers: DataFrame) -> DataFrame:
    """(author, n_papers, n_coauthors, first_year, last_year) from papers given as (author_names, year).

    Names are trimmed and compared exactly; null and blank ones are skipped.  An
    author with one paper has all its other authors as co-authors, which needs no
    pairs; only those with several papers are paired with the people they meet,
    so a paper with thousands of authors costs little more than its author list.
    """
    names = F.array_distinct(F.filter(F.transform("author_names", strip_ws), lambda n: n.isNotNull() & (n != "")))
    listed = papers.select(F.monotonically_increasing_id().alias("paper"), names.alias("names"), "year")
    named = listed.select("paper", "year", F.size("names").alias("size"), F.explode("names").alias("author"))
    totals = named.groupBy("author").agg(F.count("*").alias("n_papers"), F.max("size").alias("size"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    several = named.join(totals.where("n_papers > 1").select("author"), "author", "left_semi").select("paper", "author")
    met = several.join(named.select("paper", F.col("author").alias("other")), "paper").where("author <> other")
    met = met.select("author", "other").distinct().groupBy("author").agg(F.count("*").alias("met"))
    known = F.when(F.col("n_papers") == 1, F.col("size") - 1).otherwise(F.coalesce("met", F.lit(0)))
    return totals.join(met, "author", "left").select("author", "n_papers", known.cast("long").alias("n_coauthors"), "first_year", "last_year")
