"""Cleaning landed paper records: missing values, titles, abstracts and author lines.

``clean_records`` is the cleaner job as one Spark projection.  Stop words and
the noun lexicon are small lookup tables; when they are small enough they
are compiled into the expression (a hashed IN-set), otherwise the lemmas are
looked up with a join on the distinct tokens, so a full-size lexicon never
goes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions import text as tx

RECORD_TEXT_COLUMNS = ["title", "abstract", "authors", "venue", "publisher", "year", "doi"]

CLEANED_COLUMNS = [
    "record_id", "dataset", "Title", "Authors", "CleanedTitle", "CleanedAuthors", "CleanedAbstract",
    "Venue", "Publisher", "Year", "DOI",
]

# Stop lists are bounded by a language's function words; a larger list is a
# data error, not something to compile into an expression.
MAX_STOP_WORDS = 50_000


@dataclass(frozen=True)
class TextResources:
    """The cleaner's stop list and the noun lexicon (None when it must be joined)."""

    stop_words: tuple[str, ...]
    lexicon: tx.Lexicon | None
    lexicon_df: DataFrame

    @staticmethod
    def load(stop_words_df: DataFrame, lexicon_df: DataFrame, stop_list: str = "cleaner") -> TextResources:
        return TextResources(stop_list_words(stop_words_df, stop_list), tx.load_lexicon(lexicon_df), lexicon_df)


def stop_list_words(stop_words_df: DataFrame, stop_list: str) -> tuple[str, ...]:
    """Words of one stop list, size-checked before they reach the driver."""
    words = stop_words_df.where(F.col("list") == stop_list).select("word").distinct()
    if words.limit(MAX_STOP_WORDS + 1).count() > MAX_STOP_WORDS:
        raise ValueError(f"stop list {stop_list!r} holds more than {MAX_STOP_WORDS} words")
    return tuple(sorted(r["word"] for r in words.collect()))


def normalize_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every missing-value spelling (and null) of the text columns becomes ''."""
    cols = set(columns or [c for c in RECORD_TEXT_COLUMNS if c in df.columns])
    return df.select(*[tx.normalize_missing(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def year_int(c: Column | str) -> Column:
    """Integer year when the text reads as a number without a fractional part, else null."""
    d = F.expr(f"try_cast({c} as double)") if isinstance(c, str) else c.try_cast("double")
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 2**31)
    return F.when(ok, d.cast("long")).cast("int")


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s) {missing}; found {df.columns}")


def clean_records(records: DataFrame, res: TextResources) -> DataFrame:
    """The cleaned table: one row per input record, in the cleaned column order.

    ``records`` has the landed columns (record_id, dataset, title, abstract,
    authors, venue, publisher, year, doi; abstract and the last four are
    optional).  Title and Authors are the normalised raw values; the cleaned
    columns come from ``clean_text`` / ``clean_authors``; Year is an integer.
    """
    require_columns(records, "title", "authors")
    df = normalize_records(records)
    opt = {c: (F.col(c) if c in df.columns else F.lit("")) for c in ["abstract", "venue", "publisher", "year", "doi"]}
    base = df.select(
        "record_id", "dataset",
        F.col("title").alias("Title"), F.col("authors").alias("Authors"),
        opt["abstract"].alias("_abstract"),
        opt["venue"].alias("Venue"), opt["publisher"].alias("Publisher"),
        year_int(opt["year"]).alias("Year"), opt["doi"].alias("DOI"),
    )
    if res.lexicon is not None:
        out = base.select(
            "*",
            tx.clean_text("Title", res.stop_words, res.lexicon).alias("CleanedTitle"),
            tx.clean_authors("Authors").alias("CleanedAuthors"),
            tx.clean_text("_abstract", res.stop_words, res.lexicon).alias("CleanedAbstract"),
        )
    else:
        kept = base.select(
            "*",
            tx.drop_stopwords(tx.tokenize("Title"), res.stop_words).alias("_tt"),
            tx.drop_stopwords(tx.tokenize("_abstract"), res.stop_words).alias("_at"),
            tx.clean_authors("Authors").alias("CleanedAuthors"),
        )
        kept = lemmatize_by_join(kept, "record_id", "_tt", "_tl", res.lexicon_df)
        kept = lemmatize_by_join(kept, "record_id", "_at", "_al", res.lexicon_df)
        out = kept.select(
            "*", F.array_join("_tl", " ").alias("CleanedTitle"), F.array_join("_al", " ").alias("CleanedAbstract")
        )
    return out.select(*CLEANED_COLUMNS)


def clean_by_language(records: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cleaned records of several languages, each without the stop words of its own language.

    ``stop_words`` holds (language, word).  The lists are joined to the records as
    one array per language, so they may be of any number and never reach the
    driver.  A language without a list loses only punctuation.
    """
    require_columns(records, "title", "authors", "language")
    lists = stop_words.groupBy("language").agg(F.collect_set("word").alias("_stop"))
    known = normalize_records(records).join(lists, "language", "left").withColumn("_stop", F.coalesce("_stop", F.array().cast("array<string>")))
    kept = lambda text: tx.drop_stopwords(F.filter(tx.tokenize(text), lambda token: ~F.array_contains("_stop", token)), ())
    found = known.select("record_id", "language", kept("title").alias("_tt"), kept("abstract").alias("_at"), tx.clean_authors("authors").alias("CleanedAuthors"))
    nouns = tx.load_lexicon(lexicon)
    if nouns is not None:
        found = found.withColumns({"_tt": tx.lemmatize("_tt", nouns), "_at": tx.lemmatize("_at", nouns)})
    else:
        found = lemmatize_by_join(lemmatize_by_join(found, "record_id", "_tt", "_tt", lexicon), "record_id", "_at", "_at", lexicon)
    return found.select("record_id", "language", F.array_join("_tt", " ").alias("CleanedTitle"), F.array_join("_at", " ").alias("CleanedAbstract"), "CleanedAuthors")


def token_lemmas(tokens: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Lemma of each distinct token (column ``token``) by joining candidates with the lexicon.

    Candidates are the token, its suffix rewrites and its irregular bases; the
    shortest one present in the lexicon wins (ties by ordinal order).
    """
    nouns = lexicon_df.where(F.col("pos") == "noun")
    exc = nouns.where(F.col("base").isNotNull()).select(F.col("word").alias("token"), F.col("base").alias("cand"))
    valid = (
        nouns.select(F.when(F.col("base").isNull(), F.col("word")).otherwise(F.col("base")).alias("cand"))
        .distinct()
        .withColumn("_valid", F.lit(True))
    )
    rewrites = tokens.select("token", F.explode(tx.lemma_candidates(F.col("token"))).alias("cand"))
    cands = rewrites.where(F.col("cand").isNotNull()).unionByName(exc.join(tokens, "token", "left_semi")).distinct()
    best = (
        cands.join(valid, "cand", "inner")
        .groupBy("token")
        .agg(F.min(F.struct(F.length("cand").alias("n"), F.col("cand").alias("w")))["w"].alias("lemma"))
    )
    return tokens.join(best, "token", "left").select("token", F.coalesce("lemma", "token").alias("lemma"))


def lemmatize_by_join(df: DataFrame, key: str, tokens_col: str, out_col: str, lexicon_df: DataFrame) -> DataFrame:
    """Join-based ``lemmatize`` for lexicons too large to inline.

    Tokens are exploded with their positions, lemmas are computed once per
    distinct token, joined back and reassembled in order per ``key``.  Rows
    without tokens keep an empty array.
    """
    exploded = df.select(key, F.posexplode(tokens_col).alias("_pos", "token"))
    lemmas = token_lemmas(exploded.select("token").distinct(), lexicon_df)
    rebuilt = (
        exploded.join(lemmas, "token", "left")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "lemma"))).alias("_pl"))
        .select(key, F.transform("_pl", lambda s: s["lemma"]).alias(out_col))
    )
    return (
        df.join(rebuilt, key, "left")
        .withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))
    )
