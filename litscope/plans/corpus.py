"""Cleaning and describing jobs over the landed paper records.

Each public function takes a session and the folder holding the landed
tables and returns the job's result as a DataFrame; the ``write_*`` jobs also
persist their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions import text as tx
from litscope.operators import cleaning, collect, search, stats
from litscope.sources import csv_io, json_io
from litscope.session import materialize, reuse_stage, scratch_dir
from litscope.sources.tables import read_table, table_path


def resources(spark: SparkSession, base_dir: str, stop_list: str = "cleaner") -> cleaning.TextResources:
    return cleaning.TextResources.load(
        read_table(spark, base_dir, "stop_words"), read_table(spark, base_dir, "lexicon"), stop_list
    )


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records; a table without titles or authors is an error, not a column of nulls."""
    cleaning.require_columns(spark.read.parquet(table_path(base_dir, "paper_records")), "title", "authors")
    return read_table(spark, base_dir, "paper_records")


def cleaned_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed paper record, cleaned (see ``cleaning.clean_records``).

    The cleaned table is written once per application and shared by the jobs
    that start from it, as long as the landed tables are unchanged.
    """
    inputs = [table_path(base_dir, t) for t in ("paper_records", "stop_words", "lexicon")]
    return reuse_stage(
        spark, "cleaned", inputs, (),
        lambda: cleaning.clean_records(records(spark, base_dir), resources(spark, base_dir)),
    )


def clean_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned records, also written per dataset to ``out_dir``, or to the checkpoint folder without it."""
    return write_clean_corpus(spark, base_dir, out_dir or scratch_dir(spark, "cleaned-csv"))


def write_clean_corpus(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Clean every record and overwrite ``out_dir`` with one quoted header CSV folder per dataset."""
    cleaned = cleaned_corpus(spark, base_dir)
    csv_io.write_records(cleaned, out_dir, cleaning.CLEANED_COLUMNS[2:], quote_all=True, partition_by="dataset")
    return cleaned


def clean_by_language(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of several languages cleaned with the stop words of their own, written per language as quoted header CSV.

    The files go to ``out_dir``, or to the checkpoint folder without it.
    """
    landed = read_table(spark, base_dir, "language_records")
    cleaned = materialize(cleaning.clean_by_language(landed, read_table(spark, base_dir, "language_stop_words"), read_table(spark, base_dir, "lexicon")), "cleaned-by-language")
    folder = out_dir or scratch_dir(spark, "languages")
    csv_io.write_records(cleaned, folder, ["CleanedTitle", "CleanedAbstract", "CleanedAuthors"], quote_all=True, partition_by="language")
    return cleaned


def search_papers(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten records whose cleaned titles match each listed search query best."""
    words = resources(spark, base_dir)
    queries = collect.query_list(read_table(spark, base_dir, "search_queries")).select("query").distinct()
    if words.lexicon is not None:
        cleaned = queries.select("query", tx.clean_text("query", words.stop_words, words.lexicon).alias("text"))
    else:
        tokens = queries.select("query", tx.drop_stopwords(tx.tokenize("query"), words.stop_words).alias("tokens"))
        cleaned = cleaning.lemmatize_by_join(tokens, "query", "tokens", "tokens", words.lexicon_df).select("query", F.array_join("tokens", " ").alias("text"))
    records_ = cleaned_corpus(spark, base_dir)
    postings, terms = search.build_index(records_.select("record_id", tx.unigrams("CleanedTitle").alias("terms")))
    found = search.search(cleaned.select("query", tx.unigrams("text").alias("terms")), materialize(postings, "postings"), materialize(terms, "terms"), top)
    return found.join(records_.select("record_id", "Title"), "record_id").select("query", "rank", "record_id", "Title", "score")


def normalize_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.normalize_records(records(spark, base_dir)).select(
        "record_id", "dataset", *cleaning.RECORD_TEXT_COLUMNS
    )


def tokenize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select("record_id", tx.tokenize("title").alias("tokens"))


def drop_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    res = resources(spark, base_dir)
    return records(spark, base_dir).select(
        "record_id", tx.drop_stopwords(tx.tokenize("title"), res.stop_words).alias("tokens")
    )


def lemmatize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    res = resources(spark, base_dir)
    kept = records(spark, base_dir).select(
        "record_id", tx.drop_stopwords(tx.tokenize("title"), res.stop_words).alias("tokens")
    )
    if res.lexicon is not None:
        return kept.select("record_id", tx.lemmatize("tokens", res.lexicon).alias("lemmas"))
    return cleaning.lemmatize_by_join(kept, "record_id", "tokens", "lemmas", res.lexicon_df).select("record_id", "lemmas")


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_corpus(spark, base_dir).select(
        "record_id", F.col("CleanedTitle").alias("cleaned_title"), F.col("CleanedAbstract").alias("cleaned_abstract")
    )


def clean_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select(
        "record_id", tx.clean_authors(F.coalesce("authors", F.lit(""))).alias("cleaned_authors")
    )


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_corpus(spark, base_dir).select("record_id", tx.word_count("CleanedTitle").alias("n_words"))


def build_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.build_content(cleaned_corpus(spark, base_dir))


def export_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned records as JSON objects of strings, in the export column order, also written as JSON Lines."""
    cleaned = cleaned_corpus(spark, base_dir)
    json_io.write_json_lines(cleaned, out_dir or scratch_dir(spark, "json-lines"))
    return cleaned.select("record_id", json_io.string_object(cleaned).alias("json"))


def write_export_json(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Overwrite ``out_dir`` with the JSON Lines export of the cleaned table."""
    json_io.write_json_lines(cleaned_corpus(spark, base_dir), out_dir)


def records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned records as typed JSON (Year a number or null)."""
    return cleaned_corpus(spark, base_dir).select(
        "record_id", json_io.typed_object(cleaning.CLEANED_COLUMNS[2:]).alias("json")
    )


def corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.corpus_stats(cleaned_corpus(spark, base_dir)).select(
        "dataset", "n_records", "n_titles", "n_authors", "avg_title_words"
    )


def title_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cleaned_corpus(spark, base_dir).select("dataset", "record_id", "CleanedTitle")
    return stats.first_rows(cleaned, 5).select("dataset", F.col("rank").cast("int"), "record_id", "CleanedTitle")


def analyze_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cleaned_corpus(spark, base_dir)
    return cleaned.select("record_id", tx.unigrams("CleanedTitle").alias("unigrams")).select(
        "record_id", "unigrams", tx.bigrams("unigrams").alias("bigrams")
    )


RECORD_CSV_COLUMNS = ["record_id", "dataset", *cleaning.RECORD_TEXT_COLUMNS]


def records_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the landed records as header CSV and read them back with an explicit all-string schema.

    Nothing is lost but the difference between null and ''; quotes, commas,
    blank lines, edge spaces and non-ASCII text come back unchanged.
    """
    path = out_dir or scratch_dir(spark, "records-csv")
    csv_io.write_records(records(spark, base_dir), path, RECORD_CSV_COLUMNS)
    back = csv_io.read_records(spark, path, RECORD_CSV_COLUMNS)
    return back.select(F.col("record_id").cast("long").alias("record_id"), *RECORD_CSV_COLUMNS[1:])


# Equivalent SQL (DuckDB dialect) for the missing-value rule.
_MISSING_LIST = ", ".join("'" + s.replace("'", "''") + "'" for s in tx.MISSING_SPELLINGS)
NORMALIZE_MISSING_SQL = "SELECT record_id, dataset, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ({_MISSING_LIST}) THEN '' ELSE {c} END AS {c}" for c in cleaning.RECORD_TEXT_COLUMNS
) + " FROM paper_records"

# Equivalent SQL (DuckDB dialect) for the author-line cleaning; the white-space
# class lists Unicode white space and the ASCII information separators.
_SQL_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
CLEAN_AUTHORS_SQL = f"""
WITH a AS (SELECT record_id,
  coalesce(authors, '') AS t FROM paper_records),
s1 AS (SELECT record_id, regexp_replace(t, ',?{_SQL_WS}*-{_SQL_WS}*[^,]+', '', 'g') AS t FROM a),
s2 AS (SELECT record_id, regexp_replace(t, '\\.{{2,}}', '', 'g') AS t FROM s1),
s3 AS (SELECT record_id, regexp_replace(t, '{_SQL_WS}+', ' ', 'g') AS t FROM s2)
SELECT record_id, regexp_replace(t, '^ | $', '', 'g') AS cleaned_authors FROM s3
"""

# Equivalent SQL (DuckDB dialect) for the title tokenizer.  RE2 has no
# look-ahead, so the trailing-period and clitic rewrites capture the white
# space after the word and run twice (each pass can skip every other word).
_SQL_NWS = _SQL_WS[:-1].replace("[", "[^", 1)
_PERIOD = f"(^|{_SQL_WS})({_SQL_NWS}.]{{2,}}|{_SQL_NWS}.\\pL])\\.({_SQL_WS}|$)"
_CLITIC = f"(''s|''m|''d|''re|''ve|''ll|n''t)({_SQL_WS}|$)"
TOKENIZE_TITLES_SQL = f"""
WITH t0 AS (SELECT record_id, lower(coalesce(title, '')) AS t FROM paper_records),
t1 AS (SELECT record_id, regexp_replace(t, '(^|{_SQL_WS[:-1]}(\\[{{])"', '\\1 `` ', 'g') AS t FROM t0),
t2 AS (SELECT record_id, replace(t, '"', ' '''' ') AS t FROM t1),
t3 AS (SELECT record_id, regexp_replace(t, '([,;:?!()\\[\\]{{}}&%$#@])', ' \\1 ', 'g') AS t FROM t2),
t4 AS (SELECT record_id, regexp_replace(t, '(\\.{{2,}}|-{{2,}})', ' \\1 ', 'g') AS t FROM t3),
t5 AS (SELECT record_id, regexp_replace(regexp_replace(t, '{_PERIOD}', '\\1\\2 .\\3', 'g'),
                                         '{_PERIOD}', '\\1\\2 .\\3', 'g') AS t FROM t4),
t6 AS (SELECT record_id, regexp_replace(regexp_replace(t, '{_CLITIC}', ' \\1\\2', 'g'),
                                         '{_CLITIC}', ' \\1\\2', 'g') AS t FROM t5)
SELECT record_id, list_filter(regexp_split_to_array(t, '{_SQL_WS}+'), lambda x: x <> '') AS tokens FROM t6
"""
