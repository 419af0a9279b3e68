import duckdb
import pytest
from pyspark.sql import functions as F

import plain_text_rules as ref
from litscope.functions import text as tx
from litscope.operators import cleaning

# Made-up titles and author lines exercising the tokenizer and cleaner rules.
TRICKY = [
    "Crop rotations; survey of methods.",
    "The water demand of semi-arid hillside orchards : a survey .",
    "Field guide to Irrigation 4.0 and similar tools",
    "Reply to a letter of Ada K. Stone",
    "Harvest survey /farmer training: Which works",
    'He said "quoted, text" and (\"nested\") it',
    "isn't it novel? We'll see; they'd've... done--it",
    "U.S. policy. e.g. end... wait-- 1. a. é.",
    "  leading and trailing  \t tabs nbsp ",
    "",
    None,
    "rates (4.5%) & costs $5 #tag @user [x] {y}",
    "dogs' toys can't won't it's",
]


def run_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, t string")
    return [r[0] for r in df.orderBy("id").select(fn(F.col("t"))).collect()]


def test_tokenize_matches_plain_rules(spark):
    got = run_col(spark, TRICKY, tx.tokenize)
    assert got == [ref.tokenize(t) for t in TRICKY]


def test_tokenize_examples(spark):
    got = run_col(spark, ["Crop rotations; survey of methods."], tx.tokenize)
    assert got[0] == ["crop", "rotations", ";", "survey", "of", "methods", "."]
    got = run_col(spark, ["Letter to Ada K. Stone 4.0 /farmer semi-arid"], tx.tokenize)
    assert got[0] == ["letter", "to", "ada", "k.", "stone", "4.0", "/farmer", "semi-arid"]


def test_drop_stopwords_keeps_order_and_multichar_punct(spark):
    stop = {"a", "of", "the"}
    toks = ["the", "review", "of", "a", "review", ".", "...", "``", "''", "--", "!"]
    df = spark.createDataFrame([(toks,)], "t array<string>")
    got = df.select(tx.drop_stopwords("t", stop)).first()[0]
    assert got == ["review", "review", "...", "``", "''", "--"]


LEX = tx.Lexicon(
    frozenset({"physic", "physics", "review", "technology", "attitude", "rotavirus", "man", "axe", "axis", "mouse", "index"}),
    {"mice": ("mouse",), "axes": ("axe", "axis"), "indices": ("index",), "men": ("man",)},
)


def test_lemma_rules(spark):
    words = ["physics", "technologies", "rotaviruses", "electronics", "micropumps", "axes", "mice", "women",
             "indices", "reviews", "review", "attitudes", "s", ""]
    df = spark.createDataFrame([(words,)], "t array<string>")
    got = df.select(tx.lemmatize("t", LEX)).first()[0]
    exp = [ref.lemma(w, LEX.nouns, LEX.exceptions) for w in words]
    assert got == exp
    assert got[:4] == ["physic", "technology", "rotavirus", "electronics"]
    assert got[5] == "axe"


def test_lemmatize_join_path_equals_inline(spark):
    rows = [(1, ["physics", "mice", "axes", "reviews", "x"]), (2, []), (3, ["women", "women", "indices"])]
    df = spark.createDataFrame(rows, "record_id long, t array<string>")
    lex_rows = [(w, "noun", None) for w in LEX.nouns] + [(f, "noun", b) for f, bs in LEX.exceptions.items() for b in bs]
    lex_rows += [("reviews", "verb", None)]
    lex_df = spark.createDataFrame(lex_rows, "word string, pos string, base string")
    joined = cleaning.lemmatize_by_join(df, "record_id", "t", "l", lex_df).orderBy("record_id").select("l").collect()
    inline = df.orderBy("record_id").select(tx.lemmatize("t", LEX)).collect()
    assert [r[0] for r in joined] == [r[0] for r in inline]


AUTHORS = [
    ("A Reed, B Okoro - Field Notes, 2020 - example.org", "A Reed, B Okoro, 2020"),
    ("C Lind-Berg, D Wu", "C Lind, D Wu"),
    ("Eva-Marie Roy; Fen Li", "Eva"),
    ("G Holt...", "G Holt"),
    ("H Imai…", "H Imai…"),
    ("I Vega …", "I Vega …"),
    (None, ""),
    ("N/A", "N/A"),
    ("x -, y", "x -, y"),
    ("a -", "a -"),
    ("  spaced   out , -  tail", "spaced out"),
]


def test_clean_authors_cases(spark):
    got = run_col(spark, [a for a, _ in AUTHORS], lambda c: tx.clean_authors(F.coalesce(c, F.lit(""))))
    assert got == [ref.clean_authors(a) for a, _ in AUTHORS]
    assert got == [e for _, e in AUTHORS]


def test_word_count_empty_is_zero(spark):
    vals = ["", "a b  c", " x ", "one"]
    assert run_col(spark, vals, tx.word_count) == [0, 3, 1, 1]


def test_normalize_missing_exact_spellings(spark):
    vals = [None, "", "N/A", " N/A", "none", "None", "nan", "NaN", "value", "-nan"]
    assert run_col(spark, vals, tx.normalize_missing) == ["", "", "", " N/A", "none", "", "", "", "value", ""]


def test_unigrams_and_bigrams(spark):
    df = spark.createDataFrame([("Soil maps a 4.0 b_c éa",), ("",)], "t string")
    rows = df.select(tx.unigrams("t").alias("u")).select("u", tx.bigrams("u")).collect()
    assert rows[0][0] == ["soil", "maps", "b_c", "éa"]
    assert rows[0][1] == ["soil maps", "maps b_c", "b_c éa"]
    assert rows[1][0] == [] and rows[1][1] == []


def test_clean_corpus_matches_plain_rules_on_odd_rows(spark, odd_dir):
    from litscope.plans import corpus

    got = {r["record_id"]: r for r in corpus.clean_corpus(spark, odd_dir).collect()}
    con = duckdb.connect()
    stop = {r[0] for r in con.execute(f"select word from '{odd_dir}/stop_words.parquet' where list='cleaner'").fetchall()}
    lex = tx.Lexicon.from_rows(con.execute(f"select word, pos, base from '{odd_dir}/lexicon.parquet'").fetchall())
    rows = con.execute(f"select record_id, title, abstract, authors, year from '{odd_dir}/paper_records.parquet'").fetchall()
    assert len(got) == len(rows)
    for rid, title, abstract, authors, year in rows:
        g = got[rid]
        assert g["CleanedTitle"] == ref.clean_text(title, stop, lex.nouns, lex.exceptions)
        assert g["CleanedAbstract"] == ref.clean_text(abstract, stop, lex.nouns, lex.exceptions)
        assert g["CleanedAuthors"] == ref.clean_authors("" if authors in ref.MISSING else authors)
        assert g["Title"] == ("" if title is None or title in ref.MISSING else title)


def test_clean_records_requires_title_and_authors(spark):
    df = spark.createDataFrame([(1, "d", "t")], "record_id long, dataset string, title string")
    res = cleaning.TextResources((), LEX, None)
    with pytest.raises(ValueError):
        cleaning.clean_records(df, res)


def test_year_rule(spark):
    vals = ["2019.0", "2019", "2019.5", "N/A", None, "abc", " 2020 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, y string")
    got = [r[0] for r in df.orderBy("id").select(cleaning.year_int("y")).collect()]
    assert got == [2019, 2019, None, None, None, None, 2020]


def test_json_exports_keep_order_and_types(spark, odd_dir):
    import json

    from litscope.plans import corpus

    keys = ["Title", "Authors", "CleanedTitle", "CleanedAuthors", "CleanedAbstract", "Venue", "Publisher", "Year", "DOI"]
    cleaned = {r.record_id: r for r in corpus.clean_corpus(spark, odd_dir).collect()}
    for r in corpus.export_json(spark, odd_dir).collect():
        obj = json.loads(r.json)
        assert list(obj) == keys and all(isinstance(v, str) for v in obj.values())
        year = cleaned[r.record_id].Year
        assert obj["Year"] == ("" if year is None else str(year))
    for r in corpus.records_json(spark, odd_dir).collect():
        obj = json.loads(r.json)
        assert list(obj) == keys
        assert obj["Year"] is None or isinstance(obj["Year"], int)
        assert obj["Year"] == cleaned[r.record_id].Year
