"""Search, backlog, profiles, trends, language cleaning and the paper table against plain-Python versions of their rules."""

import json
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from litscope.operators import authors, search
from litscope.operators.paper_table import PaperTable
from litscope.plans import cluster, collect, corpus, topics


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def plain_search(queries, texts, top=10):
    """{(query, rank): (key, score)} by scoring every text."""
    held = Counter(term for words in texts.values() for term in set(words))
    idf = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in held.items()}
    weigh = lambda words: {t: n * idf[t] for t, n in Counter(words).items() if t in idf}
    length = lambda weights: math.sqrt(sum(w * w for w in weights.values()))
    out = {}
    for query, words in queries.items():
        asked = weigh(words)
        scores = []
        for key, text in texts.items():
            own = weigh(text)
            score = sum(w * own.get(t, 0) for t, w in asked.items())
            if score > 0:
                scores.append((-round(score / length(asked) / length(own), 9), key))
        out |= {(query, i + 1): (key, -score) for i, (score, key) in enumerate(sorted(scores)[:top])}
    return out


def test_search_equals_scoring_every_title(spark, tables):
    terms = lambda text: re.findall(r"\w{2,}", text.lower())
    titles = {r["record_id"]: terms(r["CleanedTitle"]) for r in corpus.clean_corpus(spark, tables).collect()}
    res = corpus.resources(spark, tables)
    from litscope.functions import text as tx

    listed = collect.query_list(spark, tables).select("query").distinct()
    queries = {r["query"]: terms(r["text"]) for r in listed.select("query", tx.clean_text("query", res.stop_words, res.lexicon).alias("text")).collect()}
    got = corpus.search_papers(spark, tables).collect()
    expected = plain_search(queries, titles)
    assert {(r["query"], r["rank"]): r["record_id"] for r in got} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(r["score"], expected[r["query"], r["rank"]][1], abs_tol=1e-8) for r in got)


def test_search_with_ties_and_common_words(spark):
    rng = np.random.default_rng(6)
    texts = {i: [f"w{int(w)}" for w in rng.zipf(1.5, size=rng.integers(0, 9)) if w < 40] for i in range(400)}
    queries = {"a": ["w1"], "b": ["w1", "w2", "w17"], "c": ["w3", "w3", "unknown"], "d": ["unknown"], "e": []}
    postings, terms = search.build_index(spark.createDataFrame(list(texts.items()), "record_id long, terms array<string>"))
    got = search.search(spark.createDataFrame(list(queries.items()), "query string, terms array<string>"), postings, terms).collect()
    assert {(r["query"], r["rank"]): r["record_id"] for r in got} == {k: v[0] for k, v in plain_search(queries, texts).items()}


def test_merging_runs_again_changes_nothing(spark, tables, tmp_path):
    got = {r["paper_id"]: r for r in collect.paper_table_merge(spark, tables, str(tmp_path / "papers")).collect()}
    expected = {r["paper_id"]: r for r in collect.latest_paper_metadata(spark, tables).collect()}
    assert got.keys() == expected.keys()
    names = ["title", "abstract", "authors", "venue", "publisher", "year", "doi", "fetched_at"]
    assert all(got[k]["unchanged"] and all(got[k][n] == expected[k][n] for n in names) for k in got)


def test_merge_writes_only_changed_buckets(spark, tmp_path):
    columns = "paper_id string, title string, abstract string, authors string, venue string, publisher string, year string, doi string, run_id long, fetched_at timestamp, response_id long, pos int"
    row = lambda paper, title, run, day: (paper, title, None, "", "N/A", None, "2020", None, run, day, run, 0)
    import datetime

    days = [datetime.datetime(2026, 1, d) for d in (1, 2, 3)]
    table = PaperTable(spark, str(tmp_path / "papers"), buckets=16)
    make = lambda rows: spark.createDataFrame(rows, columns)
    assert table.merge(make([])) == 0 and table.read().count() == 0
    assert table.merge(make([row(f"p{i}", "first", 2, days[1]) for i in range(100)])) == 16
    assert table.merge(make([row("p7", "older", 1, days[0])])) == 0
    assert table.merge(make([row("p7", None, 3, days[2])])) == 1
    assert table.merge(make([row("P7", "other paper", 3, days[2])])) == 1
    titles = {r["paper_id"]: r["title"] for r in table.read().collect()}
    assert len(titles) == 101 and titles["p7"] is None and titles["P7"] == "other paper"
    assert {r["title"] for r in table.read(version=1).collect()} == {"first"}


def test_many_runs_merge_in_one_pass(spark, tmp_path):
    import datetime

    columns = "paper_id string, title string, abstract string, authors string, venue string, publisher string, year string, doi string, run_id long, fetched_at timestamp, response_id long, pos int"
    rng = np.random.default_rng(8)
    rows = [(f"p{int(rng.integers(40))}", f"title {i}", None, "", "N/A", None, "2020", None, int(rng.integers(25)),
             datetime.datetime(2026, 1, 1 + int(rng.integers(9))), i, 0) for i in range(400)]
    fetched = spark.createDataFrame(rows, columns)
    one_by_one, together = PaperTable(spark, str(tmp_path / "one"), buckets=4), PaperTable(spark, str(tmp_path / "all"), buckets=4)
    for run in range(0, 25, 5):
        one_by_one.merge(fetched.where((F.col("run_id") >= run) & (F.col("run_id") < run + 5)))
    assert together.merge_runs(fetched.where("run_id % 2 = 1")) == 4
    together.merge_runs(fetched)
    assert together.merge_runs(fetched) == 0 and len(together.versions()) == 2
    assert sorted(together.read().collect()) == sorted(one_by_one.read().collect())


def test_backlog_shrinks_by_what_is_fetched(spark, tables):
    got = {(r["kind"], r["item"]): r["attempts"] for r in collect.fetch_backlog(spark, tables).collect()}
    fetched = spark.read.parquet(os.path.join(tables, "result_pages.parquet")).select("page_id", "url").collect()
    tried = Counter(r["url"] for r in fetched)
    useful = {r["page_id"] for r in collect.collect_html_titles(spark, tables).select("page_id").distinct().collect()}
    done = {r["url"] for r in fetched if r["page_id"] in useful}
    planned = {r["url"] for r in collect.page_request_plan(spark, tables).collect()}
    known = {r["paper_id"] for r in collect.latest_paper_metadata(spark, tables).collect()}
    found = {r["paper_id"] for r in collect.paper_ids_per_query(spark, tables).collect()}
    assert got == {("page", url): tried[url] for url in planned - done} | {("paper", paper): None for paper in found - known}


def plain_profiles(papers):
    met, years, count = defaultdict(set), defaultdict(list), Counter()
    for names, year in papers:
        own = {n.strip() for n in names or [] if n and n.strip()}
        for name in own:
            met[name] |= own - {name}
            count[name] += 1
            years[name] += [year] if year is not None else []
    return {n: (count[n], len(met[n]), min(years[n], default=None), max(years[n], default=None)) for n in count}


def test_profiles_equal_plain_sets(spark):
    rng = np.random.default_rng(1)
    papers = [([f"a{int(a)}" for a in rng.integers(0, 60, rng.integers(0, 6))], int(y) if y else None) for y in rng.choice([0, 2001, 2015], 150)]
    papers += [([f"crowd {i}" for i in range(5000)] + ["a1", " a2\t"], 1999), (None, 2000), ([None, " ", "Solo"], None), (["a1", "a1"], 2020)]
    got = authors.author_profiles(spark.createDataFrame(papers, "author_names array<string>, year int")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain_profiles(papers) and len(got) > 5000


def test_profiles_of_collected_papers(spark, tables):
    bodies = {r["response_id"]: r["body"] for r in spark.read.parquet(os.path.join(tables, "metadata_responses.parquet")).collect()}
    flat = collect.flattened_metadata(spark, tables).select("paper_id", "fetched_at", "response_id", "pos", "year").collect()
    latest = {}
    for r in sorted(flat, key=lambda r: (r["fetched_at"], r["response_id"], r["pos"])):
        latest[r["paper_id"]] = r
    year = lambda text: int(float(text)) if text and re.fullmatch(r"\d+(\.0)?", text) else None
    papers = [([a.get("name") for a in json.loads(bodies[r["response_id"]])[r["pos"]].get("authors") or []], year(r["year"])) for r in latest.values()]
    assert {r[0]: tuple(r)[1:] for r in collect.author_profiles(spark, tables).collect()} == plain_profiles(papers)


def test_trends_equal_plain_counts(spark, tables):
    labels = {r["record_id"]: r["field"] for r in spark.read.parquet(os.path.join(tables, "paper_labels.parquet")).collect()}
    rows = [r for r in corpus.clean_corpus(spark, tables).collect() if r["Year"] is not None and r["record_id"] in labels]
    counts = Counter((labels[r["record_id"]], r["Year"]) for r in rows)
    years = Counter(r["Year"] for r in rows)
    share = lambda topic, year: counts[topic, year] / years[year]
    used = defaultdict(Counter)
    for r in rows:
        words = re.findall(r"\w{2,}", re.sub("[^A-Za-z0-9 ]", "", r["CleanedTitle"] + " " + r["CleanedAbstract"]).lower())
        used[labels[r["record_id"]], r["Year"]].update(words + [" ".join(pair) for pair in zip(words, words[1:])])
    total = sum(used.values(), Counter())
    average = sum(total.values()) // max(1, sum(1 for terms in used.values() if terms))
    got = topics.topic_trends(spark, tables).collect()
    assert {(r["Topic"], r["Year"]): r["n_records"] for r in got} == counts
    for r in got:
        topic, year = r["Topic"], r["Year"]
        terms = used[topic, year]
        score = {t: round(n / terms.total() * math.log(1 + average / total[t]), 12) for t, n in terms.items()}
        assert r["words"] == ", ".join(sorted(score, key=lambda t: (-score[t], t))[:5])
        assert math.isclose(r["share"], share(topic, year))
        assert (r["change"] is None) == (years[year - 1] == 0)
        assert r["change"] is None or math.isclose(r["change"], share(topic, year) - share(topic, year - 1), abs_tol=1e-12)


def test_each_language_uses_its_own_stop_words(spark, tables, tmp_path):
    got = {r["record_id"]: r for r in corpus.clean_by_language(spark, tables, str(tmp_path / "out")).collect()}
    landed = spark.read.parquet(os.path.join(tables, "language_records.parquet"))
    assert len(got) == landed.count()
    stops = defaultdict(set)
    for r in spark.read.parquet(os.path.join(tables, "language_stop_words.parquet")).collect():
        stops[r["language"]].add(r["word"])
    from litscope.functions import text as tx

    lexicon = corpus.resources(spark, tables).lexicon
    for language in [r["language"] for r in landed.select("language").distinct().collect()]:
        own = landed.where(F.col("language").eqNullSafe(language))
        plain = own.select("record_id", tx.clean_text(tx.normalize_missing("title"), sorted(stops[language]), lexicon).alias("title"),
                           tx.clean_text(tx.normalize_missing("abstract"), sorted(stops[language]), lexicon).alias("abstract"))
        assert all((got[r["record_id"]]["CleanedTitle"], got[r["record_id"]]["CleanedAbstract"]) == (r["title"], r["abstract"]) for r in plain.collect())
    written = spark.read.option("header", "true").option("multiLine", "true").csv(str(tmp_path / "out"))
    assert written.count() == len(got) and "CleanedTitle" in written.columns
