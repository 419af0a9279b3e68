import math
from collections import Counter

import numpy as np
import pandas as pd
from litscope.operators import terms as tm
from litscope.operators import wordcloud

# Made-up cleaned titles in two corpora; one empty document.
DOCS = [
    (1, "a", "soil maps rain soil"), (2, "a", "rain rain river"), (3, "a", ""), (4, "a", "maps of soil"),
    (5, "b", "deep learning"), (6, "b", "learning to learn deep deep"), (7, "b", "x y"),
]


def _terms(spark):
    df = spark.createDataFrame(DOCS, "record_id long, dataset string, CleanedTitle string")
    return tm.doc_terms(df, "CleanedTitle")


def brute_vocab(max_features):
    out = {}
    for ds in {d for _, d, _ in DOCS}:
        docs = [t for _, d, t in DOCS if d == ds]
        toks = [[w for w in __import__("re").findall(r"\w{2,}", t.lower())] for t in docs]
        tf = Counter(w for d in toks for w in d)
        df = Counter(w for d in toks for w in set(d))
        kept = sorted(sorted(tf, key=lambda w: (-tf[w], w))[:max_features])
        n = len(docs)
        out[ds] = {w: (i, tf[w], df[w], math.log((1 + n) / (1 + df[w])) + 1) for i, w in enumerate(kept)}
    return out


def test_vocabulary_matches_brute_force(spark):
    got = {}
    for r in tm.fit_vocabulary(_terms(spark), 3).collect():
        got.setdefault(r.dataset, {})[r.term] = (r.term_index, r.tf, r.df, r.idf)
    exp = brute_vocab(3)
    assert got.keys() == exp.keys()
    for ds in exp:
        assert got[ds].keys() == exp[ds].keys()
        for w in exp[ds]:
            assert got[ds][w][:3] == exp[ds][w][:3]
            assert math.isclose(got[ds][w][3], exp[ds][w][3])


def test_tfidf_rows_are_unit_length(spark):
    terms = _terms(spark)
    vocab = tm.fit_vocabulary(terms, 1000)
    w = tm.tfidf(terms, vocab).collect()
    norms = Counter()
    for r in w:
        norms[r.record_id] += r.weight ** 2
    assert 3 not in norms
    assert all(math.isclose(v, 1.0) for v in norms.values())
    exp = brute_vocab(1000)["a"]
    raw = {"soil": 2 * exp["soil"][3], "maps": exp["maps"][3], "rain": exp["rain"][3]}
    n = math.sqrt(sum(v * v for v in raw.values()))
    got1 = {r.term: r.weight for r in w if r.record_id == 1}
    for t, v in raw.items():
        assert math.isclose(got1[t], v / n)


def test_word_cloud_folds_plurals_and_scales(spark):
    rows = [(i, "d", t) for i, t in enumerate(["soil maps", "soil map", "maps of the rain", "it's 2020 rain rains"])]
    df = spark.createDataFrame(rows, "record_id long, dataset string, CleanedTitle string")
    got = {r.word: r.weight for r in wordcloud.word_cloud_weights(df, ["of", "the"]).collect()}
    assert "2020" not in got and "maps" not in got and "map" in got
    assert max(got.values()) == 1.0
    assert np.all(np.array(list(got.values())) > 0)


def _plain_cloud(titles, stop, max_words=200, threshold=30.0):
    import regex

    docs = []
    for t in titles:
        ws = regex.findall(r"[\p{L}\p{N}_][\p{L}\p{N}_']+", t)
        ws = [w[:-2] if w.lower().endswith("'s") else w for w in ws]
        docs.append([w for w in ws if not regex.fullmatch(r"\p{Nd}+", w)])
    uni = [w for d in docs for w in d if w.lower() not in stop]
    pairs = [f"{a} {b}" for d in docs for a, b in zip(d, d[1:]) if a.lower() not in stop and b.lower() not in stop]

    def fold(tokens):
        counts = Counter(tokens)
        std = {w: w for w in counts}
        for w in sorted(counts):
            if w.endswith("s") and not w.endswith("ss") and w[:-1] in counts:
                std[w] = w[:-1]
        out = Counter()
        for w, c in counts.items():
            out[std[w]] += c
        return out, std

    cu, std = fold(uni)
    cb, _ = fold(pairs)
    orig = dict(cu)
    n = len(uni)

    def ll(k, nn, x):
        return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (nn - k)

    for bs, c in cb.items():
        a, b = bs.split(" ")
        w1, w2 = std.get(a, a), std.get(b, b)
        c1, c2 = orig[w1], orig[w2]
        if n <= c1 or n <= c2:
            score = 0.0
        else:
            p, p1, p2 = c2 / n, c / c1, (c2 - c) / (n - c1)
            score = -2 * (ll(c, c1, p) + ll(c2 - c, n - c1, p) - ll(c, c1, p1) - ll(c2 - c, n - c1, p2))
        if score > threshold:
            cu[w1] -= c
            cu[w2] -= c
            cu[bs] = c
    kept = sorted(((w, c) for w, c in cu.items() if c > 0), key=lambda wc: (-wc[1], wc[0]))[:max_words]
    top = kept[0][1]
    return {w: c / top for w, c in kept}


def test_word_cloud_equals_plain_algorithm(spark):
    rng = np.random.default_rng(2)
    vocab = ["model", "models", "soil", "rain", "deep", "learning", "of", "the", "graph", "graphs", "class"]
    titles = []
    for i in range(300):
        words = list(rng.choice(vocab, size=rng.integers(0, 7)))
        if i % 3 == 0:
            words = ["deep", "learning"] + words
        if i % 7 == 0:
            words.append("2020")
        if i % 11 == 0:
            words.append("model's")
        titles.append(" ".join(words))
    df = spark.createDataFrame([(i, "d", t) for i, t in enumerate(titles)], "record_id long, dataset string, CleanedTitle string")
    got = {r.word: r.weight for r in wordcloud.word_cloud_weights(df, ["of", "the"], max_words=8).collect()}
    exp = _plain_cloud(titles, {"of", "the"}, max_words=8)
    assert got.keys() == exp.keys()
    for w in exp:
        assert math.isclose(got[w], exp[w])
    assert "deep learning" in got
