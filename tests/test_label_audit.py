"""The label audit against a classifier fitted anew for every record, and with labels exchanged on purpose."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from litscope.operators.label_audit import LANGUAGE_TERMS, PRIOR, judge_labels
from litscope.plans import classify, corpus

COLUMNS = "record_id long, label int, text string, terms array<string>, digest string"


def plain_audit(rows):
    """{key: predicted}, fitting a classifier to the rows of other texts for each row."""
    out = {}
    for key, _, text, terms, *_ in rows:
        others = [(label, set(words or [])) for _, label, other, words, *_ in rows if (other or "") != (text or "") and label is not None]
        costs = []
        for label, n in Counter(label for label, _ in others).items():
            held = Counter(word for own, words in others if own == label for word in words)
            total = sum(held.values()) + PRIOR * LANGUAGE_TERMS
            costs.append((-round(math.log(n) + sum(math.log((held[w] + PRIOR) / PRIOR) - math.log(total) for w in set(terms or [])), 6), label))
        out[key] = min(costs)[1] if costs else None
    return out


def test_equals_fitting_anew_for_each_record(spark):
    # Made-up texts, with copies that disagree on the label, rows without terms and a label that only one text has.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(w)}" for w in rng.integers(0, 12, rng.integers(0, 7)) + 6 * (i % 3)) for i in range(60)]
    rows = [(i, int(i % 3), texts[i % 50] or None, texts[i % 50].split() or None, "x") for i in range(120)]
    rows += [(200, 9, "alone w1", ["alone", "w1"], "x"), (201, None, "w1 w2", ["w1", "w2"], "x")]
    got = {r["record_id"]: r for r in judge_labels(spark.createDataFrame(rows, COLUMNS)).collect()}
    expected = plain_audit(rows)
    assert got.keys() == expected.keys() - {201}
    assert {k: r["predicted"] for k, r in got.items()} == {k: expected[k] for k in got}
    assert all(r["suspect"] == (r["predicted"] != r["label"]) for r in got.values())


def test_nothing_left_to_judge_by(spark):
    assert judge_labels(spark.createDataFrame([], COLUMNS)).count() == 0
    copies = spark.createDataFrame([(1, 2, "same", ["same"], ""), (2, 3, "same", ["same"], "")], COLUMNS)
    assert [(r["predicted"], r["suspect"]) for r in judge_labels(copies).collect()] == [(None, False)] * 2


def test_every_labelled_record_is_judged(spark, odd_dir):
    got = classify.label_audit(spark, odd_dir)
    labels = spark.read.parquet(os.path.join(odd_dir, "paper_labels.parquet"))
    assert got.columns == ["record_id", "label", "predicted", "suspect"]
    assert got.count() == got.select("record_id").distinct().count() == labels.join(corpus.records(spark, odd_dir), "record_id").count()
