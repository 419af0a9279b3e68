"""Related papers against the similarities of all pairs."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from litscope.operators import neighbours
from litscope.plans import topic_model

COLUMNS = "record_id long, vector array<float>"


def check(got, vectors, top=10):
    """The share of rows that are as similar as the exact list's last entry; the laws of the lists hold for all."""
    first, lists = {}, defaultdict(list)
    for key in sorted(vectors):
        first.setdefault(tuple(vectors[key]), key)
    for r in got:
        lists[r["record_id"]].append((r["rank"], r["related_id"], r["similarity"]))
    ids = np.array(sorted(first.values()))
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    place = {int(key): n for n, key in enumerate(ids)}
    assert lists.keys() == (vectors.keys() if len(ids) > 1 else set())
    good = total = 0
    for key, entries in lists.items():
        own = place[first[tuple(vectors[key])]]
        near = units @ units[own]
        entries.sort()
        assert [rank for rank, _, _ in entries] == list(range(1, min(top, len(ids) - 1) + 1))
        assert len({other for _, other, _ in entries}) == len(entries) and int(ids[own]) not in {other for _, other, _ in entries}
        assert all(abs(near[place[other]] - similarity) < 1e-9 for _, other, similarity in entries)
        assert entries == sorted(entries, key=lambda e: (-e[2], e[1]))
        last = np.sort(np.delete(near, own))[-len(entries)]
        good += sum(similarity >= last - 1e-6 for _, _, similarity in entries)
        total += len(entries)
    return good / max(total, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_nearly_all_rows_are_right(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(tables, "record_vectors.parquet")).select("record_id", "vector").collect()
    vectors = {r["record_id"]: r["vector"] for r in rows if r["vector"] and any(r["vector"])}
    assert check(topic_model.related_papers(spark, tables).collect(), vectors) >= 0.95


def test_copies_ties_and_vectors_left_out(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 4)] for i in range(150)}
    vectors = {i: v for i, v in vectors.items() if any(v)}
    left_out = [(900, None), (901, [0.0] * 4), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan"), 1.0, 0.0, 0.0])]
    rows = spark.createDataFrame([*vectors.items(), *left_out], COLUMNS)
    got = neighbours.related(rows).collect()
    assert check(got, vectors) == 1
    doubled = neighbours.related(rows.withColumn("vector", F.transform("vector", lambda x: x * 2))).collect()
    assert sorted(doubled) == sorted(got)


def test_few_vectors(spark):
    assert neighbours.related(spark.createDataFrame([], COLUMNS)).count() == 0
    few = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [1.0, 1.0], 4: [0.0, 1.0]}
    assert check(neighbours.related(spark.createDataFrame(list(few.items()), COLUMNS)).collect(), few) == 1
    assert neighbours.related(spark.createDataFrame([(1, [1.0]), (2, [1.0])], COLUMNS)).count() == 0
