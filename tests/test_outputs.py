"""What the jobs write, read back; one catalogue entry per paper; versions and lookups of made-up logs."""

import datetime
import os
import re
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

from litscope import session
from litscope.operators import catalogue, monitor
from litscope.plans import classify, cluster, collect, corpus, features, topic_model, topics


def texts(rows, *columns):
    return sorted(tuple("" if r[c] is None else str(r[c]) for c in columns) for r in rows)


def test_table_outputs_hold_the_result(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    ids = collect.collect_paper_ids(spark, odd_dir, f"{out}/ids").collect()
    assert texts(spark.read.parquet(f"{out}/ids").collect(), "paper_id") == texts(ids, "paper_id")
    exported = corpus.export_json(spark, odd_dir, f"{out}/json").collect()
    assert sorted(r["value"] for r in spark.read.text(f"{out}/json").collect()) == sorted(r["json"] for r in exported)
    cleaned = corpus.clean_corpus(spark, odd_dir, f"{out}/cleaned")
    assert {f"dataset={r['dataset']}" for r in cleaned.select("dataset").distinct().collect()} == {f for f in os.listdir(f"{out}/cleaned") if "=" in f}
    shapes = features.vectorize_corpus(spark, odd_dir, f"{out}/vectors").collect()
    assert spark.read.parquet(f"{out}/vectors/tfidf").count() == sum(r["nnz"] for r in shapes)
    titles = cluster.cluster_titles(spark, odd_dir, f"{out}/clusters").count()
    assert sum(r["size"] for r in spark.read.parquet(f"{out}/clusters/sizes").collect()) == titles


def test_a_second_merge_leaves_the_paper_table_alone(spark, odd_dir, tmp_path):
    first = collect.latest_paper_metadata(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(first) == sorted(collect.latest_paper_metadata(spark, odd_dir, str(tmp_path)).collect())
    assert len(os.listdir(tmp_path / "maps")) == 1


def plain_surname(authors):
    first = re.split(r"[,;…]|\.\.|(?<=\s)-", authors or "")[0].split()
    return first[-1].lower() if first else ""


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_catalogue_equals_a_plain_merge(spark, data_root, name):
    tables = os.path.join(data_root, name)
    abstracts = {r["record_id"]: r["abstract"] for r in corpus.normalize_missing(spark, tables).collect()}
    records = {r["record_id"]: r.asDict() | {"Abstract": abstracts[r["record_id"]]} for r in corpus.cleaned_corpus(spark, tables).collect()}
    group = {i: i for i in records}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for i, r in sorted(records.items()):
        keys = [("doi", r["DOI"].lower())] if r["DOI"] else []
        keys += [(r["CleanedTitle"], plain_surname(r["Authors"]), 1)] if r["CleanedTitle"] and plain_surname(r["Authors"]) else []
        for key in keys:
            low, high = sorted((root(i), root(seen.setdefault(key, i))))
            group[high] = low
    members = defaultdict(list)
    for i in records:
        members[root(i)].append(records[i])
    has = lambda r, f: r[f] not in (None, "")
    expected = set()
    for i, rows in members.items():
        rows.sort(key=lambda r: (-sum(has(r, f) for f in catalogue.FIELDS), r["record_id"]))
        expected.add((i, len(rows), len({r["dataset"] for r in rows}), *(next((r[f] for r in rows if has(r, f)), None) for f in catalogue.FIELDS)))
    got = [tuple(r) for r in collect.paper_catalogue(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_lookups_across_hours(spark):
    # A made-up log: seven failures, a success, then one failure, twenty minutes apart.
    start = datetime.datetime(2024, 1, 1, 10, 30)
    rows = [(i, 1, "fetch_id", start + datetime.timedelta(minutes=20 * i), "success" if i == 7 else "failure", 200 if i == 7 else 429) for i in range(9)]
    log = spark.createDataFrame(rows, "event_id long, run_id long, type string, ts timestamp, status string, http_status int")
    got = sorted((r["lookup"], r["attempts"], r["refused"], r["outcome"], r["seconds"]) for r in monitor.lookup_retries(log).collect())
    assert got == [(1, 5, 5, "skipped", 4800.0), (2, 3, 2, "success", 2400.0), (3, 1, 1, "open", 0.0)]
    assert monitor.lookup_retries(log.limit(0)).count() == 0


def test_reports_on_predictions_apply_the_forest_once(spark, tmp_path, monkeypatch):
    rows, applied = [(1, 0, 0), (2, 0, 1), (3, 1, 1)], []
    labelled = spark.createDataFrame([(1, True)], "record_id long, is_test boolean")
    monkeypatch.setattr(classify, "_fit", lambda *_: (labelled, None, None))
    monkeypatch.setattr(classify.cl, "predictions", lambda *_: applied.append(1) or spark.createDataFrame(rows, "record_id long, label int, prediction int"))
    counts = {(r["label"], r["prediction"]): r["count"] for r in classify.confusion_matrix(spark, str(tmp_path)).collect()}
    assert counts == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 1}
    assert classify.classification_metrics(spark, str(tmp_path)).first()["n"] == 3
    assert len(applied) == 1


def test_topics_are_written_without_texts_and_vectors(spark, tmp_path, monkeypatch):
    rows = [(i, "made-up text", [float(i % 3 == j) + 0.001 * (i * j % 7) for j in range(6)]) for i in range(45)]
    records = spark.createDataFrame(rows, "record_id long, Content string, embedding array<float>")
    monkeypatch.setattr(topic_model, "content_embeddings", lambda *_: records)
    found = topic_model._density(spark, str(tmp_path))
    assert found.count() == 45 and {"Content", "embedding", "Topic"} <= set(found.columns)
    written = [path for key, path in session._STAGES.items() if key[1] == "density" and str(tmp_path) in str(key)]
    assert [spark.read.parquet(path).columns for path in written] == [["record_id", "Topic"]]


def test_saved_forest_is_compared_with_written_predictions(spark, tmp_path, monkeypatch):
    rows, applied = [(1, 0, 0), (2, 0, 1)], []
    labelled = spark.createDataFrame([(1, True)], "record_id long, is_test boolean")
    monkeypatch.setattr(classify, "_fit", lambda *_: (labelled, None, PipelineModel(stages=[])))
    monkeypatch.setattr(classify.cl, "predictions", lambda *_: applied.append(1) or spark.createDataFrame(rows, "record_id long, label int, prediction int"))
    classify.random_forest_predict(spark, str(tmp_path))
    assert [r["same"] for r in classify.save_topic_model(spark, str(tmp_path)).collect()] == [True, True]
    assert len(applied) == 2
