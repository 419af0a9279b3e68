"""The saved topic model: planted groups, sizes, new vectors and reloading."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from litscope.plans import topic_model


@pytest.fixture(scope="module")
def planted():
    """Made-up unit vectors: groups of falling size around six directions, one group too small, and scattered ones."""
    rng = np.random.default_rng(2)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    sizes = [120, 90, 60, 45, 30, 20, 4]
    points = [centre + rng.normal(size=16) * 0.08 for centre, size in zip(centres, sizes) for _ in range(size)]
    points += [*rng.normal(size=(30, 16))]
    groups = [g for g, size in enumerate(sizes) for _ in range(size)] + [-1] * 30
    return [(i, (p / np.linalg.norm(p)).tolist(), g) for i, (p, g) in enumerate(zip(points, groups))], centres


def test_labels_of_new_records(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    rows = topic_model.label_new_records(spark, tables, str(tmp_path / "model")).collect()
    fields = {r["record_id"]: r["field"] for r in spark.read.parquet(os.path.join(tables, "paper_labels.parquet")).collect()}
    new = [r for r in rows if r["is_new"]]
    assert sum(r["Topic"] == -1 for r in new) <= 0.3 * len(new)
    pairs = Counter((r["Topic"], fields[r["record_id"]]) for r in new if r["Topic"] >= 0 and r["record_id"] in fields)
    for side in (0, 1):
        best = sum(max(n for pair, n in pairs.items() if pair[side] == value) for value in {pair[side] for pair in pairs})
        assert best >= 0.8 * pairs.total()
    fitted = [r["confidence"] for r in rows if not r["is_new"]]
    assert math.isclose(rows[0]["mean_confidence"], sum(fitted) / len(fitted), rel_tol=1e-9)
    assert all((r["confidence"] == 0) for r in rows if r["Topic"] == -1) and all(r["TopicName"].startswith(f"{r['Topic']}_") for r in rows)
    vectors = spark.read.parquet(os.path.join(tables, "record_vectors.parquet")).where(F.col("vector").isNull())
    assert {r["record_id"] for r in vectors.collect()} & {r["record_id"] for r in rows if r["Topic"] >= 0} == set()
