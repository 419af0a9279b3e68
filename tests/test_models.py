import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from litscope.operators import classify as cl
from litscope.operators import cluster as cu
from litscope.operators import terms as tm
from litscope.operators.forest import RandomForest


def _circle_points(spark):
    rng = np.random.default_rng(7)
    rows, rid = [], 0
    for ds, centers in (("a", (0.3, 2.2, 4.0)), ("b", (1.0, 4.5))):
        for c in centers:
            for a in rng.normal(c, 0.15, size=30):
                rows.append((rid, ds, math.cos(a), math.sin(a)))
                rid += 1
    rows.append((rid, "a", 0.0, 0.0))
    return spark.createDataFrame(rows, "record_id long, dataset string, x double, y double"), rows


def test_kmeans_fixed_point_and_renumbering(spark):
    df, rows = _circle_points(spark)
    ks = df.select("dataset").distinct().withColumn("k", F.lit(3))
    assigned, cents = cu.fit_kmeans(df, ks)
    a = assigned.collect()
    c = {(r.dataset, r.cluster): (r.cx, r.cy) for r in cents.collect()}
    for r in a:
        d = {cl_: (r.x - cx) ** 2 + (r.y - cy) ** 2 for (ds, cl_), (cx, cy) in c.items() if ds == r.dataset}
        assert d[r.cluster] <= min(d.values()) + 1e-12
    first = {}
    for r in sorted(a, key=lambda r: r.record_id):
        first.setdefault((r.dataset, r.cluster), r.record_id)
    for ds in ("a", "b"):
        ids = sorted((v, k[1]) for k, v in first.items() if k[0] == ds)
        assert [cl_ for _, cl_ in ids] == list(range(len(ids)))


def test_kmeans_inertia_close_to_restarts(spark):
    df, rows = _circle_points(spark)
    ks = df.select("dataset").distinct().withColumn("k", F.lit(3))
    assigned, _ = cu.fit_kmeans(df, ks)
    got = {r.dataset: r.i for r in assigned.groupBy("dataset").agg(F.sum("d2").alias("i")).collect()}
    for ds in ("a", "b"):
        x = np.array([[r[2], r[3]] for r in rows if r[1] == ds])
        _, best = cu.weighted_kmeans(x, np.ones(len(x)), 3, seed=1, n_init=10)
        assert got[ds] <= 1.05 * best + 1e-12


def test_kmeans_of_many_points_needs_few_passes(spark):
    angle = F.rand(3) * 2.5 + F.randn(4) * 0.4
    points = spark.range(30_000).select(F.col("id").alias("record_id"), F.lit("a").alias("dataset"), angle.alias("angle"))
    points = points.select("record_id", "dataset", F.cos("angle").alias("x"), F.sin("angle").alias("y"))
    ks = spark.createDataFrame([("a", 6)], "dataset string, k int")
    start = cu.initial_centers(cu.point_summary(points), ks)
    settled = cu.refine(points, start, max_iter=10)
    moved = start.join(settled.withColumnsRenamed({"cx": "nx", "cy": "ny"}), ["dataset", "k", "c"])
    assert moved.agg(F.max(F.hypot(F.col("cx") - F.col("nx"), F.col("cy") - F.col("ny")))).first()[0] < 1e-4


def test_kmeans_settles_in_few_passes_from_a_poor_start(spark):
    angle = F.rand(3) * 2.5 + F.randn(4) * 0.4
    points = spark.range(30_000).select(F.col("id").alias("record_id"), F.lit("a").alias("dataset"), angle.alias("angle"))
    points = points.select("record_id", "dataset", F.cos("angle").alias("x"), F.sin("angle").alias("y")).cache()
    start = spark.createDataFrame([("a", 5, i, math.cos(i / 9), math.sin(i / 9)) for i in range(5)], "dataset string, k int, c int, cx double, cy double")
    c = np.array([r[3:] for r in sorted(cu.refine(points, start, max_iter=8).collect(), key=lambda r: r.c)])
    x = points.select("x", "y").toPandas().to_numpy()
    nearest = ((x[:, None] - c) ** 2).sum(-1).argmin(1)
    assert np.allclose(c, [x[nearest == i].mean(0) for i in range(5)], rtol=0, atol=1e-10)


def test_sweep_best_k_and_compare(spark):
    df, _ = _circle_points(spark)
    scores = cu.sweep(df, k_max=4)
    rows = {(r.dataset, r.k): r.score for r in scores.collect()}
    assert set(k for _, k in rows) <= {2, 3, 4}
    best = {r.dataset: (r.best_k, r.best_score) for r in cu.best_k(scores, df).collect()}
    assert best["a"][0] == 3
    small = df.where(F.col("record_id") < 19).withColumn("dataset", F.lit("tiny"))
    assert cu.best_k(cu.sweep(small), small).first()[1:] == (2, -1.0)
    cmp = cu.compare_datasets(cu.best_k(scores, df)).first()
    assert cmp.winner in ("a", "b") and cmp.runner_up in ("a", "b") and cmp.winner != cmp.runner_up


def test_lsa_matches_numpy_svd(spark):
    rows = [(1, "a", 0, 0.6), (1, "a", 1, 0.8), (2, "a", 1, 1.0), (3, "a", 2, 1.0), (4, "a", 0, 0.6), (4, "a", 2, 0.8)]
    w = spark.createDataFrame(rows, "record_id long, dataset string, term_index int, weight double")
    vocab = spark.createDataFrame([("a", "t0", 0), ("a", "t1", 1), ("a", "t2", 2)], "dataset string, term string, term_index int")
    docs = spark.createDataFrame([(i, "a") for i in (1, 2, 3, 4, 5)], "record_id long, dataset string")
    svd = cu.top_singular_vectors(w, vocab)
    pts = {r.record_id: (r.x0, r.y0, r.x, r.y) for r in cu.lsa_projection(docs, w, svd).collect()}
    x = np.zeros((5, 3))
    for r, _, t, v in rows:
        x[r - 1, t] = v
    _, s, vt = np.linalg.svd(x)
    v1 = vt[0] * np.sign(vt[0][np.argmax(np.abs(vt[0]))])
    for i in range(5):
        assert math.isclose(pts[i + 1][0], float(x[i] @ v1), abs_tol=1e-9)
    assert pts[5] == (0.0, 0.0, 0.0, 0.0)
    ev = {r.component: r.ratio for r in cu.explained_variance(cu.lsa_projection(docs, w, svd), w).collect()}
    proj = x @ v1
    assert math.isclose(ev[1], proj.var() / x.var(axis=0).sum(), rel_tol=1e-9)


def test_split_is_stable_and_about_a_fifth(spark):
    df = spark.range(20000).withColumnRenamed("id", "record_id")
    a = df.select("record_id", cl.test_flag("record_id").alias("t"))
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.02
    b = df.repartition(7).where(F.col("record_id") < 1000).select("record_id", cl.test_flag("record_id").alias("t"))
    assert {tuple(r) for r in b.collect()} == {tuple(r) for r in a.where(F.col("record_id") < 1000).collect()}


def test_metrics_and_confusion_match_brute_force(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 2), (2, 2), (3, 3)]
    pred = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "record_id long, label int, prediction int")
    m = cl.classification_metrics(pred).first()
    labels = sorted({a for a, _ in pairs})
    n = len(pairs)
    acc = sum(a == b for a, b in pairs) / n
    p = r = f = 0.0
    for c in labels:
        tp = sum(a == b == c for a, b in pairs)
        sup = sum(a == c for a, _ in pairs)
        npred = sum(b == c for _, b in pairs)
        pc = tp / npred if npred else 0.0
        rc = tp / sup
        fc = 2 * pc * rc / (pc + rc) if pc + rc else 0.0
        p, r, f = p + pc * sup / n, r + rc * sup / n, f + fc * sup / n
    assert math.isclose(m.accuracy, acc) and math.isclose(m.precision, p) and math.isclose(m.recall, r)
    assert math.isclose(m.f1, f) and m.n == n
    cm = cl.confusion_matrix(pred).collect()
    assert len(cm) == 16 and sum(x["count"] for x in cm) == n


def test_forest_learns_planted_feature(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(150):
        label = i % 3
        terms = [f"signal{label}"] * 3 + [f"noise{rng.integers(0, 20)}" for _ in range(4)]
        rows.append((i, label, terms, "labelled"))
    df = spark.createDataFrame(rows, "record_id long, label int, terms array<string>, corpus string")
    from litscope.operators import terms as tm

    space = cl.FeatureSpace.from_vocabulary(tm.fit_vocabulary(df.select("record_id", "corpus", "terms"), 1000, by="corpus"))
    model = cl.fit_pipeline(df, space, 20, 5)
    acc = cl.classification_metrics(cl.predictions(model, df)).first().accuracy
    assert acc > 0.95
    imp = model.stages[-1].featureImportances.toArray()
    top = space.terms[int(np.argmax(imp))]
    assert top.startswith("signal")


def _noisy_terms(spark, n=600):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 3))
        told = label if rng.random() < 0.9 else int(rng.integers(0, 3))
        rows.append((i, told, [f"signal{label}"] + [f"noise{rng.integers(0, 40)}" for _ in range(6)], "labelled"))
    df = spark.createDataFrame(rows, "record_id long, label int, terms array<string>, corpus string")
    space = cl.FeatureSpace.from_vocabulary(tm.fit_vocabulary(df.select("record_id", "corpus", "terms"), 1000, by="corpus"))
    vectors = PipelineModel(stages=cl.feature_stages(space)).transform(df)
    return df, space, vectors.withColumn("label", F.col("label").cast("double")).cache()


def test_trees_do_not_depend_on_where_they_grow(spark):
    _, _, data = _noisy_terms(spark)
    whole = RandomForest(6, 12).fit(data)
    split = RandomForest(6, 12, branch_rows=60).fit(data.repartition(5))
    assert whole.branches.count() == 6 < split.branches.count()
    assert np.allclose(whole.featureImportances.toArray(), split.featureImportances.toArray())
    settings = [(6, 12), (3, 12), (6, 2), (2, 5)]
    a, b = ({r.record_id: r.predictions for r in m.compare(data, settings).collect()} for m in (whole, split))
    assert a == b and len(a) == 600
    for i, (trees, depth) in enumerate(settings):
        alone = {r.record_id: r.prediction for r in RandomForest(trees, depth).fit(data).transform(data).collect()}
        assert alone == {k: v[i] for k, v in a.items()}


def test_forest_reads_back_the_same(spark, tmp_path):
    df, space, _ = _noisy_terms(spark)
    model = cl.fit_pipeline(df, space, 5)
    model.write().overwrite().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert sorted(cl.predictions(model, df).collect()) == sorted(cl.predictions(loaded, df).collect())
