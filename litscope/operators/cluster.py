"""Title clustering: LSA projection, k-means with restarts, k sweeps and their reports.

Scale design:

* The Gram matrix X^T X of a corpus's TF-IDF matrix is summed from the term
  pairs of each document, so its size is bounded by ``max_features``^2 and
  never by the number of documents; one task per corpus eigen-decomposes it.
* k-means restarts run on a bounded weighted summary of each corpus (points
  binned by angle), and the best one settles on bins ``FINER`` times as
  narrow.  Lloyd iterations then go on over small cells of the plane, cut finer
  by passes over all points wherever clusters meet, so the final clusters are
  exact Lloyd fixed points.  The number of passes depends on how finely the
  points lie, not on how many steps the centroids take.
* Silhouettes of the sweep are exact and O(N log N): the points lie on the
  unit circle (or at the origin), where distances follow from running sums of
  half-angle sines and cosines (``circle_silhouette``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.session import materialize, release, ship_package

# ---------------------------------------------------------------- LSA ----


def gram_entries(weights: DataFrame, by: str = "dataset", key: str = "record_id") -> DataFrame:
    """(by, i, j, g) upper-triangle entries of X^T X from per-document term pairs."""
    docs = weights.groupBy(by, key).agg(F.collect_list(F.struct("term_index", "weight")).alias("_t"))
    a = docs.select(by, "_t", F.posexplode("_t").alias("_p", "_a"))
    pairs = a.select(by, "_a", F.explode(F.slice("_t", F.col("_p") + 1, F.size("_t"))).alias("_b"))
    i = F.least(F.col("_a.term_index"), F.col("_b.term_index"))
    j = F.greatest(F.col("_a.term_index"), F.col("_b.term_index"))
    return pairs.groupBy(by, i.alias("i"), j.alias("j")).agg(
        F.sum(F.col("_a.weight") * F.col("_b.weight")).alias("g")
    )


_SVD_SCHEMA = "dataset string, term_index int, v1 double, v2 double, s1 double, s2 double"


def _top2(pdf: pd.DataFrame) -> pd.DataFrame:
    ds = pdf["dataset"].iloc[0]
    d = int(max(pdf["i"].max(), pdf["j"].max())) + 1
    g = np.zeros((d, d))
    g[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = pdf["g"].to_numpy()
    g = g + np.triu(g, 1).T
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1][:2]
    cols = []
    for o in order:
        v = vecs[:, o].copy()
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        cols.append(v)
    while len(cols) < 2:
        cols.append(np.zeros(d))
    s = [math.sqrt(max(vals[o], 0.0)) for o in order] + [0.0, 0.0]
    return pd.DataFrame({
        "dataset": ds, "term_index": np.arange(d, dtype=np.int32), "v1": cols[0], "v2": cols[1],
        "s1": s[0], "s2": s[1],
    })


def top_singular_vectors(weights: DataFrame, vocab: DataFrame) -> DataFrame:
    """(dataset, term_index, v1, v2, s1, s2): leading right singular vectors of each corpus.

    Corpora with fewer than two vocabulary terms get no vectors.
    """
    big = vocab.groupBy("dataset").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") >= 2).select("dataset")
    entries = gram_entries(weights).join(big, "dataset", "left_semi")
    ship_package(entries.sparkSession)
    return entries.groupBy("dataset").applyInPandas(_top2, _SVD_SCHEMA)


def lsa_projection(docs: DataFrame, weights: DataFrame, svd: DataFrame) -> DataFrame:
    """(record_id, dataset, x0, y0, x, y): projections and their unit-length version, every record kept."""
    proj = weights.join(svd.select("dataset", "term_index", "v1", "v2"), ["dataset", "term_index"]).groupBy(
        "record_id"
    ).agg(F.sum(F.col("weight") * F.col("v1")).alias("x0"), F.sum(F.col("weight") * F.col("v2")).alias("y0"))
    out = docs.select("record_id", "dataset").join(proj, "record_id", "left").fillna(0.0, ["x0", "y0"])
    length = F.sqrt(F.col("x0") * F.col("x0") + F.col("y0") * F.col("y0"))
    return out.select(
        "record_id", "dataset", "x0", "y0",
        F.when(length > 0, F.col("x0") / length).otherwise(F.lit(0.0)).alias("x"),
        F.when(length > 0, F.col("y0") / length).otherwise(F.lit(0.0)).alias("y"),
    )


def explained_variance(points: DataFrame, weights: DataFrame) -> DataFrame:
    """(dataset, component, ratio, total): projection variance over total column variance, zeros counted."""
    n = points.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("N"), F.var_pop("x0").alias("vx"), F.var_pop("y0").alias("vy")
    )
    cols = weights.groupBy("dataset", "term_index").agg(
        F.sum("weight").alias("s"), F.sum(F.col("weight") * F.col("weight")).alias("q")
    )
    tot = cols.groupBy("dataset").agg(F.sum("q").alias("Q"), F.sum(F.col("s") * F.col("s")).alias("S2"))
    j = n.join(tot, "dataset", "left").fillna(0.0, ["Q", "S2"])
    total_var = F.col("Q") / F.col("N") - F.col("S2") / (F.col("N") * F.col("N"))
    r1 = F.when(total_var > 0, F.col("vx") / total_var).otherwise(F.lit(0.0))
    r2 = F.when(total_var > 0, F.col("vy") / total_var).otherwise(F.lit(0.0))
    j = j.select("dataset", r1.alias("r1"), r2.alias("r2"))
    return j.select(
        "dataset",
        F.inline(F.array(
            F.struct(F.lit(1).alias("component"), F.col("r1").alias("ratio")),
            F.struct(F.lit(2).alias("component"), F.col("r2").alias("ratio")),
        )),
        (F.col("r1") + F.col("r2")).alias("total"),
    )


# ------------------------------------------------------------- k-means ----

#: Distinct points that a summary keeps as they are; angle bins of the restarts in a larger one, and narrower bins in each.
EXACT_LIMIT, BINS, FINER = 20_000, 4096, 16
#: Side of a cell as a power of 1/2: at first, more of it in each cut, and where a cell counts as a point.
LEVEL, DEEPER, DEEPEST = 13, 6, 43
CELL = ["dataset", "level", "i", "j"]


def _kmeanspp(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = len(x)
    p = w / w.sum()
    centers = [x[rng.choice(n, p=p)]]
    d2 = ((x - centers[0]) ** 2).sum(1)
    for _ in range(1, k):
        trials = min(n, 2 + int(math.log(k)))
        probs = w * d2
        tot = probs.sum()
        if tot <= 0:
            centers.append(x[rng.choice(n, p=p)])
            continue
        cand = rng.choice(n, size=trials, p=probs / tot)
        best, best_cost, best_d2 = None, None, None
        for c in cand:
            nd2 = np.minimum(d2, ((x - x[c]) ** 2).sum(1))
            cost = (w * nd2).sum()
            if best_cost is None or cost < best_cost:
                best, best_cost, best_d2 = c, cost, nd2
        centers.append(x[best])
        d2 = best_d2
    return np.array(centers)


def _square_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (x[:, :1] - c[:, 0]) ** 2 + (x[:, 1:] - c[:, 1]) ** 2


def lloyd(x: np.ndarray, w: np.ndarray, c: np.ndarray, max_iter: int = 300) -> np.ndarray:
    """Centers ``c`` moved to the means of their weighted points until none moves; empty ones stay."""
    k = len(c)
    for _ in range(max_iter):
        lab = _square_distances(x, c).argmin(1)
        wsum = np.bincount(lab, weights=w, minlength=k)
        sx = np.bincount(lab, weights=w * x[:, 0], minlength=k)
        sy = np.bincount(lab, weights=w * x[:, 1], minlength=k)
        new = c.copy()
        filled = wsum > 0
        new[filled, 0] = sx[filled] / wsum[filled]
        new[filled, 1] = sy[filled] / wsum[filled]
        if np.allclose(new, c, rtol=0, atol=1e-12):
            return new
        c = new
    return c


def weighted_kmeans(x: np.ndarray, w: np.ndarray, k: int, seed: int = 42, n_init: int = 10,
                    max_iter: int = 300) -> tuple[np.ndarray, float]:
    """Best of ``n_init`` k-means++ seeded Lloyd runs on weighted points: (centers, inertia)."""
    rng = np.random.default_rng(seed)
    best_c, best_i = None, None
    for _ in range(n_init):
        c = lloyd(x, w, _kmeanspp(x, w, k, rng), max_iter)
        inertia = float((w * _square_distances(x, c).min(1)).sum())
        if best_i is None or inertia < best_i:
            best_c, best_i = c, inertia
    return best_c, best_i


def point_summary(points: DataFrame, bins: int = BINS * FINER, exact_limit: int = EXACT_LIMIT) -> DataFrame:
    """Weighted summary per dataset with a bounded number of rows.

    Identical points are folded first.  A dataset with at most
    ``exact_limit`` distinct points keeps them exactly (weights are their
    multiplicities, so restarts on the summary are restarts on the data);
    a larger one is binned by angle into ``bins`` bins plus one for the
    origin.
    """
    distinct = points.groupBy("dataset", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))
    sizes = distinct.groupBy("dataset").agg(F.count(F.lit(1)).alias("_nd"))
    ang = F.atan2("y", "x")
    b = F.when((F.col("x") == 0) & (F.col("y") == 0), F.lit(-1)).otherwise(
        F.pmod(F.floor((ang + F.lit(math.pi)) / F.lit(2 * math.pi) * bins), F.lit(bins)).cast("int")
    )
    key = F.when(F.col("_nd") <= exact_limit, F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"))
                 ).otherwise(b.cast("string"))
    keyed = distinct.join(F.broadcast(sizes), "dataset").select("dataset", key.alias("bin"), "x", "y", "w")
    return keyed.groupBy("dataset", "bin").agg(
        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("x"),
        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("y"),
        F.sum("w").alias("w"),
    )


def wider_bins(x: np.ndarray, w: np.ndarray, bins: int = BINS) -> tuple[np.ndarray, np.ndarray]:
    """Weighted points folded by angle into ``bins`` bins plus one for the origin: (means, weights)."""
    at = np.floor((np.arctan2(x[:, 1], x[:, 0]) + math.pi) / (2 * math.pi) * bins).astype(np.int64) % bins
    at[(x == 0).all(1)] = bins
    total = np.bincount(at, weights=w)
    filled = total > 0
    sums = np.stack([np.bincount(at, weights=w * x[:, i]) for i in range(2)], 1)
    return sums[filled] / total[filled, None], total[filled]


def initial_centers(summary: DataFrame, ks: DataFrame, seed: int = 42, n_init: int = 10) -> DataFrame:
    """(dataset, k, c, cx, cy) from restarts on the bounded summary, settled on all of it; one task per dataset."""
    jobs = summary.join(ks.groupBy("dataset").agg(F.sort_array(F.collect_set("k")).alias("ks")), "dataset")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[["x", "y"]].to_numpy(dtype=np.float64)
        w = pdf["w"].to_numpy(dtype=np.float64)
        wide, wide_w = (x, w) if len(x) <= EXACT_LIMIT else wider_bins(x, w)
        rows = []
        for k in pdf["ks"].iloc[0]:
            kk = int(min(k, len(wide)))
            centers, _ = weighted_kmeans(wide, wide_w, kk, seed, n_init)
            centers = lloyd(x, w, centers)
            for c, (cx, cy) in enumerate(centers):
                rows.append((pdf["dataset"].iloc[0], int(k), c, float(cx), float(cy)))
        return pd.DataFrame(rows, columns=["dataset", "k", "c", "cx", "cy"])

    ship_package(jobs.sparkSession)
    return jobs.groupBy("dataset").applyInPandas(fit, "dataset string, k int, c int, cx double, cy double")


def _assign(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest centre per point and model (ties to the lower centre index)."""
    models = centers.groupBy("dataset", "k").agg(F.sort_array(F.collect_list(F.struct("c", "cx", "cy"))).alias("cs"))
    j = points.join(F.broadcast(models), "dataset")
    dist = F.transform("cs", lambda s: F.struct(
        ((F.col("x") - s["cx"]) ** 2 + (F.col("y") - s["cy"]) ** 2).alias("d2"), s["c"].alias("c")
    ))
    best = F.array_min(dist)
    return j.select("record_id", "dataset", "k", "x", "y", best["c"].alias("cluster"), best["d2"].alias("d2"))


def fold(points: DataFrame) -> DataFrame:
    """Weighted distinct points folded into square cells of side 2^-``level``: number, mean and greatest distance of its points."""
    place = [F.floor(F.col(c) * F.pow(F.lit(2.0), F.col("level"))).alias(n) for c, n in (("x", "i"), ("y", "j"))]
    mean = lambda c: (F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(c)
    reach = F.hypot(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    return points.groupBy("dataset", "level", *place).agg(
        mean("x"), mean("y"), F.when(F.col("level") < DEEPEST, reach).otherwise(0.0).alias("reach"), F.sum("w").alias("w"))


def crossed(x: np.ndarray, reach: np.ndarray, c: np.ndarray, margin: float = 1.0) -> np.ndarray:
    """Whether a border between the clusters of ``c`` may cross each cell, or come as near as ``margin`` times its size."""
    d = _square_distances(x, c)
    own = d.argmin(1)
    apart = np.sqrt(_square_distances(c, c))
    return (d - d.min(1)[:, None] < 2 * margin * reach[:, None] * apart[own]).any(1)


def refine(points: DataFrame, centers: DataFrame, max_iter: int = 300) -> DataFrame:
    """Exact Lloyd iterations for every (dataset, k) model until no centre moves.

    The points are folded into small cells, and the centres settle on these.
    Only where a border between two clusters may cross a cell does it matter
    where its points are: such cells are cut into finer ones by a pass over the
    points, and the centres settle again.  Once no border crosses a cell, every
    centre is the mean of the points nearest to it.  The centres and the cells
    at the borders return to the driver.  An empty cluster keeps its previous
    centre.  A model that has not settled after ``max_iter`` passes is an error.
    """
    spark = points.sparkSession
    distinct = materialize(points.groupBy("dataset", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")), "distinct-points")
    few = distinct.groupBy("dataset").agg((F.count(F.lit(1)) <= EXACT_LIMIT).alias("_few"))
    level = F.when(F.col("_few"), F.lit(DEEPEST)).otherwise(F.lit(LEVEL))
    cells = materialize(fold(distinct.join(F.broadcast(few), "dataset").withColumn("level", level)), "cells")
    schema = "dataset string, k int, c int, cx double, cy double"
    cur = [tuple(r) for r in centers.select("dataset", "k", "c", "cx", "cy").collect()]
    ship_package(spark)
    for _ in range(max_iter):
        models: dict[str, dict[int, list]] = {}
        for dataset, k, _, cx, cy in sorted(cur, key=lambda r: (r[0] or "", *r[1:3])):
            models.setdefault(dataset, {}).setdefault(k, []).append((cx, cy))

        def settle(part: pd.DataFrame) -> pd.DataFrame:
            x, w, reach = part[["x", "y"]].to_numpy(np.float64), part["w"].to_numpy(np.float64), part["reach"].to_numpy(np.float64)
            dataset, rows, cut = part["dataset"].iloc[0], [], np.zeros(len(part), dtype=bool)
            for k, start in models.get(dataset, {}).items():
                c = lloyd(x, w, np.array(start))
                moving = not np.allclose(lloyd(x, w, c, 1), c, rtol=0, atol=1e-12)
                if crossed(x, reach, c).any():
                    cut |= crossed(x, reach, c, 4.0)
                rows += [(dataset, k, i, cx, cy, moving, None, None, None) for i, (cx, cy) in enumerate(c.tolist())]
            rows += [(dataset, None, None, None, None, None, *r) for r in part.loc[cut, ["level", "i", "j"]].to_numpy().tolist()]
            return pd.DataFrame(rows, columns=["dataset", "k", "c", "cx", "cy", "moving", "level", "i", "j"]).astype({n: "Int64" for n in ("k", "c", "level", "i", "j")})

        found = cells.groupBy("dataset").applyInPandas(settle, schema + ", moving boolean, level int, i long, j long").collect()
        cur = [tuple(r)[:5] for r in found if r["k"] is not None]
        border = [(r["dataset"], r["level"], r["i"], r["j"]) for r in found if r["k"] is None]
        if not border and not any(r["moving"] for r in found):
            release(distinct)
            release(cells)
            return spark.createDataFrame(cur, schema)
        if border:
            cut = F.broadcast(spark.createDataFrame(border, "dataset string, level int, i long, j long"))
            place = lambda n: F.struct(F.lit(n).alias("level"), *[F.floor(F.col(c) * 2.0 ** n).alias(m) for c, m in (("x", "i"), ("y", "j"))])
            placed = distinct.select("dataset", "x", "y", "w", F.explode(F.array(*map(place, sorted({r[1] for r in border})))).alias("at")).select("*", "at.*")
            finer = placed.join(cut, CELL, "left_semi").withColumn("level", F.least(F.col("level") + DEEPER, F.lit(DEEPEST)))
            previous, cells = cells, materialize(cells.join(cut, CELL, "left_anti").unionByName(fold(finer)), "cells")
            release(previous)
    raise RuntimeError(f"k-means has not settled after {max_iter} passes")


def renumber(assigned: DataFrame) -> DataFrame:
    """Cluster ids renumbered 0.. by the smallest member record_id within each (dataset, k)."""
    first = assigned.groupBy("dataset", "k", "cluster").agg(F.min("record_id").alias("_m"))
    w = Window.partitionBy("dataset", "k").orderBy("_m")
    first = first.withColumn("_new", (F.row_number().over(w) - 1).cast("int"))
    return assigned.join(first, ["dataset", "k", "cluster"]).withColumn("cluster", F.col("_new")).drop("_m", "_new")


def fit_kmeans(points: DataFrame, ks: DataFrame, seed: int = 42, n_init: int = 10) -> tuple[DataFrame, DataFrame]:
    """Fit every (dataset, k) in ``ks``; returns (assignments, centres), both renumbered."""
    pts = materialize(points.select("record_id", "dataset", "x", "y"))
    centers = refine(pts, initial_centers(point_summary(pts), ks, seed, n_init))
    assigned = renumber(_assign(pts, centers))
    assigned = materialize(assigned)
    cents = assigned.groupBy("dataset", "k", "cluster").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("size")
    )
    return assigned, cents


def sweep_ks(points: DataFrame, k_max: int = 10) -> DataFrame:
    """(dataset, k) for k = 2..min(k_max, N // 10) per dataset; none below 20 records."""
    n = points.groupBy("dataset").agg(F.count(F.lit(1)).alias("N"))
    upper = F.least(F.lit(k_max), F.floor(F.col("N") / 10).cast("int"))
    return n.where(upper >= 2).select("dataset", F.explode(F.sequence(F.lit(2), upper)).alias("k"))


def sweep(points: DataFrame, k_max: int = 10, seed: int = 42, n_init: int = 10) -> DataFrame:
    """(dataset, k, score, inertia) for every tried k with k non-empty clusters."""
    ks = sweep_ks(points, k_max)
    assigned, cents = fit_kmeans(points, ks, seed, n_init)
    nonempty = cents.groupBy("dataset", "k").agg(F.count(F.lit(1)).alias("_ne")).where(F.col("_ne") == F.col("k"))
    inertia = assigned.groupBy("dataset", "k").agg(F.sum("d2").alias("inertia"))
    sil = circle_silhouette(assigned, k_max)
    return (
        sil.join(inertia, ["dataset", "k"]).join(nonempty.select("dataset", "k"), ["dataset", "k"], "left_semi")
        .select("dataset", F.col("k").cast("int"), F.col("silhouette").alias("score"), "inertia")
    )


def best_k(scores: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset the k with the largest score (rounded to 12 places), smallest k on ties; else (2, -1)."""
    key = F.struct(F.round("score", 12).alias("s"), (-F.col("k")).alias("nk"))
    best = scores.where(F.col("score").isNotNull()).groupBy("dataset").agg(
        F.max_by(F.struct("k", "score"), key).alias("_b")
    )
    out = datasets.select("dataset").distinct().join(best, "dataset", "left")
    return out.select(
        "dataset",
        F.coalesce(F.col("_b.k"), F.lit(2)).cast("int").alias("best_k"),
        F.coalesce(F.col("_b.score"), F.lit(-1.0)).alias("best_score"),
    )


def compare_datasets(best: DataFrame) -> DataFrame:
    """Winner by best score (later dataset name on ties), its score and the runner-up."""
    ranked = best.select(
        "dataset", "best_score",
        F.row_number().over(Window.orderBy(F.col("best_score").desc(), F.col("dataset").desc())).alias("_r"),
    )
    top2 = ranked.where(F.col("_r") <= 2).agg(
        F.max(F.when(F.col("_r") == 1, F.col("dataset"))).alias("winner"),
        F.max(F.when(F.col("_r") == 1, F.col("best_score"))).alias("best_score"),
        F.max(F.when(F.col("_r") == 2, F.col("dataset"))).alias("runner_up"),
    )
    return top2



# ------------------------------------------------------ circle silhouette ----


def circle_silhouette(assigned: DataFrame, k_max: int = 10, buckets: int = 4096) -> DataFrame:
    """Exact mean silhouette of fits whose points lie on the unit circle or at the origin.

    For unit points at angles a and b the Euclidean distance is
    2 sin(|a - b| / 2); with half-angles h = a / 2 sorted, the sum of
    distances from a point to a cluster splits into
    sin(h) * sum cos(h') - cos(h) * sum sin(h') over the cluster's points at
    or before it, and the mirrored terms after it, so running sums of
    cos(h') and sin(h') per cluster give every point's distance sums exactly.
    The origin is at distance 1 from every unit point.  Running sums are
    taken within angle buckets (a window per bucket) and offset by the
    bucket totals before them (a small table), so no task holds a whole
    dataset.  Identical (angle, cluster) points are folded into one weighted
    row first, since they are at distance 0 from each other.

    ``assigned`` holds dataset, k, cluster (0..k-1), x, y per point.
    Returns (dataset, k, silhouette, n_points, n_clusters).
    """
    keys = ["dataset", "k"]
    origin = (F.col("x") == 0) & (F.col("y") == 0)
    ang = F.when(origin, F.lit(None)).otherwise(F.pmod(F.atan2("y", "x"), F.lit(2 * math.pi)))
    g = assigned.select(*keys, "cluster", ang.alias("a")).groupBy(*keys, "cluster", "a").agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    cs, sn = F.cos(F.col("a") / 2), F.sin(F.col("a") / 2)
    g = g.withColumn("bucket", F.least(F.floor(F.col("a") / F.lit(2 * math.pi) * buckets), F.lit(buckets - 1)))
    is_c = [F.col("cluster") == c for c in range(k_max)]

    # Per model and cluster: unit weight, origin weight and cosine / sine totals.
    tot_aggs = []
    for c in range(k_max):
        unit_c = is_c[c] & F.col("a").isNotNull()
        tot_aggs += [
            F.sum(F.when(unit_c, F.col("w")).otherwise(0.0)).alias(f"nu{c}"),
            F.sum(F.when(is_c[c] & F.col("a").isNull(), F.col("w")).otherwise(0.0)).alias(f"no{c}"),
            F.sum(F.when(unit_c, F.col("w") * cs).otherwise(0.0)).alias(f"tc{c}"),
            F.sum(F.when(unit_c, F.col("w") * sn).otherwise(0.0)).alias(f"ts{c}"),
        ]
    totals = g.groupBy(*keys).agg(*tot_aggs)

    # Bucket totals, turned into exclusive prefixes over buckets.
    unit = g.where(F.col("a").isNotNull())
    bsum = unit.groupBy(*keys, "bucket").agg(
        *[F.sum(F.when(is_c[c], F.col("w") * cs).otherwise(0.0)).alias(f"bc{c}") for c in range(k_max)],
        *[F.sum(F.when(is_c[c], F.col("w") * sn).otherwise(0.0)).alias(f"bs{c}") for c in range(k_max)],
    )
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bsum.select(
        *keys, "bucket",
        *[F.coalesce(F.sum(f"bc{c}").over(before), F.lit(0.0)).alias(f"pc{c}") for c in range(k_max)],
        *[F.coalesce(F.sum(f"bs{c}").over(before), F.lit(0.0)).alias(f"ps{c}") for c in range(k_max)],
    )

    # Running sums inside each bucket, in angle order (ties contribute 0 either way).
    upto = Window.partitionBy(*keys, "bucket").orderBy("a", "cluster").rowsBetween(Window.unboundedPreceding, 0)
    run = unit.join(prefix, [*keys, "bucket"]).select(
        *keys, "cluster", "a", "w",
        *[(F.col(f"pc{c}") + F.sum(F.when(is_c[c], F.col("w") * cs).otherwise(0.0)).over(upto)).alias(f"rc{c}")
          for c in range(k_max)],
        *[(F.col(f"ps{c}") + F.sum(F.when(is_c[c], F.col("w") * sn).otherwise(0.0)).over(upto)).alias(f"rs{c}")
          for c in range(k_max)],
    )
    origin_rows = g.where(F.col("a").isNull()).select(
        *keys, "cluster", "a", "w", *[F.lit(0.0).alias(f"rc{c}") for c in range(k_max)],
        *[F.lit(0.0).alias(f"rs{c}") for c in range(k_max)],
    )
    rows = run.unionByName(origin_rows).join(F.broadcast(totals), keys)

    h = F.col("a") / 2
    sums, sizes = [], []
    for c in range(k_max):
        unit_part = 2 * (
            F.sin(h) * F.col(f"rc{c}") - F.cos(h) * F.col(f"rs{c}")
            + F.cos(h) * (F.col(f"ts{c}") - F.col(f"rs{c}")) - F.sin(h) * (F.col(f"tc{c}") - F.col(f"rc{c}"))
        )
        s_unit_point = F.greatest(unit_part, F.lit(0.0)) + F.col(f"no{c}")
        s_origin_point = F.col(f"nu{c}")
        sums.append(F.when(F.col("a").isNull(), s_origin_point).otherwise(s_unit_point))
        sizes.append(F.col(f"nu{c}") + F.col(f"no{c}"))
    per = rows.select(*keys, "cluster", "w", F.array(*sums).alias("S"), F.array(*sizes).alias("N"))
    n_own = F.element_at("N", F.col("cluster") + 1)
    s_own = F.element_at("S", F.col("cluster") + 1)
    a_i = s_own / (n_own - 1)
    others = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(k_max - 1)), lambda c: F.when(
            (c != F.col("cluster")) & (F.element_at("N", c + 1) > 0),
            F.element_at("S", c + 1) / F.element_at("N", c + 1),
        )),
        lambda v: v.isNotNull(),
    )
    b_i = F.array_min(others)
    s_i = F.when((n_own <= 1) | b_i.isNull(), F.lit(0.0)).otherwise(
        F.when(F.greatest(a_i, b_i) == 0, F.lit(0.0)).otherwise((b_i - a_i) / F.greatest(a_i, b_i))
    )
    scored = per.select(*keys, "w", s_i.alias("s"), F.size(F.filter("N", lambda n: n > 0)).alias("nc"))
    out = scored.groupBy(*keys).agg(
        (F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("silhouette"),
        F.sum("w").cast("long").alias("n_points"),
        F.max("nc").cast("int").alias("n_clusters"),
    )
    return out.withColumn("silhouette", F.when(F.col("n_clusters") >= 2, F.col("silhouette")))
