"""Random forests over sparse features whose deep branches grow inside single tasks.

Deep trees have about as many nodes as there are records, so a pass over all
records for every few thousand nodes takes time that grows with the square of
the table.  Here passes over all records split only the nodes with more than
``branch_rows`` records.  Then every record goes once to each of its branches,
and one task grows a whole branch, level by level.  The bootstrap weight of a
record and the features that a node tries are hashes of the seed, the tree and
the record or node, so a tree doesn't depend on where or how it was grown, on
the number of other trees, or (above its own depth) on the depth limit.

A record is an array of codes, one for each feature that isn't zero: the number
of the feature times ``BINS`` plus the bin of its value.  Feature values lie
between 0 and 1.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from litscope.session import materialize, ship_package

#: Bins of each feature's values (bin 0: the value is zero), steps that values are counted in, and whole votes of a tree.
BINS, STEPS, VOTE = 32, 1000, 1_000_000
#: Records that one task may get at once.
CHUNK = 200_000
#: Chance of drawing a record at most 0, 1, 2, ... times in a bootstrap sample.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
BRANCH = "tree int, node int, split binary, child binary, counts binary, above binary"


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = np.atleast_1d(np.asarray(x, dtype=np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Draws:
    """Random choices of a forest: how often a tree draws a record, and which features a node tries."""

    def __init__(self, seed: int, features: int):
        self.seed, self.features = seed, features
        self.tried = math.ceil(math.sqrt(features))
        prime = lambda n: all(n % i for i in range(2, math.isqrt(n) + 1))
        self.modulus = next(n for n in range(max(features, 2), 3 * features + 3) if prime(n))

    def root(self, tree: int) -> np.ndarray:
        return mix(mix([self.seed]) ^ np.uint64(tree))

    def weights(self, tree: int, rows: np.ndarray) -> np.ndarray:
        chance = mix(rows.astype(np.int64).view(np.uint64) ^ self.root(tree)) / 2.0 ** 64
        return np.searchsorted(DRAWN, chance, side="right")

    def order(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Factor and shift of each node: feature f has place (f * factor + shift) % modulus, and the first ``tried`` places are tried."""
        factor, shift = 1 + mix(names) % np.uint64(self.modulus - 1), mix(names ^ np.uint64(1)) % np.uint64(self.modulus)
        kind = np.int32 if self.modulus < 46_000 else np.int64
        return factor.astype(kind), shift.astype(kind)

    def tries(self, feature: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (feature * factor + shift) % self.modulus < self.tried


def children(names: np.ndarray) -> np.ndarray:
    """Names of the left and right child of each node, side by side."""
    return np.stack([mix(names ^ np.uint64(2)), mix(names ^ np.uint64(3))], 1).ravel()


class Rows:
    """Records of a task: codes one after another, the number of codes of each, labels and weights."""

    def __init__(self, codes, label=None, weight=None):
        self.size = np.array([len(c) // 4 for c in codes], dtype=np.int64)
        self.codes = np.frombuffer(b"".join(codes), dtype=np.int32)
        self.label, self.weight = label, weight

    def keep(self, chosen: np.ndarray) -> Rows:
        kept = object.__new__(Rows)
        kept.codes, kept.size = self.codes[np.repeat(chosen, self.size)], self.size[chosen]
        kept.label, kept.weight = (x if x is None else x[chosen] for x in (self.label, self.weight))
        return kept

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value of each record, repeated for each of its codes."""
        return np.repeat(values, self.size)

    def right(self, split: np.ndarray) -> np.ndarray:
        """Whether each record has the feature of ``split`` (one code each) in the split's bin or a higher one."""
        low = self.spread(split)
        hit = (self.codes >= low) & (self.codes // BINS == low // BINS)
        return np.bincount(self.spread(np.arange(len(self.size)))[hit], minlength=len(self.size)) > 0


def cells(rows: Rows, node: np.ndarray, names: np.ndarray, draws: Draws) -> tuple[np.ndarray, ...]:
    """(node, code, label, weight) of the codes whose features the records' nodes try."""
    factor, shift = draws.order(names)
    hit = np.flatnonzero(draws.tries(rows.codes // BINS, rows.spread(factor[node]), rows.spread(shift[node])))
    owner = rows.spread(np.arange(len(rows.size), dtype=np.int32))[hit]
    return node[owner], rows.codes[hit], rows.label[owner], rows.weight[owner]


def totals(node: np.ndarray, label: np.ndarray, weight: np.ndarray, nodes: int, classes: int) -> np.ndarray:
    return np.bincount(node * classes + label, weights=weight, minlength=nodes * classes).reshape(nodes, classes)


def best_splits(node, code, label, weight, counts: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Code that splits each node best by Gini impurity (-1: no split is purer), and the impurity that it removes."""
    best, removed = np.full(len(counts), -1, dtype=np.int32), np.zeros(len(counts))
    if not len(node):
        return best, removed
    width = features * BINS
    # Bins fall within a feature, so that running sums are the records at or above a bin.
    place, at = np.unique(node.astype(np.int64) * width + code // BINS * BINS + (BINS - 1 - code % BINS), return_inverse=True)
    above = np.cumsum(totals(at, label, weight, len(place), counts.shape[1]), 0)
    first = np.flatnonzero(np.diff(place // BINS, prepend=-1))
    before = np.where(first[:, None] > 0, above[first - 1], 0)
    above -= np.repeat(before, np.diff(first, append=len(place)), 0)
    own = place // width
    purity = lambda c: (c * c).sum(1) / np.maximum(c.sum(1), 1)
    gain = purity(above) + purity(counts[own] - above) - purity(counts)[own]
    order = np.lexsort((place, -np.round(gain, 6), own))
    top = order[np.flatnonzero(np.diff(own[order], prepend=-1))]
    top = top[gain[top] > 1e-6]
    inside = place[top] % width
    best[own[top]], removed[own[top]] = inside // BINS * BINS + (BINS - 1 - inside % BINS), gain[top]
    return best, removed


def grow(rows: Rows, name: np.ndarray, levels: int, draws: Draws, classes: int) -> tuple[np.ndarray, ...]:
    """Branch below the node ``name``, up to ``levels`` deep: each node's split, left child (the right one follows) and counts.

    Also returns the impurity that each feature removes.  Leaves have split -1.
    """
    levels_made, importance, names, node, made = [], np.zeros(draws.features), name, np.zeros(len(rows.size), dtype=np.int64), 0
    while True:
        counts = totals(node, rows.label, rows.weight, len(names), classes)
        mixed = (counts > 0).sum(1) > 1
        if not mixed.all():
            chosen = mixed[node]
            rows, node = rows.keep(chosen), node[chosen]
        split, removed = best_splits(*(cells(rows, node, names, draws) if levels else [[]] * 4), counts, draws.features)
        inner = split >= 0
        np.add.at(importance, split[inner] // BINS, removed[inner])
        rank = np.cumsum(inner) - 1
        made += len(names)
        levels_made.append((split, np.where(inner, made + 2 * rank, -1).astype(np.int32), counts))
        if not inner.any():
            return *(np.concatenate(x) for x in zip(*levels_made)), importance
        chosen = inner[node]
        rows, node = rows.keep(chosen), node[chosen]
        node = 2 * rank[node] + rows.right(split[node])
        names, levels = children(names[inner]), levels - 1


class Top:
    """The upper part of a tree, split by passes over all records: small, since its leaves still hold many."""

    def __init__(self, root: np.ndarray, split: tuple[int, ...] = (-1,), child: tuple[int, ...] = (-1,)):
        self.names, self.split, self.child, self.path, self.open = [root[0]], [*split], [*child], [[]], [0]

    def place(self, rows: Rows) -> np.ndarray:
        """The leaf of every record."""
        split, child = np.array(self.split), np.array(self.child)
        node = np.zeros(len(rows.size), dtype=np.int64)
        while (moving := np.flatnonzero(child[node] >= 0)).size:
            chosen = np.zeros(len(node), dtype=bool)
            chosen[moving] = True
            node[moving] = child[node[moving]] + rows.keep(chosen).right(split[node[moving]])
        return node

    def divide(self, node: int, code: int, counts: list[float]) -> None:
        """Split a leaf; ``path`` keeps the counts of all nodes above each node."""
        self.split[node], self.child[node] = code, len(self.names)
        for name in children(np.array([self.names[node]], dtype=np.uint64)):
            self.open.append(len(self.names))
            self.names.append(name)
            self.split.append(-1)
            self.child.append(-1)
            self.path.append([*self.path[node], counts])


def parts(records: int, data: DataFrame) -> int:
    """Partitions for so many records, a few for each core: fixed, so that small tables still use all cores."""
    return 3 * data.sparkSession.sparkContext.defaultParallelism + records // (25 * CHUNK)


def split_tops(data: DataFrame, trees: int, max_depth: int, branch_rows: int, draws: Draws, classes: int) -> tuple[list[Top], np.ndarray, list[tuple]]:
    """Tops of all trees, split until each leaf holds ``branch_rows`` records at most: (tops, importances, finished large leaves)."""
    tops, importance, finished = [Top(draws.root(t)) for t in range(trees)], np.zeros((trees, draws.features)), []
    if data.count() <= branch_rows:
        return tops, importance, finished

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each open node, the records and the weights of each code and label, summed over the task."""
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            label, every = batch["label"].to_numpy(), Rows(batch["codes"])
            every.label = label
            for tree, top in enumerate(tops):
                if not top.open:
                    continue
                weight = draws.weights(tree, batch["row"].to_numpy())
                every.weight = weight
                rows = every.keep(weight > 0)
                at = top.place(rows)
                for node in top.open:
                    own = rows.keep(at == node)
                    if not len(own.size):
                        continue
                    _, code, kind, drawn = cells(own, np.zeros(len(own.size), dtype=np.int64), np.array([top.names[node]], dtype=np.uint64), draws)
                    # Codes below 0 stand for the records themselves: -1 their number, then their weight by label.
                    key = np.concatenate([code * np.int64(classes) + kind, -2 - own.label, [-1]])
                    key, place = np.unique(key, return_inverse=True)
                    value = np.bincount(place, weights=np.concatenate([drawn, own.weight, [len(own.size)]]))
                    if (tree, node) in found:
                        old = found[tree, node]
                        key, place = np.unique(np.concatenate([old[0], key]), return_inverse=True)
                        value = np.bincount(place, weights=np.concatenate([old[1], value]))
                    found[tree, node] = np.stack([key, value])
        yield pd.DataFrame([(*k, v[0].tobytes(), v[1].tobytes()) for k, v in found.items()], columns=["tree", "node", "key", "value"])

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        key, value = (np.frombuffer(b"".join(part[c])) for c in ("key", "value"))
        key = key.astype(np.int64)
        counts = np.bincount(-2 - key[key < -1], weights=value[key < -1], minlength=classes)
        code = key[key >= 0]
        split, removed = best_splits(np.zeros(len(code), dtype=np.int64), code // classes, code % classes, value[key >= 0], counts[None], draws.features)
        return pd.DataFrame([(part["tree"].iloc[0], part["node"].iloc[0], int(value[key == -1].sum()), int(split[0]), removed[0], counts)],
                            columns=["tree", "node", "held", "split", "removed", "counts"])

    for depth in range(max_depth + 1):
        partial = data.mapInPandas(count, "tree int, node int, key binary, value binary")
        chosen = partial.groupBy("tree", "node").applyInPandas(choose, "tree int, node int, held long, split int, removed double, counts array<double>").collect()
        for top in tops:
            top.open = []
        for r in sorted(chosen, key=lambda r: (r["tree"], r["node"])):
            top = tops[r["tree"]]
            if r["held"] <= branch_rows:
                continue
            if r["split"] < 0 or depth == max_depth:
                finished.append((r["tree"], r["node"], r["counts"]))
                continue
            importance[r["tree"], r["split"] // BINS] += r["removed"]
            top.divide(r["node"], r["split"], r["counts"])
        if not any(top.open for top in tops):
            break
    return tops, importance, finished


def sparse(features: str) -> tuple[Column, Column]:
    """Numbers and values of a vector column's entries."""
    v = F.unwrap_udt(features)
    return F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1)), v["values"]


def value_bins(data: DataFrame, features: str, size: int) -> np.ndarray:
    """Bin of each feature (rows) and value step (columns): each bin of a feature holds about as many records."""
    entries = data.select(F.inline(F.arrays_zip(*(c.alias(n) for c, n in zip(sparse(features), ("f", "v"))))))
    counted = entries.where("v > 0").groupBy("f", F.least(F.floor(F.col("v") * STEPS), F.lit(STEPS)).cast("int").alias("s")).count().toPandas()
    held = np.zeros((size, STEPS + 1))
    held[counted["f"], counted["s"]] = counted["count"]
    share = (np.cumsum(held, 1) - held) / np.maximum(held.sum(1, keepdims=True), 1)
    return (1 + np.minimum(np.floor(share * (BINS - 1)), BINS - 2)).astype(np.uint8)


def encode(features: str, bins: np.ndarray) -> Column:
    """The codes of a vector column, as 32-bit numbers."""
    @pandas_udf("binary")
    def run(index: pd.Series, value: pd.Series) -> pd.Series:
        size = [len(i) for i in index]
        f, v = (np.concatenate([*x, []]) for x in (index, value))
        f = f.astype(np.int64)
        codes = np.where(v > 0, f * BINS + bins[f, np.minimum(v * STEPS, STEPS).astype(np.int64)], -1).astype(np.int32)
        return pd.Series([c[c >= 0].tobytes() for c in np.split(codes, np.cumsum(size)[:-1])] if size else [], dtype=object)

    return run(*sparse(features))


class RandomForest(Estimator):
    """Gini forest with bootstrap samples; each node tries the square root of the number of features."""

    def __init__(self, trees: int = 100, max_depth: int = 30, seed: int = 42, label: str = "label", features: str = "features",
                 key: str = "record_id", branch_rows: int = CHUNK):
        super().__init__()
        self.trees, self.max_depth, self.seed, self.branch_rows = trees, max_depth, seed, branch_rows
        self.label, self.features, self.key = label, features, key

    def _fit(self, dataset: DataFrame) -> ForestModel:
        ship_package(dataset.sparkSession)
        size, classes = dataset.agg(F.max(F.unwrap_udt(self.features)["size"]), F.max(self.label)).first()
        if size is None:
            raise ValueError("no record to learn from")
        classes, trees, max_depth = int(classes) + 1, self.trees, self.max_depth
        bins, draws = value_bins(dataset, self.features, size), Draws(self.seed, size)
        data = materialize(dataset.select(F.xxhash64(self.key).alias("row"), F.col(self.label).cast("int").alias("label"), encode(self.features, bins).alias("codes")), "encoded")
        tops, importance, finished = split_tops(data, trees, max_depth, self.branch_rows, draws, classes)
        whole = {(t, n) for t, n, _ in finished}

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = Rows(batch["codes"])
                for tree, top in enumerate(tops):
                    dealt = batch.assign(tree=tree, node=top.place(rows), weight=draws.weights(tree, batch["row"].to_numpy()))
                    closed = [n for t, n in whole if t == tree]
                    yield dealt.loc[(dealt["weight"] > 0) & ~dealt["node"].isin(closed), ["tree", "node", "label", "weight", "codes"]]

        def branch(part: pd.DataFrame) -> pd.DataFrame:
            tree, node = int(part["tree"].iloc[0]), int(part["node"].iloc[0])
            rows = Rows(part["codes"], part["label"].to_numpy(np.int64), part["weight"].to_numpy(np.int64))
            top = tops[tree]
            *arrays, removed = grow(rows, np.array([top.names[node]], dtype=np.uint64), max_depth - len(top.path[node]), draws, classes)
            above = np.array(top.path[node], dtype=np.float64)
            return pd.DataFrame([(tree, node, *(a.tobytes() for a in arrays), above.tobytes(), removed)], columns=["tree", "node", "split", "child", "counts", "above", "removed"])

        dealt = data.mapInPandas(deal, "tree int, node int, label int, weight int, codes binary")
        grown = dealt.repartition(parts(trees * data.count(), data), "tree", "node").groupBy("tree", "node").applyInPandas(branch, BRANCH + ", removed array<double>")
        ends = [(t, n, np.array([-1], np.int32).tobytes(), np.array([-1], np.int32).tobytes(), np.array(c).tobytes(), np.array(tops[t].path[n], dtype=np.float64).tobytes(), [0.0] * size) for t, n, c in finished]
        branches = materialize(grown.union(dataset.sparkSession.createDataFrame(ends, grown.schema)), "branches")
        for r in branches.select("tree", "removed").toLocalIterator():
            importance[r["tree"]] += r["removed"]
        shares = (importance / np.maximum(importance.sum(1, keepdims=True), 1e-300)).sum(0)
        about = {"trees": trees, "max_depth": max_depth, "classes": classes, "features": self.features,
                 "importances": (shares / max(shares.sum(), 1e-300)).tolist(), "tops": [[top.split, top.child] for top in tops]}
        return ForestModel(branches.drop("removed"), bins, about)


def votes(rows: Rows, branch: pd.Series, depths: list[int], classes: int) -> np.ndarray:
    """Share of each label, in whole votes, among the fitted records of the node that each record reaches at each depth."""
    split, child = (np.frombuffer(branch[c], dtype=np.int32) for c in ("split", "child"))
    counts, above = (np.frombuffer(branch[c]).reshape(-1, classes) for c in ("counts", "above"))
    share = lambda c: np.round(VOTE * c / c.sum(1, keepdims=True)).astype(np.int64)
    node, moving, out = np.zeros(len(rows.size), dtype=np.int64), np.arange(len(rows.size)), []
    for depth in range(depths[-1] + 1):
        if depth > len(above):
            chosen = child[node[moving]] >= 0
            rows, moving = rows.keep(chosen), moving[chosen]
            node[moving] = child[node[moving]] + rows.right(split[node[moving]])
        if depth in depths:
            out.append(share(above[depth:depth + 1]).repeat(len(node), 0) if depth < len(above) else share(counts)[node])
    return np.concatenate(out, 1)


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: its branches are a table, so its size isn't bounded by the memory of one machine."""

    def __init__(self, branches: DataFrame, bins: np.ndarray, about: dict):
        super().__init__()
        self.branches, self.bins, self.about = branches, bins, about

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the impurity that the splits remove, averaged over the trees."""
        return Vectors.dense(self.about["importances"])

    def limited(self, trees: int, max_depth: int) -> ForestModel:
        """The forest of the first trees, cut off at a depth: the same as a fit with these settings, but for its importances."""
        branches = self.branches.where(F.col("tree") < trees)
        return ForestModel(branches, self.bins, self.about | {"trees": trees, "max_depth": max_depth, "tops": self.about["tops"][:trees]})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        done = self.compare(dataset, [(self.about["trees"], self.about["max_depth"])], "prediction")
        return done.withColumn("prediction", F.col("prediction")[0].cast("double"))

    def compare(self, dataset: DataFrame, settings: list[tuple[int, int]], out: str = "predictions") -> DataFrame:
        """Add ``out``: the label that the forest limited to each (trees, depth) of ``settings`` predicts, all in one pass."""
        ship_package(dataset.sparkSession)
        classes, tops, depths = self.about["classes"], [Top(np.zeros(1, np.uint64), *t) for t in self.about["tops"]], sorted({d for _, d in settings})
        coded = dataset.withColumn("_codes", encode(self.about["features"], self.bins))
        records = materialize(coded.select(F.col("_codes").alias("codes")).distinct().withColumn("row", F.monotonically_increasing_id()), "unlabelled")
        size = records.count()
        chunks, spread = 1 + size // CHUNK, parts(size * len(tops), records)

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = Rows(batch["codes"])
                for tree, top in enumerate(tops):
                    yield batch.assign(tree=tree, node=top.place(rows), chunk=batch["row"] % chunks)

        names = [f"v{i}" for i in range(len(depths) * classes)]

        def vote(records: pd.DataFrame, branch: pd.DataFrame) -> pd.DataFrame:
            if records.empty or branch.empty:
                return pd.DataFrame(columns=["row", "tree", *names])
            found = pd.DataFrame(votes(Rows(records["codes"]), branch.iloc[0], depths, classes), columns=names)
            return found.assign(row=records["row"].to_numpy(), tree=branch["tree"].iloc[0])

        keys = ["tree", "node", "chunk"]
        dealt = records.mapInPandas(deal, "codes binary, row long, tree int, node int, chunk int").repartition(spread, *keys)
        branches = self.branches.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).repartition(spread, *keys)
        voted = dealt.groupBy(*keys).cogroup(branches.groupBy(*keys)).applyInPandas(vote, ", ".join(["row long, tree int", *(f"{n} long" for n in names)]))
        summed = voted.groupBy("row").agg(*[
            F.array(*[F.sum(F.when(F.col("tree") < trees, F.col(names[depths.index(depth) * classes + c])).otherwise(0)) for c in range(classes)]).alias(f"s{i}")
            for i, (trees, depth) in enumerate(settings)])
        most = [(F.array_position(f"s{i}", F.array_max(f"s{i}")) - 1).cast("int") for i in range(len(settings))]
        labelled = summed.select("row", F.array(*most).alias(out)).join(records, "row").select(F.col("codes").alias("_codes"), out)
        return coded.join(labelled, "_codes").drop("_codes")

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.model.branches.sparkSession
        DefaultParamsWriter.saveMetadata(self.model, path, spark)
        self.model.branches.write.parquet(f"{path}/branches")
        rest = spark.createDataFrame([(json.dumps(self.model.about), self.model.bins.tobytes())], "about string, bins binary")
        rest.coalesce(1).write.parquet(f"{path}/settings")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = self.sparkSession
        rest = spark.read.parquet(f"{path}/settings").first()
        bins = np.frombuffer(rest["bins"], dtype=np.uint8).reshape(-1, STEPS + 1)
        return ForestModel(spark.read.parquet(f"{path}/branches"), bins, json.loads(rest["about"]))
