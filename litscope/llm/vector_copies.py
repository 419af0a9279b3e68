"""Near copies among embeddings: every pair with a cosine at or above a limit, found through a product-quantised index.

Unit vectors lie in inverted lists, one for each centre of a coarse quantiser;
what is left of a vector after its centre is cut into subspaces and stored as one
code for each.  A vector looks for partners in its own list and in all lists near
enough: two vectors no farther apart than r lie less than r / 2 beyond the border
of their lists, one of them at least, so visiting the lists within r / 2 finds
every pair.  Distances come from a table of the visitor's distances to all codes;
as a code is never farther from its vector than the stored error, no partner is
sifted out.  The vectors themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.blocks import lists
from litscope.operators.components import connected_components
from litscope.session import materialize, ship_package

#: Most lists, sampled rows for each list, values a code can take, and numbers that one code covers.
MOST_LISTS, ROWS_A_LIST, CODES, CODED = 2048, 32, 256, 8
#: Most rows of a list that one task compares with as many others.
BLOCK = 4096
CHUNK, PAIRS = 64, 1 << 15
SLACK = 1e-9


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from points to centres."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


def fit_centres(points: np.ndarray, count: int, rng: np.random.Generator, passes: int = 10) -> np.ndarray:
    """Centres of a k-means fit that starts from distinct random points."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(passes):
        owner = nearest(points, centres).argmin(1)
        sums, sizes = np.zeros_like(centres), np.bincount(owner, minlength=len(centres))
        np.add.at(sums, owner, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class VectorIndex:
    """Coarse centres and the code book of each subspace."""

    centres: np.ndarray
    books: list[np.ndarray]

    def parts(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.split(rest, range(CODED, rest.shape[1], CODED), axis=1)

    def place(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(own list of each vector, whether each list is its own or lies within ``reach``)."""
        distance = nearest(units, self.centres)
        own = distance.argmin(1)
        apart = np.sqrt(nearest(self.centres, self.centres))[own]
        beyond = distance - distance.min(1)[:, None] <= 2 * (reach + SLACK) * apart + SLACK
        beyond[np.arange(len(own)), own] = True
        return own, beyond

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each vector and what its codes stand for)."""
        parts = [nearest(part, book) for part, book in zip(self.parts(units - self.centres[own]), self.books, strict=True)]
        codes = np.stack([p.argmin(1) for p in parts], axis=1).astype(np.uint8)
        return codes, np.sqrt(sum(p.min(1) for p in parts))


def fit_index(units: np.ndarray, count: int) -> VectorIndex:
    """An index with ``count`` lists at most, fitted on sampled unit vectors."""
    rng = np.random.default_rng(7)
    index = VectorIndex(fit_centres(units, count, rng), [])
    rest = units - index.centres[nearest(units, index.centres).argmin(1)]
    index.books = [fit_centres(part, CODES, rng) for part in index.parts(rest)]
    return index


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
    rows = rows / np.abs(rows).max(1, initial=0)[:, None]
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Hangs the groups of linked rows on their smallest row."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def visit(index: VectorIndex, batch: pa.RecordBatch, width: int, reach: float) -> pa.RecordBatch:
    """A row for each list that a vector belongs to or visits; columns node, label, copies, vector."""
    units = unit_rows(batch.column(3), width)
    own, near = index.place(units, reach)
    codes, error = index.encode(units, own)
    row, cell = np.nonzero(near)
    visits = lists(pa.array(cell.astype(np.int32)), near.sum(1))
    taken = pa.array(row)
    code = pa.array([c.tobytes() for c in codes], pa.binary())
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i).take(taken) for i in range(4)), pa.array(cell.astype(np.int32)), pa.array(own[row].astype(np.int32)), code.take(taken),
         pa.array(error[row]), visits.take(taken)], names=["node", "label", "copies", "vector", "cell", "own", "code", "error", "visits"])


def compare(index: VectorIndex, table: pa.Table, width: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, linked copies, smallest row of its group) of all linked rows among those that meet in one list.

    Each pair counts once: two of the list's own vectors here, and a visitor with
    an own vector here unless the own one visits the visitor's list, which then
    has the smaller number.
    """
    table = table.combine_chunks()
    column = lambda name: table.column(name).combine_chunks()
    units = unit_rows(column("vector"), width)
    cell, own, block, copies = int(table.column("cell")[0].as_py()), *(column(name).to_numpy() for name in ("own", "block", "copies"))
    home = np.flatnonzero(own == cell)
    linked, roots = np.zeros(len(own), np.int64), np.arange(len(own))
    if not len(home):
        return home, home, home
    visits = column("visits").take(pa.array(home))
    visited = np.zeros((len(home), len(index.centres)), bool)
    visited[np.repeat(np.arange(len(home)), np.diff(visits.offsets.to_numpy())), visits.flatten().to_numpy()] = True
    codes = np.frombuffer(b"".join(column("code").take(pa.array(home)).to_pylist()), np.uint8).reshape(len(home), -1)
    limit = (sqrt(2 - 2 * similarity) + column("error").to_numpy()[home] + SLACK) ** 2
    split = block.min() != block.max()
    for first in range(0, len(own), CHUNK):
        rows = np.arange(first, min(first + CHUNK, len(own)))
        distance = np.zeros((len(rows), len(home)))
        for i, (part, book) in enumerate(zip(index.parts(units[rows] - index.centres[cell]), index.books, strict=True)):
            distance += nearest(part, book)[:, codes[:, i]]
        a, b = np.nonzero(distance <= limit)
        a, theirs = rows[a], home[b]
        guest = own[a] != cell
        once = np.where(guest, (own[a] < cell) | ~visited[b, own[a]], a < theirs) & (not split or block[a] != block[theirs])
        a, b = a[once], theirs[once]
        for start in range(0, len(a), PAIRS):
            x, y = a[start:start + PAIRS], b[start:start + PAIRS]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= similarity
            x, y = x[close], y[close]
            np.add.at(linked, x, copies[y])
            np.add.at(linked, y, copies[x])
            merge(roots, x, y)
    found = np.flatnonzero(linked)
    return found, linked[found], roots[found]


def link_copies(embeddings: DataFrame, similarity: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every row: vectors of one label are linked from a cosine of ``similarity`` on.

    ``n_links`` counts the other rows linked with a row directly,
    ``component_id`` is the smallest key that links lead to, and a row is kept
    if that is its own.  The result is exact: the index decides where to look,
    never what counts.  It is fitted on 65,536 vectors at most, chosen by hash.

    Rows without a label or with a vector that is null, zero, empty or holds null
    or non-finite entries are linked with nothing.  Equal vectors are compared
    once and count as often as they occur, repeated rows and keys included.  Vectors
    that are not as long as most are linked with their exact copies only.  An
    empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    v, radius = F.col("vector"), sqrt(2 - 2 * similarity)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(v, lambda c: c != 0), F.lit(False))
    rows = embeddings.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("same", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = rows.where("same is not null").groupBy("label", "same").agg(F.count("*").alias("copies"), F.min("key").alias("first"), F.first("vector").alias("vector"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    size = distinct.agg(F.mode(F.size("vector"), True).alias("width"), F.count("*").alias("rows")).first()
    width = size["width"] or 0
    usual = distinct.where(F.size("vector") == width).select("node", "label", "copies", "vector")
    count = min(MOST_LISTS, 1 + isqrt(size["rows"]) // 16)
    share = min(1.0, 2 * max(count * ROWS_A_LIST, 16 * CODES) / max(size["rows"], 1))
    sample = usual.where(F.xxhash64("node") % 1_000_000 < F.lit(int(2_000_000 * share) - 1_000_000)).select("vector").limit(max(count * ROWS_A_LIST, 16 * CODES))
    known = [row["vector"] for row in sample.collect()]
    if known:
        index = fit_index(unit_rows(pa.array(known, pa.list_(pa.float64())), width), count)
        links = materialize(find_links(usual, index, width, similarity, radius / 2), "vector-links")
    else:
        links = spark.createDataFrame([], "node long, linked long, root long")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.drop("vector").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    judged = named.join(names, "component").join(linked, "node", "left").select(
        "label", "same", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = F.col("same").isNull()
    found = rows.drop("vector").join(judged, ["label", "same"], "left")
    component = F.when(alone, F.col("key")).otherwise(F.col("component_id"))
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        component.eqNullSafe(F.col("key")).alias("kept"))


def find_links(vectors: DataFrame, index: VectorIndex, width: int, similarity: float, reach: float) -> DataFrame:
    """(node, linked, root): per list, how many copies each vector is linked with there, and the first node of its group."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"node long, label {kinds['label']}, copies long, vector {kinds['vector']}, cell int, own int, code binary, error double, visits array<int>"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                yield visit(index, batch.slice(first, BLOCK), width, reach)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                row, cell = np.nonzero(index.place(unit_rows(part.column(3), width), reach)[1])
                sent = pa.table({"label": part.column(1).take(pa.array(row)), "cell": cell.astype(np.int32), "rows": np.ones(len(row), np.int64)})
                yield from sent.group_by(["label", "cell"]).aggregate([("rows", "sum")]).rename_columns(["label", "cell", "rows"]).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        row, linked, root = compare(index, table, width, similarity)
        node = table.column("node").to_numpy()
        return pa.table({"node": node[row], "linked": linked, "root": node[root]})

    sizes = vectors.mapInArrow(tally, f"label {kinds['label']}, cell int, rows long").groupBy("label", "cell").agg(F.ceil(F.sum("rows") / BLOCK).cast("int").alias("blocks"))
    sent = vectors.mapInArrow(send, schema).join(sizes.where("blocks > 1"), ["label", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    sent = sent.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sent = sent.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    return sent.groupBy("label", "cell", "low", "high").applyInArrow(meet, "node long, linked long, root long")
