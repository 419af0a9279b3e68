"""Nearest neighbours of every vector by cosine, through cells of similar vectors."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.session import allow_group_limit, materialize, ship_package

#: Vectors that the cells are fitted on, and most cells.
FITTED, MOST_CELLS = 100_000, 8192
#: Cells and vectors that are searched for each vector at least.
PROBES, CANDIDATES = 8, 1000
#: About how many vectors of a cell are compared in one piece.
BLOCK = 4096


def fit_cells(units: DataFrame, count: int) -> np.ndarray:
    """Centres of the cells, a quarter of the square root of ``count`` many, fitted on about ``FITTED`` vectors at most."""
    cells = min(isqrt(count) // 4, MOST_CELLS)
    if cells < 2:
        return np.zeros((1, len(units.first()["unit"])))
    sample = units.where(F.pmod(F.xxhash64("id"), F.lit(-(-count // FITTED))) == 0).select(array_to_vector("unit").alias("features"))
    return np.array(KMeans(k=cells, maxIter=10, seed=1).fit(sample).clusterCenters())


def nearest_cells(units: DataFrame, centres: np.ndarray, sizes: np.ndarray | None = None) -> DataFrame:
    """The rows (id, unit) with ``cells``: the nearest one, or with the cells' ``sizes`` all that are to be searched."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (centres**2).sum(1) / 2
        for batch in batches:
            for part in (batch.slice(first, 1024) for first in range(0, len(batch), 1024)):
                away = half - matrix(part.column(1)) @ centres.T
                if sizes is None:
                    cells = away.argmin(1)[:, None].tolist()
                else:
                    order = away.argsort(1)
                    needed = np.maximum(PROBES, 1 + (np.cumsum(sizes[order], 1) < CANDIDATES).sum(1))
                    cells = [row[:n].tolist() for row, n in zip(order, needed, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(cells, pa.list_(pa.int32()))], names=["id", "unit", "cells"])

    return units.mapInArrow(place, "id bigint, unit array<double>, cells array<int>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(ids: np.ndarray, units: np.ndarray, asked: pa.RecordBatch, top: int) -> Iterator[pa.RecordBatch]:
    """(id, related, similarity): for each vector asked for, the ``top`` most similar others of the given ones, ties included."""
    for part in (asked.slice(first, 256) for first in range(0, len(asked), 256)):
        own = part.column(0).to_numpy()
        near = np.round(matrix(part.column(1)) @ units.T, 12)
        near[own[:, None] == ids[None]] = -np.inf
        least = np.partition(near, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(own), -2.0)
        row, other = np.nonzero((near >= least[:, None]) & (near > -np.inf))
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[other]), pa.array(near[row, other])], names=["id", "related", "similarity"])


def search_blocks(members: DataFrame, asked: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Compare the vectors asked for with the members of their cells.

    A cell of n blocks is cut n ways on both sides, and every pair of pieces is a
    unit of its own, so no task holds a whole cell however many vectors it has.
    """
    pieces = F.sequence(F.lit(0), F.col("blocks") - 1)
    piece = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    given = members.join(sizes, "cell").select("cell", piece.alias("i"), F.explode(pieces).alias("j"), F.lit(False).alias("asks"), "id", "unit")
    wanted = asked.join(sizes, "cell").select("cell", F.explode(pieces).alias("i"), piece.alias("j"), F.lit(True).alias("asks"), "id", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held, ids, units = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)] if len(keys) else []
            for first, last in zip(edges, edges[1:], strict=False):
                *current, asks = keys[first].tolist()
                if current != unit:
                    unit, held, ids = current, [], None
                rows = batch.slice(first, last - first).select([4, 5])
                if not asks:
                    held.append(rows)
                elif held:
                    if ids is None:
                        ids = np.concatenate([h.column(0).to_numpy() for h in held])
                        units = np.concatenate([matrix(h.column(1)) for h in held])
                    yield from best(ids, units, rows, top)

    return (given.union(wanted).repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "asks")
            .mapInArrow(compare, "id bigint, related bigint, similarity double"))


def related(vectors: DataFrame, key: str = "record_id", col: str = "vector", top: int = 10) -> DataFrame:
    """(key, rank, related_id, similarity): the ``top`` other vectors with the highest cosine, for every row.

    Rows with equal vectors are copies: they get equal lists, never hold each
    other, and appear in others' lists by their smallest key only.  Null and zero
    vectors, and those with null or non-finite elements, take no part.  Ties go to
    the smaller key.  The similarities are exact.  The search covers the cells
    nearest to each vector, at least ``PROBES`` of them with ``CANDIDATES``
    vectors, so a far neighbour can be missed, but a list is short only if there
    are no more vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    allow_group_limit(spark, top)
    v = F.col(col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(sound).select(F.col(key).cast("long").alias("key"), v.alias("vector"))
    groups = materialize(rows.groupBy("vector").agg(F.min("key").alias("id")), "distinct-vectors")
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = groups.select("id", F.transform("vector", lambda x: x / largest).alias("scaled"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    units = materialize(scaled.withColumn("length", length).select("id", F.transform("scaled", lambda x: x / F.col("length")).alias("unit")), "units")
    count = units.count()
    if not count:
        return spark.createDataFrame([], f"{key} long, rank int, related_id long, similarity double")

    centres = fit_cells(units, count)
    members = materialize(nearest_cells(units, centres).select("id", "unit", F.col("cells")[0].alias("cell")), "cells")
    sizes = members.groupBy("cell").agg(F.count("*").alias("n"))
    held = np.zeros(len(centres), np.int64)
    for row in sizes.collect():
        held[row["cell"]] = row["n"]
    asked = nearest_cells(units, centres, held).select("id", "unit", F.explode("cells").alias("cell"))
    found = search_blocks(members, asked, sizes.select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), top)
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "related")
    lists = materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "related")
    copies = rows.join(groups, "vector").select("key", "id")
    return copies.join(lists, "id").select(F.col("key").alias(key), "rank", F.col("related").alias("related_id"), "similarity")
