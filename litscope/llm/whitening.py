"""Whitening of embeddings: projections on the leading principal directions, scaled to unit variance.

Vectors count in steps of 1 / 256 and copies count once, so the fit does not
depend on how often a vector is stored.  Each task reduces its centred rows to a
triangular matrix as wide as a vector (QR, block by block); such matrices are
stacked and reduced again until one is left.  Its singular values and right
vectors (see ``bidiagonal``) are those of all centred rows, at their full
precision, since no covariance matrix is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.llm.bidiagonal import leading_vectors
from litscope.session import materialize, release, ship_package

STEPS = 256
ROWS = 4096
FAN_IN = 32
EXACT = pa.decimal128(38, 0)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column without nulls, all ``width`` long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def steps(vector: Column) -> Column:
    """The vector in whole steps; null if it is null or holds a null or non-finite entry."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(known, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def column_sums(rows: DataFrame, column: str, width: int, measure) -> np.ndarray:
    """Sum over all rows of what ``measure`` makes of a block of them, one partial sum for each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = measure(matrix(batch.column(0).slice(first, ROWS), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], names=["at", "part"])

    kind = "long" if measure is whole_sums else "double"
    parts = rows.select(column).mapInArrow(add, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([row["total"] for row in parts.orderBy("at").collect()])


def whole_sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(0), len(x))


def triangle(rows: DataFrame, column: str, centre: np.ndarray, width: int) -> np.ndarray:
    """Triangular factor of all centred rows."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                block = matrix(batch.column(0).slice(first, ROWS), width) - centre
                factor = np.linalg.qr(np.concatenate([factor, block]), mode="r")
        yield factors(TaskContext.get().partitionId(), factor)

    def factors(block: int, factor: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block] * len(factor), pa.int32()), pa.array(list(factor), pa.list_(pa.float64()))], names=["block", "row"])

    def stack(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        ordered = table.sort_by("part").column("row").combine_chunks()
        return pa.Table.from_batches([factors(block, np.linalg.qr(matrix(ordered, width), mode="r"))])

    schema = "block int, row array<double>"
    blocks = rows.rdd.getNumPartitions()
    parts = rows.select(column).mapInArrow(reduce, schema)
    while blocks > 1:
        parts = parts.select(F.floor(F.col("block") / FAN_IN).cast("int").alias("block"), F.col("block").alias("part"), "row")
        parts = parts.groupBy("block").applyInArrow(stack, schema)
        blocks = -(-blocks // FAN_IN)
    left = np.array([row["row"] for row in parts.collect()]).reshape(-1, width)
    square = np.zeros((width, width))
    square[:min(len(left), width)] = np.linalg.qr(left, mode="r") if len(left) else 0
    return square


def whiten(embeddings: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every usable vector and leading component.

    ``whitened`` is the centred vector's projection on the component over its
    standard deviation, ``explained`` the component's share of all variance, ``n``
    the number of distinct vectors, ``deviation`` the exact sum of squares of
    n times the vector less the sum of all, and ``identity_error`` how far the
    covariance of the whitened distinct vectors is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are those that are not as long as most are.  Repeated rows and
    keys give a result each.  Components without variance are left out: equal
    vectors, or one alone, have none, and an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(F.col(key).alias("key"), steps(F.col(vector)).alias("x")).where(F.size("x") > 0)
    schema = f"key {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    width = rows.agg(F.mode(F.size("x"), True)).first()[0]
    if width is None:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    rows = rows.where(F.size("x") == width)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    *total, n = column_sums(distinct, "x", width, whole_sums).tolist()
    total = np.array(total, np.int64)
    factor = triangle(distinct, "x", total / n, width)
    values, directions = leading_vectors(factor, components)
    explained = values / (factor ** 2).sum() if len(values) else values
    directions = directions * np.where(directions[np.abs(directions).argmax(0), range(len(values))] < 0, -1, 1)
    scaled = directions / np.sqrt(values / n)
    found = len(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - total / n) @ scaled)

    error = 0.0
    if found:
        moments = column_sums(distinct, "x", width, lambda x: (w := project(x)).T.dot(w).ravel()).reshape(found, found)
        error = float(np.abs(moments / n - np.eye(found)).max())
    release(distinct)

    def deviations(x: np.ndarray) -> list[int]:
        wide = n * (int(np.abs(x).max(initial=0)) + 1) + int(np.abs(total).max())
        apart = x.astype(np.int64 if width * wide * wide < 1 << 63 else object) * n - total
        return (apart * apart).sum(1).tolist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                x = matrix(part.column(1), width)
                owner = np.repeat(np.arange(len(part)), found)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(part))), pa.array([n] * len(owner), pa.int64()),
                    pa.array(deviations(x), EXACT).take(pa.array(owner)), pa.array(project(x).ravel()), pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(owner), error))], names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, schema).withColumnRenamed("key", key)
