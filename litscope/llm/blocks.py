"""Arrow and numpy helpers for operators that work on whole batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def freeing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step of a ``mapInArrow``, giving memory back to the machine when its rows are done.

    Python workers live on between tasks and would hold what their largest batch
    took while the JVM beside them needs it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def text_list(column: pa.Array) -> list[str]:
    """The texts of a column, null as empty."""
    return [text or "" for text in column.to_pylist()]


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``most``; a larger row has a range of its own."""
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, side="right")))
        yield first, last
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts are empty."""
    filled = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + counts[i] - 1``, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column that deals ``values`` out by ``counts``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows that agree in the first ``keys`` columns (integers without nulls)."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(i).to_numpy() for i in range(keys)]
        new = np.zeros(len(batch) - 1, bool)
        for v in values:
            new |= v[1:] != v[:-1]
        if rest and any(rest[-1].column(i)[-1].as_py() != v[0] for i, v in enumerate(values)):
            yield pa.concat_batches(rest)
            rest = []
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
        for first, last in zip(edges, edges[1:], strict=False):
            rest.append(batch.slice(first, last - first))
            if last < len(batch):
                yield pa.concat_batches(rest)
                rest = []
    if rest:
        yield pa.concat_batches(rest)
