"""Compressed texts, for shuffles that carry whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from litscope.session import ship_package


def pack_text(spark: SparkSession, text: Column) -> Column:
    """The UTF-8 bytes of a text, compressed behind their number; null stays null."""
    ship_package(spark)

    @F.arrow_udf("binary")
    def apply(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 3)
        plain = (t.as_buffer() if t.is_valid else None for t in texts)
        return pa.array([None if t is None else np.int64(t.size).tobytes() + codec.compress(t, asbytes=True) for t in plain], pa.binary())

    return apply(text)


def unpacked(column: pa.Array) -> Iterator[bytes | None]:
    """The bytes of each packed text."""
    codec = pa.Codec("zstd", 3)
    for packed in column:
        data = packed.as_py()
        yield None if data is None else codec.decompress(data[8:], int(np.frombuffer(data[:8], np.int64)[0]), asbytes=True)


def unpack_text(spark: SparkSession, packed: Column) -> Column:
    """The text behind a packed one."""
    ship_package(spark)

    @F.arrow_udf("string")
    def apply(column: pa.Array) -> pa.Array:
        return pa.array([None if data is None else data.decode() for data in unpacked(column)], pa.string())

    return apply(packed)
