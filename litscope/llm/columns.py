"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """Identity of a text: two hashes and its size in bytes; null and empty texts are equal."""
    filled = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(filled).alias("hash"), F.crc32(filled.cast("binary")).alias("crc"),
                    F.octet_length(filled).cast("long").alias("bytes"))
