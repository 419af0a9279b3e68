"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces go in longest first, each into the open
sequence that it fills best.  If none has room, the permitted length with the
least cost for each token that it can still be filled with is opened.  At the
end each sequence shrinks to the smallest permitted length that holds its
contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.session import materialize, ship_package

PACKED_SCHEMA = ("id bigint, piece int, start bigint, length bigint, sequence bigint, sequence_length bigint, "
                 "position bigint")


def best_fit(lengths: np.ndarray, sizes: Sequence[int], costs: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each length, its position there, and the final size of each bin.

    No length may exceed the largest size.  ``costs`` has the cost of one bin
    of each size.
    """
    options = sorted(zip(sizes, costs, strict=True))
    bins, positions = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened: list[int] = []
    used: list[int] = []
    room: list[tuple[int, int]] = []
    left = int(lengths.sum())
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            free, target = min(((cost / min(size, left), -size), size) for size, cost in options if size >= length)[1], len(used)
            opened.append(free)
            used.append(0)
        bins[item], positions[item] = target, used[target]
        used[target] += length
        left -= length
        if free > length:
            insort(room, (free - length, target))
    permitted = np.array([size for size, _ in options], np.int64)
    return bins, positions, permitted[np.searchsorted(permitted, np.array(used, np.int64))]


def pack_documents(docs: DataFrame, sizes: Sequence[int] = (8_192, 16_384, 32_768), costs: Sequence[float] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", pieces_per_group: int = 20_000) -> DataFrame:
    """Where each piece of each document goes: sequence, its length, and the position in it.

    Lengths count byte-level tokens: a document has one for each UTF-8 byte and
    an end mark.  A document longer than the largest permitted length is cut
    into pieces of that length and a rest; ``start`` is the piece's first
    token.  A null or empty text is its end mark alone.  ``costs`` defaults to
    the sizes, so that only padding costs.

    Pieces are dealt by hash into groups of about ``pieces_per_group``, packed
    side by side; each group leaves at most a few sequences partly filled.
    """
    sizes = sorted({int(s) for s in sizes})
    costs = list(costs) if costs is not None else [float(s) for s in sizes]
    largest = sizes[-1]
    length = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    whole = docs.select(F.col(id_col).cast("long").alias("id"), length.alias("total"))
    pieces = (whole.select("id", "total", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(largest).cast("long")))
                           .alias("piece", "start"))
              .select("id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(largest)).alias("length")))
    pieces = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // pieces_per_group))
    ship_package(docs.sparkSession)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece", "length"], kind="stable", ignore_index=True)
        bins, positions, final = best_fit(rows["length"].to_numpy(), sizes, costs)
        return pd.DataFrame({
            "id": rows["id"], "piece": rows["piece"], "start": rows["start"], "length": rows["length"],
            "sequence": bins * groups + key[0], "sequence_length": final[bins] if len(rows) else bins, "position": positions,
        })

    group = F.pmod(F.xxhash64("id", "piece", "length"), F.lit(groups))
    return (pieces.groupBy(group.alias("grp")).applyInPandas(pack, PACKED_SCHEMA)
            .withColumnRenamed("id", id_col))
