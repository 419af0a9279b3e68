"""Removing passages that a document with a smaller id already holds, byte for byte.

Every string of ``LENGTH`` bytes is looked up among the equally long strings of
all documents.  The smallest hash of the 10-byte pieces in a string decides which
shard it goes to, so equal strings always meet.  (Shorter pieces would be so
common that some shards got far more than others.)  Neighbouring strings mostly
have the same smallest piece and travel together as one snippet, which costs
about three bytes for each byte of text instead of fifty; snippets are
compressed on the way.  A shard finds the smallest document of each string.

Snippets that repeat within a stretch of input are settled before they travel,
so a passage with any number of copies does not fill one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from litscope.llm.blocks import freeing, gather, slices, sorted_groups, utf8
from litscope.llm.packed_text import pack_text, unpacked
from litscope.llm.shingles import U, mix, powers
from litscope.session import ship_package

LENGTH, PIECE, WORD = 50, 10, 8
SLICE, GROUP = 1 << 19, 1 << 23
RUNS_SCHEMA = "bucket int, id bigint, mark bigint, start bigint, strings bigint, block binary"
#: A snippet's head in a block: step from the last id, mark of the text, start and length.
HEAD = (np.int64, np.uint16, np.int32, np.int32)
#: A number for each byte value.
BYTES = mix(np.arange(1, 257, dtype=U))


def piece_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``PIECE`` bytes at each position that has as many."""
    padded = np.concatenate([raw, np.zeros(2 * WORD, np.uint8)])
    words = np.empty(len(raw) + WORD, U)
    for first in range(WORD):
        part = padded[first:first + (len(padded) - first) // WORD * WORD].view(U)
        words[first::WORD] = part[:len(words[first::WORD])]
    count = len(raw) - PIECE + 1
    return mix(words[:count] + mix(words[PIECE - WORD:PIECE - WORD + count]))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def string_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    up, down = powers(1 << max(19, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, U)
    np.cumsum(BYTES[raw] * up[:len(raw)], out=total[1:])
    return mix((total[starts + lengths] - total[starts]) * down[starts])


def snippets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one smallest piece: their text, first start, number of strings, and that piece's hash."""
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, none.astype(U)
    least = lowest(piece_hashes(raw), LENGTH - PIECE + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.arange(len(least)) + LENGTH <= offsets[owner + 1]
    new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))
    starts = np.flatnonzero(new & whole)
    stops = np.flatnonzero(new | ~whole)
    ends = np.append(stops, len(least))[np.searchsorted(stops, starts, side="right")]
    return owner[starts], starts, ends - starts, least[starts]


def earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether an equal hash belongs to a smaller id."""
    if not len(ids):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    sorted_ids, in_order = ids[order], hashes[order]
    first = np.append(True, in_order[1:] != in_order[:-1])
    smallest = np.minimum.reduceat(sorted_ids, np.flatnonzero(first))[np.cumsum(first) - 1]
    out = np.zeros(len(order), bool)
    out[order] = sorted_ids > smallest
    return out


def pack_block(columns: np.ndarray, text: bytes, codec: pa.Codec) -> bytes:
    """Heads and text of some snippets, each compressed; the heads byte place by byte place, which packs best."""
    head = b"".join(x.astype(t).view(np.uint8).reshape(len(x), -1).T.tobytes() for x, t in zip(columns, HEAD, strict=True))
    packed = codec.compress(head, asbytes=True)
    return np.array([len(columns[0]), len(packed), len(text)], np.int64).tobytes() + packed + codec.compress(text, asbytes=True)


def unpack_block(block: bytes, codec: pa.Codec) -> tuple[np.ndarray, np.ndarray]:
    rows, packed, size = np.frombuffer(block[:24], np.int64).tolist()
    widths = [np.dtype(t).itemsize for t in HEAD]
    head = np.frombuffer(codec.decompress(block[24:24 + packed], rows * sum(widths), asbytes=True), np.uint8).reshape(-1, rows)
    parts = np.split(head, np.cumsum(widths)[:-1])
    columns = np.stack([np.ascontiguousarray(part.T).view(t)[:, 0].astype(np.int64) for part, t in zip(parts, HEAD, strict=True)])
    return columns, np.frombuffer(codec.decompress(block[24 + packed:], size, asbytes=True), np.uint8)


def find_repeats(rows: DataFrame, partitions: int) -> DataFrame:
    """(id, mark, start, strings): runs of byte positions whose strings also start in a smaller document.

    ``rows`` has (id, mark, text); the mark tells apart rows that share an id.
    """
    buckets = 16 * partitions
    names = ["bucket", "id", "mark", "start", "strings", "block"]

    def runs(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        return [pa.array(x.astype(np.int64)) for x in (ids, keys, starts, counts)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 6)
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            raw, offsets = utf8(batch.column(2))
            for begin, end in slices(np.diff(offsets), GROUP):
                parts = []
                for first, last in ((a + begin, b + begin) for a, b in slices(np.diff(offsets[begin:end + 1]), SLICE)):
                    at = offsets[first:last + 1] - offsets[first]
                    part = raw[offsets[first]:offsets[last]]
                    owner, starts, counts, least = snippets(part, at)
                    if not len(starts):
                        continue
                    lengths = counts + LENGTH - 1
                    known = earlier(string_hashes(part, starts, lengths), ids[first + owner])
                    if known.any():
                        of = first + owner[known]
                        settled = pa.array((-1 - (keys[of] % buckets)).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [settled, *runs(ids[of], keys[of], (starts - at[owner])[known], counts[known]), pa.nulls(len(of), pa.binary())], names=names)
                    owner, starts, lengths, least = (x[~known] for x in (owner, starts, lengths, least))
                    place = ((mix(least) >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
                    order = np.argsort(place, kind="stable")
                    owner, starts, lengths = (x[order] for x in (owner, starts, lengths))
                    edges = np.searchsorted(place[order], np.arange(buckets + 1))
                    head = np.stack([ids[first + owner], keys[first + owner], starts - at[owner], lengths], axis=1)
                    parts.append((edges, np.append(0, np.cumsum(lengths))[edges], head, part[gather(starts, lengths)]))
                used, blocks = [], []
                for b in range(buckets):
                    heads = [head[edges[b]:edges[b + 1]] for edges, _, head, _ in parts]
                    n = sum(map(len, heads))
                    if n:
                        columns = np.concatenate(heads).T
                        columns[0] = np.diff(columns[0], prepend=0)
                        used.append(b)
                        blocks.append(pack_block(columns, b"".join(text[at[b]:at[b + 1]].tobytes() for _, at, _, text in parts), codec))
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32())] + [pa.nulls(len(used), pa.int64())] * 4 + [pa.array(blocks, pa.binary())], names=names)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for group in sorted_groups(batches, 1):
            if group.column(0)[0].as_py() < 0:
                yield pa.RecordBatch.from_arrays(group.columns[1:5], names=names[1:5])
                continue
            heads, texts = [], []
            for block in group.column(5).to_pylist():
                columns, text = unpack_block(block, codec)
                columns[0] = np.cumsum(columns[0])
                heads.append(columns)
                texts.append(text)
            (ids, keys, starts, lengths), text = np.concatenate(heads, axis=1), np.concatenate(texts)
            counts = lengths - LENGTH + 1
            at = gather(np.cumsum(lengths) - lengths, counts)
            owner = np.repeat(np.arange(len(ids)), counts)
            known = earlier(string_hashes(text, at, LENGTH), ids[owner])
            place = np.flatnonzero(known)
            if not len(place):
                continue
            new = np.append(True, (place[1:] != place[:-1] + 1) | (owner[place[1:]] != owner[place[:-1]]))
            first = np.flatnonzero(new)
            run = owner[place[first]]
            inside = place[first] - (np.cumsum(counts) - counts)[run]
            yield pa.RecordBatch.from_arrays(runs(ids[run], keys[run], starts[run] + inside, np.diff(first, append=len(place))), names=names[1:5])

    return (rows.mapInArrow(freeing(cut), RUNS_SCHEMA).repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(freeing(match), "id bigint, mark bigint, start bigint, strings bigint"))


def removed_spans(starts: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte spans that the strings of the runs cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + strings + LENGTH - 1)[order])
    new = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else ends


def with_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, packed, runs): each row's other columns, its packed text, and the runs of repeated strings in it."""
    ship_package(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    mark = F.xxhash64(text).bitwiseAND(F.lit(65_535))
    found = find_repeats(docs.select(id_.alias("id"), mark.alias("mark"), text.alias("text")), partitions)
    runs = found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("row"), pack_text(docs.sparkSession, F.col(text_col)).alias("packed"), id_.alias("id"), mark.alias("mark"))
    return rows.join(runs, ["id", "mark"], "left").select("row", "packed", "runs")


def kept_bytes(packed: pa.Array, runs: pa.Array) -> Iterator[tuple[bytes | None, int, int]]:
    """(what is left, bytes removed, spans removed) of each text."""
    for data, found in zip(unpacked(packed), runs, strict=True):
        if not found.is_valid:
            yield data, 0, 0
            continue
        values = found.values
        starts, ends = removed_spans(values.field(0).to_numpy(), values.field(1).to_numpy())
        edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
        yield b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), int((ends - starts).sum()), len(starts)


def report_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, bytes, bytes and spans removed, and the SHA-256 of the rest.

    A null text counts as empty and a null id as larger than all others.
    Rows with equal ids do not remove anything from each other.
    """
    types = {"id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(rest or b"") + gone, gone, spans, hashlib.sha256(rest or b"").hexdigest())
                    for rest, gone, spans in kept_bytes(batch.column(1), batch.column(2))]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip([batch.column(0), *columns], types.values(), strict=True)], names=list(types))

    found = with_repeats(docs, id_col, text_col).select(F.col(f"row.`{id_col}`").cast("long").alias("id"), "packed", "runs")
    return found.mapInArrow(freeing(report), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string").withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars_col: str | None = "n_chars") -> DataFrame:
    """The documents with all their columns and without repeated passages; those with nothing left go.

    Where a cut splits a character, the rest of it goes too.  ``chars_col``, if
    there is such a column, gets the new length of each text that changed.
    """

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = list(kept_bytes(batch.column(1), batch.column(2)))
            texts = [None if data is None else data.decode("utf-8", "ignore") for data, _, _ in kept]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array([gone > 0 for _, gone, _ in kept], pa.bool_())],
                                             names=["row", "rest", "changed"])

    found = with_repeats(docs, id_col, text_col)
    cut = found.mapInArrow(freeing(rest), StructType([found.schema["row"], StructField("rest", StringType()), StructField("changed", BooleanType())]))
    new = {text_col: F.col("rest")}
    if chars_col in docs.columns:
        old = F.col(f"row.`{chars_col}`")
        new[chars_col] = F.when(F.col("changed"), F.length("rest").cast(docs.schema[chars_col].dataType)).otherwise(old)
    cut = cut.where("not changed or trim(rest) <> ''")
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
