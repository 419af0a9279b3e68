"""Joining documents whose sets of word shingles are similar, without comparing all pairs.

PartEnum signatures: two sets whose Jaccard similarity reaches the threshold
differ in at most ``k`` shingles, a number that their sizes bound.  All
possible shingles are dealt into partitions by hash.  With more than
``k / (j + 1)`` partitions, the sets differ by at most ``j`` shingles in one of
them, and if that partition has ``m`` cells, they agree in ``m - j`` of its
cells.  Every choice of ``m - j`` cells of a partition makes a signature, so
similar sets always share one.  Sizes are cut into bands, and a set gets the
signatures of every band in which it can have a partner.

A signature of cells without shingles says nothing, yet many sets would share
it.  Spare partitions make similar sets agree in several, so a set can leave
such signatures out if fewer of its partitions have one than agree.

Sets that share a signature are compared exactly, but not all with each other.
First each is compared with the hub, the one of them that shares signatures with
most others; that joins most families of near copies.  Then follow those that
still share a signature across components.  All pairs are first sifted by
sketches: a sketch has the parities of the shingles' counts in 1,024 cells, and
two sets differ in at least as many shingles as their sketches in cells.  Only
the texts of pairs that pass are brought together and compared.

Whole documents hardly cross the network.  The ids of interest go to all tasks
as bits, and only the documents that these point at are joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import ceil, exp, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.blocks import freeing, gather, slices, sorted_groups, utf8
from litscope.llm.columns import text_key
from litscope.operators.components import connected_components
from litscope.llm.shingles import HASH_BITS, MOST_TEXTS, U, mix, shingle_sets
from litscope.session import materialize, release, ship_package

SLICE = 1 << 20
#: Signatures that are dealt out to their buckets at once.
DEALT = 1 << 20
#: Cells of a sketch, and most sets of a block that are compared by sketch at once.
CELLS, BLOCK = 1024, 1024
#: Bytes that a text counts as besides its own, so that no slice holds more than MOST_TEXTS.
LEAST = SLICE // MOST_TEXTS + 1
LARGEST = 1 << 40
#: Bits that ids are marked in; they take 2 MB at most.
MARKS = 1 << 24


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` shingles and their larger partners, up to ``reach``."""

    low: int
    high: int
    reach: int
    partitions: int
    cells: int
    apart: int
    agreeing: int
    """Partitions in which two similar sets agree at least, up to ``apart`` shingles."""

    @property
    def choices(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.cells), self.cells - self.apart))


def size_bands(similarity: Fraction, largest: int) -> list[Band]:
    """The bands of all sizes up to ``largest``, without sizes whose sets have only equal partners."""
    apart, cells, factors = (1, 3, 3) if similarity >= Fraction(85, 100) else (2, 4, 2)
    bands, low = [], 1
    while low <= largest:
        high = max(low, floor(low / similarity**factors))
        reach = floor(high / similarity)
        most = floor((high + reach) * (1 - similarity) / (1 + similarity))
        if most:
            needed = most // (apart + 1)
            empty = len(list(combinations(range(cells), apart))) * exp(-low / (needed + 1) * (cells - apart) / cells)
            agreeing = 1 + int(min(ceil(3 * empty * (needed + 1)), needed / 5))
            bands.append(Band(low, high, reach, needed + agreeing, cells, apart, agreeing))
        low = high + 1
    return bands


def signatures(keys: np.ndarray, counts: np.ndarray, bands: list[Band]) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, the set that each belongs to) of sets given as by ``shingle_sets``."""
    made, owners = [np.zeros(0, U)], [np.zeros(0, np.int64)]
    first = np.cumsum(counts) - counts
    spread = mix(keys & U((1 << HASH_BITS) - 1))
    for number, band in enumerate(bands):
        members = np.flatnonzero((counts >= band.low) & (counts <= band.reach))
        if not len(members):
            continue
        values = spread[gather(first[members], counts[members])]
        rows = np.repeat(np.arange(len(members)), counts[members])
        cell = ((values >> U(32)) * U(band.partitions * band.cells) >> U(32)).astype(np.int64)
        at = rows * (band.partitions * band.cells) + cell
        shape = (len(members), band.partitions, band.cells)
        sums, filled = np.zeros(np.prod(shape), U), np.zeros(np.prod(shape), bool)
        np.add.at(sums, at, mix(values + U(1)))
        filled[at] = True
        sums, filled = sums.reshape(shape), filled.reshape(shape)
        bare = (filled.sum(2) <= band.apart).sum(1) >= band.agreeing
        for nth, choice in enumerate(band.choices):
            row, partition = np.nonzero(filled[:, :, choice].any(2) | bare[:, None])
            total = sums[:, :, choice].sum(2)[row, partition]
            made.append(mix(total + mix(partition.astype(U) * U(64) + U((number << 32) + nth))))
            owners.append(members[row])
    return np.concatenate(made), np.concatenate(owners)


def sketches_of(keys: np.ndarray, sets: int) -> pa.Array:
    """For each set, the parity of its shingles in each of ``CELLS`` cells."""
    cells = (keys >> U(HASH_BITS)).astype(np.int64) * CELLS + (mix(keys & U((1 << HASH_BITS) - 1)) & U(CELLS - 1)).astype(np.int64)
    odd = np.bincount(cells, minlength=sets * CELLS).reshape(sets, CELLS) & 1
    return pa.array([row.tobytes() for row in np.packbits(odd.astype(np.uint8), axis=1)], pa.binary())


def hashed_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges of a text column, each with its shingles, as by ``shingle_sets``, and a hash of every set, 0 if empty."""
    raw, offsets = utf8(column)
    for first, last in slices(np.diff(offsets) + LEAST, SLICE):
        at = offsets[first:last + 1]
        keys, counts = shingle_sets(raw[at[0]:at[-1]], at - at[0], words)
        sets = np.zeros(len(counts), U)
        full = np.flatnonzero(counts)
        if len(full):
            sets[full] = mix(np.add.reduceat(mix(keys & U((1 << HASH_BITS) - 1)), (np.cumsum(counts) - counts)[full]) + counts[full].astype(U))
        yield first, last, keys, counts, sets


def read_sets(rows: DataFrame, words: int) -> DataFrame:
    """Per row (id, key, text): id, key, and the size ``n``, hash ``shingles`` and sketch of its set."""
    key_type = pa.struct([("hash", pa.int64()), ("crc", pa.int64()), ("bytes", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, keys, counts, sets in hashed_sets(batch.column(2), words):
                n = last - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(1).slice(first, n).cast(key_type), pa.array(counts.astype(np.int32)),
                     pa.array(sets.view(np.int64)), sketches_of(keys, n)], names=["id", "key", "n", "shingles", "sketch"])

    return rows.mapInArrow(freeing(read), "id bigint, key struct<hash:bigint,crc:bigint,bytes:bigint>, n int, shingles bigint, sketch binary")


def deal_signatures(texts: DataFrame, words: int, similarity: Fraction, buckets: int) -> DataFrame:
    """(bucket, marks, sets, counts): the signatures of the texts' sets, in blocks for the buckets that compare them.

    A signature's high bits choose its bucket, and its low 32 bits, the mark, tell
    it from others there.  A block holds the marks of a task's sets that fall into
    the bucket, set by set, with the hash of each set and the number of its marks.
    Copies of a set count once in each block.
    """
    bands = size_bands(similarity, LARGEST)

    def deal(kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        marks, owners = (np.concatenate(part) for part in zip(*kept, strict=True))
        place = ((marks >> U(40)) * U(buckets) >> U(24)).astype(np.int64)
        order = np.lexsort((owners, place))
        marks, owners, place = marks[order].astype(np.uint32), owners[order], place[order]
        runs = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (place[1:] != place[:-1]))[:len(marks)])
        counts = np.diff(runs, append=len(marks)).astype(np.uint32)
        used = np.unique(place)
        columns = [pa.array(used.astype(np.int32))]
        for values, at in ((marks, place), (owners[runs], place[runs]), (counts, place[runs])):
            edges = zip(np.searchsorted(at, used), np.searchsorted(at, used, side="right"), strict=True)
            columns.append(pa.array([values[first:last].tobytes() for first, last in edges], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "marks", "sets", "counts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        seen = np.zeros(0, U)
        for batch in batches:
            for _, _, keys, counts, sets in hashed_sets(batch.column(0), words):
                new = np.zeros(len(sets), bool)
                new[np.unique(sets, return_index=True)[1]] = True
                new &= ~np.isin(sets, seen)
                seen = np.concatenate([seen, sets[new]])
                marks, owners = signatures(keys[new[(keys >> U(HASH_BITS)).astype(np.int64)]], np.where(new, counts, 0), bands)
                kept.append((marks, sets[owners]))
                if sum(len(marks) for marks, _ in kept) > DEALT:
                    yield deal(kept)
                    kept, seen = [], np.zeros(0, U)
        if kept:
            yield deal(kept)

    return texts.mapInArrow(freeing(read), "bucket int, marks binary, sets binary, counts binary")


def shared_signatures(blocks: DataFrame, partitions: int) -> DataFrame:
    """(signature, shingles, sets) of every set that shares a signature; ``sets`` counts those that do."""

    def find(bucket: int, parts: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        marks, owners, counts = (np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*parts, strict=True), (np.uint32, U, np.uint32), strict=True))
        owners = np.repeat(owners, counts)
        order = np.argsort(marks)
        marks, owners = marks[order], owners[order]
        again = np.zeros(len(marks), bool)
        again[1:] = marks[1:] == marks[:-1]
        again[:-1] |= again[1:]
        marks, owners = marks[again], owners[again]
        order = np.lexsort((owners, marks))
        marks, owners = marks[order], owners[order]
        new = np.append(True, (marks[1:] != marks[:-1]) | (owners[1:] != owners[:-1]))[:len(marks)]
        marks, owners = marks[new], owners[new]
        starts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[:len(marks)])
        sizes = np.diff(starts, append=len(marks))
        several = np.repeat(sizes > 1, sizes)
        marks = marks.astype(U) + (U(bucket) << U(32))
        return pa.RecordBatch.from_arrays([pa.array(x[several].view(np.int64)) for x in (marks, owners, np.repeat(sizes, sizes))],
                                          names=["signature", "shingles", "sets"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for bucket, *block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != current and parts:
                    yield find(current, parts)
                    parts = []
                current = bucket
                parts.append(block)
        if parts:
            yield find(current, parts)

    return (blocks.repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(freeing(group), "signature bigint, shingles bigint, sets bigint"))


def paired_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Row ranges of a batch of (hub, shingles, hub's text, text), with the sets of both texts."""
    sides = [utf8(batch.column(i)) for i in (2, 3)]
    for first, last in slices(np.diff(sides[0][1]) + np.diff(sides[1][1]) + LEAST, SLICE):
        parts = [(raw, offsets[first:last + 1]) for raw, offsets in sides]
        yield first, last, [shingle_sets(raw[at[0]:at[-1]], at - at[0], words) for raw, at in parts]


def mark_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with ``listed``: true if their ``id`` is in ``ids``, and for few others."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    bits = (ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")))
    marked = rows.withColumn("place", place).withColumn("word", F.expr("place div 64")).join(F.broadcast(bits), "word", "left")
    return marked.withColumn("listed", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("place", "word", "bits")


def texts_of(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """(shingles, text): for each set of the pairs (hub, shingles), one of the texts that have it."""
    needed = pairs.select("shingles").union(pairs.select("hub")).distinct()
    chosen = materialize(sets.where("n > 0").join(needed, "shingles").groupBy("shingles").agg(F.min(F.struct("id", "key")).alias("one"))
                         .select("shingles", F.col("one.id").alias("one"), F.col("one.key").alias("of")), "chosen")
    listed = mark_listed(rows, chosen.select(F.col("one").alias("id"))).where("listed").withColumn("key", text_key(F.col("text")))
    texts = listed.join(chosen, F.col("id").eqNullSafe(F.col("one")) & (F.col("key") == F.col("of")))
    return materialize(texts.select("shingles", "text").dropDuplicates(["shingles"]), "texts")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    hubs = texts.select(F.col("shingles").alias("hub"), F.col("text").alias("hub_text"))
    return pairs.join(hubs, "hub").join(texts, "shingles").select("hub", "shingles", "hub_text", "text")


def compare(pairs: DataFrame, sets: DataFrame, rows: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The edges (a, b): those of the pairs (hub, shingles) whose sets reach the similarity."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in paired_sets(batch, words):
                together = np.sort(np.concatenate([keys for keys, _ in sets]))
                common = together[1:][together[1:] == together[:-1]]
                common = np.bincount((common >> U(HASH_BITS)).astype(np.int64), minlength=last - first)
                union = sets[0][1] + sets[1][1] - common
                similar = common * similarity.denominator >= union * similarity.numerator
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(first, last - first).filter(pa.array(similar)) for i in (0, 1)], names=["a", "b"])

    texts = texts_of(pairs, sets, rows)
    edges = materialize(with_texts(pairs, texts).mapInArrow(freeing(test), "a bigint, b bigint"), "tested")
    release(texts)
    return edges


def most_apart(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """The most shingles that only one of two similar sets has, given the sum of their sizes."""
    return sizes * (similarity.denominator - similarity.numerator) // (similarity.denominator + similarity.numerator)


def sift_pairs(pairs: DataFrame, sketches: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (hub, shingles) whose sketches allow a link."""
    hubs = sketches.select(F.col("shingles").alias("hub"), F.col("size").alias("hub_size"), F.col("sketch").alias("hub_sketch"))
    rows = pairs.join(hubs, "hub").join(sketches, "shingles").select("hub", "shingles", F.col("hub_size") + F.col("size"), "hub_sketch", "sketch")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.frombuffer(b"".join(batch.column(i).to_pylist()), U).reshape(-1, CELLS // 64) for i in (3, 4)]
            apart = np.bitwise_count(bits[0] ^ bits[1]).sum(1, dtype=np.int64)
            yield batch.select([0, 1]).filter(pa.array(apart <= most_apart(batch.column(2).to_numpy(), similarity)))

    return rows.mapInArrow(freeing(test), "hub bigint, shingles bigint")


def sift(unsettled: DataFrame, sketches: DataFrame, similarity: Fraction, partitions: int) -> DataFrame:
    """(hub, shingles): pairs of sets with a common signature, in different components, whose sketches allow a link.

    ``unsettled`` has (signature, shingles, component, n), n being the rows of
    the signature.  Signatures of many sets are cut into blocks, and each pair
    of blocks is a unit of work of its own, so no task holds a whole one.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("shingles"), F.col("blocks")).cast("int")
    rows = (unsettled.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .join(sketches, "shingles")
            .select("signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles", "component", "size", "sketch"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            ids, component, size = (group.column(i).to_numpy() for i in (3, 4, 5))
            bits = np.frombuffer(b"".join(group.column(6).to_pylist()), U).reshape(len(ids), -1)
            found = []
            for first in range(0, len(ids), 64):
                part = np.s_[first:first + 64]
                apart = np.bitwise_count(bits[part, None] ^ bits[None]).sum(2, dtype=np.int64)
                most = most_apart(size[part, None] + size[None], similarity)
                row, other = np.nonzero((apart <= most) & (ids[part, None] < ids[None]) & (component[part, None] != component[None]))
                found.append((ids[part][row], ids[other]))
            hubs, others = (np.concatenate(side) for side in zip(*found, strict=True))
            if len(hubs):
                yield pa.RecordBatch.from_arrays([pa.array(hubs), pa.array(others)], names=["hub", "shingles"])

    return (rows.repartition(partitions, "signature", "i", "j").sortWithinPartitions("signature", "i", "j")
            .mapInArrow(freeing(find), "hub bigint, shingles bigint").distinct())


def link_sets(shared: DataFrame, sets: DataFrame, rows: DataFrame, words: int, similarity: Fraction, partitions: int) -> DataFrame:
    """(node, component) of the sets that are similar to another one, given the signatures that they share."""
    sketches = (sets.where("n > 0").groupBy("shingles")
                .agg(F.first(F.col("n").cast("long")).alias("size"), F.first("sketch").alias("sketch")))
    weights = shared.groupBy("shingles").agg(F.sum("sets").alias("weight"))
    hubs = (shared.join(weights, "shingles").groupBy("signature")
            .agg(F.max(F.struct("weight", "shingles")).alias("top")).select("signature", F.col("top.shingles").alias("hub")))
    members = materialize(shared.join(hubs, "signature").where("shingles <> hub").select("signature", "hub", "shingles"), "members")
    likely = materialize(sift_pairs(members.select("hub", "shingles").distinct(), sketches, similarity), "likely")
    edges = compare(likely, sets, rows, words, similarity)
    groups = connected_components(edges)
    placed = (members.join(groups.withColumnRenamed("node", "shingles"), "shingles", "left")
              .select("signature", "shingles", F.coalesce("component", "shingles").alias("component")))
    mixed = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low <> high").select("signature", "n"))
    pairs = materialize(sift(placed.join(mixed, "signature"), sketches, similarity, partitions), "likely")
    more = compare(pairs, sets, rows, words, similarity)
    if more.isEmpty():
        return groups
    return connected_components(edges.union(more))


def join_similar(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(8, 10), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``key`` of its text, ``n_shingles``, and ``component_id``.

    Two documents are linked if the Jaccard similarity of their sets of
    distinct ``words``-word shingles reaches ``similarity``; ``component_id``
    is the smallest id that links lead to, the document's own included.  Case
    of A-Z is ignored.  A text with fewer words is one shingle.  Null texts and
    texts without words have no shingles and no links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = materialize(read_sets(rows.select("id", text_key(F.col("text")), "text"), words), "sets")
    shared = materialize(shared_signatures(deal_signatures(rows.select("text"), words, similarity, 4 * partitions), partitions), "shared")
    groups = link_sets(shared, sets, rows, words, similarity, partitions)
    release(shared)
    member = sets.join(groups.withColumnRenamed("node", "shingles"), "shingles", "left").select(
        "id", "key", "n", F.when(F.col("n") > 0, F.coalesce("component", "shingles")).alias("component"))
    smallest = member.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return member.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(8, 10), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of linked ones, with all its columns.

    Documents without words are no copies of each other and stay.  Of equal
    rows with equal ids one stays.
    """
    joined = join_similar(docs, words, similarity, id_col, text_col).withColumnRenamed(id_col, "id")
    joined = materialize(joined.select("id", "key", F.col("id").eqNullSafe(F.col("component_id")).alias("stays")), "joined")
    unsure = joined.groupBy("id").agg(F.count("*").alias("n"), F.bool_and("stays").alias("stay")).where("n > 1 or not stay")
    rows = mark_listed(docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id")), unsure.select("id"))
    listed = rows.where("listed").select("row", F.col("id").alias("row_id"), text_key(F.col("row")[text_col]).alias("row_key"))
    kept = listed.join(joined.where("stays").distinct(), F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")))
    return rows.where("not listed").select("row.*").union(kept.dropDuplicates(["id", "key"]).select("row.*"))
