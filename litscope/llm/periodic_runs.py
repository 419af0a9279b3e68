"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of words with a smallest period q (words q apart are equal),
at least three periods and 24 words long, that no neighbouring word extends.

Search goes by scales: periods from B to 2B - 1 for B = 8 (with all shorter
ones), 16, 32 and so on.  A run of such a period holds a whole block of words
that comes again one period later.  All blocks are looked for in the windows
behind them at once: words become numbers, and the sum of squared differences
between block and window is zero where the block occurs.  The sums come from a
convolution by a number-theoretic transform, so they are exact.  Its length is
128 at most, which makes it one product of matrices; no intermediate sum reaches
2**53.  The distance from a block to its occurrence is a candidate for a
period, and comparing the words themselves on both sides gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litscope.llm.blocks import slices
from litscope.llm.shingles import mix, powers
from litscope.session import ship_package

SHORTEST, PERIODS = 24, 3
#: 7 * 2**20 + 1, whose multiplicative group 3 generates.
PRIME = 7340033
BLOCKS = (8, 16, 32, 64)
SLICE = 1 << 22
ROWS = 1 << 9
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
ADDED = ("runs", "strongest", "collapsed")
RESULT = pa.struct([("runs", pa.list_(RUN)), ("strongest", RUN), ("collapsed", pa.string())])


def residue(x: np.ndarray) -> np.ndarray:
    """Whole numbers modulo PRIME, between -PRIME / 2 and PRIME / 2."""
    whole = x * (1 / PRIME)
    np.rint(whole, out=whole)
    whole *= -PRIME
    whole += x
    return whole


@lru_cache(maxsize=len(BLOCKS))
def transform(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrix from a block to its transform of twice its length, matrix back to the first half, and alternating signs."""
    size = 2 * block
    root = pow(3, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, i, PRIME) for i in range(size)], float)
    exponents = np.outer(np.arange(size), np.arange(size)) % size
    back = powers[-exponents % size] * pow(size, -1, PRIME)
    return residue(powers[exponents[:block]]), residue(back[:, :block]), np.where(np.arange(size) % 2, -1.0, 1.0)


def occurrences(values: np.ndarray, room: np.ndarray, block: int, runs: dict[tuple[int, int], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(starts, distances) of blocks that occur again, one scale after the other.

    ``room`` is the number of words from each block's start to the end of its
    text.  The longest block length serves all longer periods as well: a run of
    a period from B on holds a block that starts at a multiple of B.  ``runs``
    holds those found so far, which are not reported again at multiples of their
    periods.
    """
    forward, back, signs = transform(block)
    count = len(room)
    padded = np.zeros((count + 2) * block)
    padded[:len(values)] = values
    spectra = residue(padded.reshape(-1, block) @ forward)
    mirrored = spectra[:, -np.arange(2 * block) % (2 * block)]
    squares = np.concatenate([[0.0], np.cumsum(residue(padded * padded))])
    lengths = residue(squares[block:-1] - squares[:-block - 1]).reshape(-1, block)
    step = 1
    while True:
        ahead = np.arange(0 if block == BLOCKS[0] else step, 2 * step)
        hosts = np.arange(0, count, step)
        hosts = hosts[room[hosts] >= (step + 1) * block]
        if not len(hosts):
            return
        known, found = reaching(runs), []
        for first in range(0, len(hosts) * len(ahead), ROWS):
            pair = np.arange(first, min(first + ROWS, len(hosts) * len(ahead)))
            rows = hosts[pair // len(ahead)]
            at = rows + ahead[pair % len(ahead)]
            rows, at = rows[at < count], at[at < count]
            window = spectra[at + 1] * signs
            window += spectra[at]
            window *= mirrored[rows]
            shared = residue(window) @ back
            shared *= -2
            shared += lengths[at]
            shared += lengths[rows, :1]
            row, offset = np.nonzero(residue(shared) == 0)
            if len(row):
                start, distance = rows[row] * block, (at - rows)[row] * block + offset
                new = (distance > 0) & ~repeated(start, distance, block, known)
                found.append((start[new], distance[new]))
        if found:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
        if block < BLOCKS[-1]:
            return
        step *= 2


def repeated(starts: np.ndarray, distances: np.ndarray, block: int, known: np.ndarray) -> np.ndarray:
    """Whether block and occurrence lie in one known run, a multiple of its period apart."""
    if not known.size:
        return np.zeros(len(starts), bool)
    begins, ends, periods = known
    place = np.searchsorted(begins, starts, side="right") - 1
    return (place >= 0) & (starts + distances + block <= ends[place]) & (distances % periods[place] == 0)


def twice(totals: np.ndarray, starts: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Whether the words from each start up to one distance later come again right behind.

    ``totals`` are running sums of the words' hashes times powers of a base.  The
    first block of a run always passes, so others can go without loss.
    """
    whole = np.flatnonzero(starts + 2 * distances < len(totals))
    start, distance = starts[whole], distances[whole]
    up, _ = powers(1 << max(20, len(totals).bit_length()))
    middle = totals[start + distance]
    passed = np.zeros(len(starts), bool)
    passed[whole] = (middle - totals[start]) * up[distance] == totals[start + 2 * distance] - middle
    return passed


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal leading items."""
    most, done, step = min(len(left), len(right)), 0, 32
    while done < most:
        stop = min(done + step, most)
        differ = left[done:stop] != right[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, step = stop, 4 * step
    return most


def reaching(runs: dict[tuple[int, int], int]) -> np.ndarray:
    """(starts, ends, periods) in order of start, each with the run that reaches farthest among those begun."""
    if not runs:
        return np.zeros((3, 0), np.int64)
    table = np.array([(start, start + length, period) for (start, length), period in sorted(runs.items())])
    farthest = np.maximum.accumulate(table[:, 1])
    holder = np.maximum.accumulate(np.where(table[:, 1] == farthest, np.arange(len(table)), 0))
    return np.stack([table[:, 0], table[holder, 1], table[holder, 2]])


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs, by start and period.

    ``words`` holds the numbers of the words of texts that have ``counts`` words
    each; no two texts share a number.
    """
    values = np.random.default_rng(1).integers(1, PRIME, int(words.max(initial=0)) + 1).astype(float)
    runs: dict[tuple[int, int], int] = {}
    for block in BLOCKS:
        long = counts >= max(SHORTEST, PERIODS * block)
        if not long.any():
            break
        inside = np.repeat(long, counts)
        places, ends = np.flatnonzero(inside), np.cumsum(counts[long])
        part = words[places]
        begins = np.arange(0, len(part), block)
        room = ends[np.searchsorted(ends, begins, side="right")] - begins
        found = {(int(np.searchsorted(places, start)), length): period for (start, length), period in runs.items() if inside[start]}
        up, _ = powers(1 << max(20, (len(part) + 1).bit_length()))
        totals = np.append(np.uint64(0), np.cumsum(mix(part.astype(np.uint64)) * up[:len(part)]))
        for starts, distances in occurrences(residue(values[part]), room, block, found):
            likely = twice(totals, starts, distances)
            starts, distances = starts[likely], distances[likely]
            order = np.lexsort((starts, distances))
            reach: dict[int, int] = {}
            for start, period in zip(starts[order].tolist(), distances[order].tolist(), strict=True):
                if start < reach.get(period, 0):
                    continue
                ahead = agreement(part[start:], part[start + period:])
                behind = agreement(part[:start][::-1], part[period:start + period][::-1])
                reach[period] = start + ahead
                length = behind + ahead + period
                if ahead and length >= max(SHORTEST, PERIODS * period):
                    found[start - behind, length] = min(period, found.get((start - behind, length), period))
        runs |= {(int(places[start]), length): period for (start, length), period in found.items()}
    table = np.array([(start, length, period) for (start, length), period in runs.items()], np.int64).reshape(-1, 3)
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def outranks(a: tuple[int, int, int], b: tuple[int, int, int]) -> bool:
    """Whether run ``a`` has more periods than ``b``."""
    return a[1] * b[2] > b[1] * a[2]


def collapse(texts: list[bytes]) -> list[dict]:
    """Runs, strongest run and collapsed text of each text."""
    split = [text.split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    numbers, used = [], 0
    for words in split:
        own = {word: i for i, word in enumerate(dict.fromkeys(words), used)}
        numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        used += len(own)
    runs = find_runs(np.concatenate(numbers) if numbers else np.zeros(0, np.int64), counts)
    first = np.cumsum(counts) - counts
    edges = np.searchsorted(runs[:, 0], np.append(first, counts.sum()))
    out = []
    for i, words in enumerate(split):
        own = [(start - int(first[i]), length, period) for start, length, period in runs[edges[i]:edges[i + 1]].tolist()]
        strongest = None
        stays = np.ones(len(words), bool) if own else None
        for run in own:
            stays[run[0] + run[2]:run[0] + run[1]] = False
            if strongest is None or outranks(run, strongest):
                strongest = run
        left = [words[at] for at in np.flatnonzero(stays).tolist()] if own else words
        named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in own]
        out.append({"runs": named, "strongest": named[own.index(strongest)] if own else None, "collapsed": b" ".join(left).decode()})
    return out


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with their periodic runs and the text that is left when each run keeps one period.

    Adds ``runs`` (start, length and period of each run in words, by start, then
    period), ``strongest`` (the run with most periods; ties: smallest start, then
    period; null without runs) and ``collapsed`` (the words that stay, joined by
    one space).  Columns of these names are replaced.  Words are runs of
    characters without ASCII white space.  Each row is judged by itself, so
    repeated rows give equal results; null, empty and blank texts have no runs
    and an empty collapsed text, and an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[F.col(f"`{name}`") for name in docs.columns if name.lower() not in ADDED])
    place = kept.columns.index(text)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            sizes = np.array([t.as_buffer().size if t.is_valid else 0 for t in texts], np.int64)
            for first, last in slices(sizes, SLICE):
                found = pa.array(collapse([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts[first:last]]), RESULT)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, *found.flatten()], [*batch.schema.names, *ADDED])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    schema = StructType([*kept.schema, *StructType.fromDDL(f"runs array<{run}>, strongest {run}, collapsed string")])
    return kept.mapInArrow(apply, schema)
