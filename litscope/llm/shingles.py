"""Sets of word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

HASH_BITS = 52
MOST_TEXTS = 1 << (64 - HASH_BITS)
BASE = 0x9E3779B97F4A7C15
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte, the same for both cases of A-Z, and whether it is white space."""
    lowered = np.arange(256, dtype=U)
    lowered[65:91] += U(32)
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return mix(lowered + U(1)), space


@lru_cache(maxsize=2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` to the powers 0, 1, 2 and so on, and their inverses, modulo 2**64."""
    up, down = np.full(length, BASE, U), np.full(length, pow(BASE, -1, 1 << 64), U)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, number of words of each text); words are runs without white space."""
    values, space = tables()
    inside = ~space[raw]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    bounds = offsets[1:-1]
    bounds = bounds[bounds < len(raw)]
    start[bounds] = inside[bounds]
    starts = np.flatnonzero(start)
    stop = np.append(~inside, True)
    stop[bounds] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    up, down = powers(1 << max(20, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, U)
    np.cumsum(values[raw] * up[:len(raw)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(``text << HASH_BITS | hash`` of the distinct shingles, sorted; number of them of each text).

    A text with fewer words is one shingle; one without words has none.  There
    may be ``MOST_TEXTS`` texts at most.
    """
    hashes, counts = word_hashes(raw, offsets)
    owners = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    nth = np.arange(len(hashes)) - first[owners]
    room = counts[owners] - nth
    padded = np.concatenate([hashes, np.zeros(words, U)])
    total = np.zeros(len(hashes), U)
    for i in range(words):
        total = np.where(i < room, mix(total + padded[i:len(hashes) + i] + U(i)), total)
    whole = (room >= words) | (nth == 0)
    keys = owners[whole].astype(U) << U(HASH_BITS) | total[whole] >> U(64 - HASH_BITS)
    keys.sort()
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys, np.bincount((keys >> U(HASH_BITS)).astype(np.int64), minlength=len(counts))
