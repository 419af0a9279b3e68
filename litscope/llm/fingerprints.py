"""Homomorphic fingerprints: sums of wide vectors hashed from a text's passages.

The fingerprint of a text is the sum of one vector for each of its passages, so
it does not depend on their order, and adding or deleting a passage is one
addition or subtraction.  A vector has two parts: four 64-bit numbers, summed
modulo 2**64, which tell different texts apart, and 256 signs, summed modulo
2**16, whose products estimate how much two texts share.

A passage ends with a line, with a sentence, or at a space that the characters
before it select; an edit therefore changes only the passages that it touches.
"""

from __future__ import annotations

import base64
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from litscope.llm.blocks import slices, utf8
from litscope.session import ship_package

SIGNS, LANES = 256, 4
SLICE = 1 << 20


def passage_ends(raw: np.ndarray) -> np.ndarray:
    """True at the last byte of each passage."""
    before = np.concatenate([np.zeros(4, np.uint8), raw])
    last = before[3:-1]
    mixed = last.astype(np.uint32)
    for back in (2, 1, 0):
        mixed = mixed * np.uint32(0x01000193) ^ before[back:len(raw) + back]
    mixed *= np.uint32(0x9E3779B1)
    sentence = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    return (raw == ord("\n")) | ((raw == ord(" ")) & (sentence | (mixed >> np.uint32(29) == 0)))


def sums(passages: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs and lanes of texts that have ``counts`` passages each."""
    signs, lanes = np.zeros((len(counts), SIGNS), np.uint16), np.zeros((len(counts), LANES), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return signs, lanes
    digests = np.frombuffer(b"".join([blake2b(p, digest_size=64).digest() for p in passages]), np.uint8).reshape(-1, 64)
    starts = (np.cumsum(counts) - counts)[full]
    ones = np.add.reduceat(np.unpackbits(digests[:, :32], axis=1), starts, axis=0, dtype=np.uint16)
    signs[full] = 2 * ones - counts[full, None].astype(np.uint16)
    lanes[full] = np.add.reduceat(np.ascontiguousarray(digests[:, 32:]).view(np.uint64), starts, axis=0)
    return signs, lanes


def fingerprint_texts(column: pa.Array) -> list[str]:
    """Fingerprints of a column of texts, base64; null counts as empty."""
    raw, offsets = utf8(column)
    out: list[str] = []
    for first, last in slices(np.diff(offsets), SLICE):
        part = raw[offsets[first]:offsets[last]]
        at = offsets[first:last + 1] - offsets[first]
        ends = passage_ends(part)
        filled = at[1:][np.diff(at) > 0]
        ends[filled - 1] = True
        cuts = np.flatnonzero(ends) + 1
        counts = np.diff(np.searchsorted(cuts, at, side="right"))
        data, edges = part.tobytes(), [0, *cuts.tolist()]
        signs, lanes = sums([data[a:b] for a, b in zip(edges, edges[1:], strict=False)], counts)
        rows = np.concatenate([signs.view(np.uint8), lanes.view(np.uint8)], axis=1)
        out += [base64.b64encode(row.tobytes()).decode() for row in rows]
    return out


def split_rows(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(map(base64.b64decode, column)), np.uint8).reshape(len(column), 2 * SIGNS + 8 * LANES)
    return np.ascontiguousarray(raw[:, :2 * SIGNS]).view(np.uint16), np.ascontiguousarray(raw[:, 2 * SIGNS:]).view(np.uint64)


def fingerprint(spark: SparkSession, text: Column) -> Column:
    """Fingerprint of a text column."""
    ship_package(spark)

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(pa.array(texts, pa.string(), from_pandas=True)))

    return apply(text)


def compare(a: pd.Series, b: pd.Series) -> np.ndarray:
    """``likeness`` of two columns of fingerprints."""
    known = (a.notna() & b.notna()).to_numpy()
    out = np.zeros(len(a))
    if known.any():
        x, y = (split_rows(s[known])[0].view(np.int16).astype(np.float32) for s in (a, b))
        norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
        score = np.clip((x * y).sum(1) / np.maximum(norm, 1e-9), 0, 1)
        out[known] = np.where(a[known].to_numpy() == b[known].to_numpy(), 1.0, score)
    return out


def likeness(spark: SparkSession, left: Column, right: Column) -> Column:
    """Estimated share of passages that two fingerprints have in common, 0 to 1.

    Equal fingerprints give exactly 1, and so do two empty texts; a null
    fingerprint gives 0.
    """
    ship_package(spark)

    @F.pandas_udf("double")
    def apply(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(compare(a, b))

    return apply(left, right)


def changed(fingerprint_: str, added: list[str] = (), deleted: list[str] = ()) -> str:
    """The fingerprint after whole passages were added or deleted, without reading the rest of the text."""
    signs, lanes = split_rows(pd.Series([fingerprint_]))
    for passages, sign in ((added, 1), (deleted, -1)):
        more = sums([p.encode() for p in passages], np.array([len(passages)]))
        signs, lanes = (signs + more[0], lanes + more[1]) if sign > 0 else (signs - more[0], lanes - more[1])
    return base64.b64encode(signs.tobytes() + lanes.tobytes()).decode()
