"""Languages of a text, span by span.

Every word gets a score for each language from its letter triples.  The word's
script narrows the languages that it can belong to.  Viterbi search then labels
the words of a text, paying a penalty for every switch of language, and words
in a row with one label make a span.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.llm.blocks import lists, slices, text_list
from litscope.session import ship_package

FEATURES = 1 << 16
SLICE = 1 << 23
UNKNOWN = "und"
#: First code point of each script's ranges; 0 holds the letters of all others.
SCRIPT_RANGES = (
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7), (0x0980, 8),
    (0x0A00, 0), (0x0B80, 9), (0x0C00, 0), (0x0E00, 10), (0x0E80, 0), (0x10A0, 11), (0x1100, 12), (0x1200, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 13), (0x3100, 0), (0x3400, 14), (0xA000, 0), (0xAC00, 12),
    (0xD7B0, 0), (0xF900, 14), (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFF21, 1), (0xFF66, 13), (0xFFA0, 12),
    (0xFFE0, 0), (0x20000, 14), (0x30000, 0),
)
SCRIPTS = 15


def letters() -> np.ndarray:
    """True for the code points that are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """Words (runs of letters) of several texts: where they lie, whose they are, their letter triples and script."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    triples: np.ndarray
    triple_starts: np.ndarray
    scripts: np.ndarray


def find_words(texts: list[str], letter: np.ndarray) -> Words:
    """Offsets are code points from the start of each word's own text."""
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    is_letter = letter[points]
    change = np.diff(is_letter, prepend=False)
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    lowered = np.where((points >= 65) & (points <= 90), points + 32, points)
    symbols = np.where(is_letter, lowered, 0).astype(np.uint32)
    before, after = np.roll(symbols, 1), np.roll(symbols, -1)
    mixed = (before * np.uint32(0x9E3779B1)) ^ (symbols * np.uint32(0x85EBCA6B)) ^ (after * np.uint32(0xC2B2AE35))
    triples = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16))[is_letter].astype(np.int32)
    owner_ends = np.cumsum(sizes)
    owners = np.searchsorted(owner_ends, starts, side="right")
    base = (owner_ends - sizes)[owners] if len(starts) else starts
    first, script = np.array(SCRIPT_RANGES).T
    scripts = script[np.searchsorted(first, points[starts], side="right") - 1]
    lengths = ends - starts
    return Words(starts - base, ends - base, owners, triples, np.cumsum(lengths) - lengths, scripts)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray
    """Log probability of each letter triple, by language."""
    scripts: np.ndarray
    """Whether a language is written in a script."""
    penalty: float = 12.0

    def label(self, words: Words, texts: int) -> np.ndarray:
        """Best language of each word, as an index."""
        total = len(words.starts)
        scores = np.zeros((total, len(self.languages)), np.float32)
        for first, last in slices(words.ends - words.starts, 1 << 20):
            a = words.triple_starts[first]
            b = words.triple_starts[last] if last < total else len(words.triples)
            scores[first:last] = np.add.reduceat(self.scores[words.triples[a:b]], words.triple_starts[first:last] - a, axis=0)
        possible = self.scripts[:, words.scripts].T
        scores[~possible & possible.any(1, keepdims=True)] -= 1e4
        counts = np.bincount(words.owners, minlength=texts)
        order = np.argsort(-counts, kind="stable")
        starts, counts = (np.cumsum(counts) - counts)[order], counts[order]
        active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if texts else 1), side="right")
        stay, leader = np.zeros(scores.shape, bool), np.zeros(total, np.int16)
        value = np.zeros((texts, len(self.languages)), np.float32)
        for step, n in enumerate(active.tolist()):
            at, now = starts[:n] + step, value[:n]
            best = now.argmax(1)
            switched = now[np.arange(n), best][:, None] - np.float32(self.penalty)
            stay[at], leader[at] = now >= switched, best
            np.maximum(now, switched, out=now)
            now += scores[at]
            now -= now.max(1, keepdims=True)
        label, current = np.zeros(total, np.int16), value.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            at, now = starts[:active[step]] + step, current[:active[step]]
            label[at] = now
            current[:active[step]] = np.where(stay[at, now], now, leader[at])
        return label


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1_000,
          penalty: float = 12.0) -> LanguageModel:
    """Learns triple frequencies and scripts from at most ``texts_per_language`` whole texts of each language.

    The texts are those with the lowest hashes, so equal tables give equal
    models.  Rows without text or language are left out.
    """
    ship_package(labelled.sparkSession)
    by_hash = Window.partitionBy("lang").orderBy("hash", "text")
    sample = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
              .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= texts_per_language).select("lang", "text"))

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        letter, triples, scripts = letters(), np.zeros(FEATURES, np.int64), np.zeros(SCRIPTS, np.int64)
        texts = rows["text"].tolist()
        for first, last in slices(np.array([len(t) for t in texts]), SLICE // 8):
            words = find_words(texts[first:last], letter)
            triples += np.bincount(words.triples, minlength=FEATURES)
            scripts += np.bincount(words.scripts, minlength=SCRIPTS)
        return pd.DataFrame({"lang": [key[0]], "triples": [triples.tobytes()], "scripts": [scripts.tobytes()]})

    learned = sorted(sample.groupBy("lang").applyInPandas(count, "lang string, triples binary, scripts binary").collect())
    if not learned:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, SCRIPTS), bool), penalty)
    triples = np.array([np.frombuffer(row["triples"], np.int64) for row in learned]) + 0.05
    scripts = np.array([np.frombuffer(row["scripts"], np.int64) for row in learned])
    return LanguageModel([row["lang"] for row in learned], np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32),
                         scripts > 0.02 * scripts.sum(1, keepdims=True), penalty)


SPANS_SCHEMA = "id bigint, lang string, score double, spans array<struct<start:int,end:int,lang:string>>"


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, main language, its share of the letters, and the spans with their languages.

    A null text, or one without a letter, has language ``und``, score 0 and no
    spans; with an untrained model every text has.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(texts: list[str], letter: np.ndarray) -> list[pa.Array]:
        known = shared.value
        words = find_words(texts, letter)
        n, many = len(texts), max(1, len(known.languages))
        if not known.languages or not len(words.starts):
            return [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), lists(pa.array([], span_type), np.zeros(n, np.int64))]
        labels = known.label(words, n)
        names = np.array(known.languages, object)
        chars = np.bincount(words.owners * many + labels, words.ends - words.starts, n * many).reshape(n, many)
        total, best = chars.sum(1), chars.argmax(1)
        first = np.ones(len(labels), bool)
        first[1:] = (labels[1:] != labels[:-1]) | (words.owners[1:] != words.owners[:-1])
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(labels)) - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(words.starts[at].astype(np.int32)), pa.array(words.ends[last].astype(np.int32)), pa.array(names[labels[at]], pa.string())],
            fields=list(span_type))
        return [pa.array(np.where(total > 0, names[best], UNKNOWN), pa.string()), pa.array(chars.max(1) / np.maximum(total, 1)),
                lists(spans, np.bincount(words.owners[at], minlength=n))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = letters()
        for batch in batches:
            texts = text_list(batch.column(1))
            for first, last in slices(np.array([len(t) for t in texts]), SLICE):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *label(texts[first:last], letter)],
                                                 names=["id", "lang", "score", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(apply, SPANS_SCHEMA).withColumnRenamed("id", id_col))
