"""SentencePiece encoding and decoding: best segmentation of each word into vocabulary pieces.

The pieces lie in a double-array trie.  For each word, Viterbi search keeps the
best-scoring way to reach every character; a character that no piece covers
becomes its bytes.  Words are searched side by side, each distinct word of a
batch once.

A vocabulary made by merging has merge ranks instead of log probabilities; its
pieces are scored by Zipf's law over those ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.blocks import gather, lists, slices, text_list
from litscope.session import ship_package

MARK, SPACE = "▁", 32
UNIGRAM = 1
UNKNOWN_PENALTY = 10.0
SLICE = 1 << 21


@dataclass
class Trie:
    """``base[s] + byte`` is the child of state ``s`` if its ``parent`` is ``s``; ``piece`` is what ends there, or -1."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


def build_trie(pieces: list[tuple[bytes, int]]) -> Trie:
    """The trie of (bytes, id); each state's children get the first free places that fit them all."""
    size = 1 << 12
    base, parent, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    parent[0] = -2
    pieces = sorted(pieces)
    todo, lowest = [(0, 0, len(pieces), 0)], 1
    while todo:
        state, first, last, depth = todo.pop()
        children: list[list[int]] = []
        for i in range(first, last):
            word = pieces[i][0]
            if len(word) == depth:
                piece[state] = pieces[i][1]
            elif children and children[-1][0] == word[depth]:
                children[-1][2] = i + 1
            else:
                children.append([word[depth], i, i + 1])
        if not children:
            continue
        symbols = np.array([c[0] for c in children])
        while True:
            if lowest + 4096 + 256 > size:
                base, parent, piece = (np.concatenate([a, np.full(size, fill, np.int32)]) for a, fill in ((base, 0), (parent, -1), (piece, -1)))
                size *= 2
            free = np.flatnonzero(parent[lowest:lowest + 4096] == -1) + lowest - symbols[0]
            free = free[free >= 0]
            fits = (parent[free[:, None] + symbols] == -1).all(1) if len(free) else free.astype(bool)
            if fits.any():
                break
            lowest += 2048
        base[state] = start = free[fits.argmax()]
        parent[start + symbols] = state
        while parent[lowest] != -1:
            lowest += 1
        todo += [(int(start + symbol), a, b, depth + 1) for symbol, a, b in children]
    end = int(np.flatnonzero(parent != -1).max()) + 257
    pad = max(0, end - size)
    return Trie(*(np.concatenate([a, np.full(pad, fill, np.int32)])[:end] for a, fill in ((base, 0), (parent, -1), (piece, -1))))


@dataclass
class Vocabulary:
    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]
    prefix: bool

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Reads a SentencePiece model with byte fallback that leaves its text as it is."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model rewrites its text before encoding, so decoding could not restore it")
        kind = schema.ModelProto.SentencePiece
        ranks = np.arange(len(proto.pieces)) + 2.7
        scores = (np.array([p.score for p in proto.pieces]) if proto.trainer_spec.model_type == UNIGRAM
                  else -np.log(ranks) - np.log((1 / ranks).sum()))
        byte_ids, surfaces, words = np.full(256, -1, np.int32), [], []
        for i, p in enumerate(proto.pieces):
            surface = b""
            if p.type == kind.BYTE:
                surface = bytes([int(p.piece[3:5], 16)])
                byte_ids[surface[0]] = i
            elif p.type in (kind.NORMAL, kind.USER_DEFINED):
                surface = p.piece.replace(MARK, " ").encode()
                words.append((surface, i))
            surfaces.append(surface)
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte fallback")
        return cls(build_trie(words), scores, byte_ids, surfaces, proto.normalizer_spec.add_dummy_prefix)

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell; white-space marks are spaces, and the added leading one goes."""
        text = b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def segment(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best pieces of each row of ``words`` (bytes, padded): ids where a piece starts, else -1."""
        count, width = words.shape
        trie, worst = self.trie, self.scores.min() - UNKNOWN_PENALTY
        best = np.full((width + 1, count), -np.inf)
        back, ids = np.zeros((width + 1, count), np.int32), np.full((width + 1, count), -1, np.int32)
        best[0] = 0
        follows = np.zeros((count, width + 1), bool)
        follows[:, :width] = (words & 0xC0) == 0x80
        for start in range(width):
            active = np.flatnonzero(~follows[:, start] & (best[start] > -np.inf) & (lengths > start))
            if not len(active):
                continue
            alone, char_end = np.zeros(count, bool), np.zeros(count, np.int64)
            more_bytes = np.pad(follows[active, start + 1:start + 4], ((0, 0), (0, 1)))
            char_end[active] = start + 1 + np.cumprod(more_bytes, axis=1).sum(1)
            rows, states = active, np.zeros(len(active), np.int32)
            for at in range(start, width):
                after = trie.base[states] + words[rows, at]
                ok = (trie.parent[after] == states) & (lengths[rows] > at)
                rows, states = rows[ok], after[ok]
                if not len(rows):
                    break
                found = trie.piece[states]
                ends = found >= 0
                hit, found = rows[ends], found[ends]
                score = best[start, hit] + self.scores[found]
                better = score > best[at + 1, hit]
                hit_better = hit[better]
                best[at + 1, hit_better], back[at + 1, hit_better], ids[at + 1, hit_better] = score[better], start, found[better]
                alone[hit[char_end[hit] == at + 1]] = True
            rows = active[~alone[active]]
            if len(rows):
                ends, score = char_end[rows], best[start, rows] + worst
                better = score > best[ends, rows]
                rows, ends = rows[better], ends[better]
                best[ends, rows], back[ends, rows], ids[ends, rows] = score[better], start, -1
        out = np.full((count, width), -1, np.int32)
        rows, at = np.arange(count), lengths.copy()
        while len(rows):
            starts, found = back[at, rows], ids[at, rows]
            out[rows, starts] = found
            lost = np.flatnonzero(found < 0)
            spread = gather(starts[lost], (at - starts)[lost])
            owner = np.repeat(rows[lost], (at - starts)[lost])
            out[owner, spread] = self.byte_ids[words[owner, spread]]
            on = starts > 0
            rows, at = rows[on], starts[on]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each)."""
        lead = " " if self.prefix else ""
        parts = [(lead + text.replace(MARK, " ")).encode() if text else b"" for text in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        raw = np.frombuffer(b"".join(parts) + bytes(8), np.uint8)
        total = int(sizes.sum())
        if not total:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = raw[:total] == SPACE
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(start)
        lengths = np.diff(starts, append=total)
        widths = np.where(lengths <= 24, lengths, 0)
        long = np.flatnonzero(widths == 0)
        step = 1 << (np.log2(lengths[long]).astype(np.int64) - 2)
        widths[long] = -(-lengths[long] // step) * step
        made, offset = [], 0
        word_start, word_count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            index = np.minimum(starts[members, None] + np.arange(-(-width // 8) * 8), total)
            rows = raw[index]
            rows[np.arange(rows.shape[1]) >= lengths[members, None]] = 0
            _, first, which = np.unique(rows.view(f"V{rows.shape[1]}").ravel() if rows.shape[1] > 8 else rows.view(np.uint64).ravel(), return_index=True, return_inverse=True)
            pieces = self.segment(rows[first, :width], lengths[members][first])
            counts = (pieces >= 0).sum(1)
            word_count[members] = counts[which]
            word_start[members] = (offset + np.cumsum(counts) - counts)[which]
            made.append(pieces[pieces >= 0])
            offset += int(counts.sum())
        ids = np.concatenate(made)[gather(word_start, word_count)]
        edges = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
        before = np.concatenate([[0], np.cumsum(word_count)])
        return ids, np.diff(before[edges])


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``ids`` of its pieces, and whether decoding them gives the text back.

    A null or empty text has no pieces.  A text that itself holds the
    white-space mark U+2581 decodes to a space there.  ``model`` is a
    SentencePiece model file, read here and sent along with the tasks.
    """
    with open(model, "rb") as file:
        vocabulary = Vocabulary.load(file.read())
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_list(batch.column(1))
            for first, last in slices(np.array([len(t) for t in texts]), SLICE):
                part = texts[first:last]
                ids, counts = shared.value.encode(part)
                edges, flat = np.cumsum(counts), ids.tolist()
                same = [shared.value.decode(flat[b - n:b]) == t for t, n, b in zip(part, counts.tolist(), edges.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), lists(pa.array(ids.astype(np.int32)), counts), pa.array(same)],
                    names=["id", "ids", "round_trip"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id bigint, ids array<int>, round_trip boolean").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """id and text of each row of piece ids; null ids give an empty text."""
    with open(model, "rb") as file:
        vocabulary = Vocabulary.load(file.read())
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(decode, "id bigint, text string").withColumnRenamed("id", id_col))
