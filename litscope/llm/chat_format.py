"""Chat conversations as training tokens with a loss mask.

Every text is encoded on its own and reserved ids are put around it, so no text
can produce a control token.  Strings in a text that look like a control string
get a backslash, which reading back removes again.

    user       [INST] text [/INST]
    system     [SYS] text [/SYS]
    assistant  text </s>                       (the text is under the loss mask)
    other      [ROLE] role [/ROLE] text </s>

``<s>`` opens a conversation.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.blocks import lists, text_list
from litscope.session import ship_package

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]")
BEGIN, END, USER, USER_END, SYSTEM, SYSTEM_END, ROLE, ROLE_END = range(len(CONTROLS))
NAMES = r"/?(?:s>|INST\]|SYS\]|ROLE\])"
PLAIN, ESCAPED = re.compile(rf"([<\[]\\*)({NAMES})"), re.compile(rf"([<\[]\\*)\\({NAMES})")


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class Codec:
    """A byte-pair vocabulary with the control tokens behind its last id."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first_control = max(merges.values()) + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def decode(self, ids: list[int]) -> str:
        """The text as it was formatted, escapes included."""
        return self.encoding.decode_bytes(ids).decode("utf-8")

    def turn(self, role: str, text: str, first: bool) -> tuple[list[int], int, int]:
        """Ids of a turn, and where its loss begins and ends."""
        control = self.first_control
        ids = [control + BEGIN] if first else []
        if role == "user":
            ids += [control + USER, *self.encode(text), control + USER_END]
        elif role == "system":
            ids += [control + SYSTEM, *self.encode(text), control + SYSTEM_END]
        elif role == "assistant":
            body = self.encode(text)
            return [*ids, *body, control + END], len(ids), len(ids) + len(body)
        else:
            ids += [control + ROLE, *self.encode(role), control + ROLE_END, *self.encode(text), control + END]
        return ids, 0, 0

    def read_turn(self, ids: np.ndarray) -> tuple[str, str, int]:
        """Role and text of a turn, and the characters of its formatted form."""
        at = np.flatnonzero(ids >= self.first_control)
        marks = [int(ids[i]) - self.first_control for i in at]
        edges = [-1, *at.tolist(), len(ids)]
        texts = [self.decode(ids[a + 1:b].tolist()) for a, b in zip(edges, edges[1:], strict=False)]
        chars = sum(map(len, texts)) + sum(len(CONTROLS[m]) for m in marks)
        if ROLE in marks:
            role, text = texts[-3], texts[-2]
        else:
            role, text = {USER_END: "user", SYSTEM_END: "system", END: "assistant"}[marks[-1]], texts[-2]
        return unescape(role), unescape(text), chars


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


FORMATTED_SCHEMA = "conv_id bigint, position bigint, token_start bigint, ids array<int>, loss array<boolean>"


def format_turns(turns: DataFrame, vocabulary: str, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: its place in the conversation, its token ids and its loss mask.

    The ids of a conversation's rows, one after the other, are its training
    sequence; ``token_start`` is where a row's ids begin in it.  Turns that tie
    go by role and text.  A null role or text counts as empty, and turns
    without a conversation id form one conversation.  ``vocabulary`` is a file
    of byte-pair ranks, read here and sent along with the tasks.

    A conversation streams through one task, a batch of turns at a time.
    """
    ship_package(turns.sparkSession)
    ranks = turns.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, current, position, start = Codec(ranks.value), object(), 0, 0
        for batch in batches:
            conversations, places, starts, ids, counts, edges = batch.column(0).to_pylist(), [], [], [], [], []
            for conversation, role, text in zip(conversations, text_list(batch.column(2)), text_list(batch.column(3)), strict=True):
                if conversation != current:
                    current, position, start = conversation, 0, 0
                made, on, off = codec.turn(role, text, position == 0)
                places.append(position)
                starts.append(start)
                edges += [(len(ids) + on, 1), (len(ids) + off, -1)]
                ids += made
                counts.append(len(made))
                position, start = position + 1, start + len(made)
            change = np.zeros(len(ids) + 1, np.int32)
            at, step = np.array(edges, np.int64).reshape(-1, 2).T
            np.add.at(change, at, step)
            mask = np.cumsum(change[:-1]) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(conversations, pa.int64()), pa.array(places, pa.int64()), pa.array(starts, pa.int64()),
                 lists(pa.array(ids, pa.int32()), np.array(counts)), lists(pa.array(mask), np.array(counts))],
                names=["conv_id", "position", "token_start", "ids", "loss"])

    columns = [F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")]
    return (turns.select(*columns).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
            .mapInArrow(encode, FORMATTED_SCHEMA))


DIGEST_SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint")


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of each conversation, taken from the tokens and masks that ``format_turns`` returned."""
    ranks = formatted.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, open_row, done = Codec(ranks.value), None, []

        def close() -> None:
            if open_row:
                conversation, turns, whole, chars, loss, formatted_chars = open_row
                done.append((conversation, turns, whole.hexdigest(), chars, loss.hexdigest(), formatted_chars))

        def rows() -> pa.RecordBatch:
            made = [dict(zip(names, row, strict=True)) for row in done]
            done.clear()
            return pa.RecordBatch.from_pylist(made, schema)

        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        schema = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for i, conversation in enumerate(batch.column(0).to_pylist()):
                if batch.column(1)[i].as_py() == 0:
                    close()
                    open_row = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(3)[i].values.to_numpy()
                role, text, chars = codec.read_turn(ids)
                open_row[1] += 1
                open_row[2].update(f"{role}\n{text}\n".encode())
                learned = ids[batch.column(4)[i].values.to_numpy(zero_copy_only=False)]
                answer = unescape(codec.decode(learned.tolist()))
                open_row[3] += len(answer)
                open_row[4].update(answer.encode())
                open_row[5] += chars
            yield rows()
        close()
        yield rows()

    return formatted.mapInArrow(digest, DIGEST_SCHEMA)
