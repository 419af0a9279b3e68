"""Finding and masking e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual spellings.  A character tagger, trained on texts
in which the patterns have labelled spans, adds spellings that the patterns
miss, such as ``jo at example.org`` or a number without its plus sign.  What
it finds must still be a valid address or number, and pattern spans always stay.
An at sign spelled in brackets, as in ``jo (at) example.org``, leaves no doubt, so
such an address counts whatever the tagger says.

The tagger reads overlapping windows around digits, at signs and at signs spelled
out before a domain, without one of which no such span exists.  Spans of all
windows of a text are reconciled together: the longest first, each where no
earlier one lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.blocks import freeing, lists, text_list
from litscope.llm.tagger import Tagger
from litscope.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]+\Z"), re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
AT, DOT = re.compile(r" ?[(\[]at[)\]] ?| at "), re.compile(r" ?[(\[](?:dot|\.)[)\]] ?| dot ")
IN_BRACKETS = re.compile(r"[(\[]at[)\]]")
SPELLED = re.compile(rf"(?:{AT.pattern})[A-Za-z0-9-]+(?:(?:\.|{DOT.pattern})[A-Za-z0-9-]+)+")

Span = tuple[int, int, int]
"""Kind (index in KINDS), start, end."""

WINDOW, STRIDE, MARGIN = 96, 48, 24
OTHER_LETTER, OTHER, PADDING, SYMBOLS = 128, 129, 130, 131


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether the digits of a match make a valid address or number of its kind."""
    if KINDS[kind] == "ip":
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in parts)
    if KINDS[kind] == "card":
        number = digits(text)
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return KINDS[kind] != "phone" or 9 <= len(digits(text)) <= 15


def find_emails(text: str) -> Iterator[Span]:
    """Matches of local part, at sign and domain, found from the at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(done, at + 1))


def find_by_pattern(text: str) -> list[Span]:
    """Valid pattern matches by kind, then start; matches of one kind never overlap."""
    if not TRIGGER.search(text):
        return []
    spans = list(find_emails(text))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return spans


def is_respelled(kind: int, text: str) -> bool:
    """Whether a tagged span is an address or number in an unusual spelling."""
    if KINDS[kind] == "email":
        plain = DOT.sub(".", AT.sub("@", text))
        return plain.count("@") == 1 and bool(LOCAL.match(plain.split("@")[0]) and DOMAIN.fullmatch(plain.split("@")[1]))
    if KINDS[kind] == "ip":
        plain = DOT.sub(".", text)
        return bool(IP.fullmatch(plain)) and max(map(len, plain.split("."))) < 4 and is_valid(kind, plain)
    groups = re.findall(r"[0-9]+", text)
    if len(groups) < 3 or re.search(r"[^0-9 ().+/-]", text):
        return False
    return is_valid(kind, text) and (KINDS[kind] == "card" or min(map(len, groups[1:])) >= 2)


def symbols_of(text: str) -> np.ndarray:
    """Input symbols: ASCII characters without case, and classes for all others."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lowered = np.where((points >= 65) & (points <= 90), points + 32, points)
    return np.where(points < 128, lowered, np.where(points < 0x2000, OTHER_LETTER, OTHER)).astype(np.int64)


def find_spelled(text: str) -> list[Span]:
    """What may be addresses with the at sign spelled out."""
    spans = []
    for match in SPELLED.finditer(text):
        start = match.start()
        while start > 0 and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < match.start():
            spans.append((0, start, match.end()))
    return spans


def windows_of(text: str, spelled: Sequence[Span], found: Sequence[Span] = ()) -> list[int]:
    """Starts of the windows around all ``spelled`` addresses, and all digits and at signs outside ``found``."""
    covered = np.zeros(len(text) + 1, bool)
    for _, start, end in found:
        covered[start:end] = True
    starts = {m.start() // STRIDE * STRIDE - MARGIN for m in TRIGGER.finditer(text) if not covered[m.start()]}
    starts |= {max(-MARGIN, (start + end - WINDOW) // 2) for _, start, end in spelled}
    return sorted(starts)


def cut(symbols: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([np.full(MARGIN, PADDING), symbols, np.full(WINDOW, PADDING)])
    return padded[np.array(starts)[:, None] + MARGIN + np.arange(WINDOW)]


def respell(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some of its spans in spellings that the patterns miss."""
    out, made, done = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < done:
            continue
        inner, way = text[start:end], random.integers(0, 6)
        if kind == 0 and way < 3:
            inner = inner.replace("@", (" (at) ", " at ", "[at]")[way])
        elif kind == 1 and way < 2:
            inner = inner.replace(".", ("[.]", " dot ")[way])
        elif kind == 2 and way < 3:
            inner = ("/", "  ", ".")[way].join(re.findall(".{1,4}", digits(inner)))
        elif kind == 3 and way < 3:
            inner = (inner.lstrip("+"), "00" + inner.lstrip("+"), inner.lstrip("+").replace(" ", "/"))[way]
        out += [text[done:start], inner]
        at = sum(map(len, out))
        made.append((kind, at - len(inner), at))
        done = end
    return "".join([*out, text[done:]]), made


def training_rows(texts: list[tuple[str, list[Span]]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of labelled texts and their labels: 0 outside, ``1 + 2 * kind`` at a start, one more inside."""
    rows, labels = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for text, spans in texts:
        starts = windows_of(text, find_spelled(text))
        if starts:
            label = np.zeros(len(text), np.int64)
            for kind, start, end in spans:
                label[start], label[start + 1:end] = 1 + 2 * kind, 2 + 2 * kind
            rows.append(cut(symbols_of(text), starts))
            labels.append(cut(label, starts))
            labels[-1][rows[-1] == PADDING] = 0
    return np.concatenate(rows), np.concatenate(labels)


def train_tagger(texts: list[tuple[str, list[Span]]], steps: int = 350) -> Tagger | None:
    """A tagger fitted to labelled spans; none if no text has a digit or an at sign, plain or spelled out."""
    rows, labels = training_rows(texts)
    if not len(rows):
        return None
    allowed = np.ones((1 + 2 * len(KINDS),) * 2, bool)
    for kind in range(len(KINDS)):
        allowed[:, 2 + 2 * kind] = False
        allowed[[1 + 2 * kind, 2 + 2 * kind], 2 + 2 * kind] = True
    tagger = Tagger.new(SYMBOLS, len(allowed), allowed)
    tagger.fit(rows, labels, steps)
    return tagger


def learn_from(docs: DataFrame, text_col: str = "text", texts: int = 2_000, steps: int = 350) -> Tagger | None:
    """A tagger trained on pattern spans of at most ``texts`` texts that have windows, those with the lowest hashes.

    Of each text only the surroundings of its windows leave the executors,
    at most four stretches of 240 characters.
    """
    ship_package(docs.sparkSession)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in text_list(batch.column(0)):
                starts = windows_of(text, find_spelled(text))
                parts += [text[max(0, s - MARGIN):s + 216] for s in starts[::max(1, len(starts) // 4)][:4]]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["part"])

    sample = (docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(f"{TRIGGER.pattern}|{SPELLED.pattern}"))
              .orderBy(F.xxhash64("text"), "text").limit(texts))
    parts = sorted({row["part"] for row in sample.mapInArrow(freeing(surroundings), "part string").collect()})
    random = np.random.default_rng(len(parts))
    labelled = [(part, find_by_pattern(part)) for part in parts]
    return train_tagger(labelled + [respell(part, spans, random) for part, spans in labelled if spans], steps)


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """Per text its spans by kind and start: kind, start, end, and whether a pattern found it."""
    base = [find_by_pattern(text) for text in texts]
    spelled = [[s for s in find_spelled(text) if all(s[2] <= a or s[1] >= b for _, a, b in spans)] for text, spans in zip(texts, base, strict=True)]
    found = [[s for s in spans if IN_BRACKETS.search(text, s[1], s[2])] for text, spans in zip(texts, spelled, strict=True)]
    if tagger is not None:
        owners, starts, rows = [], [], []
        for i, text in enumerate(texts):
            at = windows_of(text, spelled[i], base[i])
            if at:
                rows.append(cut(symbols_of(text), at))
                owners += [i] * len(at)
                starts += at
        if rows:
            stacked = np.concatenate(rows)
            labels = np.concatenate([tagger.decode(stacked[i:i + 512]) for i in range(0, len(stacked), 512)])
            for row in np.flatnonzero(labels.any(1)).tolist():
                line, text = labels[row], texts[owners[row]]
                edges = np.flatnonzero(np.diff(np.where(line > 0, (line - 1) // 2, -1), prepend=-1, append=-1) | np.append(line % 2 == 1, False))
                for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False):
                    if line[a] > 0 and a > 0 and b < WINDOW:
                        kind, start, end = int(line[a] - 1) // 2, starts[row] + a, starts[row] + b
                        if KINDS[kind] == "email":
                            kind, start, end = next((s for s in spelled[owners[row]] if s[1] < end and start < s[2]), (kind, start, end))
                        if is_respelled(kind, text[start:end]):
                            found[owners[row]].append((kind, start, end))
    out = []
    for spans, more in zip(base, found, strict=True):
        taken = [(start, end) for _, start, end in spans]
        kept = [(*span, True) for span in spans]
        for kind, start, end in sorted(set(more), key=lambda s: (s[1] - s[2], s)):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                kept.append((kind, start, end, False))
        out.append(sorted(kept))
    return out


SPANS_SCHEMA = "id bigint, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and its spans by kind, then start, in code points.

    A null or empty text has none.
    """
    ship_package(docs.sparkSession)
    span_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(text_list(batch.column(1)), tagger)
            flat = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for spans in found for k, a, b, p in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(pa.array(flat, span_type), np.array([len(s) for s in found]))],
                                             names=["id", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(freeing(find), SPANS_SCHEMA).withColumnRenamed("id", id_col))


def mask_text(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first counts."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        elif end > done:
            out.append("")
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text", chars_col: str | None = "n_chars") -> DataFrame:
    """The documents with all their columns and their personal data masked.

    ``chars_col``, if there is such a column, gets the new length of each text that changed.
    """
    ship_package(docs.sparkSession)
    at, chars_at = docs.columns.index(text_col), docs.columns.index(chars_col) if chars_col in docs.columns else None

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(at).to_pylist(), list(batch.columns)
            found = find_spans([t or "" for t in texts], tagger)
            masked = [mask_text(t, s) if s else t for t, s in zip(texts, found, strict=True)]
            columns[at] = pa.array(masked, batch.schema.field(at).type)
            if chars_at is not None:
                old = batch.column(chars_at).to_pylist()
                columns[chars_at] = pa.array([len(t) if s else n for t, s, n in zip(masked, found, old, strict=True)], batch.schema.field(chars_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(freeing(mask), docs.schema)
