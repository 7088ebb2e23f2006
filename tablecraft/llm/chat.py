"""Conversations as training text, with a loss mask aligned to whole tokens."""

from __future__ import annotations

import base64
import re
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.frames import record_batches, rows_of, text_of
from tablecraft.llm.tokens import BYTE_LEVEL_SPLIT, tokenizer_file

# A turn is START role MESSAGE text END. Each mark is one token, which no other token reaches over.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)
# Control strings, of this template and other common ones: <|...|>, <s>, </s>, [INST], [/INST].
# Texts hold them with a backslash behind the bracket, and with one more where some stand there already.
TO_ESCAPE = re.compile(r"(?<=<)\\*(?=\||/?s>)|(?<=\[)\\*(?=/?INST\])")
ESCAPED = re.compile(r"(?<=<)\\(?=\\*(?:\||/?s>))|(?<=\[)\\(?=\\*/?INST\])")
# A conversation gets a row of its own for each stretch of turn numbers, and for about this many characters.
STRETCH, MOST_CHARS = 1024, 4_000_000

FORMATTED = pa.schema(
    {"conv_id": pa.int64(), "stretch": pa.int64(), "part": pa.int32(), "formatted": pa.string(), "ids": pa.list_(pa.int32()), "loss": pa.list_(pa.bool_())}
)
FORMATTED_COLUMNS = "conv_id long, stretch long, part int, formatted string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return ESCAPED.sub("", text) if "\\" in text else text


class ChatEncoder:
    """Byte-level tokens of a rank file, with the three marks as further tokens."""

    def __init__(self, ranks: str):
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        # The first id behind the vocabulary is left to the end of a document.
        marks = {mark: len(tokens) + 1 + i for i, mark in enumerate((START, MESSAGE, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=tokens, special_tokens=marks)
        self.lengths = np.zeros(len(tokens) + 1 + len(marks), np.int64)
        for token, i in [*tokens.items(), *((mark.encode(), i) for mark, i in marks.items())]:
            self.lengths[i] = len(token)

    def render(self, turns: Iterable[tuple[str, str]], learned: Collection[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Formatted text, token ids, and a mask of the tokens that spell the texts of ``learned`` roles."""
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{START}{escape(role)}{MESSAGE}", escape(text)
            start = at + len(head.encode())
            at = start + len(body.encode())
            if role in learned:
                spans.append((start, at))
            at += len(END)
            pieces += [head, body, END]
        formatted = "".join(pieces)
        ids = np.array(self.encoding.encode(formatted, allowed_special="all"), np.int32)
        starts = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        mask = np.zeros(len(ids), bool)
        for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
            mask[first:last] = True
        return formatted, ids, mask

    def masked_texts(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[str]:
        """The unescaped text of each unbroken run of masked tokens."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            yield unescape(self.encoding.decode_bytes(ids[first:last].tolist()).decode())


def read_ranks(path: str | None = None) -> str:
    """A rank file's text, read where the job starts and sent to the workers with the task."""
    with open(path or tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def _parts(turns: Iterable[tuple], most_chars: int) -> Iterator[list[tuple[str, str]]]:
    part, chars = [], 0
    for *_, role, text in turns:
        if chars > most_chars:
            yield part
            part, chars = [], 0
        part.append((role, text))
        chars += len(role) + len(text)
    yield part


def _format(ranks: str, learned: Collection[str], most_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(ranks)
        rows = (
            (conv, stretch, i, *encoder.render(part, learned))
            for (conv, stretch), turns in groupby(rows_of(batches), key=lambda row: row[:2])
            for i, part in enumerate(_parts(turns, most_chars))
        )
        yield from record_batches(rows, FORMATTED, 100)

    return run


def format_conversations(turns: DataFrame, ranks: str, learned: Collection[str] = ("assistant",), stretch: int = STRETCH, most_chars: int = MOST_CHARS) -> DataFrame:
    """Conversations rendered whole and encoded once, from one row per turn (conv_id, turn, role, text).

    Turns follow each other by turn number, null first, then by role and text, so
    repeated rows are repeated turns. A null role or text counts as empty. Control
    strings inside texts are escaped; ``unescape`` undoes it.

    The loss mask comes from the turns' spans: token offsets are sorted, so a
    binary search finds the tokens of each span. Marks are tokens of their own,
    which is why spans end where tokens do, and why a very long conversation can
    be cut between turns without changing a token. It then gives one row for each
    ``stretch`` turn numbers, or about ``most_chars`` characters, in the order of
    (stretch, part), so neither a task nor a row holds all of it.

    Returns conv_id, stretch, part, formatted, ids and loss (one flag per id). An
    empty table gives an empty result.
    """
    place = F.floor(F.col("turn") / F.lit(stretch)).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), place.alias("stretch"), "turn", text_of("role").alias("role"), text_of("text").alias("text"))
    rows = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    return rows.mapInArrow(_format(ranks, frozenset(learned), most_chars), FORMATTED_COLUMNS)


READ_BACK = pa.schema(
    {"conv_id": pa.int64(), "stretch": pa.int64(), "part": pa.int32(), "n_turns": pa.int64(), "turns": pa.string(), "loss": pa.string(), "formatted_chars": pa.int64()}
)
DIGESTS = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
)


def _read_back(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(ranks)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for *place, formatted, ids, loss in zip(*batch.columns, strict=True):
                    turns = [f"{unescape(role)}\n{unescape(text)}\n" for role, text in TURN.findall(formatted.as_py())]
                    learned = encoder.masked_texts(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                    yield *(p.as_py() for p in place), len(turns), "".join(turns), "".join(learned), len(formatted.as_py())

        yield from record_batches(rows(), READ_BACK, 100)

    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv, parts in groupby(rows_of(batches), key=lambda row: row[0]):
            n_turns, turns_hash, loss_chars, loss_hash, chars = 0, sha256(), 0, sha256(), 0
            for _, _, _, n, turns, loss, formatted_chars in parts:
                n_turns, loss_chars, chars = n_turns + n, loss_chars + len(loss), chars + formatted_chars
                turns_hash.update(turns.encode())
                loss_hash.update(loss.encode())
            yield conv, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars

    yield from record_batches(rows(), DIGESTS)


def conversation_digests(formatted: DataFrame, ranks: str) -> DataFrame:
    """What formatted conversations say, read back from their texts, token ids and masks, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line end
    behind either), loss_chars and loss_sha256 (all text under the mask), and
    formatted_chars. Parts are hashed one after another, never joined.
    """
    parts = formatted.mapInArrow(_read_back(ranks), "conv_id long, stretch long, part int, n_turns long, turns string, loss string, formatted_chars long")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "part")
    return parts.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
