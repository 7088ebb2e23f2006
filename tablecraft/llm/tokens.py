"""Tokenizers inside tasks."""

from __future__ import annotations

import json
import os
import re

import numpy as np

# The split of byte-level BPE vocabularies: contractions, letters, digits, other signs, blanks.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same where no two blanks meet. It needs no look-ahead, which makes it faster.
SINGLE_BLANK_SPLIT = BYTE_LEVEL_SPLIT.replace(r"\s+(?!\S)|", "")
BLANK_PAIR = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read where the job starts and sent to the workers with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def single_threaded(definition: str):
    """The tokenizer for use inside a task, which has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and shift the others to U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes texts as a byte-level BPE definition says, several times faster than its own library.

    In such a vocabulary a token's id is also its rank among the merges, so
    tiktoken merges to the same ids. Texts that hold an added token's string go
    to the tokenizers library itself.
    """

    def __init__(self, definition: str):
        import tiktoken

        spec = json.loads(definition)
        self.whole = single_threaded(definition)
        self.marks = [t["content"] for t in spec["added_tokens"]]
        byte_of = _byte_of_char()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.marks}
        self.any_blanks, self.single_blanks = (
            tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for name, split in (("any", BYTE_LEVEL_SPLIT), ("single", SINGLE_BLANK_SPLIT))
        )

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in self.marks):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = (self.any_blanks if BLANK_PAIR.search(text) else self.single_blanks)(text)
        return np.array(ids, "<u4").tobytes()
