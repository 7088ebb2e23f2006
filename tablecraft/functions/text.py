"""Text column expressions: tokens, cleaning profiles and sentences.

All of them are built-in JVM expressions (regular expressions and
higher-order array functions), so text never leaves the executor JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits or underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Characters the deep cleaning profile turns into spaces.
DEEP_PUNCTUATION = r"""[-!$%^*&>:;,.?#/@"()\[\]]"""

# Terms the deep cleaning profile removes wherever they occur.
DEEP_DROP_TERMS = ["twain", "chapter"]

# Python-compatible white space: Unicode white space plus the four separators.
_SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(text: str | Column) -> Column:
    """Tokens of the lower-cased text, in order; empty for empty or NULL text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def light_clean(text: str | Column) -> Column:
    """BOM, line feed, carriage return, tab and decimal digits become one space each."""
    return F.regexp_replace(_c(text), r"[\x{feff}\n\r\t\p{Nd}]", " ")


def deep_clean(text: str | Column, drop_terms: list[str] | None = None) -> Column:
    """Lower case; BOM, CRLF, listed punctuation and digits to spaces; drop terms; collapse and trim."""
    drop_terms = DEEP_DROP_TERMS if drop_terms is None else drop_terms
    t = F.lower(_c(text))
    t = F.regexp_replace(t, r"\x{feff}", " ")
    t = F.regexp_replace(t, r"\r\n", " ")
    t = F.regexp_replace(t, DEEP_PUNCTUATION, " ")
    t = F.regexp_replace(t, r"\p{Nd}", " ")
    if drop_terms:
        t = F.regexp_replace(t, "|".join(drop_terms), " ")
    t = F.regexp_replace(t, _SPACE_RUN, " ")
    return F.trim(t)


def letters_clean(text: str | Column) -> Column:
    """Only ASCII letters survive (others become two spaces); one-letter words between spaces go; lower; collapse."""
    t = F.regexp_replace(_c(text), "[^a-zA-Z]", "  ")
    t = F.regexp_replace(t, r"\s.\s", " ")
    t = F.lower(t)
    return F.regexp_replace(t, r"\s+", " ")


def sentence_token_counts(text: str | Column) -> Column:
    """Tokens per sentence, for the pieces ended by '.', '!', '?' or the end that hold a token."""
    pieces = F.split(F.coalesce(_c(text), F.lit("")), r"[.!?]")
    counts = F.transform(pieces, lambda p: F.size(F.regexp_extract_all(F.lower(p), F.lit(TOKEN_PATTERN), 0)))
    return F.filter(counts, lambda n: n > 0)


def char_count(text: str | Column, ch: str) -> Column:
    """Occurrences of one character."""
    t = F.coalesce(_c(text), F.lit(""))
    return F.char_length(t) - F.char_length(F.replace(t, F.lit(ch), F.lit("")))


def edge_slice(arr: str | Column, n: int) -> Column:
    """First n then last n elements; an array shorter than n gives all of it to each half."""
    a = _c(arr)
    head = F.slice(a, 1, n)
    tail = F.when(F.size(a) >= n, F.slice(a, F.size(a) - n + 1, n)).otherwise(a)
    return F.concat(head, tail)


def pad_front(arr: str | Column, length: int, value: int = 0) -> Column:
    """Keep the last ``length`` elements, or fill the front with ``value`` up to ``length``."""
    a = _c(arr)
    return F.when(F.size(a) >= length, F.slice(a, F.size(a) - length + 1, length)).otherwise(
        F.concat(F.array_repeat(F.lit(value), F.lit(length) - F.size(a)), a)
    )
