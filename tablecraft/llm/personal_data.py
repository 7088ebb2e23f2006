"""Personal data in texts, disguised or not, with exact source positions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import documents, text_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behinds only keep a failed run of digits from being tried again from each digit on.
# They stand behind the first digit, so that the search can skip to digits.
ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as written: leftmost, non-overlapping per kind, without those that fail their check."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# Letters of other scripts that look like Latin ones, each with its look-alike.
CYRILLIC = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝһ", "ABEKMHOPCTXaeopcyxijsdqwh", strict=True))
GREEK = dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινκυρ", "ABEZHIKMNOPTYXoivkup", strict=True))
# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
SPELLED = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
# "At" and "dot" as words in English, French, Spanish and German. "At" and "point" are common words too ("at this point"),
# so a bare "at" needs one of the other words behind it.
SAID_AT, SAID_DOT, CLEAR_DOT = "arroba|arobase", "dot|point|punto|punkt", "dot|punto|punkt"
# What may be a disguise: each alternative is one transducer, and its output replaces the match.
DISGUISES = re.compile(
    rf"""
    (?P<at>   \ ?[\[({{<]\ ?(?:at|@|{SAID_AT})\ ?[\])}}>]\ ?
            | (?<=\w)(?:\ at\ |_at_|-at-)(?=[\w-]+(?:\ (?:{CLEAR_DOT})\ |_dot_|-dot-|\ ?[\[({{<]\ ?(?:{SAID_DOT}|\.)\ ?[\])}}>]\ ?)\w)
            | (?<=\w)\ (?:{SAID_AT})\ (?=\w)
            | (?<=\w)\ ?@\ ?(?=\w) )
  | (?P<dot>  \ ?[\[({{<]\ ?(?:{SAID_DOT}|\.)\ ?[\])}}>]\ ? | (?<=\w)(?:\ (?:{SAID_DOT}|\.)\ |_dot_|-dot-)(?=\w) )
  | (?P<plus> \bplus\ (?=(?:{SPELLED}|[0-9])\b) )
  | (?P<run>  \b(?:{SPELLED})(?:[ ,-]{{1,2}}(?:{SPELLED}))*\b )
  | (?P<o>    (?<=[0-9])[oO](?=[0-9]) )
  | (?P<l>    (?<=[0-9])[lI](?=[0-9]) )
    """,
    re.X | re.I,
)
SPELLED_WORD = re.compile(SPELLED, re.I)
# A single digit word counts only beside a number and a dot, as in an IP address.
LONE_DIGIT = re.compile(rf"(?<=[0-9]\.)(?:{SPELLED})\b|\b(?:{SPELLED})(?=\.[0-9])", re.I)
# Signs that a text may hold a disguise at all: one for each alternative above, in lower case.
# The dearer ones are searched only where a cheaper test has passed.
BRACKETED = re.compile(rf"[\[({{<] ?(?:at|@|\.|{SAID_AT}|{SAID_DOT}) ?[\])}}>]")
DOT_WORD = re.compile(r"[ _-]dot[ _-]")
MIXED_DIGITS = re.compile(r"[0-9][oli][0-9]")
SPACED_AT = re.compile(r" @ ?\w|\w ?@ ")
SPACED_DOT = re.compile(r"\w (?:point|punto|punkt|\.) \w")
PLUS_WORD = re.compile(rf"\bplus (?:{SPELLED}|[0-9])\b")
SPELLED_PAIR = re.compile(rf"\b(?:{SPELLED})[ ,-]{{1,2}}(?:{SPELLED})\b")
LETTER_DOT_DIGIT = re.compile(r"\.(?:(?<=[0-9]\.)[^\W\d_]|(?<=[^\W\d_]\.)[0-9])")


def may_be_disguised(text: str) -> bool:
    low = text.lower()
    return bool(
        "dot" in low and DOT_WORD.search(low)
        or "@" in low and SPACED_AT.search(low)
        or BRACKETED.search(low)
        or MIXED_DIGITS.search(low)
        or (" . " in low or " point " in low or " punto " in low or " punkt " in low) and SPACED_DOT.search(low)
        or "arroba" in low or "arobase" in low
        or "plus " in low and PLUS_WORD.search(low)
        or LETTER_DOT_DIGIT.search(low) and LONE_DIGIT.search(low)
        or SPELLED_PAIR.search(low)
    )


@cache
def look_alikes() -> dict[str, str]:
    """One ASCII sign, or nothing, for each character that stands for it only by its looks."""
    table = CYRILLIC | GREEK | dict.fromkeys("­​‌‍⁠﻿", "") | dict.fromkeys("‐‑‒–−", "-")
    # Patterns that ignore case take these for s and i, so they must be gone before digit words are looked up.
    table |= {"ſ": "s", "ı": "i", "İ": "I"}
    table |= dict.fromkeys("․。｡", ".") | dict.fromkeys("    　", " ")
    for code in (*range(0x0660, 0x0DF0), *range(0x2070, 0x2190), *range(0x2460, 0x24EB), *range(0xFE50, 0xFF5F), *range(0x1D400, 0x1D800)):
        plain = str(unicodedata.decimal(chr(code), "")) or unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and " " < plain < "\x7f":
            table.setdefault(chr(code), plain)
    return table


@cache
def _look_alike_pattern() -> re.Pattern[str]:
    return re.compile("[" + re.escape("".join(look_alikes())) + "]")


class Tape:
    """A text under rewriting: each character knows the source span it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern[str], output) -> None:
        """Replaces each match by ``output(match)``; None leaves it as it is."""
        text, starts, ends, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = output(m)
            if new is None:
                continue
            a, b = m.span()
            text += self.text[last:a], new
            for mine, kept in ((starts, self.starts), (ends, self.ends)):
                mine += kept[last:a]
            # The first sign of the output takes the match's start, and the last one its end.
            for i in range(len(new)):
                starts.append(self.starts[a] if i == 0 else self.starts[b - 1])
                ends.append(self.ends[b - 1] if i == len(new) - 1 else self.starts[b - 1])
            last = b
        self.text = "".join([*text, self.text[last:]])
        self.starts, self.ends = starts + self.starts[last:], ends + self.ends[last:]


def _undisguised(m: re.Match[str]) -> str | None:
    kind = m.lastgroup
    if kind == "run":
        return "".join(DIGIT_WORDS[w.lower()] for w in SPELLED_WORD.findall(m[0])) if len(SPELLED_WORD.findall(m[0])) >= 2 else None
    return {"at": "@", "dot": ".", "plus": "+", "o": "0", "l": "1"}[kind]


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after the disguises are undone, as spans of the source text.

    A span is left out only where one of ``plain`` of the same kind covers all of it: an openly
    written one may be no more than a piece of the identifier.
    """
    odd = not text.isascii() and not look_alikes().keys().isdisjoint(text)
    if not odd and not may_be_disguised(text):
        return []
    tape = Tape(text)
    if odd:
        tape.rewrite(_look_alike_pattern(), lambda m: look_alikes()[m[0]])
    tape.rewrite(DISGUISES, _undisguised)
    for _ in range(3):
        tape.rewrite(LONE_DIGIT, lambda m: DIGIT_WORDS[m[0].lower()])
    found: list[Span] = []
    # Both lists are in order of start, and spans of one kind in ``plain`` don't overlap.
    covered, at = dict.fromkeys(KINDS, 0), 0
    for kind, a, b in plain_identifiers(tape.text):
        start, end = tape.starts[a], tape.ends[b - 1]
        while at < len(plain) and plain[at][1] <= start:
            covered[plain[at][0]] = plain[at][2]
            at += 1
        if end > covered[kind]:
            found.append((kind, start, end))
    return found


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in one] for one in spans], SPANS)

    for batch in batches:
        plain, every = [], []
        for text in batch.column(1):
            text = text.as_py()
            plain.append(plain_identifiers(text))
            every.append(in_order(plain[-1] + disguised_identifiers(text, plain[-1])))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows(plain), rows(every)], names=["id", "plain", "every"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of each whole text.

    ``plain`` holds those written openly. ``every`` adds those behind look-alike
    letters, digits as words, or "at" and "dot". Both are arrays of (kind, start,
    end) in code points of the source text, end exclusive, in order of start.
    A null or empty text has none; rows that repeat an id get one row each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    span = "array<struct<kind: string, start: long, end: long>>"
    return texts.mapInArrow(_search, f"id long, plain {span}, every {span}").withColumnRenamed("id", id_column)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: openly written ones counted and digested, and all spans as text."""
    found = find_personal_data(documents(spark, folder))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("every").alias("spans"))
