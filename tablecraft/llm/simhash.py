"""SimHash near-duplicates, found through the codewords of a Golay code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import ROW, documents, numbered, one_of_each, text_of
from tablecraft.operators.components import connected_components
from tablecraft.sources.tables import stored

HASH_SEED = 42
# Generator polynomial of the binary Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# First bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# The pigeonhole over three segments holds up to this many differing bits.
MOST_BITS = 4


def fingerprint(text: str, shingle: int = 4) -> int:
    """64 bits, each set where over half of the shingles' hashes have it; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:].tolist(), strict=True)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _print_texts(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    return run


@cache
def _error_of_syndrome() -> np.ndarray:
    """The error pattern of at most three bits behind each of the 2,048 remainders: the code is perfect."""
    errors = np.array([sum(1 << b for b in some) for n in range(4) for some in combinations(range(23), n)], np.int64)
    found = np.zeros(2048, np.int64)
    found[_remainder(errors)] = errors
    return found


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials divided by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _error_of_syndrome()[_remainder(words)]) >> 11


@cache
def _nearby_offsets(length: int, flips: int) -> np.ndarray:
    """Per remainder how the indices of nearby codewords differ from a word's own first 12 bits; -1 fills up the rows.

    The code is linear, so a word's remainder alone decides where codewords lie around it.
    """
    patterns = np.array([sum(1 << b for b in some) for n in range(flips + 1) for some in combinations(range(length), n)], np.int64)
    offsets = (patterns ^ _error_of_syndrome()[np.arange(2048)[:, None] ^ _remainder(patterns)]) >> 11
    offsets.sort(axis=1)
    offsets[:, 1:][offsets[:, 1:] == offsets[:, :-1]] = -1
    offsets = -np.sort(-offsets, axis=1)
    return offsets[:, : (offsets >= 0).sum(1).max()]


def nearby_indices(words: np.ndarray, length: int, flips: int) -> np.ndarray:
    """Per word the indices of the codewords nearest to all words at up to ``flips`` bits from it, each once; -1 fills up the rows."""
    offsets = _nearby_offsets(length, flips)[_remainder(words)]
    return np.where(offsets < 0, -1, offsets ^ (words >> 11)[:, None])


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of distinct fingerprints: (key, position in ``prints``, whether it looks up or is looked up).

    Four differing bits either leave one of three segments equal, and then another
    one has two differing bits at most, or they leave two segments with one
    differing bit each. The first case joins on the equal segment and a codeword of
    the other, the second on codewords of both. One side gives the codeword of its
    own segment, and the other side those of all words near enough, which must
    include it.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    own = [codeword_index(part) for part in parts]
    near = [[nearby_indices(part, n, flips) for part, (_, n) in zip(parts, SEGMENTS, strict=True)] for flips in (1, 2)]
    place = np.arange(len(prints))
    keys, places, looks = [], [], []

    def add(tag: int, key: np.ndarray, at: np.ndarray, look: bool) -> None:
        keys.append(key | tag << 36)
        places.append(at)
        looks.append(np.full(len(at), look))

    for tag, (i, j) in enumerate(permutations(range(3), 2)):
        add(tag, parts[i] << 12 | own[j], place, False)
        row, column = np.nonzero(near[1][j] >= 0)
        add(tag, parts[i][row] << 12 | near[1][j][row, column], row, True)
    for tag, (i, j) in enumerate(combinations(range(3), 2), start=6):
        add(tag, own[i] << 12 | own[j], place, False)
        for a in range(near[0][i].shape[1]):
            rows = np.flatnonzero(near[0][i][:, a] >= 0)
            some = near[0][j][rows]
            row, column = np.nonzero(some >= 0)
            add(tag, near[0][i][rows[row], a] << 12 | some[row, column], rows[row], True)
    return np.concatenate(keys), np.concatenate(places), np.concatenate(looks)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            prints = batch.column(0).slice(at, 5000).to_numpy().view(np.uint64)
            key, place, looks = segment_keys(prints)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[place].view(np.int64)), pa.array(looks)], names=["key", "print", "looks"])


def similar_prints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``most_bits`` bits (4 at most)."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    keys = prints.mapInArrow(_key_rows, "key long, print long, looks boolean")
    a = keys.where("looks").select("key", F.col("print").alias("a"))
    b = keys.where("NOT looks").select("key", F.col("print").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    # A pair may meet under several keys.
    return a.join(b, "key").where(close).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its fingerprint and the smallest id it reaches through links of at most ``most_bits`` bits.

    Words are stretches without blanks, A-Z lower-cased. A text of fewer words
    than a shingle is one shingle; a text without words, or null, has
    fingerprint 0, which links like any other. Equal fingerprints are one node,
    so copies cost one key set however many there are. Rows that repeat an id
    get one row each. Returns id, fingerprint (16 hexadecimal digits), component_id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    prints = stored(texts.mapInArrow(_print_texts(shingle), "id long, print long"), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(similar_prints(nodes.select("print"), most_bits))
    placed = nodes.join(roots, nodes["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    placed = stored(placed, "placed-fingerprints")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprints of four-word shingles."""
    return simhash_groups(documents(spark, folder))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    rows = numbered(docs)
    return one_of_each(rows, simhash_groups(rows, id_column=ROW), "component_id")
