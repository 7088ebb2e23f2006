"""Ranked lexical search through sketches that bound each document's scores."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from itertools import batched
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.frames import documents, record_batches, rows_of, text_of
from tablecraft.sources.tables import table

# Every ASCII character but letters and digits ends a term; A-Z count as a-z. All other characters belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Coordinates of a sketch, and documents whose bounds a task works out at once.
WIDTH, AT_ONCE = 2048, 256
# Items are looked up together until their texts and 1,000 more characters for each reach this size.
BLOCK_CHARS = 1_000_000
# Groups whose best documents are merged before the last merge.
SALTS = 64


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """Weight of a term that this many documents hold."""
        return floor(1000 * log((2 * self.documents + 2) / (2 * holding + 1)))

    def damping(self, length: int) -> int:
        """How much a document of this many terms lowers its impacts."""
        return 100 - 25 + 25 * length * self.documents // self.terms


def impact(count, damping: int):
    """What ``count`` occurrences of a term add to a document's score, per unit of the term's weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * damping)


def _count(vocabulary: frozenset[bytes]):
    """Per term of the vocabulary the texts that hold it; the empty term stands for all texts with a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, total = Counter(), 0
        for (text,) in rows_of(batches):
            found = terms(text)
            if found:
                total += len(found)
                holding[b""] += 1
                holding.update(vocabulary.intersection(found))
        rows = ((term, n, 0 if term else total) for term, n in holding.items())
        yield from record_batches(rows, pa.schema({"term": pa.binary(), "n": pa.int64(), "total": pa.int64()}))

    return run


class Lookups:
    """Items as weighted terms, and as weights of the sketch coordinates that their terms fall on."""

    def __init__(self, items: list[Counter[bytes]], width: int):
        self.items, self.width = [list(item.items()) for item in items], width
        used = sorted({crc32(term) % width for item in items for term in item})
        # Coordinates that no item uses share the last column, which is never looked up.
        self.column = np.full(width, len(used))
        self.column[used] = np.arange(len(used))
        self.weights = np.zeros((len(used), len(items)))
        for i, item in enumerate(self.items):
            for term, weight in item:
                self.weights[self.column[crc32(term) % width], i] += weight

    def bounds(self, counts: list[Counter[bytes]], damping: list[int]) -> np.ndarray:
        """Per document and item a score that the document can't exceed.

        A sketch coordinate holds the largest impact of the terms that fall on it.
        All sums are whole numbers below 2^53, so they are exact.
        """
        sketches = np.zeros((len(counts), len(self.weights) + 1))
        for sketch, count, damp in zip(sketches, counts, damping, strict=True):
            at = self.column[np.fromiter(map(crc32, count), np.int64, len(count)) % self.width]
            np.maximum.at(sketch, at, impact(np.fromiter(count.values(), np.int64, len(count)), damp))
        return sketches[:, :-1] @ self.weights

    def score(self, item: int, count: Counter[bytes], damping: int) -> int:
        return sum(weight * impact(count[term], damping) for term, weight in self.items[item] if term in count)


def _search(items: list[Counter[bytes]], corpus: Corpus, top: int, width: int):
    """Each item's best documents among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = Lookups(items, width)
        best: list[list[tuple]] = [[] for _ in items]
        least = np.ones(len(items))
        for some in batched(rows_of(batches), AT_ONCE):
            counts = [Counter(terms(text)) for _, text in some]
            damping = [corpus.damping(count.total()) for count in counts]
            bounds = lookups.bounds(counts, damping)
            for item in np.flatnonzero((bounds >= least).any(0)).tolist():
                column = bounds[:, item]
                for row in np.argsort(-column, kind="stable").tolist():
                    if column[row] < least[item]:
                        break
                    key = some[row][0]
                    # Of equal scores the smaller id comes first, and a null id last.
                    entry = (lookups.score(item, counts[row], damping[row]), key is not None, -(key or 0))
                    if entry[0] and len(best[item]) < top:
                        heappush(best[item], entry)
                    elif entry[0]:
                        heappushpop(best[item], entry)
                    if len(best[item]) == top:
                        least[item] = max(1, best[item][0][0])
        rows = ((item, -key if known else None, score) for item, found in enumerate(best) for score, known, key in found)
        yield from record_batches(rows, pa.schema({"item": pa.int32(), "doc_id": pa.int64(), "score": pa.int64()}))

    return run


def _ranked(found: DataFrame, top: int, *by: str | Column) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Distinct items, a bounded number of characters at a time."""
    block, size = [], 0
    for row in items.distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"]) + 1000
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def search(docs: DataFrame, items: DataFrame, top: int = 20, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``top`` documents for each item (item_id, text), by rare terms that a document repeats and that make up much of it.

    Terms are stretches of letters, digits and non-ASCII characters. One pass over
    the documents counts them and how many hold each of the items' terms. In the
    second, a document's impacts are folded into a sketch: each coordinate keeps
    the largest impact of the terms hashed to it. Looking up all items in the
    sketches gives upper bounds of the scores. Documents are then scored exactly by
    descending bound, until the bound falls below the worst of an item's best so
    far, so no document that belongs to them is missed. Tasks pass on only their best.

    Documents and items whose text is null or has no term match nothing; documents
    that score 0 are left out. Equal scores are ranked by id, null last. Documents
    that repeat are ranked each; items that repeat in full count once. Returns
    item_id, rank, doc_id and score.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    parts = []
    for block in _blocks(items.select(F.col("item_id"), text_of("text").alias("text"))):
        wanted = [Counter(terms(text)) for _, text in block]
        vocabulary = frozenset().union(*wanted)
        counted = texts.select("text").mapInArrow(_count(vocabulary), "term binary, n long, total long")
        holding = {bytes(r["term"]): (r["n"], r["total"]) for r in counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()}
        corpus = Corpus(*holding.get(b"", (0, 0)))
        weighed = [Counter({t: n * corpus.weight(holding[t][0]) for t, n in item.items() if t in holding}) for item in wanted]
        found = texts.mapInArrow(_search(weighed, corpus, top, width), "item int, doc_id long, score long")
        best = _ranked(_ranked(found.withColumn("salt", F.spark_partition_id() % SALTS), top, "item", "salt"), top, "item")
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        parts.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    ranked = parts[0]
    for more in parts[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(documents(spark, folder), table(spark, folder, "benchmark"))
