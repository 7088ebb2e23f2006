"""Token counts of whole texts without their token ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.frames import documents, text_of
from tablecraft.llm.tokens import read_definition, single_threaded, tokenizer_file
from tablecraft.sources.tables import stored

# Distinct words that a task gathers before it passes them on.
GATHERED = 200_000


def pre_tokens(text: str) -> list[str]:
    """The text cut at spaces and line ends.

    The tokenizers served here drop blanks before they form pieces, so no piece
    reaches over such a cut, and the counts of the cuttings add up.
    """
    return text.replace("\n", " ").split(" ")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            counts.update(pre_tokens(text.as_py()))
            if len(counts) > GATHERED:
                yield passed_on()
    yield passed_on()


def _piece_counts(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = single_threaded(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                pieces = [len(e.ids) for e in tokenizer.encode_batch_fast(part.column(0).to_pylist(), add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pieces, pa.int64())], names=["word", "n", "pieces"])

    return run


def _frequencies(frequent: dict[str, int]):
    """Per text one row with what the frequent words sum up to, and one for each other word with its frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows, words, freqs, known = [], [], [], []
                for row, text in zip(batch.column(0).slice(at, 200).to_pylist(), batch.column(1).slice(at, 200), strict=True):
                    freq = Counter(pre_tokens(text.as_py()))
                    rest = [w for w in freq if w not in frequent]
                    # The first row's word occurs in no text: it holds a blank.
                    words.append(f" {row}")
                    words += rest
                    freqs.append(0)
                    freqs += map(freq.__getitem__, rest)
                    known.append(sum(n * frequent[w] for w, n in freq.items() if w in frequent))
                    known += [0] * len(rest)
                    rows += [row] * (len(rest) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(words, pa.string()), pa.array(freqs, pa.int64()), pa.array(known, pa.int64())],
                    names=["row", "word", "freq", "known"],
                )

    return run


def frequent_words(pieces: DataFrame, most_words: int) -> dict[str, int]:
    """Piece counts of the most frequent words, ``most_words`` at most.

    The least frequency that keeps within the bound comes from word counts per
    power of two and sixteenth, so nothing is sorted.
    """
    steps = pieces.groupBy(F.floor(F.log2("n") * 16).alias("step")).count()
    down = steps.withColumn("words", F.sum("count").over(Window.orderBy(F.desc("step")))).where(F.col("words") <= most_words)
    least = down.agg(F.min("step")).first()[0]
    if least is None:
        return {}
    return {r["word"]: r["pieces"] for r in pieces.where(F.floor(F.log2("n") * 16) >= least).select("word", "pieces").collect()}


def count_tokens(
    docs: DataFrame, definition: str, limit: int = 2048, most_frequent: int = 100_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number of tokens of each whole text, for tokenizers that drop blanks.

    Every distinct word of the corpus is cut into pieces once. The word
    frequencies of each document then join these counts and are summed. Counts
    of the ``most_frequent`` words go along with the tasks, so the words that
    make up most of a text are never shuffled.

    A null text counts as empty. Rows that repeat an id get one row each.
    Returns id, n_bytes (UTF-8), n_tokens and over_limit.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    words = texts.select("text").mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    pieces = stored(words.mapInArrow(_piece_counts(definition), "word string, n long, pieces long"), "pieces")
    frequent = frequent_words(pieces, most_frequent)

    counts = texts.select("row", "text").mapInArrow(_frequencies(frequent), "row long, word string, freq long, known long")
    joined = counts.join(pieces.select("word", "pieces"), "word", "left")
    tokens = joined.groupBy("row").agg(F.sum(F.col("known") + F.col("freq") * F.coalesce("pieces", F.lit(0))).alias("n_tokens"))
    sizes = texts.select("row", "id", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(tokens, "row").select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, folder), read_definition(tokenizer or tokenizer_file("word_bpe_49k.json")))
