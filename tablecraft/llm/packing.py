"""Packing token sequences into as few fixed-size training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import documents, text_of
from tablecraft.llm.tokens import ByteLevelEncoder, read_definition, tokenizer_file
from tablecraft.sources.tables import stored

# Pieces that one task packs at a time.
GROUP_ROWS = 4_000
# Share of the sequences, the emptiest ones, that a group with a gap gives up for repacking.
RELEASED = 0.15


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids with ``end_id`` behind them, cut only where they exceed ``capacity``.

    All pieces but the first are full. A null or empty text is the end id alone.
    Returns id, piece, start (ids before it), length and ids (binary:
    little-endian unsigned 32-bit numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for key, text in zip(batch.column(0).slice(at, 500).to_pylist(), batch.column(1).slice(at, 500), strict=True):
                    ids = encoder.encode(text.as_py()) + end
                    total = len(ids) // 4
                    start, stop = 0, (total - 1) % capacity + 1
                    piece = 0
                    while start < total:
                        rows.append((key, piece, start, stop - start, ids[4 * start: 4 * stop]))
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)], names=PIECE_NAMES)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    pieces = texts.mapInArrow(run, "id long, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_column)


PIECE_NAMES = ["id", "piece", "start", "length", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, from two families of dual-feasible functions.

    A dual-feasible function f maps sizes so that what fits one bin sums to at
    most 1; the rounded-up sum of f over all sizes is then a lower bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    below_count, below_sum = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(count * size)])
    # f drops sizes under t, fills up sizes over capacity - t, and keeps the rest.
    t = np.arange(capacity // 2 + 1)
    large = len(lengths) - below_count[capacity - t + 1]
    middle = below_sum[capacity - t + 1] - below_sum[t]
    bound = int((large - (-middle // capacity)).max(initial=0))
    # f rounds (k + 1) x down to a multiple of 1 / k, unless (k + 1) x is whole already.
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        bound = max(bound, int(-(-(count * value).sum() // (k * capacity))))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; every piece, longest first, goes where it leaves the least room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set where a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        bins[i], offsets[i] = at, capacity - room
        if room > length:
            by_room[room - length].append(at)
            open_rooms |= 1 << (room - length)
    return bins, offsets


def _pack_group(capacity: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorting them makes a rerun give the same sequences.
        group = group.sort_by("row")
        lengths = group.column("length").to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = int(bins.max()) + 1
        given_up = np.zeros(used, bool)
        if used > fewest_bins(lengths, capacity):
            filled = np.bincount(bins, weights=lengths, minlength=used)
            given_up[np.argsort(filled, kind="stable")[: max(2, int(used * RELEASED))]] = True
        found = {"row": group.column("row"), "length": group.column("length"), "bin": bins, "offset": offsets, "released": given_up[bins]}
        return pa.table({"group": np.full(len(bins), key[0].as_py()), **found})

    return run


def _deal_and_pack(rows: DataFrame, number: int, capacity: int) -> DataFrame:
    """Deals ``number`` rows to as many groups as ``GROUP_ROWS`` asks for, and packs each group."""
    groups = max(1, -(-number // GROUP_ROWS))
    dealt = rows.select("row", "length", F.pmod(F.xxhash64("row", F.lit(number)), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(_pack_group(capacity), "group long, row long, length long, bin long, offset long, released boolean")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and a gapless ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces are dealt to groups of bounded size, and each group is packed by best
    fit decreasing. A lower bound certifies its number of sequences. Groups that
    use more give up their emptiest sequences; those pieces are dealt anew
    across groups and packed again, until every group meets its bound or a new
    packing needs no fewer sequences than the one before, which then stays. Each
    time only a small share of the pieces is left. Rows that repeat are packed one
    by one; an empty table gives an empty result.
    """
    own = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = own.select(F.col("_row").alias("row"), "length")
    current = stored(_deal_and_pack(rows, rows.count(), capacity), "packed")
    done: list[DataFrame] = []
    while True:
        left = current.where("released")
        number, before = left.agg(F.count(F.lit(1)), F.count_distinct("group", "bin")).first()
        again = stored(_deal_and_pack(left, number, capacity), "packed") if number else left
        if again.select("group", "bin").distinct().count() >= before:
            done.append(_placed(current, len(done)))
            break
        done.append(_placed(current.where("NOT released"), len(done)))
        current = again
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return own.join(places, "_row").drop("_row")


def _placed(packed: DataFrame, step: int) -> DataFrame:
    sequence = F.shiftleft(F.lit(step).cast("long"), 56) + F.shiftleft("group", 16) + F.col("bin")
    return packed.select(F.col("row").alias("_row"), sequence.alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, folder), read_definition(tokenizer or tokenizer_file("byte_bpe_50k.json")))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids with their places in the packed sequences."""
    return pack_pieces(token_pieces(docs, read_definition(tokenizer_file("byte_bpe_50k.json"))))
