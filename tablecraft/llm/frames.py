"""Helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import table

ROW = "_row_number"


def text_of(column: str) -> Column:
    """The text, where null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, which tells apart rows that share a doc_id or have none.

    Every use of the result numbers the rows again, without a copy of them. The
    numbers agree because a stored table is always read in the same order, so
    ``docs`` must be one, as what the corpus pipeline hands to a stage is.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, size: Column | None = None) -> DataFrame:
    """One of the numbered ``rows`` for each value of ``group`` in ``groups``: the largest ``size``, then the smallest doc_id.

    A null doc_id loses against any other. The row number decides between rows that are still equal.
    """
    smaller = F.lit(0) if size is None else -size
    place = F.struct(smaller.alias("smaller"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(ROW))
    places = rows.select(ROW, place.alias("place")).join(groups.select(ROW, group), ROW)
    first = places.groupBy(group).agg(F.min("place").alias("place")).select(F.col("place")[ROW].alias(ROW))
    return rows.join(first, ROW, "left_semi").drop(ROW)


def held_out(id_column: str) -> Column:
    """True for the third of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, id_column: str = "doc_id") -> DataFrame:
    """At most about ``most_rows`` labelled documents that are not held out, chosen by a hash of their id.

    Rows with a null label are left out. The result has the columns id, text and label (0 or 1, as int).
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).select(id_column, F.col(label).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000) + 1).dropDuplicates([id_column])
    return docs.select(id_column, text_of("text").alias("text")).join(chosen, id_column)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def rows_of(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[tuple]:
    """The rows of all batches as tuples, of which few are held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, at_once).columns), strict=True)


def record_batches(rows: Iterable[tuple], schema: pa.Schema, at_once: int = 500) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, at_once):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)
