"""Exact duplicates of texts, compared without their blanks."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import ROW, documents, numbered, one_of_each, text_of
from tablecraft.sources.tables import stored

BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
# Room for any 64-bit id below the length of a text in one number.
ID_SPAN = Decimal(10) ** 20
LARGEST_ID = (1 << 63) - 1


def without_blanks(text: Column) -> Column:
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), BLANKS, text)


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16, digest: Callable[[Column], Column] = text_digest
) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Copies are combined first within each task, then per digest and salt, then
    over the salts. Every stage groups by the whole text beside its digest, so
    two texts with one digest never merge, and a text that fills a third of all
    rows reaches the last stage as at most ``salts`` rows.

    The text with the most code points stays, then the smallest id. A null text
    counts as empty; a null id loses against any other. Rows that repeat an id
    and its text share one decision. An empty table gives an empty result.
    Returns id, keep_id, group_size, kept and text_sha256.
    """
    whole = text_of(text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.length(whole).alias("size"), without_blanks(whole).alias("body"))
    rows = rows.withColumn("digest", digest(F.col("body")))
    place = F.coalesce(F.lit(LARGEST_ID).cast("decimal(20,0)") - F.col("id").cast("decimal(20,0)") + 1, F.lit(0).cast("decimal(21,0)"))
    rank = (F.col("size").cast("decimal(11,0)") * F.lit(ID_SPAN) + place).cast("decimal(38,0)")
    salted = rows.groupBy("digest", "body", (F.spark_partition_id() % salts).alias("salt")).agg(
        F.count(F.lit(1)).alias("n"), F.max(rank).alias("best")
    )
    groups = salted.groupBy("digest", "body").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    behind = F.col("best") % F.lit(ID_SPAN)
    keep = F.when(behind > 0, (F.lit(LARGEST_ID).cast("decimal(20,0)") + 1 - behind).cast("long"))
    groups = stored(groups.select("digest", keep.alias("keep_id"), "group_size"), "text-groups")

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    members = rows.select("id", "digest", F.sha2("body", 256).alias("text_sha256"))
    if shared.isEmpty():
        found = members.join(groups, "digest")
    else:
        # Texts that differ under one digest: members find their group by its text.
        single = members.join(shared, "digest", "left_anti").join(groups, "digest")
        several = rows.join(shared, "digest", "left_semi")
        heads = several.select(F.col("id").alias("keep_id"), "digest", "body").join(groups, ["digest", "keep_id"]).dropDuplicates(["digest", "body"])
        found = single.unionByName(
            several.join(heads, ["digest", "body"]).select("digest", "id", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
        )
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(documents(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without their exact copies: one row of each group, also where copies share an id."""
    rows = numbered(docs)
    return one_of_each(rows, exact_duplicates(rows, ROW), "keep_id", F.length(text_of("text")))
