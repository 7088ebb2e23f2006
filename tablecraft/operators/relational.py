"""Relational building blocks: top-k, set differences, tagged unions and ranks that stay distributed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact duplicate removal, over all or the named columns."""
    return (df.select(*cols) if cols else df).distinct()


def dedupe_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows of a table whose rows equal in ``key`` are full copies.

    Shuffles on the key only, so a following join or aggregation on the key
    reuses the partitioning instead of shuffling again.
    """
    return df.dropDuplicates(key)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """At most k rows in ``order`` (a bounded TakeOrderedAndProject, no global sort)."""
    return df.orderBy(*order).limit(k)


def top_distinct_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Every row whose non-null ``col`` is among the k highest distinct values (ties kept).

    The k values come from a bounded top-k over distinct values, then a
    broadcast semi join: no global window and no single-partition sort.
    """
    values = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(F.col(col).desc()).limit(k)
    return df.join(F.broadcast(values), on=col, how="left_semi")


def head_tail(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """First and last n rows by ``order`` with ``which_end`` and ``position`` (1 = most extreme)."""
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    head = df.orderBy(*asc).limit(n).withColumn("which_end", F.lit("head"))
    tail = df.orderBy(*desc).limit(n).withColumn("which_end", F.lit("tail"))
    w_head = Window.partitionBy("which_end").orderBy(*asc)
    w_tail = Window.partitionBy("which_end").orderBy(*desc)
    return head.withColumn("position", F.row_number().over(w_head)).unionByName(
        tail.withColumn("position", F.row_number().over(w_tail))
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_tagged(frames_by_tag: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Distinct union of frames, each row tagged with its source name."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames_by_tag.items()]
    return union_all(tagged).distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both (NULLs compare equal)."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame, mode: str) -> DataFrame:
    """Three meanings of A minus B.

    anti: every A row whose value is absent from B, repeats kept (null-safe);
    set: distinct A rows absent from B; multiset: each B row removes one equal A row.
    """
    if mode == "anti":
        cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
        return a.join(b, on=cond, how="left_anti")
    if mode == "set":
        return a.subtract(b)
    if mode == "multiset":
        return a.exceptAll(b)
    raise ValueError(f"unknown mode {mode!r}")


def above_average(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the mean of its non-null values (scalar subquery)."""
    mean = df.select(F.avg(col)).scalar()
    return df.where(F.col(col) > mean)


def rank_desc(df: DataFrame, count_col: str, rank_col: str = "rank", by: list[str] | None = None) -> DataFrame:
    """Competition rank: 1 + number of rows (within ``by``) with a greater ``count_col``.

    Computed over the distinct count values, which are few (at most about the
    square root of twice the total), then joined back by value: no window over
    all rows, so no single-partition sort however large ``df`` is.
    """
    by = by or []
    levels = df.groupBy(*by, count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.withColumn(rank_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return df.join(F.broadcast(ranks), on=[*by, count_col], how="inner")


def value_counts(df: DataFrame, cols: list[str], name: str = "count") -> DataFrame:
    """Frequency of each combination of ``cols`` (NULL is its own value); partial aggregation."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_unique(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Exact distinct non-null counts of several columns per key."""
    return df.groupBy(*keys).agg(*[F.count_distinct(F.col(c)).alias(alias) for alias, c in cols.items()])


def collect_sorted(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Ascending list of the non-null ``col`` values per key, repeats kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(name))
