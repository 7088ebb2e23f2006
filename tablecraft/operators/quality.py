"""Data-quality audits: key uniqueness, not-null and length rules, dangling
references, duplicate detection and per-row validation with reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, key: str, required: list[str], max_len: dict[str, int]) -> DataFrame:
    """One row per column: NULL count, over-long values, and (on the key) duplicate key values."""
    one = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns],
        *[
            F.count_if(F.char_length(F.col(c)) > F.lit(max_len[c])).alias(f"{c}__long") if c in max_len else F.lit(0).cast("bigint").alias(f"{c}__long")
            for c in df.columns
        ],
    )
    dups = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
        F.count(F.lit(1))
    ).scalar()
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in required).alias("required"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__long").alias("too_long"),
            (dups if c == key else F.lit(0).cast("bigint")).alias("duplicate_keys"),
        )
        for c in df.columns
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent value (NULL references pass)."""
    keys = parent.select(F.col(parent_column).alias("__ref")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__ref"), "left_anti")


def orphan_summary(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """(reference, orphan_rows, orphan_values) for one declared reference."""
    return orphans(child, column, parent, parent_column).agg(
        F.lit(name).alias("reference"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(F.col(column)).alias("orphan_values"),
    )


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by two or more rows, with row count and number of distinct full rows.

    NULL key parts group together. Exact row versions are counted by a first
    aggregation over full rows (partial, map-side), so a hot key never gathers
    its rows in one task.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(*key)
        .agg(F.sum("__copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def validation_reasons(required: list[str], domains: dict[str, Column | tuple]) -> Column:
    """Array of 'missing:<col>' and 'unknown:<col>' reasons, in the order given.

    ``domains`` maps a column to a list of allowed values or to a Column
    predicate that is true for allowed values.
    """
    cols = list(dict.fromkeys([*required, *domains]))
    parts = []
    for c in cols:
        if c in required:
            parts.append(F.when(F.col(c).isNull(), F.lit(f"missing:{c}")))
        if c in domains:
            rule = domains[c]
            ok = F.col(c).isin(list(rule)) if isinstance(rule, (list, tuple, set)) else rule
            parts.append(F.when(F.col(c).isNotNull() & ~ok, F.lit(f"unknown:{c}")))
    return F.array_compact(F.array(*parts))


def validate_records(df: DataFrame, key: list[str], required: list[str], domains: dict) -> DataFrame:
    """Key columns plus ``valid`` and ``reasons`` for every row."""
    return df.select(*key, validation_reasons(required, domains).alias("reasons")).select(
        *key, (F.size("reasons") == 0).alias("valid"), "reasons"
    )


def split_valid(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows (with their reasons) as two frames."""
    return marked.where("valid"), marked.where("NOT valid")


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
