"""Repeatable pseudo-random numbers from keys.

``unit_hash(seed, key)`` reads the first 8 hex digits of md5('<seed>:<key>') as
an unsigned integer over 2^32. It depends only on the key, so splits, folds and
samples are the same on every run, every engine and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str | Column, seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_label(key: str | Column, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'test' when the key's unit hash is below ``test_fraction``, else 'train'."""
    return F.when(unit_hash(key, seed) < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def fold_of(key: str | Column, folds: int, seed: int = 42) -> Column:
    """Fold number 0..folds-1 from the key's unit hash."""
    return F.floor(unit_hash(key, seed) * folds).cast("int")


def unit_hash_sql(key_sql: str, seed: int = 42) -> str:
    """The same unit hash written for DuckDB."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"
