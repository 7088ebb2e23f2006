"""Parquet tables stored one file (or folder) per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [table(spark, folder, n) for n in names]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions than that.

    For tables of few, large rows (documents, web pages) a small file is one
    scan task, yet each row costs real CPU (tokenising, regular expressions).
    A large table already scans in at least as many tasks and is left alone,
    so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def dealt(df: DataFrame, rows: int, *keys: str, task_rows: int = 1 << 20) -> DataFrame:
    """``df`` shuffled by ``keys`` into tasks of about ``task_rows`` of its ``rows``, so that a task's memory doesn't grow with the table."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // task_rows)), *keys)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: work is not repeated, and lost executors cost nothing."""
    path = f"{fresh_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def streamed(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table as a stream of its files, those that arrive later included."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A table may be one file or a folder of them. A pattern finds both; a plain file path would be taken as a folder.
    return reader.parquet(path[:-1] + "[t]")
