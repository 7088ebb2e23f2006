"""Folder trees of whole files, one row per file.

Folders are listed inside tasks, first the top one and then each of its
subfolders by a task of its own, and the files found are dealt to tasks that read
them. So neither paths nor contents pass through the driver, and empty files are
rows like any other. Hidden files and folders, whose names start with '.' or '_',
are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_AT_ONCE = 64


def file_system(path: str):
    """The Arrow file system behind a path, the path's place on it, and what stands before the place."""
    from pyarrow.fs import FileSystem

    if "://" not in path:
        path = "file://" + re.sub("^(file:)?/*", "/", path)
    system, place = FileSystem.from_uri(path)
    return system, place, re.sub("^file://$", "file:", path.rstrip("/").removesuffix(place.rstrip("/")))


def _listed(deep: bool):
    """What folders hold: everything below them, or one level only. Files are passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSelector, FileType

        for batch in batches:
            for path, folder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not folder:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([False])], names=["path", "folder"])
                    continue
                system, place, before = file_system(path)
                found = [
                    (before + info.path, info.type == FileType.Directory) for info in system.get_file_info(FileSelector(place, recursive=deep))
                    if not re.search("/[._]", info.path[len(place.rstrip("/")):])
                ]
                found = [entry for entry in found if not (deep and entry[1])]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([f for _, f in found], pa.bool_())], names=["path", "folder"])

    return run


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for paths in batched(batch.column(0).to_pylist(), FILES_AT_ONCE):
            contents = []
            for path in paths:
                system, place, _ = file_system(path)
                with system.open_input_file(place) as file:
                    contents.append(file.read())
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents, pa.binary())], names=["path", "content"])


def whole_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every non-hidden file under ``root``, empty files included."""
    # A number is given to each repartition, as Spark would otherwise merge these short rows into one task.
    tasks = 4 * spark.sparkContext.defaultParallelism
    top = spark.createDataFrame([(root, True)], "path string, folder boolean").mapInArrow(_listed(False), "path string, folder boolean")
    files = top.repartition(tasks).mapInArrow(_listed(True), "path string, folder boolean")
    return files.select("path").repartition(tasks).mapInArrow(_contents, "path string, content binary")


def read_text_files(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """(path, doc_name, label, text): name without ``suffix``, label the parent folder, text decoded as UTF-8."""
    files = whole_files(spark, root)
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return files.select(
        "path",
        F.when(name.endswith(suffix), F.expr(f"substring(element_at(split(path, '/'), -1), 1, length(element_at(split(path, '/'), -1)) - {len(suffix)})"))
        .otherwise(name)
        .alias("doc_name"),
        F.element_at(parts, -2).alias("label"),
        F.decode("content", "UTF-8").alias("text"),
    )


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """(path, name, length, modified) of every non-hidden file under ``root``, without reading contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "length", "modificationTime")
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"), "length", F.col("modificationTime").alias("modified"))


def file_inventory(spark: SparkSession, root: str, expected: DataFrame) -> DataFrame:
    """Files under ``root`` set against the ``name`` column of ``expected``.

    One row per name seen on either side: path and length when stored,
    ``expected`` and ``missing`` (expected but not stored) flags.
    """
    stored = file_listing(spark, root).select("name", "path", "length")
    wanted = expected.select("name").distinct().withColumn("expected", F.lit(True))
    joined = stored.join(wanted, "name", "full")
    return joined.select(
        "name", "path", "length",
        F.coalesce("expected", F.lit(False)).alias("expected"),
        (F.col("expected").isNotNull() & F.col("path").isNull()).alias("missing"),
    )
