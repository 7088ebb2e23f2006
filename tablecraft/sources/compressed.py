"""Line files delivered compressed: gzip files and zip archives.

Gzip files go through Spark's text source, which decompresses them with the
Hadoop codec (one task per file, as gzip cannot be split). Zip archives are
opened by seeking: one step lists their members, which are then dealt to tasks,
and each task unpacks its members line by line. So one large archive is read by
many tasks, and none holds more than a few lines of it.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.sources.files import file_system

LINES_SCHEMA = "path string, member string, line_no int, line string"
LINES_AT_ONCE = 5000


def open_archive(path: str) -> zipfile.ZipFile:
    """An archive on any file system that Arrow knows, read only where it is asked for."""
    system, place, _ = file_system(path)
    return zipfile.ZipFile(system.open_input_file(place))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_archive(path) as archive:
                files = [info for info in archive.infolist() if not info.is_dir()]
            columns = [[path] * len(files), [f.filename for f in files], [f.file_size for f in files]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["path", "member", "size"])


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """(path, member, size) of the ``*.zip`` archives under ``root``, from their directories alone."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(root).select("path")
    return archives.mapInArrow(_members, "path string, member string, size long")


def _member_lines(encoding: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # Lines end at line feeds and carriage returns only; form feeds and other separators stay in the line.
                with open_archive(path) as archive, io.TextIOWrapper(archive.open(member), encoding) as text:
                    for some in batched(enumerate(text, start=1), LINES_AT_ONCE):
                        numbers, lines = zip(*some, strict=True)
                        columns = [[path] * len(lines), [member] * len(lines), pa.array(numbers, pa.int32()), [line.removesuffix("\n") for line in lines]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["path", "member", "line_no", "line"])

    return run


def gzip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the ``*.gz`` text files under ``root``, numbered within each file."""
    # The text source keeps each line's raw bytes; they are decoded here as Latin-1.
    raw = spark.read.option("pathGlobFilter", "*.gz").text(root).select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("__seq"),
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
    )
    w = Window.partitionBy("path").orderBy("__seq")
    return raw.select("path", F.lit(None).cast("string").alias("member"), F.row_number().over(w).cast("int").alias("line_no"), "line")


def zip_lines(spark: SparkSession, root: str, encoding: str = "latin-1", task_bytes: int = 128 << 20) -> DataFrame:
    """Lines of every member of the ``*.zip`` archives under ``root``, numbered within each member.

    Members are dealt to tasks of about ``task_bytes`` unpacked bytes, and to every core at least.
    """
    members = archive_members(spark, root)
    total = members.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    return members.select("path", "member").repartition(tasks).mapInArrow(_member_lines(encoding), LINES_SCHEMA)


def compressed_lines(spark: SparkSession, root: str) -> DataFrame:
    """(path, member, line_no, line) for the ``*.gz`` files and ``*.zip`` archives directly under ``root``."""
    return gzip_lines(spark, root).unionByName(zip_lines(spark, root))
