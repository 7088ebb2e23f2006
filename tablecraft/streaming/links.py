"""Append-only store of distinct links, fed by pages arriving as a stream.

Pages are read with Structured Streaming's file source. Each micro-batch
extracts its links with their smallest page_id and appends those that the store
lacks, or holds with a larger page id, as the batch's own partition
``batch=<id>``. Reading the store takes the smallest id per link, so it is exact
in whatever order pages arrive.

Restarts: the checkpoint records which files each batch read and which batches
committed. A batch that is replayed after a crash overwrites its own partition,
so no link is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.pages import links_of_pages
from tablecraft.session import path_exists

STORE_SCHEMA = "link string, first_page_id bigint, batch bigint"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def store_new_links(store: str):
    """foreachBatch handler: append the links that the store does not hold yet, or holds with a larger page id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = links_of_pages(batch).groupBy("link").agg(F.min("page_id").alias("first_page_id"))
        if path_exists(spark, store):
            earlier = spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("batch") < batch_id)
            known = earlier.groupBy("link").agg(F.min("first_page_id").alias("known_page_id"))
            fresh = fresh.join(known, "link", "left").where("known_page_id IS NULL OR first_page_id < known_page_id").drop("known_page_id")
        fresh.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    return handle


def start_link_collector(
    spark: SparkSession, pages_path: str, store: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``pages_path`` (a folder or glob of Parquet page files) into ``store``."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not any(ch in pages_path for ch in "*?[") and pages_path.endswith(".parquet"):
        # A single stored file streams as a one-file glob; a plain file path would be taken as a base folder.
        pages_path = pages_path[:-1] + "[" + pages_path[-1] + "]"
    writer = reader.parquet(pages_path).writeStream.foreachBatch(store_new_links(store)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_links(spark: SparkSession, store: str) -> DataFrame:
    """The link table: one row per stored link."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).groupBy("link").agg(F.min("first_page_id").alias("first_page_id"))
