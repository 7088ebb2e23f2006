"""Orders that arrive as files over time: archives of delimited text, and a stored table that grows by load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.money import as_cents
from tablecraft.plans.load import DECLARED
from tablecraft.session import fresh_folder
from tablecraft.sources.compressed import zip_lines
from tablecraft.sources.delimited import typed_lines
from tablecraft.sources.tables import stored

ORDERS = DECLARED["order_headers"]


def load_archived_orders(spark: SparkSession, root: str, target: str | None = None, encoding: str = "latin-1") -> DataFrame:
    """Typed order headers from zip archives under ``root``, whose members are '|'-separated text with a header line.

    Lines that don't fit the declared columns go to ``<target>/rejects`` with their
    member and a reason; all others to ``<target>/orders``, which is returned.
    The archives are read once.
    """
    target = target or fresh_folder(spark, "archived-orders")
    lines = zip_lines(spark, root, encoding).where("line_no > 1").select("member", "line")
    typed = stored(typed_lines(lines, ORDERS), "typed-lines")
    typed.where("reason IS NOT NULL").select("member", "line", "reason").write.parquet(f"{target}/rejects")
    typed.where("reason IS NULL").drop("line", "reason").write.parquet(f"{target}/orders")
    return spark.read.parquet(f"{target}/orders")


def load_delivery(delivery: DataFrame, target: str) -> None:
    """Puts a delivery into the table under ``target``, one folder per load_date.

    A date in the delivery replaces all rows that the table has for it. Other dates
    are not touched, so loading the same delivery again changes nothing. Rows of
    one date go to a few tasks, whatever number of dates comes at once.
    """
    spread = delivery.repartition("load_date", F.pmod(F.xxhash64("order_id"), F.lit(4)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(target)


def load_dated_exports(deliveries: list[DataFrame]) -> DataFrame:
    """Loads deliveries of order headers in turn into a new stored table, and sums up the table per load date.

    Returns load_date, delivery (the one its rows came with), row_count, orders and freight.
    """
    spark = deliveries[0].sparkSession
    target = f"{fresh_folder(spark, 'dated-orders')}/table"
    for delivery in deliveries:
        load_delivery(delivery, target)
    loaded = spark.read.schema(deliveries[0].schema).parquet(target)
    return loaded.groupBy("load_date").agg(
        F.max("delivery").alias("delivery"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("orders"),
        F.sum(as_cents("freight")).cast("double").alias("freight"),
    )
