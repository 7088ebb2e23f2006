"""Monthly order totals, kept up to date while order exports arrive.

The stream remembers every order id it has counted, so a copy counts once
however late it comes, and no order is dropped as too late. Each micro-batch
writes all months' totals to a folder named by its number. A batch that is
replayed after a stop writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.functions.money import as_cents
from tablecraft.session import stable_folder
from tablecraft.sources.tables import streamed

TOTALS = "month date, orders bigint, freight decimal(38,2), batch bigint"


def start_monthly_totals(headers: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Reads all order headers that have arrived since the last run and updates the totals in ``store``."""
    counted = headers.select("order_id", "order_date", "freight").dropDuplicates(["order_id"])
    totals = counted.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(as_cents("freight", 28)).alias("freight")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def monthly_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals as of the last batch."""
    stored = spark.read.schema(TOTALS).parquet(store)
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == last).select("month", "orders", F.col("freight").cast("double").alias("freight"))


def monthly_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and freight per month. Progress and totals belong to the input folder and last across runs."""
    run = stable_folder(spark, "monthly-orders", folder)
    start_monthly_totals(streamed(spark, folder, "order_headers"), f"{run}/totals", f"{run}/progress").awaitTermination()
    return monthly_totals(spark, f"{run}/totals")


MONTHLY_ORDERS_SQL = """
WITH o AS (SELECT order_id, any_value(order_date) AS order_date, any_value(freight) AS freight FROM order_headers GROUP BY order_id)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders, sum(round(freight::DOUBLE, 2)::DECIMAL(28,2))::DOUBLE AS freight
FROM o GROUP BY month
"""
