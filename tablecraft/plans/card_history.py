"""What a card did before each of its transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import dealt, stored, table

DAY = 86_400


def card_history(transactions: DataFrame, span: int = DAY) -> DataFrame:
    """Adds each transaction's count and amount of the card's earlier ones within ``span`` seconds, and the time since the last.

    A card's time is cut into blocks of one span, so a card with a tenth of all
    rows is spread over its blocks. The span before time t covers the start of
    t's own block and the end of the block before. Both parts are running sums:
    the second one is the block's total less what lies before t - span, which a
    probe without amount looks up there.
    """
    times = transactions.groupBy("card1", F.col("transaction_dt").cast("long").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("transaction_amt").cast("decimal(28,8)")).alias("amount")
    )
    times = stored(times, "card-times")
    own = times.select("card1", "t", F.col("t").alias("at"), "n", "amount", F.lit(False).alias("probe"))
    probes = times.select("card1", "t", (F.col("t") - span).alias("at"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,8)").alias("amount"), F.lit(True).alias("probe"))
    events = own.unionByName(probes).withColumn("block", F.floor(F.col("at") / span))
    events = dealt(events, 2 * times.count(), "card1", "block")
    whole = Window.partitionBy("card1", "block")
    before = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def part(column: str):
        so_far = F.coalesce(F.sum(column).over(before), F.lit(0))
        return F.when(F.col("probe"), F.sum(column).over(whole) - so_far).otherwise(so_far)

    last = F.max(F.when(~F.col("probe"), F.col("at"))).over(before)
    parts = events.select("card1", "t", part("n").alias("n"), part("amount").alias("amount"), F.when(~F.col("probe"), last).alias("last"))
    sums = parts.groupBy("card1", "t").agg(F.sum("n").alias("previous_count"), F.sum("amount").cast("double").alias("previous_amount"), F.max("last").alias("last"))

    blocks = times.groupBy("card1", F.floor(F.col("t") / span).alias("block")).agg(F.max("t").alias("latest"))
    earlier = Window.partitionBy("card1").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("card1", "block", F.max("latest").over(earlier).alias("earlier"))
    known = sums.withColumn("block", F.floor(F.col("t") / span)).join(blocks, ["card1", "block"], "left")
    known = stored(known.select("card1", F.col("t").alias("transaction_dt"), "previous_count", "previous_amount", (F.col("t") - F.coalesce("last", "earlier")).alias("seconds_since_last")), "card-history")
    return transactions.join(known, ["card1", "transaction_dt"])


def card_history_features(spark: SparkSession, folder: str) -> DataFrame:
    history = card_history(table(spark, folder, "card_transactions").select("transaction_id", "card1", "transaction_dt", "transaction_amt"))
    return history.select("transaction_id", "previous_count", "previous_amount", "seconds_since_last")


CARD_HISTORY_FEATURES_SQL = """
SELECT transaction_id,
       count(*) OVER day AS previous_count,
       coalesce(sum(transaction_amt::DECIMAL(28,8)) OVER day, 0)::DOUBLE AS previous_amount,
       transaction_dt - max(transaction_dt) OVER ever AS seconds_since_last
FROM card_transactions
WINDOW day AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       ever AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
