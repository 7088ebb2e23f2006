"""Training-run summaries from an event history: epochs, best loss, the epoch
that first reached it, and where patience-based early stopping would stop.

A run's epochs are its non-null loss events in (ts, event_id) order, events
without a time or id last. The
history is sorted once by (run, ts, event_id); each sorted partition of a run
is a block, so a run with a third of all events is still spread over many
tasks. Epoch numbers and the running minimum come from per-block totals and
small per-run windows over blocks.

Early stopping with patience p stops at the first epoch e > p where none of
the last p losses beat the minimum before them. Since the running minimum only
falls at improvement epochs (a loss below every earlier one), that is the
first improvement epoch i followed by no improvement in i+1..i+p, stopping at
i + p when the run lasts that long. Improvements are checked against their
next p epochs by an equi-join on (run, epoch), which spreads evenly however
hot a run is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import stored, table

PATIENCE = 3
RUN = ["run_null", "run_key"]


def epochs(history: DataFrame) -> DataFrame:
    """(run_null, run_key, run, epoch, loss, improved) for every non-null loss, epochs numbered per run from 1."""
    h = history.where(F.col("loss").isNotNull()).select(
        F.col("run").isNull().alias("run_null"), F.coalesce("run", F.lit(0)).alias("run_key"), "run", "ts", "event_id", "loss"
    )
    ordered = h.orderBy(*RUN, F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq")
    )
    ordered = stored(ordered, "ordered-epochs")
    blocks = ordered.groupBy(*RUN, "part").agg(F.count(F.lit(1)).alias("n"), F.min("loss").alias("block_min"))
    earlier = Window.partitionBy(*RUN).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *RUN, "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.min("block_min").over(earlier).alias("min_before_block"),
    )
    inside = Window.partitionBy(*RUN, "part").orderBy("seq")
    before_row = inside.rowsBetween(Window.unboundedPreceding, -1)
    joined = ordered.join(blocks, [*RUN, "part"])
    prior = F.least(F.col("min_before_block"), F.min("loss").over(before_row))
    return joined.select(
        *RUN, "run",
        (F.col("offset") + F.row_number().over(inside)).cast("int").alias("epoch"),
        "loss",
        (prior.isNull() | (F.col("loss") < prior)).alias("improved"),
    )


def summarize(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: epochs, best_loss, best_epoch (first reaching it) and stop_epoch (NULL when never stopped)."""
    e = stored(epochs(history), "epochs")
    per_run = e.groupBy(*RUN).agg(
        F.first("run").alias("run"),
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.min("loss").alias("best_loss"),
        F.max(F.when(F.col("improved"), F.col("epoch"))).cast("int").alias("best_epoch"),
    )
    imp = e.where("improved").select(*RUN, "epoch")
    ahead = imp.select(*RUN, F.col("epoch").alias("i"), F.explode(F.sequence(F.lit(1), F.lit(patience))).alias("d"))
    ahead = ahead.select(*RUN, "i", (F.col("i") + F.col("d")).alias("epoch"))
    followed = ahead.join(imp, [*RUN, "epoch"], "left_semi").select(*RUN, F.col("i").alias("epoch")).distinct()
    quiet = imp.join(followed, [*RUN, "epoch"], "left_anti")
    stops = quiet.join(per_run.select(*RUN, "epochs"), RUN).where(F.col("epoch") + patience <= F.col("epochs")).groupBy(*RUN).agg(
        F.min(F.col("epoch") + patience).cast("int").alias("stop_epoch")
    )
    return per_run.join(stops, RUN, "left").select("run", "epochs", "best_loss", "best_epoch", "stop_epoch")


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    ev = table(spark, folder, "events").select(F.col("user_id").alias("run"), "ts", "event_id", F.col("value").alias("loss"))
    return summarize(ev)


SUMMARIZE_RUNS_SQL = """
WITH r AS (
  SELECT user_id AS run, value AS loss, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST) AS epoch
  FROM events WHERE value IS NOT NULL
), p AS (
  SELECT *, min(loss) OVER (PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 3 PRECEDING) AS before_min,
            min(loss) OVER (PARTITION BY run ORDER BY epoch ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last3,
            min(loss) OVER (PARTITION BY run) AS best
  FROM r
)
SELECT run, count(*)::INT AS epochs, min(loss) AS best_loss,
       (min(epoch) FILTER (WHERE loss = best))::INT AS best_epoch,
       (min(epoch) FILTER (WHERE epoch > 3 AND last3 >= before_min))::INT AS stop_epoch
FROM p GROUP BY run
"""
