"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.frames import ROW, documents, numbered, text_of
from tablecraft.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Ranks are whole numbers of three digits to the base of 1,024.
LEVELS, FAN = 3, 1024
COPIES = "_copies_drawn"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source (source_key, source_size).

    Sources in order of their key take the weights in turn. Targets share the
    total of all sizes by weight, and none exceeds ``most_repeats`` times its
    source's size. That cap binds for the sources whose size is smallest for
    their weight, so running sums in that order give the share of the others.
    """
    by_key, by_room = Window.orderBy("source_key"), Window.orderBy("room", "source_key")
    turn = (F.row_number().over(by_key) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats))).withColumn("room", F.col("cap") / F.col("weight"))
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    free = level.withColumn("water", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything))
    share = F.coalesce(F.least(F.col("cap"), F.col("water") * F.col("weight")), F.col("cap"))
    return free.select("source_key", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, tilt: float = 0.5, seed: int = 17,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How many words of each document a mix takes whose sources follow target weights.

    A source that is to appear t times over takes floor(t) whole copies of each
    document. The rest is a Pareto order sample: a document's rank is its random
    odds u / (1 - u) divided by its inclusion odds, and documents are taken in
    rank order while they fit into the missing words. Inclusion odds grow with the
    document's size to the power ``tilt``, so small documents come last. One more
    document, the one that fits best, fills up the rest. Random numbers come from a hash of the id and ``seed``.

    The rank at which a source is full is found by three rounds of grouped sums,
    each over a digit of the rank, so no task sorts a whole source.

    Null texts have size 0 and null sources form one source, last in order. Rows
    that repeat an id are drawn alike. Returns id, size, source_size, target,
    copies (how often the document is taken) and taken (its words times copies).
    """
    key = F.when(F.col(source_column).isNull(), "b").otherwise(F.concat(F.lit("a"), F.col(source_column)))
    sized = stored(docs.select(F.col(id_column).alias("id"), key.alias("source_key"), word_count(text_of(text_column)).alias("size")), "sizes")
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    plan = source_targets(sources, weights, most_repeats).join(sources.select("source_key", "mean_size"), "source_key")
    repeats = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats)))).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(repeats + 1e-9)).withColumn("part", F.greatest(repeats - F.col("whole"), F.lit(0.0)))
    plan = stored(plan.withColumn("missing", F.col("part") * F.col("source_size")), "source-plan")

    u = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.least(F.greatest(F.col("part"), F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = part / (1 - part) * F.pow(F.greatest(F.col("size"), F.lit(1)) / F.greatest(F.col("mean_size"), F.lit(1.0)), tilt)
    pareto = u / (1 - u) / odds
    rank = F.floor(pareto / (1 + pareto) * (FAN**LEVELS)).cast("long")
    ranked = stored(sized.join(plan, "source_key").withColumn("rank", F.least(rank, F.lit(FAN**LEVELS - 1))), "ranked")

    # Narrow down the rank at which each source is full, one digit at a time.
    state = plan.select("source_key", F.lit(0).cast("long").alias("full_rank"), F.col("missing").alias("left"))
    for level in range(LEVELS):
        width = FAN ** (LEVELS - 1 - level)
        digits = ranked.where("size > 0").select("source_key", "size", F.floor(F.col("rank") / width).alias("digit")).join(state, "source_key")
        digits = digits.where(F.floor(F.col("digit") / FAN) == F.col("full_rank")) if level else digits
        sums = digits.groupBy("source_key", "digit").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        until = Window.partitionBy("source_key").orderBy("digit")
        sums = sums.withColumn("before", F.sum("words").over(until) - F.col("words"))
        state = sums.where("before <= left").groupBy("source_key").agg(
            F.max("digit").alias("full_rank"), F.max_by(F.col("left") - F.col("before"), "digit").alias("left")
        )
        state = stored(state, "full-rank")

    # What is still missing then goes to the one document left whose size comes nearest to it.
    open_docs = ranked.where("size > 0").join(state, "source_key").where("rank >= full_rank")
    misfit = F.abs(F.col("size") - F.col("left"))
    last = open_docs.where(misfit < F.col("left")).groupBy("source_key").agg(F.min(F.struct(misfit.alias("misfit"), "rank", "id")).alias("last"))
    ends = state.select("source_key", "full_rank").join(last.select("source_key", F.struct("last.rank", "last.id").alias("last")), "source_key", "left")
    # Stored, so that both sides of the join are plain reads: Spark can then send the small one everywhere or split a large source.
    drawn = ranked.join(stored(ends, "source-ends"), "source_key", "left")
    chosen = (F.col("rank") < F.col("full_rank")) | F.struct("rank", "id").eqNullSafe(F.col("last"))
    extra = F.when(F.coalesce(chosen, F.lit(False)) & (F.col("part") > 0), 1).otherwise(0)
    copies = F.least(F.col("whole") + extra, F.lit(most_repeats)).cast("int")
    return drawn.select(F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with source weights 5, 2 and 1 in turn."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them. Rows that share an id, or have none, are drawn each for itself."""
    rows = numbered(docs)
    copies = mix_sources(rows, id_column=ROW).where("copies > 0").select(ROW, F.sequence(F.lit(1), F.col("copies")).alias(COPIES))
    return rows.join(copies, ROW).withColumn(COPIES, F.explode(COPIES)).select(*docs.columns)
