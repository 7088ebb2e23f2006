"""Column profiling: summaries, moments, correlations, histograms, box plots,
kernel density and least-squares trends.

Each profile is one aggregation pass (partial aggregation on every executor,
a single small merge), followed by work on a result of a few rows.
"""

from __future__ import annotations

import math
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.windows import column_values, exact_quantiles


def _stack(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def unpivot_row(df: DataFrame, prefixes: list[str], fields: list[str], name_col: str) -> DataFrame:
    """Turn a one-row frame with columns ``<prefix>__<field>`` into one row per prefix."""
    structs = [
        F.struct(F.lit(p).alias(name_col), *[F.col(f"{p}__{f}").alias(f) for f in fields]) for p in prefixes
    ]
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std and variance, min, exact interpolated quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        measures = (F.count(x), F.avg(x), F.stddev_samp(x), F.var_samp(x), F.min(x), F.max(x))
        aggs += [m.alias(f"{c}__{name}") for name, m in zip(("count", "mean", "std", "variance", "min", "max"), measures)]
    moments = unpivot_row(df.agg(*aggs), cols, ["count", "mean", "std", "variance", "min", "max"], "column_name")
    quartiles = exact_quantiles(column_values(df, cols), "column_name", "x", [0.25, 0.5, 0.75])
    q = F.col("quantiles")
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "variance", "min", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), "max"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Row count plus each column's Spark type and null count, in one pass."""
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def shape_moments(df: DataFrame, col: str) -> DataFrame:
    """Population skewness and excess kurtosis of ``col``, raw and of its natural log (values > 0)."""
    x = F.col(col).cast("double")
    lx = F.when(x > 0, F.log(x))
    one = df.agg(
        F.count(x).alias("raw__n"), F.skewness(x).alias("raw__skewness"), F.kurtosis(x).alias("raw__kurtosis"),
        F.count(lx).alias("log__n"), F.skewness(lx).alias("log__skewness"), F.kurtosis(lx).alias("log__kurtosis"),
    )
    return unpivot_row(one, ["raw", "log"], ["n", "skewness", "kurtosis"], "measure")


def correlation_pairs(df: DataFrame, cols: list[str], target: str | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlation of every unordered column pair in one pass.

    Uses the numerically stable ``covar_pop``/``stddev_pop`` aggregates over
    rows where both values are present; a constant side gives NULL. Pairs
    with ``target`` as second column are ranked by |corr| (ties share a rank).
    """
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"p{i}__n"),
            F.covar_pop(xa, xb).alias(f"p{i}__cov"),
            F.stddev_pop(xa).alias(f"p{i}__sa"),
            F.stddev_pop(xb).alias(f"p{i}__sb"),
        ]
    one = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        denom = F.col(f"p{i}__sa") * F.col(f"p{i}__sb")
        corr = F.when((F.col(f"p{i}__n") >= 2) & (denom > 0), F.col(f"p{i}__cov") / denom)
        structs.append(
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"p{i}__n").alias("n"), corr.alias("corr"))
        )
    out = one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    if target is None:
        return out
    # at most len(cols) - 1 rows take part in this window
    w = Window.partitionBy(F.col("col_b") == target).orderBy(F.abs("corr").desc_nulls_last())
    return out.withColumn(
        "target_rank", F.when((F.col("col_b") == target) & F.col("corr").isNotNull(), F.rank().over(w)).cast("int")
    )


def value_bounds(df: DataFrame, col: str) -> tuple:
    """(min, max, count) of non-null values: a bounded three-number result."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    return r["lo"], r["hi"], r["n"]


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of [lo + (i-1)w, lo + iw), the last bin closed; all in bin 1 when hi == lo.

    The arithmetic guess is corrected against the same bound expressions used
    for the reported edges, so edge values land where the edges say.
    """
    if hi == lo:
        return F.lit(1)
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.lit(lo) + (guess - 1).cast("double") * F.lit(w)
    upper = F.lit(lo) + guess.cast("double") * F.lit(w)
    fixed = F.when(x < lower, guess - 1).when((x >= upper) & (guess < bins), guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts over observed bounds; every bin appears (0 when empty)."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    lo, hi, n = value_bounds(df.select(x.alias("x")), "x")
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    w = (hi - lo) / bins
    counts = (
        df.where(x.isNotNull()).groupBy(equal_width_bin(x, lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    edges = spark.createDataFrame(
        [(i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins + 1)],
        "bin int, lower double, upper double",
    )
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def cumulative_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Running count and share of values up to each bin (a window over ``bins`` rows)."""
    h = histogram(df, col, bins)
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return h.select(
        "bin", "upper",
        F.sum("count").over(w).cast("bigint").alias("cumulative_count"),
        (F.sum("count").over(w) / F.sum("count").over(total)).alias("cumulative_share"),
    )


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, IQR, 1.5-IQR whiskers and outlier count per group.

    Whiskers need a second pass over the rows against the per-group fences.
    """
    x = F.col(col).cast("double")
    data = df.where(x.isNotNull()).select(by, x.alias("x"))
    q = exact_quantiles(data, by, "x", [0.25, 0.5, 0.75]).select(
        by, F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    fenced = data.join(q, by).groupBy(by).agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo_fence) | (F.col("x") > hi_fence)).alias("outliers"),
    )
    return q.join(fenced, by).select(by, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def kernel_density(df: DataFrame, col: str, points: int = 50, log: bool = False) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid over the data's range.

    Bandwidth is s * n^(-1/5) (s = sample std). The grid is known after one
    bounds pass, so all ``points`` kernel sums are computed in one more
    aggregation pass: no explode of rows times grid points.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    if log:
        x = F.when(x > 0, F.log(x))
    data = df.select(x.alias("x")).where(F.col("x").isNotNull())
    r = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"), F.stddev_samp("x").alias("s")).first()
    n, lo, hi, s = r["n"], r["lo"], r["hi"], r["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    sums = data.agg(*[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - F.col("x")) / F.lit(h), 2))).alias(f"g{i}") for i, g in enumerate(grid)]).first()
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    rows = [(i + 1, g, float(sums[f"g{i}"]) * norm) for i, g in enumerate(grid)]
    return spark.createDataFrame(rows, "point int, x double, density double")


def pairwise_trends(df: DataFrame, cols: list[str]) -> DataFrame:
    """Least-squares slope, intercept and r^2 for every ordered pair of columns, one pass."""
    pairs = list(permutations(cols, 2))
    aggs = []
    for i, (xc, yc) in enumerate(pairs):
        xv, yv = F.col(xc).cast("double"), F.col(yc).cast("double")
        aggs += [
            F.regr_slope(yv, xv).alias(f"p{i}__slope"),
            F.regr_intercept(yv, xv).alias(f"p{i}__intercept"),
            F.regr_r2(yv, xv).alias(f"p{i}__r2"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(xc).alias("x_col"), F.lit(yc).alias("y_col"),
            F.col(f"p{i}__slope").alias("slope"), F.col(f"p{i}__intercept").alias("intercept"), F.col(f"p{i}__r2").alias("r2"),
        )
        for i, (xc, yc) in enumerate(pairs)
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row, col) and their share within each row value."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    # the window runs over the grouped counts (one row per pair), not the input rows
    w = Window.partitionBy(row)
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n/accuracy) from mergeable sketches."""
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), probabilities, accuracy).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"), F.col("q").alias("amount"))).alias("z")
    ).select(F.col("z.probability").alias("probability"), F.col("z.amount").alias("amount"))
