"""URL filter: hand-kept rules, and a character language model for the URLs that no rule fits."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import stored, table

Rule = tuple[str, str]
PAGE_RULES: tuple[Rule, ...] = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

LONGEST_GRAM = 5
# A string is frequent where it makes up this share of all positions, so at most
# 1 / FREQUENT_SHARE strings of each length can be.
FREQUENT_SHARE = 1e-5
# Weight of the shorter context's probability, in characters.
BACK_OFF = 4.0
CHARACTERS = 128


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null. A rule fits its host, subdomains and paths that start as it does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _grams(text: Column) -> Column:
    """All strings of 1 to LONGEST_GRAM characters that end at each position; ^ marks the start."""
    whole = F.concat(F.lit("^"), text)
    ends = F.sequence(F.lit(2), F.length(whole))
    lengths = F.array(*[F.lit(n) for n in range(1, LONGEST_GRAM + 1)])
    at = F.transform(ends, lambda end: F.transform(F.filter(lengths, lambda n: n <= end), lambda n: F.substring(whole, end - n + 1, n)))
    return F.when(F.length(text) > 0, F.flatten(at))


def url_model(urls: DataFrame) -> DataFrame:
    """Log-probability ratios of characters after their context, from (address, accepted) rows.

    Two variable-order Markov models, of accepted and of rejected URLs, smooth
    each context's counts with the next shorter context, which also discounts
    strings seen once. Every string is kept, so the model grows with the URLs.
    ``gain`` is what a string adds to the ratio of its own ending, so the gains of
    all strings that end at a position sum up to the ratio of the longest known one. ``frequent`` marks the strings whose number is bounded.
    """
    grams = urls.select("accepted", F.explode(_grams(F.col("address"))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.sum(F.col("accepted").cast("long")).alias("yes"), F.sum((~F.col("accepted")).cast("long")).alias("no"))
    counts = stored(counts.withColumn("length", F.length("gram")), "grams")
    total = counts.where("length = 1").agg(F.coalesce(F.sum(F.col("yes") + F.col("no")), F.lit(0))).first()[0]
    seen_often = (F.col("yes") + F.col("no") >= total * FREQUENT_SHARE).alias("frequent")
    counted = counts.select("*", seen_often)

    levels: list[DataFrame] = []
    for length in range(1, LONGEST_GRAM + 1):
        own = counted.where(F.col("length") == length)
        context = F.substring("gram", 1, length - 1)
        seen = counts.where(F.col("length") == length).groupBy(context.alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        own = own.withColumn("context", context).join(seen, "context")
        if levels:
            shorter = levels[-1].select(F.col("gram").alias("ending"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
            own = own.withColumn("ending", F.substring("gram", 2, length - 1)).join(shorter, "ending")
        else:
            own = own.withColumn("q_yes", F.lit(1 / CHARACTERS)).withColumn("q_no", F.lit(1 / CHARACTERS))
        own = own.withColumn("p_yes", (F.col("yes") + BACK_OFF * F.col("q_yes")) / (F.col("all_yes") + BACK_OFF))
        own = own.withColumn("p_no", (F.col("no") + BACK_OFF * F.col("q_no")) / (F.col("all_no") + BACK_OFF))
        gain = F.log(F.col("p_yes") / F.col("p_no")) - F.log(F.col("q_yes") / F.col("q_no"))
        levels.append(stored(own.select("gram", "frequent", "p_yes", "p_no", gain.alias("gain")), "url-model"))
    return reduce(DataFrame.unionByName, levels).select("gram", "gain", "frequent")


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``score`` to rows with a unique ``row`` and an ``address``: the mean log ratio of its characters, null where it has none.

    Frequent strings make up most of every URL. Their gains are broadcast, which
    FREQUENT_SHARE bounds, and summed up where the URLs lie. Only the rare
    strings of a URL are shuffled to the rest of the model, and none of them is hot.
    """
    grams = urls.select("row", F.explode(_grams(F.col("address"))).alias("gram"))
    frequent, rare = F.broadcast(model.where("frequent").select("gram", "gain")), model.where("NOT frequent").select("gram", "gain")
    near = grams.join(frequent, "gram").groupBy("row").agg(F.sum("gain").alias("gain"))
    far = grams.join(frequent, "gram", "left_anti").join(rare, "gram").groupBy("row").agg(F.sum("gain").alias("gain"))
    sums = near.unionByName(far).groupBy("row").agg(F.sum("gain").alias("_sum"))
    return urls.join(sums, "row", "left").withColumn("score", F.col("_sum") / F.length("address")).drop("_sum", "address")


def filter_urls(urls: DataFrame, rules: Sequence[Rule] = PAGE_RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict for each URL: the longest fitting rule's, else the language model's.

    URLs that a rule allows or blocks teach the model. A fifth of them, by a hash
    of the URL, is kept back to place the threshold where accepted and rejected
    URLs lie equally many standard deviations away. An address that can't be
    scored (no host and path, or nothing to learn from) is blocked.
    Repeated rows are judged one by one. Returns id, host, path, rule, verdict and score (null under a rule).
    """
    url = F.col(url_column)
    parts = urls.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    judged = stored(judged.select("*", "fit.rule", F.col("fit.verdict").alias("ruled")).drop("fit"), "judged-urls")

    known = judged.where("rule IS NOT NULL").select("row", "address", (F.col("ruled") == "allow").alias("accepted"))
    kept_back = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    model = url_model(known.where(~kept_back))
    tried = score_urls(known.where(kept_back), model).groupBy("accepted").agg(F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("spread"))
    sides = {r["accepted"]: (r["mean"], r["spread"] + 1e-9) for r in tried.collect() if r["mean"] is not None}
    (good, wide), (bad, narrow) = sides.get(True, (0.0, 1.0)), sides.get(False, (0.0, 1.0))
    threshold = (good * narrow + bad * wide) / (wide + narrow)

    open_urls = judged.withColumn("address", F.when(F.col("rule").isNull(), F.col("address")).otherwise(""))
    scored = score_urls(open_urls, model)
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return filter_urls(table(spark, folder, "pages"))
