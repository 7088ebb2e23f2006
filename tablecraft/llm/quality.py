"""Document quality from text features, shrunk towards what is known of its site."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import documents, held_out, labelled_sample, text_of
from tablecraft.llm.toxicity import fit_logistic
from tablecraft.sources.tables import stored, table

# Weight of a prior that groups never depart from.
MOST_STRENGTH = 1e9
SIGNS = "|!*%&$#@<>{}=~^_\\"


def text_shape(text: str) -> list[float]:
    """Shares that tell prose from menus, shouting, junk and stuttering, and the text's length."""
    words = text.split()
    n = max(1, len(words))
    signs = sum(map(text.count, SIGNS))
    repeats = sum(map(eq, words, words[1:]))
    return [
        1.0, min(1.0, signs / n), repeats / n, sum(map(str.isupper, words)) / n, min(1.0, text.count("\n") / n), len(set(words)) / n,
        float(np.log1p(len(words))) / 10, min(20.0, len(text) / n) / 20,
    ]


def _classifier(weights: np.ndarray | None):
    """Log odds of each text, or its features where there are no weights yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [text_shape(t.as_py()) for t in batch.column("text")]
            rest = batch.drop_columns(["text"])
            out = pa.array(shapes, pa.list_(pa.float64())) if weights is None else pa.array(np.array(shapes).reshape(-1, 8) @ weights)
            yield pa.RecordBatch.from_arrays([*rest.columns, out], names=[*rest.schema.names, "out"])

    return run


def site_strengths(sites: DataFrame) -> tuple[float, float, float]:
    """Mean score of the corpus, and how many documents the priors of hosts and of sections weigh as much as.

    A prior weighs as much as the variance within sections divided by that between
    the groups, which is estimated from their means' spread beyond chance.
    """
    mean, section = F.col("host_good") / F.col("host_n"), F.col("good") / F.col("n")
    r = sites.agg(
        F.sum("n").alias("docs"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("sections"), F.sum(F.col("n") * F.col("n") / F.col("host_n")).alias("n_squares"),
        F.sum(F.col("squares") - F.col("good") * section).alias("within"), F.sum(F.col("n") * (section - mean) ** 2).alias("between"),
    ).first()
    if not r["docs"]:
        return 0.5, MOST_STRENGTH, MOST_STRENGTH
    corpus = min(max(r["good"] / r["docs"], 1e-6), 1 - 1e-6)
    by_host = sites.groupBy("_host").agg(F.first("host_good").alias("good"), F.first("host_n").alias("n"))
    h = by_host.agg(F.count(F.lit(1)).alias("hosts"), F.sum(F.col("n") * F.col("n") / r["docs"]).alias("n_squares"), F.sum(F.col("n") * (F.col("good") / F.col("n") - corpus) ** 2).alias("between")).first()
    within = max(r["within"], 0.0) / max(1, r["docs"] - r["sections"])

    def strength(between: float, free: int, weight: float) -> float:
        spread = (between - free * within) / weight if weight > 0 else 0.0
        return min(MOST_STRENGTH, max(within, 1e-9) / spread) if spread > 0 else MOST_STRENGTH

    return corpus, strength(h["between"], h["hosts"] - 1, r["docs"] - h["n_squares"]), strength(r["between"], r["sections"] - h["hosts"], r["docs"] - r["n_squares"])


def score_quality(
    docs: DataFrame, labels: DataFrame, host_column: str = "source", path_column: str = "lang", most_labelled: int = 30_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Probability that each document is of good quality.

    A logistic model of the text's shape, fitted on at most ``most_labelled``
    documents that are not held out, gives each document's own evidence. The mean
    of the other documents of its host, and of its section (path) of the host,
    tells about the site. Both are shrunk: a host's mean towards that of the corpus,
    a section's towards its host's, the more so the fewer documents there are. How
    much is learned from the data: where sites differ by no more than chance,
    they count for nothing. The section's log odds, less those of the corpus, add
    to the document's.

    Null hosts and sections form groups of their own, and a null text counts as
    empty. Returns doc_id, held_out, text_score, site_score, score and kept.
    """
    sample = labelled_sample(docs, labels, "quality", most_labelled).select("label", "text")
    shapes = sample.mapInArrow(_classifier(None), "label int, out array<double>").toPandas()
    features = np.array(shapes["out"].tolist()).reshape(-1, 8)
    weights = fit_logistic(features, shapes["label"].to_numpy(), penalty=0.01)

    texts = docs.select(F.col("doc_id").alias("id"), F.col(host_column).alias("host"), F.col(path_column).alias("path"), text_of("text").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema.fields}
    found = texts.mapInArrow(_classifier(weights), f"id {kinds['id']}, host {kinds['host']}, path {kinds['path']}, evidence double")
    found = stored(found.withColumn("text_score", 1 / (1 + F.exp(-F.col("evidence")))), "text-evidence")

    own = F.col("text_score")
    sections = found.groupBy("host", "path").agg(F.sum(own).alias("good"), F.sum(own * own).alias("squares"), F.count(F.lit(1)).alias("n"))
    hosts = sections.groupBy(F.col("host").alias("_host")).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    sites = stored(sections.join(hosts, sections["host"].eqNullSafe(hosts["_host"])).select(F.col("path").alias("_path"), "_host", "good", "squares", "n", "host_good", "host_n"), "sites")
    corpus, host_strength, path_strength = site_strengths(sites)
    prior = F.lit(corpus)

    def odds(p):
        return F.log(p / (1 - p))

    joined = found.join(sites, found["host"].eqNullSafe(sites["_host"]) & found["path"].eqNullSafe(sites["_path"]))
    # A document says nothing about its own site.
    host_score = (F.col("host_good") - own + host_strength * prior) / (F.col("host_n") - 1 + host_strength)
    site_score = (F.col("good") - own + path_strength * host_score) / (F.col("n") - 1 + path_strength)
    joined = joined.withColumn("site_score", F.least(F.greatest(site_score, F.lit(1e-6)), F.lit(1 - 1e-6)))
    score = 1 / (1 + F.exp(-(F.col("evidence") + odds(F.col("site_score")) - odds(prior))))
    scored = joined.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "text_score", "site_score", score.alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels table."""
    return score_quality(documents(spark, folder), table(spark, folder, "labels"))
