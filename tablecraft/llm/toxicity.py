"""Toxicity by a weighted pattern grammar over clauses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tablecraft.llm.frames import documents, held_out, labelled_sample, text_of
from tablecraft.sources.tables import table

LETTERS = re.compile(r"[^\W\d_]+")
MOST_LABELLED = 30_000
# The probability from which a document counts as toxic.
THRESHOLD = 0.7
# The grammar's fixed classes in English, German, French and Spanish. Threats are beginnings, which stand for all forms of a verb.
THREATS = tuple("kill hurt destroy beat punch stab shoot töte töten tötet schlag schläg vernicht tuer tuera tuerai frapp détrui matar mataré golpe destrui destruy".split())
TARGETS = frozenset("you your youre u du dich dir ihr euch tu toi vous te tú usted ustedes".split())
NEGATIONS = frozenset("not never nobody no cannot without ohne pas sans sin nicht kein keine niemals jamais nunca jamás".split())
REPORTS = frozenset("said says called wrote quoted sagte sagt nannte schrieb dit disait écrit dijo dice escribió".split())
NOT_ENDINGS = ("n't", "n\u2019t")
CLAUSE_END = tuple(".!?;:")
# How a word leaves its clause: open, closed, or closed with an announcement of what follows.
OPEN, CLOSED, ANNOUNCED = range(3)

# Classes of words, in the order in which a word is looked up.
PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# States of the composed machine: what stands before a word in its clause.
FREE, NEGATED, REPORTED = range(3)
NEXT_STATE = {(FREE, NEGATION): NEGATED, (REPORTED, NEGATION): NEGATED, (FREE, REPORT): REPORTED}
# Share of its weight that an insult or threat keeps in each state.
KEPT = {FREE: 1.0, NEGATED: 0.6, REPORTED: 0.7}
THREAT_WEIGHT, TARGET_BONUS = 1.0, 1.25

STEM_LENGTHS = range(3, 9)
CACHED_WORDS = 300_000


def word_stems(word: str) -> list[str]:
    """The whole word, marked by a closing $, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEM_LENGTHS if n <= len(word))]


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Weights of word stems that mark toxic texts, from (text, label) rows.

    Equal texts count once. A stem must occur in 1% of the toxic texts (3 at
    least) and be over 20 times as frequent there as in the others. The sample is
    bounded, and so is the number of stems that come back.
    """
    texts = sample.select("text", "label").distinct()
    words = texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    starts = F.transform(F.array(*[F.lit(n) for n in STEM_LENGTHS]), lambda n: F.when(F.length("word") >= n, F.substring(F.col("word"), F.lit(1), n)))
    stems = counts.withColumn("stem", F.explode(F.array_compact(F.concat(F.array(F.concat("word", F.lit("$"))), starts))))
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = stems.where(F.col("toxic") >= max(3, toxic // 100)).withColumn("weight", weight).where(F.col("weight") > 3.0)
    return {r["stem"]: r["weight"] for r in found.select("stem", "weight").collect()}


@dataclass
class ClauseGrammar:
    """Scores the clauses of a text in which an insult or a threat stands."""

    insults: dict[str, float]
    known: dict[str, tuple[int, float, int]] = field(default_factory=dict)

    def _look_up(self, chunk: str) -> tuple[int, float, int]:
        """Class and weight of what stands between two blanks, and how it leaves the clause."""
        kind, weight = PLAIN, 0.0
        for word in LETTERS.findall(chunk):
            insult = max((self.insults.get(stem, 0.0) for stem in word_stems(word)), default=0.0)
            if insult > weight:
                kind, weight = INSULT, insult
            elif kind == PLAIN:
                kind = next((k for k, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) if word in words), PLAIN)
                kind = THREAT if kind == PLAIN and word.startswith(THREATS) else kind
        if kind == PLAIN and chunk.rstrip(".,!?;:\"").endswith(NOT_ENDINGS):
            kind = NEGATION
        bare = chunk.rstrip("\"'\u201d\u00bb)")
        ends = ANNOUNCED if bare.endswith(":") else CLOSED if bare.endswith(CLAUSE_END) else OPEN
        return kind, THREAT_WEIGHT if kind == THREAT else weight, ends

    def evidence(self, text: str) -> tuple[float, float]:
        """Sum of the scores of all matched clauses, and the highest of them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, chunks = self.known, text.lower().split()
        for chunk in set(chunks).difference(known):
            known[chunk] = self._look_up(chunk)
        found = [known[chunk] for chunk in chunks]
        if not any(weight for _, weight, _ in found):
            return 0.0, 0.0
        total = highest = score = 0.0
        state, aimed = FREE, False
        for kind, weight, ends in [*found, (PLAIN, 0.0, CLOSED)]:
            score += weight * KEPT[state]
            aimed |= kind == TARGET
            state = NEXT_STATE.get((state, kind), state)
            if ends:
                score *= TARGET_BONUS if aimed else 1.0
                total, highest = total + score, max(highest, score)
                # What somebody is said to say goes on behind the colon.
                state = REPORTED if ends == ANNOUNCED and state == REPORTED else FREE
                aimed, score = False, 0.0
        return total, highest


def _features(total: np.ndarray, highest: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(highest)])


def _evidence(insults: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(insults)
        for batch in batches:
            total, highest = zip(*(grammar.evidence(t.as_py()) for t in batch.column(1)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.float64()), pa.array(highest, pa.float64())], names=["id", "total", "highest"])

    return run


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Coefficients of a penalised logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _scores(docs: DataFrame, labels: DataFrame, carried: Column, most_labelled: int) -> DataFrame:
    """``carried`` of each document as ``id``, beside the document's score."""
    sample = labelled_sample(docs, labels, "toxic", most_labelled).withColumn("third", F.pmod(F.xxhash64("text"), F.lit(3)))
    insults = learn_insults(sample.where("third < 2"))
    calibration = sample.where("third = 2").select("label", "text").mapInArrow(_evidence(insults), "id int, total double, highest double").toPandas()
    weights = fit_logistic(_features(calibration["total"].to_numpy(), calibration["highest"].to_numpy()), calibration["id"].to_numpy())
    texts = docs.select(carried.alias("id"), text_of("text").alias("text"))
    found = texts.mapInArrow(_evidence(insults), StructType([texts.schema["id"]]).add("total", DoubleType()).add("highest", DoubleType()))
    logit = F.lit(float(weights[0])) + F.log1p("total") * float(weights[1]) + F.log1p("highest") * float(weights[2])
    return found.select("id", (1 / (1 + F.exp(-logit))).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, threshold: float = THRESHOLD) -> DataFrame:
    """Probability that each document is toxic.

    Fits on at most ``most_labelled`` documents whose id is not held out: two
    thirds of them teach the insult stems, the rest calibrate clause scores to
    probabilities. Only the text enters a score. A null or empty text has no
    clauses and gets the lowest score; without labels every score is 0.5.
    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    found = _scores(docs, labels, F.col("doc_id").cast("long"), most_labelled)
    scored = found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return score_toxicity(documents(spark, folder), table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not predicted to be toxic. Each row is judged by its own text, whatever its id."""
    whole = F.struct(*(docs[c] for c in docs.columns))
    return _scores(docs, table(spark, folder, "labels"), whole, MOST_LABELLED).where(F.col("score") < THRESHOLD).select("id.*")
