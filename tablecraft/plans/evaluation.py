"""Evaluation of a fixed document-quality score against labelled quality.

The score is ``n_chars / (n_chars + 1000)``; a document is predicted good
(1) when the score reaches 0.5. Labels without a document drop out. A null
score predicts 0, like any score below the cut; the ranking measures (ROC
curve and AUC) leave such rows out, since they have no place in the order.

Every measure starts from counts grouped by (actual, predicted) or by
distinct score, so the scored table itself is never gathered anywhere.
The curve and the AUC need running totals over the distinct scores; those
come from ``running_totals`` over ranges of scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.metrics import auc_from_counts, score_counts
from tablecraft.operators.windows import running_totals
from tablecraft.sources.tables import table

CUT = 0.5


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, actual, score, predicted) for every labels row whose document exists."""
    docs = table(spark, folder, "documents").select("doc_id", "n_chars")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("actual"))
    score = F.col("n_chars").cast("double") / (F.col("n_chars").cast("double") + F.lit(1000.0))
    return (
        labels.join(docs, "doc_id")
        .select("doc_id", "actual", score.alias("score"))
        .withColumn("predicted", F.when(F.col("score") >= CUT, 1).otherwise(0).cast("int"))
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return scored_documents(spark, folder).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy."""
    s = scored_documents(spark, folder).where(F.col("actual").isNotNull())
    c = s.agg(
        *[
            F.count(F.when((F.col("actual") == a) & (F.col("predicted") == p), 1)).alias(f"n{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def ratio(num: F.Column, den: F.Column) -> F.Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    def per_class(k: int) -> list[F.Column]:
        other = 1 - k
        tp = F.col(f"n{k}{k}")
        predicted = tp + F.col(f"n{other}{k}")
        support = tp + F.col(f"n{k}{other}")
        p = ratio(tp, predicted)
        r = ratio(tp, support)
        return [p, r, ratio(2 * p * r, p + r), support]

    c0, c1 = per_class(0), per_class(1)
    total = c0[3] + c1[3]
    accuracy = ratio(F.col("n00") + F.col("n11"), total)
    def row(label: str, precision: F.Column, recall: F.Column, f1: F.Column, support: F.Column) -> F.Column:
        return F.struct(
            F.lit(label).alias("report_row"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", *c0),
        row("1", *c1),
        row("accuracy", none, none, accuracy, total),
        row("macro avg", *[(a + b) / 2 for a, b in zip(c0[:3], c1[:3])], total),
        row("weighted avg", *[ratio(a * c0[3] + b * c1[3], total) for a, b in zip(c0[:3], c1[:3])], total),
    )
    return c.select(F.inline(rows))


def _score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(score, pos, neg) per distinct score of labelled, scored rows."""
    return score_counts(scored_documents(spark, folder), "score", "actual")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """(threshold, fpr, tpr): +inf first, then every distinct score in descending order."""
    counts = _score_counts(spark, folder)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.lit(1).alias("__one"))
    cum = running_totals(counts, [F.desc("score")], ["pos", "neg"])

    def rate(num: str, den: str) -> F.Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))

    # ``totals`` is one row: a broadcast equi-join on a constant key attaches it to every point.
    points = cum.withColumn("__one", F.lit(1)).join(F.broadcast(totals), "__one").select(
        F.col("score").alias("threshold"), rate("cum_neg", "N").alias("fpr"), rate("cum_pos", "P").alias("tpr")
    )
    start = totals.select(
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting one half."""
    return auc_from_counts(_score_counts(spark, folder))


# ---------------------------------------------------------------- DuckDB statements

_SCORED_SQL = """
WITH s AS (
  SELECT l.doc_id, l.quality::INT AS actual, d.n_chars / (d.n_chars + 1000.0) AS score
  FROM labels l JOIN documents d ON l.doc_id = d.doc_id
), scored AS (SELECT *, (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END)::INT AS predicted FROM s)
"""

CONFUSION_MATRIX_SQL = _SCORED_SQL + "SELECT actual, predicted, count(*) AS count FROM scored GROUP BY actual, predicted"

CLASSIFICATION_REPORT_SQL = _SCORED_SQL + """
, c AS (
  SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS n00, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS n01,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS n10, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS n11
  FROM scored WHERE actual IS NOT NULL
), k AS (
  SELECT 0 AS cls, n00 AS tp, n00 + n10 AS pred, n00 + n01 AS support FROM c
  UNION ALL SELECT 1, n11, n11 + n01, n11 + n10 FROM c
), m AS (
  SELECT cls, support,
         CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r
  FROM k
), f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
t AS (SELECT sum(support) AS total FROM f)
SELECT cls::VARCHAR AS report_row, p AS precision, r AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0.0 ELSE (SELECT n00 + n11 FROM c) / total END, total::BIGINT FROM t
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT total FROM t)::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN (SELECT total FROM t) = 0 THEN 0.0 ELSE sum(p * support) / (SELECT total FROM t) END,
  CASE WHEN (SELECT total FROM t) = 0 THEN 0.0 ELSE sum(r * support) / (SELECT total FROM t) END,
  CASE WHEN (SELECT total FROM t) = 0 THEN 0.0 ELSE sum(f1 * support) / (SELECT total FROM t) END,
  (SELECT total FROM t)::BIGINT FROM f
"""

ROC_CURVE_SQL = _SCORED_SQL + """
, r AS (SELECT * FROM scored WHERE actual IS NOT NULL AND score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual <> 1) AS N FROM r),
th AS (SELECT DISTINCT score AS threshold FROM r)
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT th.threshold,
  CASE WHEN N > 0 THEN (SELECT count(*) FROM r WHERE actual <> 1 AND score >= th.threshold) / N END,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM r WHERE actual = 1 AND score >= th.threshold) / P END
FROM th, tot
"""

ROC_AUC_SQL = _SCORED_SQL + """
, r AS (SELECT * FROM scored WHERE actual IS NOT NULL AND score IS NOT NULL),
pos AS (SELECT score FROM r WHERE actual = 1), neg AS (SELECT score FROM r WHERE actual <> 1)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM pos p, neg n)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""
