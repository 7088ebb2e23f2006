"""Model training and evaluation with Spark ML.

Every estimator here trains with distributed aggregation (normal equations,
L-BFGS/OWL-QN gradients, tree histograms) over the rows where they lie; only
fitted parameters, bounded by the feature count and not the row count, reach
the driver. Train, test, validation and fold membership come from the key's
unit hash (``functions.hashing``), so they are the same on every run and
need no sampling pass or global sort. Every trained model is written under
the shared folder and read back before use, so what is scored is what was
saved.

Regression jobs take a frame of (id, features, label) rows; penalties are
stated on the original scale and converted here. Spark fits linear models
with the label divided by its standard deviation s (population for the
normal equations, sample for L-BFGS/OWL-QN), which leaves the
L1 term as given but divides the L2 term by s: the objective solved is
``(1/2n)·Σr² + regParam·α·‖b‖₁ + regParam·(1−α)/(2s)·‖b‖²``.
"""

from __future__ import annotations

import math
import time

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.hashing import fold_of, unit_hash
from tablecraft.session import fresh_folder
from tablecraft.sources.tables import spread, stored, table

TEST_FRACTION = 0.2
SEED = 42


# ---------------------------------------------------------------- shared pieces


def with_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    """Add an ML vector column from an array column; float values widen exactly to double."""
    return df.withColumn(out, array_to_vector(F.col(array_col).cast("array<double>")))


def feature_names(n: int) -> list[str]:
    return [f"x{i + 1}" for i in range(n)]


def persisted(model, spark: SparkSession, purpose: str, loader):
    """Write ``model`` to a fresh folder under the shared root and load it back with ``loader``."""
    path = fresh_folder(spark, purpose)
    model.write().overwrite().save(path)
    return loader.load(path)


def coefficient_table(spark: SparkSession, name: str, intercept: float, coefficients) -> DataFrame:
    """(model, term, coefficient) rows: 'intercept', then 'x1'.. in feature order."""
    values = [float(c) for c in coefficients]
    rows = [(name, "intercept", float(intercept))] + [(name, t, v) for t, v in zip(feature_names(len(values)), values)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def rmse_of(df: DataFrame, label: str = "label", prediction: str = "prediction") -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def hash_split(df: DataFrame, key: str) -> DataFrame:
    """Add ``h``, the key's unit hash: rows with h below the test fraction are test rows."""
    return df.withColumn("h", unit_hash(key, SEED))


# ---------------------------------------------------------------- least squares


def least_squares(train: DataFrame, sum_penalty: float = 0.0, label: str = "label") -> LinearRegressionModel:
    """Minimise Σr² + sum_penalty·‖b‖² with an unpenalised intercept, by the normal equations."""
    # The normal-equation solver scales the label by its population standard deviation.
    n, s = train.agg(F.count(F.lit(1)), F.stddev_pop(label)).first()
    reg = sum_penalty / n * s if n and s else 0.0
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            standardization=False, solver="normal", fitIntercept=True).fit(train)


def penalised_least_squares(train: DataFrame, l1: float, l2: float, label: str = "label") -> LinearRegressionModel:
    """Minimise (1/2n)·Σr² + l1·‖b‖₁ + l2·‖b‖² (intercept unpenalised) with OWL-QN to tight tolerance."""
    s = train.agg(F.stddev_samp(label)).first()[0] or 0.0
    reg = l1 + 2.0 * l2 * s
    alpha = l1 / reg if reg else 0.0
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=alpha,
                            standardization=False, solver="l-bfgs", maxIter=5000, tol=1e-12, fitIntercept=True).fit(train)


def fit_linear(rows: DataFrame) -> DataFrame:
    """Least squares with intercept on the train rows, saved; one row per term."""
    spark = rows.sparkSession
    train = hash_split(rows, "id").where(F.col("h") >= TEST_FRACTION)
    model = persisted(least_squares(train), spark, "linear-model", LinearRegressionModel)
    return coefficient_table(spark, "linear", model.intercept, model.coefficients)


# Penalties of the regularised fits, as (model, l1 on mean-square scale, l2 on mean-square scale);
# ridge is stated on the sum-of-squares scale (Σr² + 1.0·‖b‖²) and converted per row count.
RIDGE_SUM_PENALTY = 1.0
LASSO_L1 = 0.1
ELASTIC_L1, ELASTIC_L2 = 0.05, 0.025


def fit_regularized(rows: DataFrame) -> DataFrame:
    """Ridge, lasso and elastic-net coefficients on the train rows, each saved and reloaded."""
    spark = rows.sparkSession
    train = hash_split(rows, "id").where(F.col("h") >= TEST_FRACTION).cache()
    fits = {
        "ridge": least_squares(train, RIDGE_SUM_PENALTY),
        "lasso": penalised_least_squares(train, LASSO_L1, 0.0),
        "elastic_net": penalised_least_squares(train, ELASTIC_L1, ELASTIC_L2),
    }
    tables = []
    for name, model in fits.items():
        model = persisted(model, spark, f"{name}-model", LinearRegressionModel)
        tables.append(coefficient_table(spark, name, model.intercept, model.coefficients))
    train.unpersist()
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def split_errors(scored: DataFrame, split: str = "split") -> DataFrame:
    """Rows, MSE and RMSE of (label, prediction) per split."""
    mse = F.avg(F.pow(F.col("label") - F.col("prediction"), 2))
    return scored.groupBy(split).agg(F.count(F.lit(1)).alias("rows"), mse.alias("mse")).select(
        split, "rows", "mse", F.sqrt("mse").alias("rmse")
    )


def _fold_fits(rows: DataFrame, folds: int, sum_penalty: float = 0.0):
    """Yield (fold, model, held-out rows) for each fold, fitting on the other folds."""
    keyed = stored(rows.withColumn("fold", fold_of("id", folds, SEED)), "folds")
    for f in range(folds):
        model = least_squares(keyed.where(F.col("fold") != f), sum_penalty)
        yield f, model, keyed.where(F.col("fold") == f)


def cross_validate(rows: DataFrame, folds: int = 3) -> DataFrame:
    """Held-out RMSE per fold of least squares fitted on the other folds, then their mean and population std."""
    spark = rows.sparkSession
    scores = []
    for f, model, held in _fold_fits(rows, folds):
        scores.append((str(f), model.transform(held).agg(rmse_of(held)).first()[0]))
    values = [s for _, s in scores]
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    return spark.createDataFrame(scores + [("mean", mean), ("std", std)], "fold string, rmse double")


def out_of_fold(rows: DataFrame, folds: int = 3) -> DataFrame:
    """Every row predicted by the least-squares model of the other folds."""
    parts = [model.transform(held).select(F.col("id").alias("vec_id"), F.col("fold").cast("int"), "prediction")
             for f, model, held in _fold_fits(rows, folds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GRID_ALPHAS = [0.1, 1.0, 10.0]


def grid_search(rows: DataFrame, alphas: list[float] = GRID_ALPHAS, folds: int = 3) -> DataFrame:
    """Cross-validated RMSE of ridge fits per penalty; the best is refitted on all rows and saved."""
    spark = rows.sparkSession
    keyed = rows.withColumn("fold", fold_of("id", folds, SEED)).cache()
    results = []
    for a in alphas:
        rmses, seconds = [], 0.0
        for f in range(folds):
            start = time.perf_counter()
            model = least_squares(keyed.where(F.col("fold") != f), a)
            seconds += time.perf_counter() - start
            held = keyed.where(F.col("fold") == f)
            rmses.append(model.transform(held).agg(rmse_of(held)).first()[0])
        mean = sum(rmses) / folds
        std = math.sqrt(sum((r - mean) ** 2 for r in rmses) / folds)
        results.append([a, mean, std, seconds / folds])
    order = sorted(range(len(results)), key=lambda i: (results[i][1], results[i][0]))
    for rank, i in enumerate(order, start=1):
        results[i].insert(3, rank)
    best = results[order[0]][0]
    persisted(least_squares(keyed, best), spark, "ridge-best-model", LinearRegressionModel)
    keyed.unpersist()
    return spark.createDataFrame([tuple(r) for r in results], "alpha double, mean_rmse double, std_rmse double, rank int, fit_seconds double")


LEARNING_SIZES = [0.1, 0.3, 1.0]


def learning_curve(rows: DataFrame, sizes: list[float] = LEARNING_SIZES) -> DataFrame:
    """Train and validation RMSE of least squares on nested shares of the training pool."""
    spark = rows.sparkSession
    keyed = hash_split(rows, "id").cache()
    validation = keyed.where(F.col("h") < TEST_FRACTION)
    pool = keyed.where(F.col("h") >= TEST_FRACTION)
    dims = len(rows.select("features").first()[0]) if rows.limit(1).count() else 0
    out = []
    for s in sizes:
        train = pool.where((F.col("h") - TEST_FRACTION) / (1 - TEST_FRACTION) < s)
        n = train.count()
        if n < dims + 2:
            out.append((s, n, None, None))
            continue
        model = least_squares(train)
        out.append((s, n, model.transform(train).agg(rmse_of(train)).first()[0],
                    model.transform(validation).agg(rmse_of(validation)).first()[0]))
    keyed.unpersist()
    return spark.createDataFrame(out, "size double, rows bigint, train_rmse double, validation_rmse double")


# ---------------------------------------------------------------- trees


def forest(train: DataFrame, trees: int = 100) -> RandomForestRegressionModel:
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=8,
                                 featureSubsetStrategy="onethird", subsamplingRate=1.0, seed=SEED).fit(train)


def fit_forest(rows: DataFrame) -> DataFrame:
    """Forest trained on train rows, saved; (vec_id, y, prediction) for every test row."""
    spark = rows.sparkSession
    keyed = hash_split(rows, "id")
    model = persisted(forest(keyed.where(F.col("h") >= TEST_FRACTION)), spark, "forest-model", RandomForestRegressionModel)
    test = keyed.where(F.col("h") < TEST_FRACTION)
    return model.transform(test).select(F.col("id").alias("vec_id"), F.col("label").alias("y"), "prediction")


VALIDATION_UPPER = 0.3


def fit_boosted(rows: DataFrame) -> DataFrame:
    """Boosted trees that stop adding trees when the validation slice (never trained on) stops improving."""
    spark = rows.sparkSession
    keyed = hash_split(rows, "id")
    train = keyed.where(F.col("h") >= TEST_FRACTION).withColumn("is_validation", F.col("h") < VALIDATION_UPPER)
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=300, maxDepth=3, stepSize=0.1,
                       validationIndicatorCol="is_validation", validationTol=0.001, seed=SEED)
    model = persisted(gbt.fit(train), spark, "boosted-model", GBTRegressionModel)
    test = keyed.where(F.col("h") < TEST_FRACTION)
    return model.transform(test).select(F.col("id").alias("vec_id"), F.col("label").alias("y"), "prediction")


def feature_importance(rows: DataFrame) -> DataFrame:
    """Forest importances on all rows, named x1.. and ranked (ties to the earlier feature)."""
    spark = rows.sparkSession
    model = persisted(forest(rows), spark, "forest-importance-model", RandomForestRegressionModel)
    values = [float(v) for v in model.featureImportances.toArray()]
    names = feature_names(len(values))
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rows_out = [(names[i], values[i], r) for r, i in enumerate(order, start=1)]
    return spark.createDataFrame(rows_out, "feature string, importance double, rank int")


TOP_FEATURES = 10


def select_top_features(rows: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Rows reduced to the ``k`` features the forest ranks highest, as named columns."""
    ranked = feature_importance(rows).where(F.col("rank") <= k).orderBy("rank").collect()
    keep = [(r.feature, int(r.feature[1:]) - 1) for r in ranked]
    values = vector_to_array("features")
    return rows.select("id", "label", *[values[i].alias(name) for name, i in keep])


# ---------------------------------------------------------------- classifiers on embeddings


def _embedding_rows(spark: SparkSession, folder: str) -> DataFrame:
    e = table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    return hash_split(with_vector(e, "embedding"), "vec_id")


LOGISTIC_L2 = 0.5  # Σ log-loss + 0.5·‖w‖²


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2-penalised logistic regression of (label < 5) on the train vectors; one row per term."""
    rows = _embedding_rows(spark, folder).withColumn("target", (F.col("label") < 5).cast("double"))
    train = rows.where(F.col("h") >= TEST_FRACTION).cache()
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="target", regParam=2 * LOGISTIC_L2 / n if n else 0.0,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=10000, tol=1e-12)
    model = persisted(lr.fit(train), spark, "logistic-model", LogisticRegressionModel)
    train.unpersist()
    return coefficient_table(spark, "logistic", model.intercept, model.coefficients)


def fit_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """One-versus-rest hinge-loss scorers over the classes; the best-scoring class for every test vector."""
    rows = _embedding_rows(spark, folder).withColumn("target", F.col("label").cast("double"))
    ovr = OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), featuresCol="features", labelCol="target", parallelism=CLASSES)
    model = persisted(ovr.fit(rows.where(F.col("h") >= TEST_FRACTION)), spark, "svm-model", OneVsRestModel)
    test = rows.where(F.col("h") < TEST_FRACTION)
    return model.transform(test).select("vec_id", F.col("label").cast("int"), F.col("prediction").cast("int"))


MLP_HIDDEN = [64, 32]
CLASSES = 10


def fit_mlp(spark: SparkSession, folder: str, hidden: list[int] = MLP_HIDDEN) -> DataFrame:
    """Dense network over the vectors with the chosen hidden layers; test predictions and class probabilities."""
    rows = _embedding_rows(spark, folder).withColumn("target", F.col("label").cast("double"))
    dims = len(rows.select("features").first()[0])
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="target", layers=[dims, *hidden, CLASSES],
                                         maxIter=200, seed=SEED)
    model = persisted(mlp.fit(rows.where(F.col("h") >= TEST_FRACTION)), spark, "mlp-model",
                      MultilayerPerceptronClassificationModel)
    test = rows.where(F.col("h") < TEST_FRACTION)
    return model.transform(test).select(
        "vec_id", F.col("label").cast("int"), F.col("prediction").cast("int"),
        vector_to_array("probability").alias("probabilities"),
    )


# ---------------------------------------------------------------- naive Bayes word model


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes of document language with add-one smoothing, written out as a table.

    The model is the table itself: per class a prior row (term '') and one
    row for every vocabulary token, computed from grouped counts. Tokens a
    class never uses get the smoothed floor ln(1 / (tokens in class + V)).
    All classes with their token counts form a single row, which fans out each
    vocabulary row to one row per class.
    """
    from tablecraft.functions.text import tokens

    docs = spread(table(spark, folder, "documents")).where(F.col("lang").isNotNull()).select(F.col("lang").alias("class"), tokens("text").alias("t"))
    words = docs.select("class", F.explode("t").alias("term"))
    counts = words.groupBy("class", "term").agg(F.count(F.lit(1)).alias("n")).cache()
    class_docs = docs.groupBy("class").agg(F.count(F.lit(1)).alias("docs"))
    class_tokens = counts.groupBy("class").agg(F.sum("n").alias("tokens"))
    classes = stored(class_docs.join(class_tokens, "class", "left").fillna(0, ["tokens"]), "classes")
    vocab = counts.select("term").distinct()
    total_docs, v = classes.agg(F.sum("docs")).first()[0] or 1, vocab.count()
    every_class = classes.agg(F.collect_list(F.struct("class", (F.col("tokens") + v).alias("den"))).alias("classes"))
    grid = vocab.crossJoin(every_class).select("term", F.inline("classes"))
    terms = grid.join(counts, ["class", "term"], "left").select("class", "term", F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("den")).alias("log_prob"))
    priors = classes.select("class", F.lit("").alias("term"), F.log(F.col("docs") / F.lit(float(total_docs))).alias("log_prob"))
    path = fresh_folder(spark, "naive-bayes-model")
    priors.unionByName(terms).write.mode("overwrite").parquet(path)
    counts.unpersist()
    return spark.read.parquet(path)


# ---------------------------------------------------------------- Gaussian naive Bayes on vowels

HELD_OUT_SOURCES = ("src2", "src8", "src14")
VOWELS = "aeiou"
SMOOTHING = 1e-9


def vowel_shares(docs: DataFrame) -> DataFrame:
    """Adds ``shares``: how often each plain vowel occurs per character of the text's words. Texts without words go."""
    low = F.lower("text")
    letters = F.length(F.regexp_replace(low, r"[^\p{L}\p{N}_]+", ""))
    counts = [(F.length(low) - F.length(F.replace(low, F.lit(v), F.lit("")))) / F.col("letters") for v in VOWELS]
    return docs.withColumn("letters", letters).where("letters > 0").withColumn("shares", F.array(*counts)).drop("letters")


def gaussian_bayes_holdout(spark: SparkSession, folder: str, held_out: tuple[str, ...] = HELD_OUT_SOURCES) -> DataFrame:
    """Language of the documents from held-out sources, by Gaussian naive Bayes on their vowels.

    The model is one row per language: prior, means and variances. It is saved,
    and travels to the documents as a single row that holds all languages.
    """
    docs = vowel_shares(spread(table(spark, folder, "documents")).where("lang IS NOT NULL").select("doc_id", "lang", "source", "text")).drop("text")
    docs = stored(docs.withColumn("is_held_out", F.coalesce(F.col("source").isin(*held_out), F.lit(False))), "vowel-shares")
    train = docs.where("NOT is_held_out")
    share = [F.col("shares")[i] for i in range(len(VOWELS))]
    widest, rows = train.agg(F.greatest(*[F.var_pop(s) for s in share]), F.count(F.lit(1))).first()
    fitted = train.groupBy("lang").agg(
        F.log(F.count(F.lit(1)) / F.lit(float(max(1, rows)))).alias("prior"),
        F.array(*[F.avg(s) for s in share]).alias("means"),
        F.array(*[F.var_pop(s) + SMOOTHING * (widest or 0.0) for s in share]).alias("variances"),
    )
    model = stored(fitted, "gaussian-bayes-model").agg(F.sort_array(F.collect_list(F.struct("lang", "prior", "means", "variances"))).alias("languages"))

    def score(language):
        terms = [
            F.log(language["variances"][i]) + F.pow(share[i] - language["means"][i], F.lit(2.0)) / language["variances"][i] for i in range(len(VOWELS))
        ]
        return F.struct((language["prior"] - 0.5 * sum(terms[1:], terms[0])).alias("score"), language["lang"].alias("lang"))

    scored = docs.where("is_held_out").crossJoin(model)
    return scored.select("doc_id", "lang", F.array_max(F.transform("languages", score))["lang"].alias("predicted"))


GAUSSIAN_BAYES_HOLDOUT_SQL = r"""
WITH d AS (
  SELECT doc_id, lang, coalesce(source IN ('src2', 'src8', 'src14'), false) AS held_out, lower(text) AS t,
         length(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', '', 'g')) AS n
  FROM documents WHERE lang IS NOT NULL
),
s AS (
  SELECT doc_id, lang, held_out, v, (length(t) - length(replace(t, v, ''))) / n AS x
  FROM d, (SELECT unnest(['a', 'e', 'i', 'o', 'u']) AS v) WHERE n > 0
),
floor AS (SELECT max(x) * 1e-9 AS e FROM (SELECT var_pop(x) AS x FROM s WHERE NOT held_out GROUP BY v)),
m AS (SELECT lang AS class, v, avg(x) AS mean, var_pop(x) + (SELECT e FROM floor) AS var, count(*) AS docs FROM s WHERE NOT held_out GROUP BY lang, v),
scored AS (
  SELECT doc_id, lang, class, ln(any_value(docs)) + sum(-0.5 * ln(var) - (x - mean) ** 2 / (2 * var)) AS score
  FROM s JOIN m USING (v) WHERE held_out GROUP BY doc_id, lang, class
)
SELECT doc_id, lang, arg_max(class, score) AS predicted FROM scored GROUP BY doc_id, lang
"""
