"""Profiling, validation and feature jobs over card transactions.

Transactions are a large fact table with one hot card (a tenth of all rows)
and a long tail of rare cards. Profiles run as one aggregation pass each;
per-card state joins back by broadcast that Spark sizes itself so the hot card never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.hashing import fold_of, split_label, unit_hash
from tablecraft.operators import features, profiling, quality
from tablecraft.operators.relational import count_unique, value_counts
from tablecraft.session import fresh_folder, stable_folder
from tablecraft.sources.tables import table

PRODUCT_CODES = ["W", "C", "R", "H", "S"]
CARD_NETWORKS = ["visa", "mastercard", "american express", "discover"]
CARD_TYPES = ["debit", "credit"]


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "card_transactions")


def describe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_columns(transactions(spark, folder), ["transaction_amt", "transaction_dt", "card2", "addr1"])


def amount_shape_moments(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.shape_moments(transactions(spark, folder), "transaction_amt")


def transaction_correlations(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["transaction_amt", "transaction_dt", "card1", "card2", "addr1", "is_fraud"]
    return profiling.correlation_pairs(transactions(spark, folder), cols, target="is_fraud")


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(transactions(spark, folder), "transaction_amt", 20)


def amount_cumulative_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cumulative_histogram(transactions(spark, folder), "transaction_amt", 20)


def amount_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.kernel_density(transactions(spark, folder), "transaction_amt", points=50, log=True)


def pairwise_trends(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.pairwise_trends(transactions(spark, folder), ["transaction_amt", "card2", "addr1"])


def fraud_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.crosstab_share(transactions(spark, folder), "product_cd", "is_fraud")


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(transactions(spark, folder), ["product_cd", "p_emaildomain"])


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder)
    return t.groupBy("product_cd").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("card1").alias("cards"),
        F.count_distinct("p_emaildomain").alias("domains"),
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_quantiles(transactions(spark, folder), "transaction_amt", [0.01, 0.25, 0.5, 0.75, 0.99])


def approx_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(spark, folder).groupBy("product_cd").agg(
        F.approx_count_distinct("card1", rsd=0.01).cast("bigint").alias("approx_cards")
    )


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with ``valid`` and its reasons.

    Valid and rejected rows are written to folders of their own (valid=true and
    valid=false), and the result reads both.
    """
    marked = quality.validate_records(
        transactions(spark, folder),
        ["transaction_id"],
        required=["transaction_amt", "product_cd", "card1", "card4", "card6"],
        domains={
            "transaction_amt": F.col("transaction_amt") > 0,
            "product_cd": PRODUCT_CODES,
            "card4": CARD_NETWORKS,
            "card6": CARD_TYPES,
        },
    )
    path = fresh_folder(spark, "validated-transactions")
    marked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).select(*marked.columns)


def collapse_rare_cards(spark: SparkSession, folder: str, max_count: int = 100) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "card1")
    return features.collapse_rare(t, "card1", max_count, "card1_level").select("transaction_id", "card1_level")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "product_cd", "p_emaildomain")
    t = features.apply_codes(t, "product_cd", features.frequency_codes(t, "product_cd", "product_cd_code"), "product_cd_code", None)
    t = features.apply_codes(t, "p_emaildomain", features.frequency_codes(t, "p_emaildomain", "p_email_code"), "p_email_code", None)
    return t.select("transaction_id", "product_cd_code", "p_email_code")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "product_cd")
    return features.one_hot(t, "product_cd", "product_cd_onehot").drop("product_cd")


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "transaction_amt", "card2")
    return features.standardize(t, {"amt_z": "transaction_amt", "card2_z": "card2"}).select("transaction_id", "amt_z", "card2_z")


def rescale_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "transaction_amt", "transaction_dt")
    return features.rescale(t, {"amt_unit": "transaction_amt", "dt_unit": "transaction_dt"}).select("transaction_id", "amt_unit", "dt_unit")


def impute_values(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "card2", "addr1")
    return features.impute(t, {"card2_filled": ("card2", "mean"), "addr1_filled": ("addr1", "median")}).select(
        "transaction_id", "card2_filled", "addr1_filled"
    )


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(spark, folder).select("transaction_id", split_label("transaction_id", 0.2).alias("split"))


def sample_transactions(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Hash-threshold sample: a row is kept by its key alone, so reruns agree."""
    return transactions(spark, folder).where(unit_hash("transaction_id", seed) < fraction).select("transaction_id")


def target_encode(spark: SparkSession, folder: str, folds: int = 5, smoothing: float = 10.0) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "p_emaildomain", "is_fraud").withColumn(
        "fold", fold_of("transaction_id", folds)
    )
    return features.target_rate_out_of_fold(t, "p_emaildomain", "is_fraud", "fold", smoothing, "email_rate").select(
        "transaction_id", "fold", "email_rate"
    )


def add_noise(spark: SparkSession, folder: str, sigma: float = 0.5) -> DataFrame:
    t = transactions(spark, folder).select("transaction_id", "transaction_amt")
    scaled = features.standardize(t, {"amount_scaled": "transaction_amt"})
    return scaled.select(
        "transaction_id", "amount_scaled", (F.col("amount_scaled") + features.gaussian_noise("transaction_id", sigma)).alias("noisy")
    )


# ---------------------------------------------------------------- DuckDB statements

DESCRIBE_TRANSACTIONS_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  var_samp({c}::DOUBLE) AS variance, min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25,
  quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max
FROM card_transactions"""
    for c in ["transaction_amt", "transaction_dt", "card2", "addr1"]
) + ")"

AMOUNT_SHAPE_MOMENTS_SQL = """
WITH v AS (SELECT 'raw' AS measure, transaction_amt AS x FROM card_transactions WHERE transaction_amt IS NOT NULL
           UNION ALL SELECT 'log', ln(transaction_amt) FROM card_transactions WHERE transaction_amt > 0),
m AS (SELECT measure, avg(x) AS mu, count(*) AS n FROM v GROUP BY measure),
c AS (SELECT v.measure, m.n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4
      FROM v JOIN m USING (measure) GROUP BY v.measure, m.n)
SELECT measure, n::BIGINT AS n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM c
"""

FRAUD_CROSSTAB_SQL = """
SELECT product_cd, is_fraud, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY product_cd) AS share
FROM card_transactions GROUP BY product_cd, is_fraud
"""

EMAIL_DOMAIN_COUNTS_SQL = "SELECT product_cd, p_emaildomain, count(*) AS count FROM card_transactions GROUP BY ALL"

DISTINCT_COUNTS_SQL = """
SELECT product_cd, count(*) AS transactions, count(DISTINCT card1) AS cards, count(DISTINCT p_emaildomain) AS domains
FROM card_transactions GROUP BY product_cd
"""

VALIDATE_TRANSACTIONS_SQL = """
SELECT transaction_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT transaction_id, list_filter([
    CASE WHEN transaction_amt IS NULL THEN 'missing:transaction_amt' END,
    CASE WHEN transaction_amt <= 0 THEN 'unknown:transaction_amt' END,
    CASE WHEN product_cd IS NULL THEN 'missing:product_cd' END,
    CASE WHEN product_cd NOT IN ('W','C','R','H','S') THEN 'unknown:product_cd' END,
    CASE WHEN card1 IS NULL THEN 'missing:card1' END,
    CASE WHEN card4 IS NULL THEN 'missing:card4' END,
    CASE WHEN card4 NOT IN ('visa','mastercard','american express','discover') THEN 'unknown:card4' END,
    CASE WHEN card6 IS NULL THEN 'missing:card6' END,
    CASE WHEN card6 NOT IN ('debit','credit') THEN 'unknown:card6' END], lambda x: x IS NOT NULL) AS r
  FROM card_transactions)
"""

COLLAPSE_RARE_CARDS_SQL = """
SELECT transaction_id, CASE WHEN card1 IS NULL THEN NULL
  WHEN count(*) OVER (PARTITION BY card1) <= 100 THEN 'Others' ELSE card1::VARCHAR END AS card1_level
FROM card_transactions
"""

INDEX_CATEGORIES_SQL = """
WITH p AS (SELECT product_cd, row_number() OVER (ORDER BY count(*) DESC, product_cd) - 1 AS code
           FROM card_transactions WHERE product_cd IS NOT NULL GROUP BY product_cd),
     e AS (SELECT p_emaildomain, row_number() OVER (ORDER BY count(*) DESC, p_emaildomain) - 1 AS code
           FROM card_transactions WHERE p_emaildomain IS NOT NULL GROUP BY p_emaildomain)
SELECT t.transaction_id, p.code::INT AS product_cd_code, e.code::INT AS p_email_code
FROM card_transactions t LEFT JOIN p ON p.product_cd = t.product_cd LEFT JOIN e ON e.p_emaildomain = t.p_emaildomain
"""

STANDARDIZE_COLUMNS_SQL = """
SELECT transaction_id,
  CASE WHEN stddev_pop(transaction_amt) OVER () = 0 THEN CASE WHEN transaction_amt IS NOT NULL THEN 0.0 END
       ELSE (transaction_amt - avg(transaction_amt) OVER ()) / stddev_pop(transaction_amt) OVER () END AS amt_z,
  CASE WHEN stddev_pop(card2) OVER () = 0 THEN CASE WHEN card2 IS NOT NULL THEN 0.0 END
       ELSE (card2 - avg(card2) OVER ()) / stddev_pop(card2) OVER () END AS card2_z
FROM card_transactions
"""

RESCALE_COLUMNS_SQL = """
SELECT transaction_id,
  (transaction_amt - min(transaction_amt) OVER ()) / (max(transaction_amt) OVER () - min(transaction_amt) OVER ()) AS amt_unit,
  (transaction_dt - min(transaction_dt) OVER ()) / (max(transaction_dt) OVER () - min(transaction_dt) OVER ())::DOUBLE AS dt_unit
FROM card_transactions
"""

IMPUTE_VALUES_SQL = """
SELECT transaction_id, coalesce(card2::DOUBLE, (SELECT avg(card2) FROM card_transactions)) AS card2_filled,
       coalesce(addr1::DOUBLE, (SELECT quantile_cont(addr1, 0.5) FROM card_transactions)) AS addr1_filled
FROM card_transactions
"""

_H = "(('0x' || substr(md5('42:' || transaction_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0)"

SPLIT_ROWS_SQL = f"SELECT transaction_id, CASE WHEN {_H} < 0.2 THEN 'test' ELSE 'train' END AS split FROM card_transactions"

SAMPLE_TRANSACTIONS_SQL = f"SELECT transaction_id FROM card_transactions WHERE {_H} < 0.1"

TARGET_ENCODE_SQL = f"""
WITH t AS (SELECT transaction_id, p_emaildomain, is_fraud, floor(5 * {_H})::INT AS fold FROM card_transactions),
per AS (SELECT p_emaildomain, fold, count(*) AS n, sum(is_fraud) AS s FROM t GROUP BY ALL),
lvl AS (SELECT p_emaildomain, sum(n) AS n, sum(s) AS s FROM per GROUP BY ALL),
fl AS (SELECT fold, sum(n) AS n, sum(s) AS s FROM per GROUP BY fold),
g AS (SELECT sum(n) AS n, sum(s) AS s FROM per)
SELECT t.transaction_id, t.fold,
  ((l.s - p.s) + 10 * ((g.s - fl.s) / (g.n - fl.n))) / ((l.n - p.n) + 10) AS email_rate
FROM t JOIN per p ON p.p_emaildomain IS NOT DISTINCT FROM t.p_emaildomain AND p.fold = t.fold
JOIN lvl l ON l.p_emaildomain IS NOT DISTINCT FROM t.p_emaildomain JOIN fl ON fl.fold = t.fold CROSS JOIN g
"""

ONE_HOT_ENCODE_SQL = """
WITH lv AS (SELECT list(DISTINCT product_cd ORDER BY product_cd) AS levels FROM card_transactions WHERE product_cd IS NOT NULL)
SELECT transaction_id, list_transform(levels, lambda x: CASE WHEN x = product_cd THEN 1 ELSE 0 END) AS product_cd_onehot
FROM card_transactions, lv
"""


SAMPLE_ROWS = 5_000


def draw_holdout_sample(spark: SparkSession, folder: str, rows: int = SAMPLE_ROWS, validation: float = 0.2) -> DataFrame:
    """Exactly ``rows`` transactions in the order of a hash of their id, the first part of them for validation.

    Spark keeps the top rows of each partition and merges those. The whole rows
    are written to one folder per split and class, replacing an earlier sample.
    """
    order = [F.md5(F.concat(F.lit("42:"), F.col("transaction_id").cast("string"))), F.col("transaction_id")]
    drawn = transactions(spark, folder).orderBy(*order).limit(rows)
    # The windows run over the sample only.
    place, size = F.row_number().over(Window.orderBy(*order)), F.count(F.lit(1)).over(Window.partitionBy())
    sample = drawn.withColumn("split", F.when(place <= F.floor(size * F.lit(validation)), "validation").otherwise("train"))
    path = f"{stable_folder(spark, 'holdout-sample', folder)}/rows"
    sample.write.mode("overwrite").partitionBy("split", "is_fraud").parquet(path)
    return spark.read.schema(sample.schema).parquet(path).select("transaction_id", "is_fraud", "split")


DRAW_HOLDOUT_SAMPLE_SQL = """
WITH s AS (
  SELECT transaction_id, is_fraud, row_number() OVER (ORDER BY md5('42:' || transaction_id), transaction_id) AS place
  FROM card_transactions QUALIFY place <= 5000
)
SELECT transaction_id, is_fraud, CASE WHEN place <= (SELECT count(*) // 5 FROM s) THEN 'validation' ELSE 'train' END AS split FROM s
"""
