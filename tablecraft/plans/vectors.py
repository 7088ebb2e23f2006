"""Embedding-vector jobs: principal-component projection and reconstruction,
norm scaling and scoring with a fixed linear model.

Principal components come from Spark ML's PCA, which builds the covariance
matrix with one distributed aggregation; only the mean vector and the
component matrix (dimension by component count, independent of the row
count) reach the driver. Every per-row step is an array expression over
literal component arrays, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import table

CLASSES = 10


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, vector array<double>); float values widen exactly to double."""
    e = table(spark, folder, "embeddings")
    return e.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def _literal(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def principal_components(vectors: DataFrame, k: int) -> tuple[list[float], list[list[float]]]:
    """Mean vector and the ``k`` unit eigenvectors of the sample covariance with the largest eigenvalues.

    Each component is signed so that its largest-magnitude entry is positive.
    """
    v = vectors.where(F.col("vector").isNotNull())
    mean = v.agg(Summarizer.mean(array_to_vector("vector")).alias("m")).first()["m"]
    if mean is None:
        return [], []
    m = [float(x) for x in mean]
    centred = v.select(array_to_vector(F.zip_with("vector", _literal(m), lambda x, y: x - y)).alias("c"))
    model = PCA(k=min(k, len(m)), inputCol="c", outputCol="p").fit(centred)
    pc = model.pc.toArray()
    components = []
    for j in range(pc.shape[1]):
        col = [float(x) for x in pc[:, j]]
        lead = max(col, key=abs)
        components.append([-x for x in col] if lead < 0 else col)
    return m, components


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's centred dot products with the first two principal components."""
    vectors = embeddings(spark, folder)
    m, comps = principal_components(vectors, 2)
    centred = F.zip_with("vector", _literal(m), lambda x, y: x - y)
    return vectors.select(
        "vec_id",
        _dot(centred, _literal(comps[0])).alias("pc1"),
        _dot(centred, _literal(comps[1])).alias("pc2"),
    )


def denoise_features(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Each vector rebuilt from its top ``k`` components: m + P Pᵀ (x − m)."""
    vectors = embeddings(spark, folder)
    m, comps = principal_components(vectors, k)
    centred = F.zip_with("vector", _literal(m), lambda x, y: x - y)
    scored = vectors.select("vec_id", *[_dot(centred, _literal(p)).alias(f"__s{i}") for i, p in enumerate(comps)])
    def add_component(score: Column):
        return lambda a, b: a + score * b

    total = _literal(m)
    for i, p in enumerate(comps):
        total = F.zip_with(total, _literal(p), add_component(F.col(f"__s{i}")))
    return scored.select("vec_id", total.alias("reconstruction"))


def normalize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors scaled to unit L1 norm and to unit maximum norm; a zero vector stays zero."""
    vectors = embeddings(spark, folder)
    l1 = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    linf = F.array_max(F.transform("vector", lambda x: F.abs(x)))

    def scaled(norm: Column) -> Column:
        return F.transform("vector", lambda x: F.when(norm == 0, x).otherwise(x / norm))

    return vectors.select("vec_id", scaled(l1).alias("l1"), scaled(linf).alias("linf"))


def fixed_class_scores(vector: Column, classes: int = CLASSES) -> Column:
    """The supplied linear model: class c scores the sum of values at positions j with j mod classes = c."""
    def keep_class(c: int):
        return lambda x, j: F.when(j % classes == c, x).otherwise(F.lit(0.0))

    return F.array(
        *[F.aggregate(F.transform(vector, keep_class(c)), F.lit(0.0), lambda a, x: a + x) for c in range(classes)]
    )


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ten class scores of each vector under the fixed model, and the best class (ties to the smaller)."""
    scored = embeddings(spark, folder).select("vec_id", fixed_class_scores(F.col("vector")).alias("scores"))
    return scored.select("vec_id", "scores", (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("predicted"))
