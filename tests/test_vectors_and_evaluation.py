"""Vector jobs against brute-force numpy; score evaluation against DuckDB."""

from __future__ import annotations

import numpy as np
import pytest

from tablecraft.plans import evaluation, vectors
from tests.oracle import assert_matches, duckdb_frame


def _matrix(folder: str):
    pdf = duckdb_frame(folder, "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id")
    return list(pdf.vec_id), np.array([[float(v) for v in e] for e in pdf.embedding])


def _components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    m = x.mean(0)
    _, v = np.linalg.eigh(np.cov(x - m, rowvar=False))
    v = v[:, ::-1].copy()
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    return m, v


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_pca_projection_and_denoise(spark, request, which):
    folder = request.getfixturevalue(which)
    ids, x = _matrix(folder)
    m, v = _components(x)
    proj = (x - m) @ v[:, :2]
    got = {r.vec_id: (r.pc1, r.pc2) for r in vectors.pca_projection(spark, folder).collect()}
    for k, i in enumerate(ids):
        assert got[i] == pytest.approx(tuple(proj[k]), abs=1e-9)
    p = v[:, :8]
    rebuilt = m + (x - m) @ p @ p.T
    got = {r.vec_id: r.reconstruction for r in vectors.denoise_features(spark, folder).collect()}
    for k, i in enumerate(ids):
        assert got[i] == pytest.approx(list(rebuilt[k]), abs=1e-9)


def test_normalize_and_fixed_scores(spark, mid_dir):
    ids, x = _matrix(mid_dir)
    norms = {r.vec_id: r for r in vectors.normalize_vectors(spark, mid_dir).collect()}
    scores = {r.vec_id: r for r in vectors.score_batch(spark, mid_dir).collect()}
    for k, i in enumerate(ids):
        assert norms[i].l1 == pytest.approx(list(x[k] / np.abs(x[k]).sum()), abs=1e-12)
        assert norms[i].linf == pytest.approx(list(x[k] / np.abs(x[k]).max()), abs=1e-12)
        want = [x[k][c::10].sum() for c in range(10)]
        assert scores[i].scores == pytest.approx(want, abs=1e-12)
        assert scores[i].predicted == int(np.argmax(want))


def test_zero_vector_and_ties(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, -3.0])], "vec_id bigint, vector array<double>")
    l1 = df.select(vectors.fixed_class_scores(df.vector, classes=2).alias("s")).collect()
    assert [list(r.s) for r in l1] == [[0.0, 0.0], [1.0, -3.0]]


@pytest.mark.parametrize("name", ["confusion_matrix", "classification_report", "roc_curve", "roc_auc"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_score_evaluation(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches(getattr(evaluation, name)(spark, folder), folder, getattr(evaluation, name.upper() + "_SQL"))


def test_auc_ties_count_half(spark, tmp_path):
    # Made-up labels and lengths: two positives and two negatives, one tie across classes.
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 0, 0)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a", "en", "s", 3000), (2, "b", "en", "s", 500), (3, "c", "en", "s", 500), (4, "d", "en", "s", 100)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    assert evaluation.roc_auc(spark, str(tmp_path)).first().auc == pytest.approx((1 + 1 + 0.5 + 1) / 4)
