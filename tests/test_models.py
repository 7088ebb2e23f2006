"""Classifiers on embedding vectors and the naive Bayes word model, against brute-force numpy."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from tablecraft.plans import models
from tests.oracle import duckdb_frame

_HASH = "(('0x' || substr(md5('42:' || CAST(vec_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


def _vectors(folder):
    pdf = duckdb_frame(folder, f"SELECT vec_id, embedding, label, {_HASH} AS h FROM embeddings "
                               "WHERE embedding IS NOT NULL AND label IS NOT NULL ORDER BY vec_id")
    return pdf, np.array([[float(v) for v in e] for e in pdf.embedding])


def _logistic_objective(b0, w, x, t):
    z = b0 + x @ w
    return float(np.sum(np.logaddexp(0, z) - t * z) + 0.5 * w @ w)


def test_fit_logistic_reaches_the_minimum(spark, mid_dir):
    pdf, x = _vectors(mid_dir)
    train = pdf.h.values >= 0.2
    xt, t = x[train], (pdf.label.values[train] < 5).astype(float)
    # Newton's method on the penalised objective (intercept unpenalised).
    a = np.hstack([np.ones((len(xt), 1)), xt])
    beta = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - t) + pen @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    best = _logistic_objective(beta[0], beta[1:], xt, t)
    got = {r.term: r.coefficient for r in models.fit_logistic(spark, mid_dir).collect()}
    w = np.array([got[f"x{i + 1}"] for i in range(x.shape[1])])
    assert _logistic_objective(got["intercept"], w, xt, t) == pytest.approx(best, rel=1e-6)


def test_fit_naive_bayes_brute_force(spark, odd_dir):
    docs = duckdb_frame(odd_dir, "SELECT lang, text FROM documents WHERE lang IS NOT NULL")
    tok = [re.findall(r"[^\W]+", (t or "").lower()) for t in docs.text]
    per_class = collections.defaultdict(collections.Counter)
    ndocs = collections.Counter(docs.lang)
    for lang, ts in zip(docs.lang, tok):
        per_class[lang].update(ts)
    vocab = set().union(*[set(c) for c in per_class.values()])
    got = {(r["class"], r.term): r.log_prob for r in models.fit_naive_bayes(spark, odd_dir).collect()}
    assert len(got) == len(ndocs) * (len(vocab) + 1)
    for lang, c in per_class.items():
        assert got[(lang, "")] == pytest.approx(math.log(ndocs[lang] / len(docs)))
        total = sum(c.values())
        for term in list(vocab)[:500]:
            assert got[(lang, term)] == pytest.approx(math.log((c[term] + 1) / (total + len(vocab))))


def test_svm_and_mlp_predict_seen_classes(spark, mid_dir):
    pdf, _ = _vectors(mid_dir)
    seen = set(pdf.label[pdf.h >= 0.2])
    test_ids = set(pdf.vec_id[pdf.h < 0.2])
    svm = models.fit_linear_svm(spark, mid_dir).collect()
    assert {r.vec_id for r in svm} == test_ids and {r.prediction for r in svm} <= seen
    mlp = models.fit_mlp(spark, mid_dir).collect()
    assert {r.vec_id for r in mlp} == test_ids
    for r in mlp:
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-6)
        assert r.prediction == int(np.argmax(r.probabilities))
