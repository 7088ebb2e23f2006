import math

import numpy as np
import pytest

from tablecraft.plans import transactions as tx
from tests.oracle import assert_matches, duckdb_frame

WITH_SQL = [
    (tx.describe_transactions, tx.DESCRIBE_TRANSACTIONS_SQL),
    (tx.amount_shape_moments, tx.AMOUNT_SHAPE_MOMENTS_SQL),
    (tx.fraud_crosstab, tx.FRAUD_CROSSTAB_SQL),
    (tx.email_domain_counts, tx.EMAIL_DOMAIN_COUNTS_SQL),
    (tx.distinct_counts, tx.DISTINCT_COUNTS_SQL),
    (tx.validate_transactions, tx.VALIDATE_TRANSACTIONS_SQL),
    (tx.collapse_rare_cards, tx.COLLAPSE_RARE_CARDS_SQL),
    (tx.index_categories, tx.INDEX_CATEGORIES_SQL),
    (tx.standardize_columns, tx.STANDARDIZE_COLUMNS_SQL),
    (tx.rescale_columns, tx.RESCALE_COLUMNS_SQL),
    (tx.impute_values, tx.IMPUTE_VALUES_SQL),
    (tx.split_rows, tx.SPLIT_ROWS_SQL),
    (tx.sample_transactions, tx.SAMPLE_TRANSACTIONS_SQL),
    (tx.target_encode, tx.TARGET_ENCODE_SQL),
    (tx.one_hot_encode, tx.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql, rel=1e-7, abs_=1e-9)


def _amounts(folder):
    return duckdb_frame(folder, "SELECT transaction_amt AS x FROM card_transactions WHERE transaction_amt IS NOT NULL")["x"].to_numpy()


def test_histogram_matches_brute_force(spark, mid_dir):
    x = _amounts(mid_dir)
    lo, hi = x.min(), x.max()
    w = (hi - lo) / 20
    want = [0] * 20
    for v in x:
        b = 20 if v == hi else next(i for i in range(1, 21) if lo + (i - 1) * w <= v < lo + i * w)
        want[b - 1] += 1
    rows = sorted(tx.amount_histogram(spark, mid_dir).collect())
    assert [r["count"] for r in rows] == want
    cum = sorted(tx.amount_cumulative_histogram(spark, mid_dir).collect())
    assert [r["cumulative_count"] for r in cum] == list(np.cumsum(want))
    assert cum[-1]["cumulative_share"] == pytest.approx(1.0)


def test_density_matches_numpy(spark, mid_dir):
    x = np.log(_amounts(mid_dir)[_amounts(mid_dir) > 0])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 50)
    want = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for g in grid]
    got = [r["density"] for r in sorted(tx.amount_density(spark, mid_dir).collect())]
    assert np.allclose(got, want, rtol=1e-9)


def test_correlations_and_trends_match_numpy(spark, mid_dir):
    pdf = duckdb_frame(mid_dir, "SELECT * FROM card_transactions")
    rows = {(r.col_a, r.col_b): r for r in tx.transaction_correlations(spark, mid_dir).collect()}
    assert len(rows) == 15
    sub = pdf[["transaction_amt", "card2"]].dropna().astype(float)
    assert rows[("transaction_amt", "card2")].corr == pytest.approx(np.corrcoef(sub.T)[0, 1], rel=1e-9)
    assert rows[("transaction_amt", "card2")].n == len(sub)
    ranks = sorted(r.target_rank for k, r in rows.items() if k[1] == "is_fraud" and r.corr is not None)
    assert ranks[0] == 1
    trends = {(r.x_col, r.y_col): r for r in tx.pairwise_trends(spark, mid_dir).collect()}
    slope, intercept = np.polyfit(sub["transaction_amt"], sub["card2"], 1)
    assert trends[("transaction_amt", "card2")].slope == pytest.approx(slope, rel=1e-7)
    assert trends[("transaction_amt", "card2")].intercept == pytest.approx(intercept, rel=1e-7)


def test_approximate_answers_within_bounds(spark, mid_dir):
    x = np.sort(_amounts(mid_dir))
    n = len(x)
    for r in tx.approx_amount_quantiles(spark, mid_dir).collect():
        positions = np.nonzero(x == r.amount)[0] + 1
        assert len(positions) and np.min(np.abs(positions - r.probability * n)) <= 0.001 * n + 1
    exact = {r[0]: r[1] for r in duckdb_frame(mid_dir, "SELECT product_cd, count(DISTINCT card1) FROM card_transactions GROUP BY 1").itertuples(index=False)}
    for r in tx.approx_distinct_cards(spark, mid_dir).collect():
        e = exact[r.product_cd]
        assert abs(r.approx_cards - e) <= max(0.05 * e, 1)


def test_noise_bounds(spark, mid_dir):
    pdf = tx.add_noise(spark, mid_dir).toPandas()
    e = pdf["noisy"] - pdf["amount_scaled"]
    assert abs(e.mean()) < 4 * 0.5 / math.sqrt(len(e))
    assert abs(e.std() - 0.5) < 0.025
    again = tx.add_noise(spark, mid_dir).toPandas().sort_values("transaction_id")
    assert np.allclose(again["noisy"].to_numpy(), pdf.sort_values("transaction_id")["noisy"].to_numpy())
