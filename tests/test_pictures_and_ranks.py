"""Pictures, ranks, word order and category vectors against plain loops and made-up cases with a known answer."""

import numpy as np
import pytest
from tablecraft.plans.images import ConvolutionNetwork, classify_pictures


def plain_resize(old, side):
    rows, columns = len(old), len(old[0])
    new = np.zeros((side, side))
    for a in range(side):
        for b in range(side):
            for r in range(rows):
                for c in range(columns):
                    tall = max(0, min((a + 1) * rows / side, r + 1) - max(a * rows / side, r))
                    wide = max(0, min((b + 1) * columns / side, c + 1) - max(b * columns / side, c))
                    new[a, b] += old[r][c] * tall * wide / (rows * columns / side**2)
    return new


def plain_scores(picture, filters, dense):
    side, scores = len(picture), np.zeros(len(dense))
    for f, weights in enumerate(filters):
        summed = np.zeros((side, side))
        for r in range(side):
            for c in range(side):
                for i in range(3):
                    for j in range(3):
                        if 0 <= r + i - 1 < side and 0 <= c + j - 1 < side:
                            summed[r, c] += weights[i][j] * picture[r + i - 1, c + j - 1]
        for r in range(side // 2):
            for c in range(side // 2):
                scores += dense[:, f, r, c] * max(0, summed[2 * r: 2 * r + 2, 2 * c: 2 * c + 2].max())
    return scores


def test_pictures_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    network = ConvolutionNetwork(rng.integers(-1, 2, (2, 3, 3)).astype(float), rng.integers(-1, 3, (4, 2, 3, 3)).astype(float))
    shapes = [(16, 4), (8, 8), (4, 16), (5, 7), (1, 3), (6, 6)] * 3
    pictures = [rng.normal(size=shape) for shape in shapes] + [np.zeros((2, 2))]
    rows = [(i, p.shape[1], p.ravel().tolist()) for i, p in enumerate(pictures)]
    found = {r.vec_id: r for r in classify_pictures(spark.createDataFrame(rows, "vec_id long, width int, pixels array<double>"), network).collect()}
    for i, picture in enumerate(pictures):
        resized = plain_resize(picture.tolist(), 6)
        scores = plain_scores(resized, network.filters, network.dense)
        assert found[i].pixels == pytest.approx(resized.ravel().tolist()) and found[i].scores == pytest.approx(scores.tolist())
        assert scores[found[i].predicted] == pytest.approx(scores.max())
    assert found[len(pictures) - 1].predicted == 0
