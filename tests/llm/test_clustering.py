"""K-means in column blocks against a plain version in whole numbers."""

import hashlib
import math

import numpy as np

from tablecraft.llm import clustering


def plain(rows, clusters, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]
    by_hash = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs, strict=True)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {}
    for _, k, d in placed:
        inertia[k] = inertia.get(k, 0) + d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, k, d in placed), key=repr)


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] + rng.normal(size=10) * 0.4).tolist()) for i in range(500)]
    # Ties, repeated rows, and large values that need wider numbers.
    rows += [(i, rows[7][1]) for i in range(500, 560)] + [rows[3], rows[3], (None, rows[4][1]), (900, [1e5] * 10), (901, [-3e6] * 10)]
    odd = [(1000, None), (1001, [1.0]), (1002, [None] * 10), (1003, [float("nan")] * 10), (1004, [float("inf")] * 10)]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in [*rows, *odd]], "vec_id long, embedding array<double>, cluster int, chunk int")
    want = plain([*rows, *odd], 9, 5, 10)
    for shards in (1, 3):
        assert sorted(map(tuple, clustering.cluster_vectors(frame, 9, size=10, shards=shards, chunk_rows=50).collect()), key=repr) == want
    few = clustering.cluster_vectors(frame.where("vec_id < 4"), 9, size=10).collect()
    assert sorted({r.vec_id: r.distance for r in few}.items()) == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert clustering.cluster_vectors(frame.where("vec_id > 999"), 9, size=10).count() == 0
