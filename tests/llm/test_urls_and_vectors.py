"""URL verdicts and vector links against plain versions of the same rules."""

import numpy as np

from tablecraft.llm import similar_vectors, url_filter


def test_url_rules_and_model(spark):
    # Made-up addresses: the rules teach that /fr/ is wanted and /de/ is not.
    urls = [f"https://site{i}.{top}/{lang}/{i}?q=1" for i in range(200) for top in ("com", "net") for lang in ("fr", "de")]
    odd = [None, "no scheme", "HTTP://WWW.Site.COM/fr/x#y", "https://example.org", "https://a.example.org/es/1/", "x://y.org/?z", urls[0]]
    pages = spark.createDataFrame(list(enumerate([*urls, *odd])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(got) == len(urls) + len(odd)
    right = [got[i].verdict == ("allow" if "/fr/" in url else "block") for i, url in enumerate(urls)]
    assert all(r for r, url in zip(right, urls, strict=True) if ".com/" in url)
    assert np.mean([r for r, url in zip(right, urls, strict=True) if ".net/" in url]) >= 0.95
    for i, url in enumerate(urls):
        assert got[i].rule == (f"com/{url.split('/')[3]}/" if ".com/" in url else None)
    tail = [tuple(got[len(urls) + i])[1:5] for i in range(len(odd))]
    assert tail[:2] == [("", "", None, "block")] * 2
    assert tail[2] == ("www.site.com", "/fr/x", "com/fr/", "allow")
    assert tail[3][:3] == ("example.org", "", None)
    assert tail[4:6] == [("a.example.org", "/es/1/", "example.org/es/", "block"), ("y.org", "/", "org/", "allow")]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(400)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], vectors[5], vectors[5], [x * 1e200 for x in vectors[6]]]
    rows = [(i, v, None if i % 50 == 49 else i % 2, 1) for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    sound = [(i, np.array(v) / np.abs(v).max(), k) for i, v, k, _ in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, k in sound:
        links[i] = {j for j, w, m in sound if j != i and m == k and len(w) == len(v) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93}
    roots = {i: i for i in links}
    for _ in range(30):
        roots = {i: min([roots[i], *(roots[j] for j in links[i])]) for i in links}
    want = sorted((i, len(links[i]), roots[i], roots[i] == i) for i in links)
    for block in (1024, 16):
        assert sorted(map(tuple, similar_vectors.vector_links(frame, block_rows=block).collect())) == want
    assert similar_vectors.vector_links(frame.limit(0)).count() == 0


def test_cover_trees_save_comparisons(monkeypatch):
    """Clustered vectors need far fewer cosines than all pairs; scattered ones hardly more. Links are the same."""
    rng = np.random.default_rng(3)
    measured = []

    def counted(a, b):
        measured.append(len(a) * len(b))
        return a @ b.T

    monkeypatch.setattr(similar_vectors, "cosines", counted)
    centres = rng.normal(size=(40, 64))
    clustered = [centres[rng.integers(40, size=800)] + rng.normal(size=(800, 64)) * 0.2 for _ in range(2)]
    scattered = [rng.normal(size=(800, 64)) for _ in range(2)]
    for blocks, most in ((clustered, 0.25), (scattered, 1.5)):
        units = [b / np.linalg.norm(b, axis=1, keepdims=True) for b in blocks]
        measured.clear()
        a, b = (similar_vectors.tree_of(u, similar_vectors.cover(u)) for u in units)
        found = set(zip(*(x.tolist() for x in similar_vectors.close_pairs(a, b, 0.93)), strict=True))
        assert sum(measured) < most * 800 * 800
        assert found == set(zip(*(x.tolist() for x in np.nonzero(units[0] @ units[1].T >= 0.93)), strict=True))
