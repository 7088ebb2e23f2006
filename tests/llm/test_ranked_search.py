"""Search results against scores of every document for every item."""

import math
import re

import numpy as np
import pytest

from tablecraft.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, top):
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, t) for i, t in split if t]
    n_docs, n_terms = len(split), sum(len(t) for _, t in split)
    rows = []
    for item, text in items:
        scores = []
        for doc, found in split:
            m = 100 - 25 + 25 * len(found) * n_docs // n_terms
            score = 0
            for term in terms(text):
                tf = found.count(term)
                df = sum(term in t for _, t in split)
                if tf:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("width", [2048, 3])
def test_search_equals_scoring_everything(spark, width, monkeypatch):
    """Three coordinates make nearly all terms collide, which loosens the bounds but must not change results."""
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)] + ["Ärger", "É", "x-1", "UPPER"])
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(400)]
    texts += [texts[0], texts[0], None, "", " .,-", "w1 " * 5000, "solo", "ärger ÄRGER Ärger"]
    docs = [*enumerate(texts), (None, "solo")]
    items = [(i, " ".join(rng.choice(words, 8))) for i in range(12)] + [(50, "w1 w1 w2"), (51, None), (52, "?"), (53, "nowhere"), (54, "SOLO"), (54, "w3")]
    frame = spark.createDataFrame([(t, i, 1, 2) for i, t in docs], "text string, doc_id long, item_id int, score int")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = brute_force(docs, items, 20)
    assert sorted(map(tuple, ranked_search.search(frame, queries, width=width).collect()), key=repr) == want
    if width == 3:
        monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 5000)
        assert sorted(map(tuple, ranked_search.search(frame, queries).collect()), key=repr) == want
    assert ranked_search.search(frame.limit(0), queries).count() == 0
    assert ranked_search.search(frame, queries.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    rng = np.random.default_rng(4)
    counts = [ranked_search.Counter({b"t%d" % t: int(n) for t, n in zip(rng.integers(0, 500, 80), rng.integers(1, 9, 80), strict=True)}) for _ in range(50)]
    lookups = ranked_search.Lookups([ranked_search.Counter({b"t%d" % t: 1000 for t in rng.integers(0, 500, 20)}) for _ in range(30)], 64)
    bounds = lookups.bounds(counts, [100] * 50)
    scores = np.array([[lookups.score(i, count, 100) for i in range(30)] for count in counts])
    assert (bounds >= scores).all() and (scores > 0).any()
