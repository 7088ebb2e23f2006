"""Text operators with limits so small that made-up documents reach the paths meant for large corpora."""

import collections

import pytest
from tablecraft.sources.tables import dealt

DOCS = [(1, "a b c a b d".split()), (2, []), (3, ["x"]), (4, "a b c".split()), (5, "d a b d a b".split())]


@pytest.fixture(scope="module")
def toks(spark):
    return spark.createDataFrame(DOCS, "doc_id long, tokens array<string>")


def grams(n):
    return collections.Counter(" ".join(t[i : i + n]) for _, t in DOCS for i in range(len(t) - n + 1))


def test_tasks_grow_with_the_table(spark):
    assert dealt(spark.range(100), 100, "id", task_rows=5).rdd.getNumPartitions() == 20
