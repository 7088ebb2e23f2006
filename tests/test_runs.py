"""Run summaries against DuckDB and against a plain loop on a made-up hot run."""

from __future__ import annotations

import datetime
import random

import pytest

from tablecraft.plans import runs
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_summarize_runs_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(runs.summarize_runs(spark, folder), folder, runs.SUMMARIZE_RUNS_SQL)


def _loop(losses, patience=3):
    best, best_epoch, stop = None, None, None
    for e, loss in enumerate(losses, start=1):
        if best is None or loss < best:
            best, best_epoch = loss, e
        if stop is None and e > patience and min(losses[e - patience:e]) >= min(losses[:e - patience]):
            stop = e
    return len(losses), best, best_epoch, stop


def test_hot_run_spread_over_partitions(spark):
    # Made-up history: one run holds most events; losses drift down with noise and plateaus.
    rng = random.Random(5)
    start = datetime.datetime(2024, 1, 1)
    rows, histories = [], {1: [], 2: []}
    for i in range(6000):
        run = 1 if i % 10 else 2
        loss = round(max(0.0, 5 - i / 2000) + rng.random(), 2)
        rows.append((run, start + datetime.timedelta(seconds=i), i, loss))
        histories[run].append(loss)
    df = spark.createDataFrame(rows, "run bigint, ts timestamp, event_id bigint, loss double").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.run: (r.epochs, r.best_loss, r.best_epoch, r.stop_epoch) for r in runs.summarize(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {run: _loop(losses) for run, losses in histories.items()}
