"""The sales load: typed tables, replacement on rerun, and its key and reference audit."""

from __future__ import annotations

import pytest

from tablecraft.plans import load
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_load_audit_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(load.load_sales_database(spark, folder), folder, load.LOAD_SALES_DATABASE_SQL)


def test_rerun_replaces_the_load(spark, odd_dir):
    first = sorted(tuple(r) for r in load.load_sales_database(spark, odd_dir).collect())
    second = sorted(tuple(r) for r in load.load_sales_database(spark, odd_dir).collect())
    assert first == second
