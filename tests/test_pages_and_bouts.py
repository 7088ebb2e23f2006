"""Link extraction, the streaming link store, bout reports and label gaps."""

from __future__ import annotations

import os
import re
import tempfile
from urllib.parse import urljoin, urlsplit

import pytest

from tablecraft.plans import bouts
from tablecraft.streaming.links import start_link_collector, stored_links
from tests.oracle import assert_matches, duckdb_frame

# Independent statement of the anchor rule for the brute-force check.
_TAG = re.compile(r"<a\s[^>]*>", re.I | re.S)
_HREF = re.compile(r"""(?:^<a|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)')""", re.I | re.S)


def _brute_links(url, html):
    out = []
    for tag in _TAG.findall(html or ""):
        m = _HREF.search(tag)
        if not m:
            continue
        value = (m.group(1) if m.group(1) is not None else m.group(2)).strip()
        link = urljoin(url or "", value)
        if urlsplit(link).scheme in ("http", "https"):
            out.append(link)
    return out


def test_link_store_survives_restart(spark, mid_dir):
    src = duckdb_frame(mid_dir, "SELECT page_id, url, html FROM pages ORDER BY page_id")
    run = tempfile.mkdtemp(prefix="links-")
    arrivals = os.path.join(run, "arrivals")
    os.makedirs(arrivals)
    parts = [src.iloc[i * len(src) // 4:(i + 1) * len(src) // 4] for i in range(4)]
    store, progress = os.path.join(run, "store"), os.path.join(run, "progress")
    for i in range(2):
        parts[i].to_parquet(os.path.join(arrivals, f"part-{i}.parquet"))
    start_link_collector(spark, arrivals, store, progress, files_per_batch=1).awaitTermination()
    first = stored_links(spark, store).count()
    for i in range(2, 4):
        parts[i].to_parquet(os.path.join(arrivals, f"part-{i}.parquet"))
    start_link_collector(spark, arrivals, store, progress, files_per_batch=1).awaitTermination()
    start_link_collector(spark, arrivals, store, progress, files_per_batch=1).awaitTermination()
    got = {r.link: r.first_page_id for r in stored_links(spark, store).collect()}
    assert stored_links(spark, store).count() == len(got) >= first
    want = {}
    for r in src.itertuples():
        for link in _brute_links(r.url, r.html):
            want.setdefault(link, int(r.page_id))
    assert got == want


@pytest.mark.parametrize("name", ["most_active_participants", "top_locations", "results_by_participant"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_bout_reports(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches(getattr(bouts, name)(spark, folder), folder, getattr(bouts, name.upper() + "_SQL"))
