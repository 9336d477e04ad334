"""Tables that several batches write: nothing stale, nothing lost.  All pages are made up for the test."""

from __future__ import annotations

import datetime as dt
from marquee.sources.weekly_pages import PageBatch
from tests.fixtures import entry, page_body, pages_frame

REQ = dt.date(2024, 7, 1)
AT = dt.datetime(2024, 7, 2, 10)
RANGE = "20240701~20240707"


def test_page_rules(spark):
    good = page_body(RANGE, [entry("1", "T", audience="12\n"), entry("2", "U", audience="9" * 25)])
    bodies = [" ", good + " and more", good.replace(f'"{RANGE}"', "20240701"), good]
    batch = PageBatch(pages_frame(spark, [(i, f"A{i}", REQ, AT, 200, b) for i, b in enumerate(bodies)]))
    assert sorted((r.page_id, r.pos, r.reason) for r in batch.rejects().collect()) == [
        (0, None, "parse"), (1, None, "parse"), (2, None, "shape"), (3, 0, "audience"), (3, 1, "audience")]
