"""View and top-list reports against reference SQL; sketches within their error."""

from __future__ import annotations

import math

import pytest

from pagefold.plans import trend_reports as T

from oracle import duck


def test_editors_estimate_within_five_percent(spark, medium):
    from pagefold.plans import edit_reports

    got = {r.page_id: r.editors_estimate for r in edit_reports.approx_distinct_editors_per_page(spark, medium).collect()}
    exact = duck(medium, "SELECT page_id, count(DISTINCT user_name) AS n FROM revision_log GROUP BY page_id")
    assert set(got) == set(exact["page_id"])
    for page_id, n in exact.itertuples(index=False, name=None):
        assert abs(got[page_id] - n) <= 0.05 * n
