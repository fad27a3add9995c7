"""Dump reports against reference SQL, at two scales."""

from __future__ import annotations

import pytest

from pagefold.plans import dump_reports as R

from oracle import assert_same, duck

CASES = [
    (R.dump_page_index, R.DUMP_PAGE_INDEX_SQL),
    (R.dump_page_rows, R.DUMP_PAGE_ROWS_SQL),
    (R.dump_corrupt_pages, R.DUMP_CORRUPT_PAGES_SQL),
    (R.dump_file_inventory, R.DUMP_FILE_INVENTORY_SQL),
    (R.dump_namespace_summary, R.DUMP_NAMESPACE_SUMMARY_SQL),
    (R.duplicate_dump_pages, R.DUPLICATE_DUMP_PAGES_SQL),
    (R.dump_titles_export, R.DUMP_TITLES_EXPORT_SQL),
    (R.enrichment_request_urls, R.ENRICHMENT_REQUEST_URLS_SQL),
    (R.category_lists_from_links, R.CATEGORY_LISTS_FROM_LINKS_SQL),
    (R.title_enrichment, R.TITLE_ENRICHMENT_SQL),
    (R.pages_missing_from_dump, R.PAGES_MISSING_FROM_DUMP_SQL),
    (R.dump_revision_staleness, R.DUMP_REVISION_STALENESS_SQL),
    (R.dump_titles_without_views, R.DUMP_TITLES_WITHOUT_VIEWS_SQL),
    (R.viewed_titles_absent_from_dump, R.VIEWED_TITLES_ABSENT_FROM_DUMP_SQL),
    (R.dump_trailing_views, R.DUMP_TRAILING_VIEWS_SQL),
    (R.first_titles_recent_views, R.FIRST_TITLES_RECENT_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root, sql))


def test_quarantine_lists_truncated_and_bad_ids(spark, medium, scratch):
    R.dump_page_index(spark, medium, out=scratch)
    assert_same(R.read_quarantine(spark, scratch), duck(medium, R.DUMP_CORRUPT_PAGES_SQL))
