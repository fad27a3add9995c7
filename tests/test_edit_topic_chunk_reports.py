"""Edit, category, topic and chunk reports against reference SQL."""

from __future__ import annotations

import pytest

from pagefold.plans import chunk_reports as K
from pagefold.plans import edit_reports as E
from pagefold.plans import topic_reports as T

from oracle import assert_same, duck

CASES = [
    (E.edits_per_contributor, E.EDITS_PER_CONTRIBUTOR_SQL),
    (E.edit_activity_monthly, E.EDIT_ACTIVITY_MONTHLY_SQL),
    (E.page_edit_summary, E.PAGE_EDIT_SUMMARY_SQL),
    (E.most_edited_pages_recent, E.MOST_EDITED_PAGES_RECENT_SQL),
    (E.edit_counts_from_log, E.EDIT_COUNTS_FROM_LOG_SQL),
    (E.editor_sessions, E.EDITOR_SESSIONS_SQL),
    (E.category_page_counts, E.CATEGORY_PAGE_COUNTS_SQL),
    (E.category_views, E.CATEGORY_VIEWS_SQL),
    (E.category_edit_activity, E.CATEGORY_EDIT_ACTIVITY_SQL),
    (E.category_tree_views, E.CATEGORY_TREE_VIEWS_SQL),
    (E.editor_retention, E.EDITOR_RETENTION_SQL),
    (E.page_title_history, E.PAGE_TITLE_HISTORY_SQL),
    (E.content_growth_monthly, E.CONTENT_GROWTH_MONTHLY_SQL),
    (T.classify_title_file, T.CLASSIFY_TITLE_FILE_SQL),
    (T.topic_counts, T.TOPIC_COUNTS_SQL),
    (T.topic_views, T.TOPIC_VIEWS_SQL),
    (T.classifier_gold_agreement, T.CLASSIFIER_GOLD_AGREEMENT_SQL),
    (K.chunk_assign_prefix, K.with_threshold(K.CHUNK_ASSIGN_PREFIX_SQL)),
    (K.chunk_manifest_prefix, K.with_threshold(K.CHUNK_MANIFEST_PREFIX_SQL)),
    (K.chunk_assign_greedy, K.with_threshold(K.CHUNK_ASSIGN_GREEDY_SQL)),
    (K.dump_rechunk_greedy, K.with_threshold(K.DUMP_RECHUNK_GREEDY_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root, sql))


@pytest.mark.parametrize("max_bytes", [1, 4000, 20000, 150000])
def test_chunk_rules_at_small_thresholds(spark, medium, max_bytes):
    for job, sql in [
        (K.chunk_assign_prefix, K.CHUNK_ASSIGN_PREFIX_SQL),
        (K.chunk_assign_greedy, K.CHUNK_ASSIGN_GREEDY_SQL),
        (K.dump_rechunk_greedy, K.DUMP_RECHUNK_GREEDY_SQL),
    ]:
        assert_same(job(spark, medium, max_bytes), duck(medium, K.with_threshold(sql, max_bytes)))


@pytest.mark.parametrize("block", [1, 3, 16])
def test_greedy_scan_over_many_blocks(spark, medium, block):
    sql = K.with_threshold(K.CHUNK_ASSIGN_GREEDY_SQL, 20000)
    assert_same(K.chunk_assign_greedy(spark, medium, 20000, block), duck(medium, sql))
