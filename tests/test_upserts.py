"""Keyed upserts: reference SQL, idempotent re-merges and order independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagefold.plans import dump_reports
from pagefold.sources.dump import read_records
from pagefold.sources.tables import read_table
from pagefold.streaming import merges

from oracle import assert_same, duck, rows


def _snapshot(df):
    return rows(df.toPandas(), df.columns)


def test_page_index_upsert_matches_sql(spark, medium):
    assert_same(dump_reports.page_index_upsert(spark, medium), duck(medium, dump_reports.PAGE_INDEX_UPSERT_SQL))


def test_page_index_remerge_and_reverse_order(spark, medium, scratch):
    records = read_records(spark, medium)
    files = sorted(r[0] for r in records.select("file").distinct().collect())
    forward = merges.merge_page_files(spark, records, f"{scratch}/a")
    before = _snapshot(forward)
    # Files recorded as merged are skipped; merging again changes nothing.
    assert _snapshot(merges.merge_page_files(spark, records, f"{scratch}/a")) == before
    # The winner rule does not depend on the order files arrive in.
    for name in reversed(files):
        merges.merge_page_files(spark, records.where(F.col("file") == name), f"{scratch}/b")
    assert _snapshot(merges.read_page_index(spark, f"{scratch}/b")) == before
