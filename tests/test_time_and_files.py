"""Dump files of every ending, reports in any session time zone, and failing requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagefold.operators import chunks as K
from pagefold.operators.fetch import HttpTransport
from pagefold.plans import edit_reports
from pagefold.sources.dump import read_dump_files

PAGE = "<page><title>T{0}</title><id>{0}</id></page>"


@pytest.mark.parametrize("ending", ["", "\n", "\n</mediawiki>\n"])
@pytest.mark.parametrize("split", ["64", "128m"])
def test_last_page_is_complete_however_a_file_ends(spark, scratch, ending, split):
    text = "\n".join(PAGE.format(k) for k in range(5)) + ending
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", " ").text(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = read_dump_files(spark, scratch).orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pages = [r.page_xml.strip() for r in records if "<page>" in r.page_xml]
    assert pages == [PAGE.format(k) for k in range(5)]


def test_chunks_keep_long_numbers_and_files_apart(spark, scratch):
    rows = [("d/a", 1_000_000, 0, PAGE.format(1)), ("d_a", 100_000, 0, PAGE.format(2))]
    K.write_chunks(spark.createDataFrame(rows, "file string, chunk int, pos int, page_text string"), scratch)
    assert {r.chunk for r in K.read_chunks(spark, scratch).collect()} == {1_000_000, 100_000}
    assert K.read_chunks(spark, scratch).select("file_key").distinct().count() == 2


def test_monthly_activity_does_not_follow_the_session_time_zone(spark, small):
    def reports():
        return [
            sorted(map(tuple, report(spark, small).collect()), key=str)
            for report in (
                edit_reports.edit_activity_monthly,
                edit_reports.category_edit_activity,
                edit_reports.most_edited_pages_recent,
            )
        ]

    expected = reports()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert reports() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_malformed_url_is_an_answer_not_a_failure():
    ((status, body, error),) = HttpTransport("test", retries=0).fetch(["http://[broken"])
    assert status is None and body is None and error


def test_dates_are_read_as_utc(spark):
    from pagefold.functions.text import utc_timestamp

    got = spark.range(1).select(F.unix_seconds(utc_timestamp(F.lit("2024-01-02")))).first()[0]
    assert got == 1704153600
