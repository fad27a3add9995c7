"""Reports over stored daily top lists and their overlap with the dump."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.operators import dumps as D
from pagefold.operators import trending as T
from pagefold.plans.dump_reports import PAGE_OCCURRENCES_SQL, with_ctes
from pagefold.sources.dump import read_records
from pagefold.sources.tables import read_table

TOP_COLUMNS = ("project", "day", "status", "body")


def top_list_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every usable stored daily top list unnested into ``(project, day, pos, title, views)``."""
    return T.list_rows(read_table(spark, root, "daily_top", *TOP_COLUMNS))


def dump_trending_report(
    spark: SparkSession, root: str, project: str = "en.wiki", day: str = "2024-12-01"
) -> DataFrame:
    """One day's stored top list, cut to articles that are dump pages, in list order.

    The day's list is bounded by the service (one response), so the dump
    titles are first cut to the names on that list and the list is then
    semi-joined against those few matches.
    """
    top = read_table(spark, root, "daily_top", *TOP_COLUMNS).where(
        (F.col("project") == project) & (F.col("day") == F.lit(dt.date.fromisoformat(day)))
    )
    rows = T.list_rows(top)
    names = rows.select("title").distinct()
    matches = D.distinct_titles(read_records(spark, root)).join(names, "title", "left_semi")
    return T.in_dump(rows, matches).select("pos", "title", "views")


def trending_in_dump_all_days(spark: SparkSession, root: str) -> DataFrame:
    """For every stored day and project, the top-list articles that are dump pages, in list order."""
    rows = T.list_rows(read_table(spark, root, "daily_top", *TOP_COLUMNS))
    return T.in_dump(rows, D.distinct_titles(read_records(spark, root))).select(
        "project", "day", "pos", "title", "views"
    )


def trending_days_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Per listed article: days listed, best position, total views and whether the dump has it."""
    rows = T.list_rows(read_table(spark, root, "daily_top", *TOP_COLUMNS))
    return T.listing_stats(rows, D.distinct_titles(read_records(spark, root)))


# ------------------------------------------------------------ reference SQL

TOP_LIST_ENTRIES_SQL = """
top_ok AS (
  SELECT project, day, body FROM daily_top
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
),
top_items AS (
  SELECT project, day, json_extract(body, '$.items[0].articles') AS arts FROM top_ok
),
entries AS (
  SELECT project, day,
         CAST(generate_subscripts(CAST(arts AS JSON[]), 1) AS INTEGER) AS pos,
         unnest(CAST(arts AS JSON[])) AS a
  FROM top_items WHERE arts IS NOT NULL
),
list_rows AS (
  SELECT project, day, pos, replace(json_extract_string(a, '$.article'), '_', ' ') AS title,
         CAST(json_extract(a, '$.views') AS BIGINT) AS views
  FROM entries
)
"""

TOP_LIST_ROWS_SQL = with_ctes(TOP_LIST_ENTRIES_SQL) + """
SELECT project, day, pos, title, views FROM list_rows
"""

DUMP_TRENDING_REPORT_SQL = with_ctes(PAGE_OCCURRENCES_SQL, TOP_LIST_ENTRIES_SQL) + """
SELECT pos, title, views FROM list_rows
WHERE project = 'en.wiki' AND day = DATE '2024-12-01' AND title IN (SELECT title FROM dump_titles)
"""

TRENDING_IN_DUMP_ALL_DAYS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, TOP_LIST_ENTRIES_SQL) + """
SELECT project, day, pos, title, views FROM list_rows WHERE title IN (SELECT title FROM dump_titles)
"""

TRENDING_DAYS_PER_TITLE_SQL = with_ctes(PAGE_OCCURRENCES_SQL, TOP_LIST_ENTRIES_SQL) + """
SELECT project, title, count(DISTINCT day) AS days, CAST(min(pos) AS INTEGER) AS best_pos,
       CAST(sum(views) AS BIGINT) AS total_views, title IN (SELECT title FROM dump_titles) AS in_dump
FROM list_rows GROUP BY project, title
"""
