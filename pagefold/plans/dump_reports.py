"""Reports over the dump: page index, page rows, file checks and joins with facts.

Every function takes a session and the folder of tables and returns a
DataFrame. Functions that store a result also take an output folder; when none
is given they write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagefold.functions import xml as X
from pagefold.operators import categories as C
from pagefold.operators import dumps as D
from pagefold.operators import edits as E
from pagefold.operators import views as V
from pagefold.operators.responses import request_urls
from pagefold.session import run_folder
from pagefold.streaming.merges import merge_page_files
from pagefold.sources.dump import read_records
from pagefold.sources.tables import read_table
from pagefold.functions.text import view_title

DECEMBER = ("2024-12-01", "2024-12-31")


def dump_page_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scan every dump record into the page index and quarantine broken pages.

    One scan and one parse feed both tables, written together as
    ``<out>/kind=index`` (file, pos, id, title, timestamp) and
    ``<out>/kind=quarantine`` (file, pos, reason). Returns the stored index as
    ``(id, title, timestamp)``. Reading the record table fails if it is missing.
    """
    out = out or run_folder(spark, "page_index")
    records = read_records(spark, root)
    D.index_and_quarantine(records).write.mode("errorifexists").partitionBy("kind").parquet(out)
    return _read_kind(spark, out, "index").select("id", "title", "timestamp")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined records ``(file, pos, reason)`` written by :func:`dump_page_index`."""
    return _read_kind(spark, out, "quarantine").select("file", "pos", "reason")


def _read_kind(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Rows of one kind written by :func:`dump_page_index`; none if the dump has none."""
    schema = "file string, pos bigint, id bigint, title string, timestamp string, reason string, kind string"
    return spark.read.schema(schema).parquet(out).where(F.col("kind") == kind)


def page_index_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the dump files into the page index keyed by id."""
    out = out or run_folder(spark, "page_index_upsert")
    return merge_page_files(spark, read_records(spark, root), out)


def dump_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flat page and revision fields of every complete page occurrence."""
    return D.page_rows(read_records(spark, root)).drop("file", "pos")


def dump_corrupt_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records holding a ``<page>`` that is truncated or has a non-integer page id, with where they are."""
    return D.corrupt_pages(read_records(spark, root))


def dump_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: records, complete pages, decompressed bytes, root element and truncated ending."""
    return D.file_inventory(read_records(spark, root))


def dump_namespace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Page occurrences, redirects and page bytes per namespace, to size and filter the article set."""
    return D.namespace_summary(read_records(spark, root))


def duplicate_dump_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page ids that occur more than once: how often, where first, and whether all copies are equal."""
    return D.duplicate_pages(read_records(spark, root))


def dump_titles_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one title per line (empty line for an untitled page) and read the lines back.

    Fails when the number of lines read back differs from the page count.
    """
    out = out or run_folder(spark, "titles_export")
    records = read_records(spark, root)
    titles = D.dump_titles(records).select(F.coalesce("title", F.lit("")).alias("value"))
    titles.write.mode("errorifexists").text(out)
    lines = spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))
    written = lines.count()
    expected = records.where(X.page_text(F.col("page_xml")).isNotNull()).count()
    if written != expected:
        raise RuntimeError(f"title export wrote {written} lines for {expected} pages")
    return lines


def enrichment_request_urls(spark: SparkSession, root: str, **params) -> DataFrame:
    """Views, categories and edits request URLs for every distinct dump title."""
    return request_urls(D.distinct_titles(read_records(spark, root)), **params)


def category_lists_from_links(spark: SparkSession, root: str) -> DataFrame:
    """Every dump page id with its title and its sorted category names from the link table."""
    pages = D.first_pages(read_records(spark, root), ("title",))
    links = read_table(spark, root, "category_links", "cl_from", "cl_to")
    return C.category_lists(pages, links).select("id", "title", "categories")


def title_enrichment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per dump page id with December views, categories and edit count.

    Each fact is reduced to one row per key before its left join, so the joins
    never multiply pages. The table is written to ``out`` and read back.
    """
    out = out or run_folder(spark, "title_enrichment")
    pages = D.first_pages(read_records(spark, root), ("title",))
    views = V.total_by_title(read_table(spark, root, "daily_views"), *DECEMBER)
    links = read_table(spark, root, "category_links", "cl_from", "cl_to")
    edits = (
        E.distinct_revisions(read_table(spark, root, "revision_log", "rev_id", "page_id"), "page_id")
        .groupBy(F.col("page_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("edits"))
    )
    enriched = (
        C.category_lists(pages, links)
        .join(views, "title", "left")
        .join(edits, "id", "left")
        .select(
            "id",
            "title",
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            "categories",
            F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"),
        )
    )
    enriched.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pages_missing_from_dump(spark: SparkSession, root: str) -> DataFrame:
    """Revision-log pages absent from the dump (an anti join on page id)."""
    dump_ids = D.occurrences(read_records(spark, root), ("id_text",)).where(F.col("id").isNotNull()).select(
        F.col("id").alias("page_id")
    ).distinct()
    log = read_table(spark, root, "revision_log", "rev_id", "page_id", "title", "rev_ts")
    missing = log.join(dump_ids, "page_id", "left_anti")
    counts = E.edit_counts(missing)
    return counts.select("page_id", "title", F.col("first_edit"), "edits")


def dump_revision_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Dumped revision against the log: latest revision and edits made after the dumped one."""
    pages = D.first_pages(read_records(spark, root), ("rev_id_text",), require=("rev_id",)).select(
        "id", F.col("rev_id").alias("dump_rev_id")
    )
    all_revs = E.distinct_revisions(
        read_table(spark, root, "revision_log", "rev_id", "page_id", "rev_ts"), "page_id", "rev_ts"
    )
    revs = all_revs.join(pages.select(F.col("id").alias("page_id")), "page_id", "left_semi")
    per_page = revs.groupBy(F.col("page_id").alias("id")).agg(
        F.max_by("rev_id", F.struct("rev_ts", "rev_id")).alias("latest_rev_id")
    )
    dumped_ts = all_revs.join(pages.select(F.col("dump_rev_id").alias("rev_id")), "rev_id", "left_semi").select(
        F.col("rev_id").alias("dump_rev_id"), F.col("rev_ts").alias("dump_ts")
    )
    with_ts = pages.join(dumped_ts, "dump_rev_id", "left")
    later = (
        revs.join(with_ts.select(F.col("id").alias("page_id"), "dump_ts").where(F.col("dump_ts").isNotNull()), "page_id")
        .where(F.col("rev_ts") > F.col("dump_ts"))
        .groupBy(F.col("page_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_later"))
    )
    return (
        with_ts.join(per_page, "id", "left")
        .join(later, "id", "left")
        .select(
            "id",
            "dump_rev_id",
            "latest_rev_id",
            F.when(F.col("dump_ts").isNotNull(), F.coalesce("n_later", F.lit(0))).cast("bigint").alias("edits_since"),
        )
    )


def dump_titles_without_views(spark: SparkSession, root: str) -> DataFrame:
    """Dump pages whose title has no view row in any project (after normalising view titles)."""
    pages = D.first_pages(read_records(spark, root), ("title",), require=("title",))
    viewed = read_table(spark, root, "daily_views", "title").select(view_title(F.col("title")).alias("title")).distinct()
    return pages.join(viewed, "title", "left_anti").select("id", "title")


def viewed_titles_absent_from_dump(spark: SparkSession, root: str) -> DataFrame:
    """Normalised viewed titles that no dump page has, with their views and first day."""
    facts = V.with_clean_title(V.distinct_facts(read_table(spark, root, "daily_views", *V.FACT_KEY, "views")))
    per_title = facts.groupBy("title").agg(F.sum("views").alias("views"), F.min("day").alias("first_day"))
    dump = D.distinct_titles(read_records(spark, root))
    return per_title.join(dump, "title", "left_anti").select("title", "views", "first_day")


def _trailing_views(spark: SparkSession, root: str, as_of: str, days: int, project: str) -> DataFrame:
    return V.trailing_total(read_table(spark, root, "daily_views"), as_of, days, project)


def dump_trailing_views(
    spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 180, project: str = "simple.wiki"
) -> DataFrame:
    """Views over the trailing window of every distinct dump title; titles without rows dropped."""
    totals = _trailing_views(spark, root, as_of, days, project)
    return totals.join(D.distinct_titles(read_records(spark, root)), "title", "left_semi").select("title", "views")


def first_titles_recent_views(
    spark: SparkSession,
    root: str,
    n: int = 10,
    as_of: str = "2024-12-31",
    days: int = 180,
    project: str = "simple.wiki",
) -> DataFrame:
    """The first ``n`` titled pages in file order with their trailing-window views.

    The first ``n`` come from an ordered limit (a per-partition top-n and a
    merge), so only ``n`` rows leave the scan; titles without views are dropped.
    """
    numbered = D.first_titles(read_records(spark, root), n)
    totals = _trailing_views(spark, root, as_of, days, project)
    return numbered.join(totals, "title").select("pos_no", "title", "views")


# ------------------------------------------------------------ reference SQL
# Each statement below states what the report above returns, in SQL that DuckDB
# runs over the same tables (views named like the tables). It parses pages with
# regular expressions instead of an XML parser, so it checks the Spark jobs by
# a second, independent route. Dump titles and text carry only the five named
# XML entities, which the SQL decodes.

PAGE_OCCURRENCES_SQL = """
occ_text AS (
  SELECT file, pos, substr(tail, 1, strpos(tail, '</page>') + 6) AS page_text
  FROM (SELECT file, pos, substr(page_xml, strpos(page_xml, '<page>')) AS tail
        FROM dump_pages WHERE strpos(page_xml, '<page>') > 0) t
  WHERE strpos(tail, '</page>') > 0
),
occ_parts AS (
  SELECT file, pos, page_text,
         split_part(page_text, '<revision', 1) AS head,
         CASE WHEN strpos(page_text, '<revision') > 0
              THEN substr(page_text, strpos(page_text, '<revision')) END AS rev
  FROM occ_text
),
occ AS (
  SELECT file, pos, page_text, head, rev,
         CASE WHEN regexp_matches(head, '<id>[+-]?[0-9]+</id>')
              THEN TRY_CAST(regexp_extract(head, '<id>([+-]?[0-9]+)</id>', 1) AS BIGINT) END AS id,
         CASE WHEN strpos(head, '<title>') > 0
              THEN replace(replace(replace(replace(replace(
                     regexp_extract(head, '<title>([^<]*)</title>', 1),
                     '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS title,
         CASE WHEN regexp_matches(head, '<ns>[+-]?[0-9]+</ns>')
              THEN TRY_CAST(regexp_extract(head, '<ns>([+-]?[0-9]+)</ns>', 1) AS INTEGER) END AS ns,
         CASE WHEN regexp_matches(rev, '<timestamp>') THEN regexp_extract(rev, '<timestamp>([^<]*)</timestamp>', 1) END AS rev_timestamp,
         CASE WHEN regexp_matches(rev, '^<revision>\\s*<id>[+-]?[0-9]+</id>')
              THEN TRY_CAST(regexp_extract(rev, '^<revision>\\s*<id>([+-]?[0-9]+)</id>', 1) AS BIGINT) END AS rev_id
  FROM occ_parts
),
first_pages AS (
  SELECT id, arg_min(title, file || chr(0) || lpad(CAST(pos AS VARCHAR), 20, '0')) AS title
  FROM occ WHERE id IS NOT NULL GROUP BY id
),
titled_first_pages AS (
  SELECT id, arg_min(title, file || chr(0) || lpad(CAST(pos AS VARCHAR), 20, '0')) AS title
  FROM occ WHERE id IS NOT NULL AND title IS NOT NULL GROUP BY id
),
dump_titles AS (SELECT DISTINCT title FROM occ WHERE title IS NOT NULL)
"""

VIEW_FACTS_SQL = """
view_facts AS (
  SELECT DISTINCT project, title, day, access, agent, views FROM daily_views
),
clean_view_facts AS (
  SELECT project,
         replace(CASE WHEN strpos(title, '%') > 0 THEN coalesce(TRY(url_decode(title)), title) ELSE title END, '_', ' ') AS title,
         day, access, agent, views
  FROM view_facts
)
"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause joining named CTE blocks."""
    return "WITH " + ",\n".join(p.strip() for p in parts)


DUMP_PAGE_INDEX_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT id, title, rev_timestamp AS timestamp FROM occ
"""

DUMP_CORRUPT_PAGES_SQL = """
SELECT file, pos,
       CASE WHEN strpos(substr(page_xml, strpos(page_xml, '<page>')), '</page>') = 0 THEN 'truncated'
            ELSE 'bad_id' END AS reason
FROM dump_pages
WHERE strpos(page_xml, '<page>') > 0
  AND (strpos(substr(page_xml, strpos(page_xml, '<page>')), '</page>') = 0
       OR NOT regexp_matches(split_part(substr(page_xml, strpos(page_xml, '<page>')), '<revision', 1),
                             '<id>[+-]?[0-9]+</id>')
       OR TRY_CAST(regexp_extract(split_part(substr(page_xml, strpos(page_xml, '<page>')), '<revision', 1),
                                  '<id>([+-]?[0-9]+)</id>', 1) AS BIGINT) IS NULL)
"""

DUMP_FILE_INVENTORY_SQL = """
SELECT file,
       count(*) AS records,
       count(*) FILTER (WHERE strpos(page_xml, '<page>') > 0
                        AND strpos(substr(page_xml, strpos(page_xml, '<page>')), '</page>') > 0) AS pages,
       CAST(sum(octet_length(encode(page_xml))) AS BIGINT) AS bytes,
       bool_or(strpos(page_xml, '<mediawiki') > 0) AS has_root,
       arg_max(strpos(page_xml, '<page>') > 0
               AND strpos(substr(page_xml, strpos(page_xml, '<page>')), '</page>') = 0, pos) AS truncated
FROM dump_pages GROUP BY file
"""

DUMP_NAMESPACE_SUMMARY_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT ns, count(*) AS pages,
       count(*) FILTER (WHERE strpos(head, '<redirect') > 0) AS redirects,
       CAST(sum(octet_length(encode(page_text))) AS BIGINT) AS bytes
FROM occ GROUP BY ns
"""

DUPLICATE_DUMP_PAGES_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT id, count(*) AS copies,
       arg_min(file, file || chr(0) || lpad(CAST(pos AS VARCHAR), 20, '0')) AS first_file,
       arg_min(pos, file || chr(0) || lpad(CAST(pos AS VARCHAR), 20, '0')) AS first_pos,
       count(DISTINCT page_text) = 1 AS identical
FROM occ WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DUMP_TITLES_EXPORT_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT coalesce(title, '') AS line FROM occ
"""

ENRICHMENT_REQUEST_URLS_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT 'views' AS endpoint, title,
       'https://metrics.wiki.test/api/rest_v1/metrics/pageviews/per-article/simple.wiki/all-access/all-agents/'
       || url_encode(replace(title, ' ', '_')) || '/monthly/20241201/20241231' AS url
FROM dump_titles
UNION ALL
SELECT 'categories', title,
       'https://api.wiki.test/w/api.php?action=query&format=json&prop=categories&titles=' || url_encode(title) || '&cllimit=max'
FROM dump_titles
UNION ALL
SELECT 'edits', title,
       'https://api.wiki.test/w/api.php?action=query&format=json&prop=revisions&titles=' || url_encode(title) || '&rvlimit=max'
FROM dump_titles
"""

CATEGORY_LISTS_FROM_LINKS_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT p.id, p.title,
       coalesce((SELECT list_sort(list(DISTINCT l.cl_to)) FROM category_links l WHERE l.cl_from = p.id), []) AS categories
FROM first_pages p
"""

TITLE_ENRICHMENT_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """,
dec_views AS (
  SELECT replace(title, '_', ' ') AS title, sum(views) AS views FROM view_facts
  WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1
),
edits AS (SELECT page_id, count(DISTINCT rev_id) AS edits FROM revision_log GROUP BY page_id)
SELECT p.id, p.title, CAST(coalesce(v.views, 0) AS BIGINT) AS views,
       coalesce((SELECT list_sort(list(DISTINCT l.cl_to)) FROM category_links l WHERE l.cl_from = p.id), []) AS categories,
       CAST(coalesce(e.edits, 0) AS BIGINT) AS edits
FROM first_pages p
LEFT JOIN dec_views v ON v.title = p.title
LEFT JOIN edits e ON e.page_id = p.id
"""

PAGES_MISSING_FROM_DUMP_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT page_id, arg_max(title, (rev_ts, rev_id)) AS title, min(rev_ts) AS first_edit,
       count(DISTINCT rev_id) AS edits
FROM revision_log
WHERE page_id NOT IN (SELECT id FROM occ WHERE id IS NOT NULL)
GROUP BY page_id
"""

DUMP_REVISION_STALENESS_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """,
pages AS (
  SELECT id, arg_min(rev_id, file || chr(0) || lpad(CAST(pos AS VARCHAR), 20, '0')) AS dump_rev_id
  FROM occ WHERE id IS NOT NULL AND rev_id IS NOT NULL GROUP BY id
),
revs AS (SELECT DISTINCT rev_id, page_id, rev_ts FROM revision_log)
SELECT p.id, p.dump_rev_id,
       (SELECT arg_max(r.rev_id, (r.rev_ts, r.rev_id)) FROM revs r WHERE r.page_id = p.id) AS latest_rev_id,
       CASE WHEN d.rev_ts IS NOT NULL
            THEN (SELECT count(*) FROM revs r WHERE r.page_id = p.id AND r.rev_ts > d.rev_ts) END AS edits_since
FROM pages p LEFT JOIN revs d ON d.rev_id = p.dump_rev_id
"""

DUMP_TITLES_WITHOUT_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """
SELECT id, title FROM titled_first_pages
WHERE title NOT IN (SELECT title FROM clean_view_facts)
"""

VIEWED_TITLES_ABSENT_FROM_DUMP_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """
SELECT title, CAST(sum(views) AS BIGINT) AS views, min(day) AS first_day
FROM clean_view_facts WHERE title NOT IN (SELECT title FROM dump_titles)
GROUP BY title
"""

DUMP_TRAILING_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """
SELECT replace(title, '_', ' ') AS title, CAST(sum(views) AS BIGINT) AS views FROM view_facts
WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-31' - INTERVAL 180 DAY AND DATE '2024-12-31'
  AND replace(title, '_', ' ') IN (SELECT title FROM dump_titles)
GROUP BY 1
"""

FIRST_TITLES_RECENT_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """,
firsts AS (
  SELECT CAST(row_number() OVER (ORDER BY file, pos) AS INTEGER) AS pos_no, title
  FROM occ WHERE title IS NOT NULL ORDER BY file, pos LIMIT 10
),
recent AS (
  SELECT replace(title, '_', ' ') AS title, sum(views) AS views FROM view_facts
  WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-31' - INTERVAL 180 DAY AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT f.pos_no, f.title, CAST(r.views AS BIGINT) AS views FROM firsts f JOIN recent r ON r.title = f.title
"""

PAGE_INDEX_UPSERT_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """
SELECT id,
       arg_max(title, (timestamp IS NOT NULL, coalesce(timestamp, ''), file, pos)) AS title,
       arg_max(timestamp, (timestamp IS NOT NULL, coalesce(timestamp, ''), file, pos)) AS timestamp,
       arg_max(file, (timestamp IS NOT NULL, coalesce(timestamp, ''), file, pos)) AS file,
       arg_max(pos, (timestamp IS NOT NULL, coalesce(timestamp, ''), file, pos)) AS pos
FROM (SELECT id, title, rev_timestamp AS timestamp, file, pos FROM occ WHERE id IS NOT NULL)
GROUP BY id
"""

_DECODE = "replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"


def _element(source: str, tag: str, numeric: bool = False) -> str:
    """SQL for the text of ``<tag>`` in ``source``: decoded, NULL when absent."""
    value = f"regexp_extract({source}, '<{tag}>([^<]*)</{tag}>', 1)"
    if numeric:
        return (
            f"CASE WHEN regexp_matches({source}, '<{tag}>[+-]?[0-9]+</{tag}>') "
            f"THEN TRY_CAST(regexp_extract({source}, '<{tag}>([+-]?[0-9]+)</{tag}>', 1) AS BIGINT) END"
        )
    return f"CASE WHEN regexp_matches({source}, '<{tag}>') THEN {_DECODE.format(x=value)} END"


DUMP_PAGE_ROWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + f""",
parts AS (
  SELECT id, title, rev, rev_id,
         CASE WHEN rev IS NOT NULL THEN regexp_extract(rev, '(?s)<contributor>(.*?)</contributor>', 1) END AS contributor,
         CASE WHEN rev IS NOT NULL THEN split_part(rev, '<text', 1) END AS rev_head
  FROM occ
)
SELECT id, title, rev_id,
       {_element('rev_head', 'parentid', numeric=True)} AS parent_id,
       {_element('rev_head', 'timestamp')} AS rev_timestamp,
       {_element('rev_head', 'comment')} AS comment,
       CASE WHEN contributor <> '' THEN {_element('contributor', 'username')} END AS username,
       CASE WHEN contributor <> '' THEN {_element('contributor', 'id', numeric=True)} END AS user_id,
       {_element('rev_head', 'model')} AS model,
       {_element('rev_head', 'format')} AS format,
       CASE WHEN regexp_matches(rev, '<text[^>]*/>') THEN ''
            WHEN regexp_matches(rev, '<text[^>]*>') THEN
              {_DECODE.format(x="regexp_extract(rev, '<text[^>]*>([^<]*)</text>', 1)")} END AS text,
       {_element("split_part(rev, '</text>', 2)", 'sha1')} AS sha1
FROM parts
"""
