"""Reports over the revision log and the category link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.functions.text import underscores
from pagefold.functions.wikitext import CATEGORY_PREFIX
from pagefold.operators import categories as C
from pagefold.operators import dumps as D
from pagefold.operators import edits as E
from pagefold.operators import histories as H
from pagefold.operators import views as V
from pagefold.plans.dump_reports import PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL, with_ctes
from pagefold.sources.dump import read_records
from pagefold.sources.tables import read_table, stored


def _log(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "revision_log", *columns)


def edits_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Revisions, pages and first and last edit per contributor (user id, else user name)."""
    return E.per_contributor(_log(spark, root, "rev_id", "page_id", "rev_ts", "user_id", "user_name"))


def edit_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Edits, pages, editors, bot, anonymous and hidden edits per calendar month."""
    return E.monthly_activity(_log(spark, root, "rev_id", "page_id", "rev_ts", "user_id", "user_name"))


def page_edit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per page: edits, editors, bot and anonymous edits, latest revision and size, minor share."""
    return E.page_summary(
        _log(spark, root, "rev_id", "page_id", "rev_ts", "user_id", "user_name", "size_bytes", "minor")
    )


def most_edited_pages_recent(
    spark: SparkSession, root: str, as_of: str = "2024-12-31 23:59:59.999999", days: int = 30, k: int = 100
) -> DataFrame:
    """The ``k`` pages with the most revisions in the ``days`` before ``as_of``."""
    return E.most_edited(_log(spark, root, "rev_id", "page_id", "title", "rev_ts", "user_name"), as_of, days, k)


def edit_counts_from_log(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    """Distinct revisions per page (optionally capped as a server would), with the current title."""
    return E.edit_counts(_log(spark, root, "rev_id", "page_id", "title", "rev_ts"), cap)


def approx_distinct_editors_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Distinct named editors per page, counted exactly."""
    return E.distinct_editors(_log(spark, root, "page_id", "user_name"))


def editor_sessions(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Editing sessions over the whole log (the batch form of the session stream)."""
    return E.sessions(_log(spark, root, "rev_id", "user_name", "rev_ts", "page_id"), gap_seconds)


def category_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct member pages per category, in total and per link type."""
    return C.page_counts(read_table(spark, root, "category_links", "cl_from", "cl_to", "cl_type"))


def category_views(spark: SparkSession, root: str) -> DataFrame:
    """December views of the dump pages in each category, each page once per category."""
    pages = D.first_pages(read_records(spark, root), ("title",), require=("title",))
    views = V.total_by_title(read_table(spark, root, "daily_views"), "2024-12-01", "2024-12-31")
    page_views = pages.join(views, "title", "left").select(
        F.col("id").alias("cl_from"), F.coalesce("views", F.lit(0)).alias("views")
    )
    pairs = C.memberships(read_table(spark, root, "category_links", "cl_from", "cl_to"))
    return (
        pairs.join(page_views, "cl_from")
        .groupBy(F.col("cl_to").alias("category"))
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("views").cast("bigint").alias("views"))
    )


def category_tree_views(spark: SparkSession, root: str) -> DataFrame:
    """December views of each category together with everything in its subcategories."""
    pages = stored(D.canonical_pages(read_records(spark, root)).select("id", "title"), "pages")
    links = read_table(spark, root, "category_links", "cl_from", "cl_to", "cl_type")
    named = pages.where(F.col("title").startswith(CATEGORY_PREFIX)).select(
        F.col("id").alias("cl_from"), underscores(F.substring("title", len(CATEGORY_PREFIX) + 1, 1 << 30)).alias("category")
    )
    subcategories = links.where("cl_type = 'subcat'").join(named, "cl_from").select("category", F.col("cl_to").alias("parent"))
    categories = links.select(F.col("cl_to").alias("category")).distinct()
    trees = stored(C.category_trees(categories, subcategories), "category-trees")
    views = V.december_views(read_table(spark, root, "daily_views"))
    page_views = pages.join(views, "title", "left").select(F.col("id").alias("cl_from"), F.coalesce("views", F.lit(0)).alias("views"))
    members = C.memberships(links.where("cl_type != 'subcat'")).withColumnRenamed("cl_to", "below")
    totals = (
        trees.join(members, "below")
        .select("category", "cl_from")
        .distinct()
        .join(page_views, "cl_from")
        .groupBy("category")
        .agg(F.count("*").alias("pages"), F.sum("views").alias("views"))
    )
    sizes = trees.groupBy("category").agg(F.count_if(F.col("below") != F.col("category")).alias("subcategories"))
    return (
        sizes.join(totals, "category", "left")
        .na.fill(0, ["pages", "views"])
        .select("category", "subcategories", "pages", "views")
    )


def editor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the editors who started in each month, how many still edited in every later one."""
    return H.retention(_log(spark, root, "user_id", "rev_ts"))


def page_title_history(spark: SparkSession, root: str) -> DataFrame:
    """The titles that every page has had, with their times and edits."""
    return H.title_periods(_log(spark, root, "rev_id", "page_id", "title", "rev_ts"))


def content_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Pages and bytes of text at the end of every month."""
    return H.monthly_growth(_log(spark, root, "rev_id", "page_id", "rev_ts", "size_bytes"))


def category_edit_activity(spark: SparkSession, root: str) -> DataFrame:
    """2024 edits, pages and editors of each category's member pages.

    Revisions are folded per (page, editor) before meeting the link pairs, so
    a page's edits enter the join as a few rows rather than one per revision.
    """
    revs = E.distinct_revisions(
        _log(spark, root, "rev_id", "page_id", "rev_ts", "user_name").where(
            (F.col("rev_ts") >= F.lit("2024-01-01 00:00:00Z").cast("timestamp"))
            & (F.col("rev_ts") < F.lit("2025-01-01 00:00:00Z").cast("timestamp"))
        ),
        "page_id",
        "user_name",
    )
    per_editor = revs.groupBy("page_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    pairs = C.memberships(read_table(spark, root, "category_links", "cl_from", "cl_to"))
    joined = pairs.join(per_editor.withColumnRenamed("page_id", "cl_from"), "cl_from")
    return joined.groupBy(F.col("cl_to").alias("category")).agg(
        F.sum("n").cast("bigint").alias("edits"),
        F.count_distinct("cl_from").alias("pages"),
        F.count_distinct("user_name").alias("editors"),
    )


# ------------------------------------------------------------ reference SQL

DISTINCT_REVISIONS_SQL = """
revs AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, user_id, user_name, size_bytes, minor FROM revision_log)
"""

EDITS_PER_CONTRIBUTOR_SQL = with_ctes(DISTINCT_REVISIONS_SQL) + """
SELECT user_id, arg_max(user_name, (rev_ts, rev_id)) AS user_name, count(*) AS edits,
       count(DISTINCT page_id) AS pages, min(rev_ts) AS first_edit, max(rev_ts) AS last_edit
FROM revs GROUP BY user_id, CASE WHEN user_id IS NULL THEN user_name END
"""

EDIT_ACTIVITY_MONTHLY_SQL = with_ctes(DISTINCT_REVISIONS_SQL) + """
SELECT CAST(date_trunc('month', timezone('UTC', rev_ts)) AS DATE) AS month, count(*) AS edits,
       count(DISTINCT page_id) AS pages, count(DISTINCT user_name) AS editors,
       count(*) FILTER (WHERE lower(user_name) LIKE '%bot') AS bot_edits,
       count(*) FILTER (WHERE user_id IS NULL AND user_name IS NOT NULL) AS anon_edits,
       count(*) FILTER (WHERE user_name IS NULL) AS hidden_edits
FROM revs GROUP BY 1
"""

PAGE_EDIT_SUMMARY_SQL = with_ctes(DISTINCT_REVISIONS_SQL) + """
SELECT page_id, count(*) AS edits, count(DISTINCT user_name) AS editors,
       count(*) FILTER (WHERE lower(user_name) LIKE '%bot') AS bot_edits,
       count(*) FILTER (WHERE user_id IS NULL AND user_name IS NOT NULL) AS anon_edits,
       arg_max(rev_id, (rev_ts, rev_id)) AS latest_rev_id,
       arg_max(size_bytes, (rev_ts, rev_id)) AS size_bytes,
       count(*) FILTER (WHERE minor) / count(*) AS minor_share
FROM revs GROUP BY page_id
"""

MOST_EDITED_PAGES_RECENT_SQL = with_ctes(DISTINCT_REVISIONS_SQL) + """,
w AS (
  SELECT * FROM revs
  WHERE rev_ts > TIMESTAMPTZ '2024-12-31 23:59:59.999999+00' - INTERVAL 30 DAY
    AND rev_ts <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
),
p AS (
  SELECT page_id, arg_max(title, (rev_ts, rev_id)) AS title, count(*) AS edits,
         count(DISTINCT user_name) AS editors
  FROM w GROUP BY page_id
)
SELECT CAST(row_number() OVER (ORDER BY edits DESC, page_id) AS INTEGER) AS rank, page_id, title, edits, editors
FROM p ORDER BY edits DESC, page_id LIMIT 100
"""

EDIT_COUNTS_FROM_LOG_SQL = with_ctes(DISTINCT_REVISIONS_SQL) + """
SELECT page_id, arg_max(title, (rev_ts, rev_id)) AS title, count(*) AS edits,
       min(rev_ts) AS first_edit, max(rev_ts) AS last_edit
FROM revs GROUP BY page_id
"""

EDITOR_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT rev_id, user_name, rev_ts, page_id FROM revision_log WHERE user_name IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN lag(rev_ts) OVER (PARTITION BY user_name ORDER BY rev_ts, rev_id) IS NULL
                   OR rev_ts - lag(rev_ts) OVER (PARTITION BY user_name ORDER BY rev_ts, rev_id) > INTERVAL 1 HOUR
                 THEN 1 ELSE 0 END AS new_session
  FROM r
),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY rev_ts, rev_id) AS session_no FROM g
)
SELECT user_name, min(rev_ts) AS session_start, max(rev_ts) AS session_end, count(*) AS edits,
       count(DISTINCT page_id) AS pages
FROM s GROUP BY user_name, session_no
"""

CATEGORY_PAGE_COUNTS_SQL = """
SELECT cl_to AS category,
       count(DISTINCT cl_from) FILTER (WHERE cl_type = 'page') AS pages,
       count(DISTINCT cl_from) FILTER (WHERE cl_type = 'subcat') AS subcats,
       count(DISTINCT cl_from) FILTER (WHERE cl_type = 'file') AS files,
       count(DISTINCT cl_from) AS members
FROM category_links GROUP BY cl_to
"""

CATEGORY_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + """,
dec AS (
  SELECT replace(title, '_', ' ') AS title, sum(views) AS views FROM view_facts
  WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1
),
pv AS (
  SELECT p.id, coalesce(d.views, 0) AS views FROM titled_first_pages p LEFT JOIN dec d ON d.title = p.title
),
pairs AS (SELECT DISTINCT cl_from, cl_to FROM category_links)
SELECT cl_to AS category, count(*) AS pages, CAST(sum(views) AS BIGINT) AS views
FROM pairs JOIN pv ON pv.id = pairs.cl_from GROUP BY cl_to
"""

CATEGORY_EDIT_ACTIVITY_SQL = """
WITH revs AS (
  SELECT DISTINCT rev_id, page_id, user_name FROM revision_log
  WHERE rev_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND rev_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
pairs AS (SELECT DISTINCT cl_from, cl_to FROM category_links)
SELECT cl_to AS category, count(*) AS edits, count(DISTINCT page_id) AS pages,
       count(DISTINCT user_name) AS editors
FROM pairs JOIN revs ON revs.page_id = pairs.cl_from GROUP BY cl_to
"""

EDITOR_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rev_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM revision_log WHERE user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS active,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, months_later
"""

PAGE_TITLE_HISTORY_SQL = """
WITH revs AS (SELECT DISTINCT ON (rev_id) rev_id, page_id, title, rev_ts FROM revision_log),
marked AS (
  SELECT *, CASE WHEN title = lag(title) OVER w THEN 0 ELSE 1 END AS opens FROM revs
  WINDOW w AS (PARTITION BY page_id ORDER BY rev_ts, rev_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id) AS period FROM marked)
SELECT page_id, CAST(period AS INTEGER) AS period, any_value(title) AS title, min(rev_ts) AS valid_from,
       lead(min(rev_ts)) OVER (PARTITION BY page_id ORDER BY period) AS valid_to, count(*) AS edits
FROM numbered GROUP BY page_id, period
"""

CONTENT_GROWTH_MONTHLY_SQL = """
WITH revs AS (
  SELECT DISTINCT ON (rev_id) rev_id, page_id, size_bytes, rev_ts,
         CAST(date_trunc('month', rev_ts AT TIME ZONE 'UTC') AS DATE) AS month FROM revision_log
),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM revs
),
latest AS (
  SELECT m.month, r.page_id, arg_max(r.size_bytes, (r.rev_ts, r.rev_id)) AS size, min(r.month) AS first_month
  FROM months m JOIN revs r ON r.month <= m.month GROUP BY m.month, r.page_id
)
SELECT month, count(*) AS pages, count(*) FILTER (WHERE first_month = month) AS new_pages, CAST(sum(size) AS BIGINT) AS bytes
FROM latest GROUP BY month
"""

CATEGORY_TREE_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL).replace("WITH ", "WITH RECURSIVE ", 1) + """,
wiki AS (SELECT min(id) AS id, title FROM titled_first_pages GROUP BY title),
seen AS (
  SELECT title, sum(views) AS views FROM clean_view_facts
  WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY title
),
steps AS (
  SELECT DISTINCT l.cl_to AS parent, replace(substr(w.title, 10), ' ', '_') AS child
  FROM category_links l JOIN wiki w ON w.id = l.cl_from
  WHERE l.cl_type = 'subcat' AND starts_with(w.title, 'Category:')
),
trees AS (
  SELECT DISTINCT cl_to AS category, cl_to AS below FROM category_links
  UNION
  SELECT t.category, s.child FROM trees t JOIN steps s ON s.parent = t.below
),
members AS (
  SELECT DISTINCT t.category, w.id, w.title FROM trees t
  JOIN category_links l ON l.cl_to = t.below AND l.cl_type <> 'subcat' JOIN wiki w ON w.id = l.cl_from
),
totals AS (
  SELECT category, count(*) AS pages, sum(views) AS views FROM members LEFT JOIN seen USING (title) GROUP BY category
)
SELECT category, count(*) - 1 AS subcategories, coalesce(any_value(pages), 0) AS pages,
       CAST(coalesce(any_value(views), 0) AS BIGINT) AS views
FROM trees LEFT JOIN totals USING (category) GROUP BY category
"""
