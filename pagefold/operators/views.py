"""Operators over the daily view feed.

Rows are ``(project, title, day, access, agent, views, loaded_at)``. Rows equal
in ``(project, title, day, access, agent)`` are copies of one fact, so every
job first collapses them with a hash aggregate on that key; its map-side
partial aggregation also collapses a hot key before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefold.functions.text import spaces, view_title

FACT_KEY = ("project", "title", "day", "access", "agent")


def distinct_facts(views: DataFrame, *extra: str) -> DataFrame:
    """One row per fact key with its ``views`` (and the latest value of ``extra`` columns)."""
    aggs = [F.max("views").alias("views")] + [F.max(c).alias(c) for c in extra]
    return views.groupBy(*FACT_KEY).agg(*aggs)


def with_spaces(views: DataFrame) -> DataFrame:
    """Title with ``_`` turned into spaces and no other change."""
    return views.withColumn("title", spaces(F.col("title")))


def with_clean_title(views: DataFrame) -> DataFrame:
    """Title percent-decoded (when valid UTF-8) and with ``_`` turned into spaces."""
    return views.withColumn("title", view_title(F.col("title")))


def total_by_title(
    views: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    project: str | None = "simple.wiki",
) -> DataFrame:
    """``(title, views)``: views per title over ``start..end`` (both included).

    Titles are the feed spelling with ``_`` as spaces; the date and project
    filters reach the Parquet scan.
    """
    df = views.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if project is not None:
        df = df.where(F.col("project") == project)
    facts = distinct_facts(df.select(*FACT_KEY, "views"))
    return with_spaces(facts).groupBy("title").agg(F.sum("views").alias("views"))


def december_views(views: DataFrame, project: str = "simple.wiki", year: int = 2024) -> DataFrame:
    """``(title, views)`` of December, with all spellings of a title taken together."""
    first, last = (F.lit(dt.date(year, 12, day)) for day in (1, 31))
    facts = distinct_facts(views.where((F.col("project") == project) & F.col("day").between(first, last)))
    return with_clean_title(facts).groupBy("title").agg(F.sum("views").alias("views"))


def trailing_total(
    views: DataFrame, as_of: dt.date | str, days: int = 180, project: str | None = "simple.wiki"
) -> DataFrame:
    """``(title, views)`` over the ``days`` days up to ``as_of`` (both ends included)."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return total_by_title(views, end - dt.timedelta(days=days), end, project)


def clean_daily(views: DataFrame) -> DataFrame:
    """One row per normalised (project, title, day, access, agent) with summed views."""
    facts = distinct_facts(views.select(*FACT_KEY, "views", "loaded_at"), "loaded_at")
    return (
        with_clean_title(facts)
        .groupBy(*FACT_KEY)
        .agg(F.sum("views").alias("views"), F.max("loaded_at").alias("loaded_at"))
        .select("project", "title", "day", "access", "agent", "views", "loaded_at")
    )


def article_days(views: DataFrame, clean_titles: bool = True) -> DataFrame:
    """``(project, title, day, views)``: daily views of an article over access and agent."""
    facts = distinct_facts(views.select(*FACT_KEY, "views"))
    facts = with_clean_title(facts) if clean_titles else facts
    return facts.groupBy("project", "title", "day").agg(F.sum("views").alias("views"))


def monthly_series(views: DataFrame) -> DataFrame:
    """Views and active days per project, normalised title and calendar month."""
    facts = with_clean_title(distinct_facts(views.select(*FACT_KEY, "views")))
    month = F.trunc("day", "month").alias("month")
    return facts.groupBy("project", "title", month).agg(
        F.sum("views").alias("views"), F.count_distinct("day").alias("days")
    )


def by_access_agent(views: DataFrame) -> DataFrame:
    """Views and distinct raw titles per project, day, access and agent."""
    facts = distinct_facts(views.select(*FACT_KEY, "views"))
    return facts.groupBy("project", "day", "access", "agent").agg(
        F.sum("views").alias("views"), F.count_distinct("title").alias("titles")
    )


def top_per_group(df: DataFrame, group: list[str], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by views descending, title ascending.

    The window is partitioned by the group (one project-day or project-month),
    so the sort per task is bounded by one group; Spark evaluates a
    ``rank <= k`` filter with a per-partition group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(F.col("views").desc(), F.col("title").asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_titles_per_month(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed normalised titles per project and month, with their rank."""
    monthly = monthly_series(views).select("project", "month", "title", "views")
    ranked = top_per_group(monthly, ["project", "month"], k)
    return ranked.select("project", "month", F.col("rank").cast("int"), "title", "views")


def daily_top(views: DataFrame, k: int = 50, agent: str = "user") -> DataFrame:
    """Each day's top-k articles per project, counting one agent type only."""
    days = article_days(views.where(F.col("agent") == agent))
    ranked = top_per_group(days, ["project", "day"], k)
    return ranked.select("project", "day", F.col("rank").cast("int"), "title", "views")


def spikes(
    views: DataFrame,
    window: int = 28,
    factor: float = 5.0,
    min_views: int = 100,
    since: str = "2024-01-01",
) -> DataFrame:
    """Article-days whose views reach ``factor`` times the mean of the previous ``window`` days.

    The data starts on ``since``, so the first ``window`` days are not judged.
    Days without rows count as 0 views. The baseline comes from a RANGE frame
    over the day number, so missing days need no filler rows, and each window
    partition is one article.
    """
    days = article_days(views)
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = (
        Window.partitionBy("project", "title")
        .orderBy(daynum)
        .rangeBetween(-window, -1)
    )
    base = F.coalesce(F.sum("views").over(w), F.lit(0)) / F.lit(float(window))
    # The baseline needs the quiet days of the article too, so it is computed
    # over all its days first and the eligibility filters come after.
    scored = days.withColumn("baseline", base.cast("double"))
    return scored.where(
        (F.col("day") >= F.date_add(F.lit(since).cast("date"), window))
        & (F.col("views") >= min_views)
        & (F.col("views") >= F.col("baseline") * factor)
    ).select("project", "title", "day", "views", "baseline")
