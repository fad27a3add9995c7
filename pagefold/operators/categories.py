"""Operators over the category link table.

Rows are ``(cl_from page id, cl_to category, cl_sortkey, cl_timestamp,
cl_type)``; rows equal in ``(cl_from, cl_to)`` are copies. Category sizes are
skewed (one maintenance category holds a large share of all links), so counts
are hash aggregates with map-side combining and lists are built per page,
never per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.sources.tables import stored


def memberships(links: DataFrame) -> DataFrame:
    """Distinct ``(cl_from, cl_to)`` pairs."""
    return links.select("cl_from", "cl_to").distinct()


def page_counts(links: DataFrame) -> DataFrame:
    """Distinct member pages per category, in total and per link type.

    Rows equal in (cl_from, cl_to) are copies, so after removing copies each
    pair has one link type and the distinct counts become plain conditional
    counts: one aggregate instead of a distinct count per column.
    """
    pairs = links.select("cl_to", "cl_from", "cl_type").dropDuplicates(["cl_from", "cl_to"])
    return pairs.groupBy(F.col("cl_to").alias("category")).agg(
        F.count_if(F.col("cl_type") == "page").alias("pages"),
        F.count_if(F.col("cl_type") == "subcat").alias("subcats"),
        F.count_if(F.col("cl_type") == "file").alias("files"),
        F.count(F.lit(1)).alias("members"),
    )


def category_lists(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` (with ``id``) plus ``categories``: sorted distinct names, [] when none.

    Lists are collected per page after the pair table is cut to the given
    pages, so a huge category never becomes one list.
    """
    pairs = memberships(links).join(pages.select(F.col("id").alias("cl_from")), "cl_from", "left_semi")
    lists = pairs.groupBy(F.col("cl_from").alias("id")).agg(
        F.array_sort(F.collect_set("cl_to")).alias("categories")
    )
    joined = pages.join(lists, "id", "left")
    return joined.withColumn("categories", F.coalesce(F.col("categories"), F.array().cast("array<string>")))


def category_trees(categories: DataFrame, within: DataFrame) -> DataFrame:
    """``(category, below)``: each of ``categories`` with itself and all categories under it, at any depth.

    ``within`` puts each ``category`` under a ``parent``. A round goes one level
    down from the pairs that are new, so cycles end, and a category that is
    reached in two ways counts once.
    """
    steps = within.select(F.col("parent").alias("below"), F.col("category").alias("next")).distinct()
    known = stored(categories.select("category", F.col("category").alias("below")).distinct(), "category-trees")
    new = known
    while not new.isEmpty():
        found = new.join(steps, "below").select("category", F.col("next").alias("below")).distinct()
        new = stored(found.join(known, ["category", "below"], "left_anti"), "category-trees")
        known = known.union(new)
    return known
