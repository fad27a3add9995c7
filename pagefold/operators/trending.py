"""Stored daily top lists and their match against dump pages.

A top-list response holds ``items[0].articles`` in list order. Unnesting keeps
the 1-based list position as ``pos`` so order survives the joins. Matching a
list against the dump is a left *semi* join on the exact title: duplicates and
order of the list are kept, and dump duplicates never multiply list rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.functions import json as J
from pagefold.functions.text import spaces


def list_rows(top: DataFrame) -> DataFrame:
    """``(project, day, pos, title, views)`` for every usable stored top list."""
    ok = (F.col("status") == 200) & J.has_items_array(F.col("body"))
    arts = J.top_articles(F.col("body"))
    df = top.where(ok).select("project", "day", F.posexplode(arts).alias("pos0", "a"))
    return df.select(
        "project",
        "day",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        spaces(F.col("a.article")).alias("title"),
        F.col("a.views").alias("views"),
    )


def in_dump(rows: DataFrame, dump_titles: DataFrame) -> DataFrame:
    """Rows whose ``title`` equals some dump title exactly (a left semi join).

    ``dump_titles`` is made distinct first so the join side is one row per
    title; Spark converts it to a broadcast only when its measured size is
    under the broadcast threshold, and otherwise keeps a shuffled join.
    """
    titles = dump_titles.select("title").where(F.col("title").isNotNull()).distinct()
    return rows.join(titles, "title", "left_semi")


def listing_stats(rows: DataFrame, dump_titles: DataFrame) -> DataFrame:
    """Per (project, title): days listed, best position, total views and dump membership."""
    stats = rows.groupBy("project", "title").agg(
        F.count_distinct("day").alias("days"),
        F.min("pos").alias("best_pos"),
        F.sum("views").alias("total_views"),
    )
    titles = dump_titles.select("title").where(F.col("title").isNotNull()).distinct().withColumn("in_dump", F.lit(True))
    joined = stats.join(titles, "title", "left")
    return joined.select(
        "project",
        "title",
        "days",
        F.col("best_pos").cast("int").alias("best_pos"),
        "total_views",
        F.coalesce(F.col("in_dump"), F.lit(False)).alias("in_dump"),
    )
