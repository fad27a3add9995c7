"""Following redirects and ranking pages, as rounds of joins over stored tables.

Each round writes its result, which cuts the lineage and outlives executors.
The driver sees only counts and sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.sources.tables import stored


def follow(steps: DataFrame) -> DataFrame:
    """``(source, target)``: where every chain of steps ends.

    ``steps`` has one ``target`` for each ``source``. Every round doubles how far
    a step reaches, so a chain of n steps takes about log2(n) joins. A target
    that is NULL ends its chain. Sources that lead into a loop are left out:
    once a round finishes no chain, only loops remain.
    """
    done = None
    running = stored(steps.select("source", "target"), "redirects")
    left = running.count()
    while left:
        onward = running.select(F.col("source").alias("target"), F.col("target").alias("next"), F.lit(True).alias("goes_on"))
        if done is not None:
            ended = done.select(F.col("source").alias("target"), F.col("target").alias("next"), F.lit(False).alias("goes_on"))
            onward = onward.union(ended)
        # A target that is a source itself is replaced by that source's own target.
        moved = stored(
            running.join(onward, "target", "left").select(
                "source",
                F.when(F.col("goes_on").isNull(), F.col("target")).otherwise(F.col("next")).alias("target"),
                F.coalesce("goes_on", F.lit(False)).alias("goes_on"),
            ),
            "redirects",
        )
        ends = moved.where(~F.col("goes_on")).select("source", "target")
        done = ends if done is None else done.union(ends)
        running = moved.where("goes_on").select("source", "target")
        before, left = left, running.count()
        if left == before:
            break
    return steps.select("source", "target").limit(0) if done is None else done


def title_owners(pages: DataFrame) -> DataFrame:
    """``(title, to_id, is_redirect)``: the article that each page title leads to.

    ``pages`` is the result of ``canonical_pages``. Redirects that loop or end in
    an unknown title have a NULL ``to_id``.
    """
    articles = pages.where(~F.col("is_redirect")).select("title", F.col("id").alias("to_id"))
    redirects = pages.where("is_redirect")
    ends = follow(redirects.select(F.col("title").alias("source"), F.col("redirect_to").alias("target")))
    reached = ends.join(articles.withColumnRenamed("title", "target"), "target").select(F.col("source").alias("title"), "to_id")
    return articles.withColumn("is_redirect", F.lit(False)).unionByName(
        redirects.select("title").join(reached, "title", "left").withColumn("is_redirect", F.lit(True))
    )


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, steps: int = 4) -> DataFrame:
    """``(id, rank)`` for every node ``id``, where links ``from_id, to_id`` pass importance on.

    A page without links passes its rank to all pages alike. Such pages need no
    special step: leaving them out scales all ranks by one factor, and ranks are
    scaled to sum to 1 in the end. Repeated links count once; links from a page
    to itself don't count. Each job takes ``steps`` steps over one shuffle of
    the graph, until all of them change ranks by less than ``tolerance`` in sum.

    What all pages hold together is known from what enters and leaves the graph.
    Each job begins by scaling the ranks to it, as steps alone would close in on
    it slowly: an error that all pages share shrinks only by ``damping`` a step.
    """
    outgoing = stored(
        links.where("from_id != to_id")
        .select("from_id", "to_id")
        .distinct()
        .groupBy(F.col("from_id").alias("id"))
        .agg(F.collect_list("to_id").alias("targets")),
        "link-graph",
    )
    n = nodes.count()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    linking = outgoing.count()
    # What a page receives; without links to it that is nothing, and it has no row.
    received = outgoing.select("id", F.lit(0.0).alias("received"))
    total, passed_on, change = n, linking, float("inf")
    while change > tolerance:
        now, scale = received, n / (total - damping * passed_on)
        for _ in range(steps):
            passed = F.lit(damping * scale) * (1 + F.coalesce("received", F.lit(0.0))) / F.size("targets")
            now = (
                outgoing.join(now, "id", "left")
                .select(F.explode("targets").alias("id"), passed.alias("part"))
                .groupBy("id")
                .agg(F.sum("part").alias("received"))
            )
            scale = 1.0
        earlier, received = received.withColumnRenamed("received", "earlier"), stored(now, "page-rank")
        value, before = F.coalesce("received", F.lit(0.0)), F.coalesce("earlier", F.lit(0.0))
        sums = (
            received.join(earlier, "id", "full")
            .join(outgoing.select("id", F.lit(True).alias("links")), "id", "left")
            .agg(F.sum(F.abs(value - before)), F.sum(value), F.sum(F.when(F.col("links"), value)))
            .first()
        )
        change, total, passed_on = (sums[0] or 0.0) / n, n + (sums[1] or 0.0), linking + (sums[2] or 0.0)
    return nodes.select("id").join(received, "id", "left").select("id", ((1 + F.coalesce("received", F.lit(0.0))) / total).alias("rank"))
