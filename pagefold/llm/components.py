"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.llm.storage import saved


def _attach(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    return edges.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    The component is the smallest node that can be reached. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest of
    them, until only stars are left; rounds grow with the logarithm of the
    number of nodes. Only edges move, never the members of a component
    together, and each round is written to shared storage. Edges with a NULL
    end and from a node to itself are ignored; no edges give an empty table.
    """
    a, b = F.col("a"), F.col("b")
    links = saved(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "components",
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = (
            _attach(both, lowest).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        parent = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = _attach(larger, parent)
        links = saved(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v")))
            .where("u != v")
            .distinct(),
            "components",
        )
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal for equal sets of links."""
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    )
