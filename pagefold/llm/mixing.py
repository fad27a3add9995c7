"""Mixing of sources to target weights by repetition rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mix:
    """Sources in order of their names, NULL last, get ``weights`` in turn, over and over.

    The mix has ``total`` times all words. No source is repeated more than
    ``most`` times; what it would take beyond goes to the others by weight.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    total: float = 1.5
    most: int = 2
    seed: int = 17

    #: Documents of a source that are drawn from in one group.
    group: int = 5_000


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Target words of each source, from ``(source, source_size, n_docs)``.

    A source's target is its weight times a common level, or ``most`` times its
    size if that is less. In ascending order of the level at which a source is
    used up, the right level is the first that does not use up the next source;
    later ones are lower. Runs over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("full_at", "rank")
    so_far = by_level.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * F.lit(mix.total)
    level = (wanted - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))) / (
        F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    return (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(weights, F.col("rank") % len(mix.weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(mix.most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "n_docs", "target")
    )


def repetitions(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A document is taken ``floor(rate)`` times, with its source's target over
    its size as the rate, and once more with the fraction as the probability.
    These draws are seeded by hashes, so reruns agree. They are systematic: a
    document's draw depends on its place among its source's documents in order
    of size, which keeps the words taken near the target even for a few
    documents of very different lengths.

    NULL sources form one source. NULL and empty texts have size 0, and a
    source without words the rate 0. Equal rows are drawn one by one. Columns
    of ``docs`` with the names of new ones are replaced.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    plan = targets(sizes, mix).withColumnsRenamed(
        {"source": "_source", "source_size": "_source_size", "target": "_target", "n_docs": "_n_docs"}
    )
    known = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    order = F.xxhash64("doc_id", F.lit(mix.seed))
    slices = F.ceil(F.col("_n_docs") / F.lit(mix.group))
    group = Window.partitionBy("_source", "_slice").orderBy(F.desc("size"), "_order")
    start = F.pmod(F.xxhash64("_source", "_slice", F.lit(mix.seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    fraction = F.col("_rate") - F.floor("_rate")
    place = F.col("_place") * fraction + start
    return (
        known.withColumns({"_rate": rate, "_order": order, "_slice": F.pmod(order, slices)})
        .withColumn("_place", F.row_number().over(group))
        .withColumn("copies", (F.floor("_rate") + F.floor(place) - F.floor(place - fraction)).cast("bigint"))
        .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target")})
        .drop("_source", "_source_size", "_target", "_n_docs", "_rate", "_order", "_slice", "_place")
    )


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: each document as many times as ``repetitions`` says, columns unchanged."""
    names = docs.columns
    keep = docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row"))
    return (
        repetitions(keep, mix)
        .where("copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("_row.*")
    )
