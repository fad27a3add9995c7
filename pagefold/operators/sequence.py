"""Running totals over an ordered key without one task per group.

A window ``partitionBy(group).orderBy(order)`` puts a whole group in one task;
with two dump files that is half the data per task. Here the order key is cut
into blocks of ``block`` consecutive values: totals per (group, block) are a
hash aggregate, block offsets come from a window over that small table (one
row per block), and the running sum inside a block is a window bounded by the
block size. The three pieces are joined on (group, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def exclusive_running_sum(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over earlier rows of the same ``group``.

    ``order`` must be a non-negative long that is unique within a group (a
    record position); ``block`` bounds the rows any window task sorts.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    tagged = df.withColumn("_blk", blk)
    totals = tagged.groupBy(group, "_blk").agg(F.sum(value).alias("_blk_total"))
    offsets = totals.withColumn(
        "_blk_offset",
        F.coalesce(
            F.sum("_blk_total").over(
                Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(group, "_blk", "_blk_offset")
    within = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = local.join(offsets, [group, "_blk"])
    return joined.withColumn(out, (F.col("_blk_offset") + F.col("_local")).cast("bigint")).drop(
        "_blk", "_local", "_blk_offset"
    )
