"""What became of editors, titles and sizes over the months of the revision log.

Copies of a revision change nothing here or are removed first. Rows are folded
to one per (page or editor, month) before any window, so a page or bot with very
many revisions is never a single large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefold.functions.text import utc_date
from pagefold.operators.edits import LATEST, distinct_revisions


def _month(ts: str = "rev_ts") -> Column:
    return F.trunc(utc_date(F.col(ts)), "month")


def retention(log: DataFrame) -> DataFrame:
    """``(cohort, months_later, active, cohort_size, share)`` of the editors who started in each month.

    Editors are known by ``user_id``; revisions without one are left out.
    """
    months = log.where(F.col("user_id").isNotNull()).select("user_id", _month().alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    active = (
        months.withColumn("cohort", first)
        .groupBy("cohort", later)
        .agg(F.count("*").alias("active"))
        # Every editor is active in the first month, so its count is the cohort's size.
        .withColumn("cohort_size", F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort")))
    )
    return active.select("cohort", "months_later", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("share"))


def _periods(rows: DataFrame, *within: str) -> DataFrame:
    """Neighbouring rows ``title, first, last, edits`` of a group with the same title, as one row each."""
    in_order = Window.partitionBy(*within).orderBy("first")
    opens = F.when(F.col("title") == F.lag("title").over(in_order), 0).otherwise(1)
    return (
        rows.withColumn("opens", opens)
        .withColumn("period", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy(*within, "period")
        .agg(F.first("title").alias("title"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("edits").alias("edits"))
    )


def title_periods(log: DataFrame) -> DataFrame:
    """``(page_id, period, title, valid_from, valid_to, edits)`` for every title that a page had.

    A return to an earlier title is a new period. ``valid_to`` is NULL for the
    present title. Periods are found within months first, then across them.
    """
    place = F.struct("rev_ts", "rev_id")
    revisions = distinct_revisions(log, "page_id", "title", "rev_ts").select(
        "page_id", "title", _month().alias("month"), place.alias("first"), place.alias("last"), F.lit(1).alias("edits")
    )
    periods = _periods(_periods(revisions, "page_id", "month").drop("period"), "page_id")
    following = F.lead("first").over(Window.partitionBy("page_id").orderBy("period"))
    return periods.select(
        "page_id",
        "period",
        "title",
        F.col("first.rev_ts").alias("valid_from"),
        following.getField("rev_ts").alias("valid_to"),
        "edits",
    )


def monthly_growth(log: DataFrame) -> DataFrame:
    """``(month, pages, new_pages, bytes)``: what existed at the end of every month, quiet ones included."""
    sizes = (
        distinct_revisions(log, "page_id", "rev_ts", "size_bytes")
        .groupBy("page_id", _month().alias("month"))
        .agg(F.max_by("size_bytes", F.struct(*LATEST)).alias("size"))
    )
    before = F.lag("size").over(Window.partitionBy("page_id").orderBy("month"))
    changes = (
        sizes.select("month", before.isNull().alias("is_new"), (F.col("size") - F.coalesce(before, F.lit(0))).alias("more"))
        .groupBy("month")
        .agg(F.count_if("is_new").alias("new_pages"), F.sum("more").alias("more"))
    )
    all_months = changes.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    all_months = all_months.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row for each month only
    return (
        all_months.join(changes, "month", "left")
        .na.fill(0, ["new_pages", "more"])
        .select("month", F.sum("new_pages").over(so_far).alias("pages"), "new_pages", F.sum("more").over(so_far).alias("bytes"))
    )
