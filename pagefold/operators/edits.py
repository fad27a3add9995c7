"""Operators over the revision log.

Rows are ``(rev_id, page_id, title, parent_id, rev_ts, user_id, user_name,
comment, minor, size_bytes, sha1, logged_at)``; rows equal in ``rev_id`` are
copies. Jobs deduplicate by ``rev_id`` first (a hash aggregate, partial per
map task), after which every "revisions" metric is a plain count. Per-page and
per-editor figures are hash aggregates, so the bot that made a tenth of all
edits is combined map-side instead of landing in one task as rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefold.functions.text import utc_date, utc_timestamp

LATEST = ("rev_ts", "rev_id")


def distinct_revisions(log: DataFrame, *columns: str) -> DataFrame:
    """One row per ``rev_id`` with ``columns`` (all columns when none given)."""
    cols = ("rev_id",) + tuple(c for c in columns if c != "rev_id") if columns else tuple(log.columns)
    return log.select(*cols).dropDuplicates(["rev_id"])


def is_bot(user_name: Column) -> Column:
    """True when the user name ends with 'bot', in any case."""
    return F.coalesce(F.lower(user_name).endswith("bot"), F.lit(False))


def is_anon(user_id: Column, user_name: Column) -> Column:
    """True for an edit with a user name but no user id."""
    return user_id.isNull() & user_name.isNotNull()


def _latest(col: str) -> Column:
    return F.max_by(F.col(col), F.struct(*LATEST))


def edit_counts(log: DataFrame, cap: int | None = None) -> DataFrame:
    """Per page: distinct revisions (optionally capped), current title, first and last edit."""
    revs = distinct_revisions(log, "page_id", "title", "rev_ts")
    edits = F.count(F.lit(1))
    if cap is not None:
        edits = F.least(edits, F.lit(int(cap)))
    return revs.groupBy("page_id").agg(
        _latest("title").alias("title"),
        edits.cast("bigint").alias("edits"),
        F.min("rev_ts").alias("first_edit"),
        F.max("rev_ts").alias("last_edit"),
    )


def per_contributor(log: DataFrame) -> DataFrame:
    """Edits, pages and first/last edit per contributor (user id, else user name)."""
    revs = distinct_revisions(log, "page_id", "rev_ts", "user_id", "user_name")
    key_name = F.when(F.col("user_id").isNull(), F.col("user_name")).alias("_key_name")
    grouped = revs.groupBy("user_id", key_name).agg(
        _latest("user_name").alias("user_name"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
        F.min("rev_ts").alias("first_edit"),
        F.max("rev_ts").alias("last_edit"),
    )
    return grouped.select("user_id", "user_name", "edits", "pages", "first_edit", "last_edit")


def _activity_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("user_name").alias("editors"),
        F.count_if(is_bot(F.col("user_name"))).alias("bot_edits"),
        F.count_if(is_anon(F.col("user_id"), F.col("user_name"))).alias("anon_edits"),
    ]


def monthly_activity(log: DataFrame) -> DataFrame:
    """Edits, pages, editors, bot, anonymous and hidden edits per calendar month (UTC)."""
    revs = distinct_revisions(log, "page_id", "rev_ts", "user_id", "user_name")
    month = F.trunc(utc_date(F.col("rev_ts")), "month").alias("month")
    aggs = _activity_aggs()
    return revs.groupBy(month).agg(
        aggs[0],
        F.count_distinct("page_id").alias("pages"),
        aggs[1],
        aggs[2],
        aggs[3],
        F.count_if(F.col("user_name").isNull()).alias("hidden_edits"),
    )


def page_summary(log: DataFrame) -> DataFrame:
    """Per page: edits, editors, bot and anonymous edits, latest revision and size, minor share."""
    revs = distinct_revisions(log, "page_id", "rev_ts", "user_id", "user_name", "size_bytes", "minor")
    edits, editors, bots, anons = _activity_aggs()
    return revs.groupBy("page_id").agg(
        edits,
        editors,
        bots,
        anons,
        _latest("rev_id").alias("latest_rev_id"),
        _latest("size_bytes").alias("size_bytes"),
        (F.count_if(F.col("minor")) / F.count(F.lit(1))).cast("double").alias("minor_share"),
    )


def most_edited(log: DataFrame, as_of: dt.datetime | str, days: int = 30, k: int = 100) -> DataFrame:
    """Top-k pages by distinct revisions in ``(as_of - days, as_of]``.

    The ranking is a global top-k (per-partition top-k, then a merge of at most
    k rows per partition), not a full sort.
    """
    end = utc_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(24 * days))
    window_revs = distinct_revisions(
        log.where((F.col("rev_ts") > start) & (F.col("rev_ts") <= end)), "page_id", "title", "rev_ts", "user_name"
    )
    per_page = window_revs.groupBy("page_id").agg(
        _latest("title").alias("title"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("user_name").alias("editors"),
    )
    top = per_page.orderBy(F.col("edits").desc(), F.col("page_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("edits").desc(), F.col("page_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "page_id", "title", "edits", "editors")


def sessions(log: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Editing sessions per user name, split where consecutive edits are more than a gap apart.

    Revisions are first folded into (user, gap-long bucket) rows. Two edits in
    one bucket are less than a gap apart, so a session can only start at the
    first edit of a bucket, and it does when the user's previous edit is more
    than a gap earlier. Windows then run over bucket rows, whose number per
    user is bounded by the hours of activity rather than by the edit count, so
    a prolific bot is not funnelled into one task as raw rows.
    """
    revs = distinct_revisions(log.where(F.col("user_name").isNotNull()), "user_name", "rev_ts", "page_id")
    micros = F.unix_micros(F.col("rev_ts"))
    gap = gap_seconds * 1_000_000
    revs = revs.withColumn("bucket", F.floor(micros / F.lit(gap)).cast("bigint"))
    buckets = revs.groupBy("user_name", "bucket").agg(F.min("rev_ts").alias("b_min"), F.max("rev_ts").alias("b_max"))
    by_user = Window.partitionBy("user_name").orderBy("bucket")
    prev_max = F.lag("b_max").over(by_user)
    starts = buckets.withColumn(
        "start",
        F.when(
            prev_max.isNull()
            | ((F.unix_micros(F.col("b_min")) - F.unix_micros(prev_max)) > F.lit(gap)),
            F.col("b_min"),
        ),
    )
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = starts.select("user_name", "bucket", F.max("start").over(running).alias("session_start"))
    joined = revs.join(labelled, ["user_name", "bucket"])
    return joined.groupBy("user_name", "session_start").agg(
        F.max("rev_ts").alias("session_end"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
    ).select("user_name", "session_start", "session_end", "edits", "pages")


def distinct_editors(log: DataFrame) -> DataFrame:
    """Distinct named editors per page: distinct pairs first, then a count.

    Every page present appears, with 0 when it has only hidden edits.
    """
    return log.groupBy("page_id").agg(F.count_distinct("user_name").cast("double").alias("editors_estimate"))
