"""Operators over dump records: page occurrences, index rows and file reports.

Input is a DataFrame of dump records ``(file string, pos long, page_xml
string)``: either the stored record table or :func:`pagefold.sources.dump.read_dump_files`
over compressed XML. Every operator is row-parallel or a hash aggregate with
map-side combining, so no file or page id is funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefold.functions import xml as X

INDEX_FIELDS = ("id_text", "title", "rev_timestamp")
ROW_FIELDS = tuple(name for name in X.PAGE_FIELDS if name != "redirect")


def occurrences(records: DataFrame, fields=(), keep_text: bool = False) -> DataFrame:
    """Complete page occurrences with the requested parsed fields.

    Returns ``file, pos`` plus one column per field; ``*_text`` id fields are
    converted to longs under their short name (``id``, ``rev_id`` ...). With
    ``keep_text`` the page text is kept as ``page_text`` with its UTF-8 size as
    ``bytes``. Truncated pages and records without a page give no row.
    """
    text = X.page_text(F.col("page_xml"))
    df = records.select("file", "pos", text.alias("page_text")).where(F.col("page_text").isNotNull())
    cols = [F.col("file"), F.col("pos")]
    if fields:
        # The parsed struct comes out of a one-element ``inline``: filters on
        # parsed fields cannot be pushed below a Generate, so the XML parser
        # runs once per page instead of once per predicate that uses it.
        parsed = F.struct(X.parse_page(F.col("page_text"), fields).alias("_p"))
        df = df.select("file", "pos", "page_text", F.inline(F.array(parsed)))
        for name in fields:
            value = X.field_of(F.col("_p"), name)
            if name.endswith("_text"):
                short = name[: -len("_text")]
                convert = X.strict_int if short == "ns" else X.strict_long
                cols.append(convert(value).alias(short))
            else:
                cols.append(value.alias(name))
    if keep_text:
        cols += [F.col("page_text"), X.utf8_length(F.col("page_text")).alias("bytes")]
    return df.select(*cols)


def page_index(records: DataFrame) -> DataFrame:
    """``(file, pos, id, title, timestamp)`` for every complete page occurrence.

    ``id`` is NULL when the page's own id is not an integer; such rows stay in
    the index and are also reported by :func:`quarantine`.
    """
    return occurrences(records, INDEX_FIELDS).select(
        "file", "pos", "id", "title", F.col("rev_timestamp").alias("timestamp")
    )


def page_rows(records: DataFrame) -> DataFrame:
    """Flat page and revision fields of every complete page occurrence."""
    occ = occurrences(records, ROW_FIELDS)
    return occ.select(
        "file",
        "pos",
        "id",
        "title",
        "rev_id",
        "parent_id",
        "rev_timestamp",
        "comment",
        "username",
        "user_id",
        "model",
        "format",
        "text",
        "sha1",
    )


def corrupt_pages(records: DataFrame) -> DataFrame:
    """Records holding a ``<page>`` that cannot be read as a valid page.

    ``reason`` is 'truncated' when no ``</page>`` follows the ``<page>``, else
    'bad_id' when the page's own id is missing or not a 64-bit integer.
    """
    state = X.record_state(F.col("page_xml"))
    df = records.select("file", "pos", "page_xml", state.alias("state")).where(F.col("state") != "none")
    text = X.page_text(F.col("page_xml"))
    page_id = X.strict_long(X.field_of(X.parse_page(text, ("id_text",)), "id_text"))
    reason = F.when(F.col("state") == "truncated", F.lit("truncated")).when(page_id.isNull(), F.lit("bad_id"))
    return df.select("file", "pos", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Alias of :func:`corrupt_pages`: the rows a page-index job sets aside."""
    return corrupt_pages(records)


def index_and_quarantine(records: DataFrame) -> DataFrame:
    """Page index rows and quarantine rows from one scan and one parse.

    Returns ``(kind, file, pos, id, title, timestamp, reason)`` where ``kind``
    is 'index' (every complete page, bad ids as NULL) or 'quarantine'
    (truncated pages, and complete pages whose id is not an integer).
    """
    state = X.record_state(F.col("page_xml"))
    df = records.select("file", "pos", "page_xml", state.alias("state")).where(F.col("state") != "none")
    parsed = F.struct(X.parse_page(X.page_text(F.col("page_xml")), INDEX_FIELDS).alias("_p"))
    df = df.select("file", "pos", "state", F.inline(F.array(parsed)))
    page_id = X.strict_long(X.field_of(F.col("_p"), "id_text"))
    complete = F.col("state") == "complete"
    reason = F.when(~complete, F.lit("truncated")).when(page_id.isNull(), F.lit("bad_id"))
    kinds = F.filter(
        F.array(F.when(complete, F.lit("index")), F.when(reason.isNotNull(), F.lit("quarantine"))),
        lambda k: k.isNotNull(),
    )
    return df.select(
        F.explode(kinds).alias("kind"),
        "file",
        "pos",
        page_id.alias("id"),
        X.field_of(F.col("_p"), "title").alias("title"),
        X.field_of(F.col("_p"), "rev_timestamp").alias("timestamp"),
        reason.alias("reason"),
    )


def file_inventory(records: DataFrame) -> DataFrame:
    """Per file: records, complete pages, decompressed bytes, root and truncation flags."""
    state = X.record_state(F.col("page_xml"))
    df = records.select(
        "file",
        "pos",
        state.alias("state"),
        X.utf8_length(F.col("page_xml")).alias("nbytes"),
        (F.instr(F.col("page_xml"), "<mediawiki") > 0).alias("rooted"),
    )
    return df.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("state") == "complete").alias("pages"),
        F.sum("nbytes").alias("bytes"),
        F.bool_or("rooted").alias("has_root"),
        (F.max_by(F.col("state"), F.col("pos")) == "truncated").alias("truncated"),
    )


def namespace_summary(records: DataFrame) -> DataFrame:
    """Page occurrences, redirects and page bytes per namespace (NULL included)."""
    occ = occurrences(records, ("ns_text",), keep_text=True)
    return occ.groupBy("ns").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(X.header_has(F.col("page_text"), "redirect")).alias("redirects"),
        F.sum("bytes").alias("bytes"),
    )


def first_pages(records: DataFrame, fields=("title",), require=()) -> DataFrame:
    """One row per integer page id: ``fields`` of its first occurrence by (file, pos).

    Occurrences where any column in ``require`` is NULL are skipped first. The
    choice is a ``min_by`` aggregate, combined map-side per id.
    """
    wanted = tuple(dict.fromkeys(("id_text",) + tuple(fields)))
    occ = occurrences(records, wanted).where(F.col("id").isNotNull())
    for name in require:
        occ = occ.where(F.col(name).isNotNull())
    names = [c for c in occ.columns if c not in ("id", "file", "pos")]
    first = F.min_by(F.struct(*names), F.struct("file", "pos")).alias("_first")
    return occ.groupBy("id").agg(first).select("id", "_first.*")


def duplicate_pages(records: DataFrame) -> DataFrame:
    """Page ids seen twice or more: copies, first place and whether all copies match."""
    occ = occurrences(records, ("id_text",), keep_text=True).where(F.col("id").isNotNull())
    occ = occ.withColumn("digest", F.sha2(F.col("page_text"), 256))
    agg = occ.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("file", "pos")).alias("_first"),
        (F.min("digest") == F.max("digest")).alias("identical"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "id",
        "copies",
        F.col("_first.file").alias("first_file"),
        F.col("_first.pos").alias("first_pos"),
        "identical",
    )


def dump_titles(records: DataFrame) -> DataFrame:
    """``(file, pos, title)`` of every complete occurrence; title may be NULL."""
    return occurrences(records, ("title",))


def distinct_titles(records: DataFrame) -> DataFrame:
    """Distinct non-NULL titles of the complete page occurrences."""
    return dump_titles(records).where(F.col("title").isNotNull()).select("title").distinct()


def first_titles(records: DataFrame, n: int) -> DataFrame:
    """``(pos_no, title)`` of the first ``n`` titled pages in file order (file, then position).

    An ordered limit: each partition keeps its first ``n`` rows and only those
    are merged, so a full sort never happens.
    """
    titled = dump_titles(records).where(F.col("title").isNotNull())
    first = titled.orderBy("file", "pos").limit(n)
    # At most n rows remain, so numbering them in one partition is bounded.
    number = F.row_number().over(Window.orderBy("file", "pos")).cast("int")
    return first.select(number.alias("pos_no"), "title")


def canonical_pages(records: DataFrame) -> DataFrame:
    """``(id, title, file, pos, is_redirect, redirect_to)``: one row per page and per title.

    Of the occurrences with an integer id and a title, the first of each id by
    (file, pos) counts, then the smallest id of each title. ``redirect_to`` is
    the title that a redirect page names. No article text is parsed or shuffled.
    """
    occ = occurrences(records, ("id_text", "title", "redirect"), keep_text=True)
    page = F.struct(
        "title",
        "file",
        "pos",
        X.header_has(F.col("page_text"), "redirect").alias("is_redirect"),
        F.col("redirect").getField("_title").alias("redirect_to"),
    )
    named = occ.where(F.col("id").isNotNull() & F.col("title").isNotNull()).select("id", page.alias("page"))
    by_id = named.groupBy("id").agg(F.min_by("page", F.struct("page.file", "page.pos")).alias("page"))
    by_title = by_id.groupBy("page.title").agg(F.min_by(F.struct("id", "page"), "id").alias("first"))
    return by_title.select("first.id", "first.page.*")


def from_texts(records: DataFrame, pages: DataFrame, **columns: Column) -> DataFrame:
    """``id, title`` of ``pages`` with columns made from each page's revision text.

    ``columns`` are expressions over ``text``. They are evaluated at the scan, so
    what is joined with the chosen pages is their result, not the text. Pages
    without a revision text are left out.
    """
    found = occurrences(records, ("text",)).where(F.col("text").isNotNull())
    made = found.select("file", "pos", *(column.alias(name) for name, column in columns.items()))
    return pages.select("id", "title", "file", "pos").join(made, ["file", "pos"]).drop("file", "pos")
