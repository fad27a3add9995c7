"""Column expressions over raw dump records.

A dump record is a piece of decompressed XML that ends with ``</page>``: the
whitespace before a ``<page>`` element plus the element, sometimes preceded by
the ``<mediawiki>`` root and ``<siteinfo>`` header, or a trailer with no page
at all, or a page cut off before its closing tag.

A *page occurrence* is the text from ``<page>`` through the next ``</page>``
inside one record. Fields are read with Spark's built-in ``from_xml`` under a
schema that names only the fields a job needs, so entities (named and numeric)
are decoded by the XML parser and surrounding spaces are kept. Ids are read as
text and converted by :func:`strict_long`, so a bad page id does not spoil the
other fields of the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"

# Every field a page can carry: output name -> (xml path below <page>, type).
# Ids stay strings here and are converted by strict_long.
PAGE_FIELDS = {
    "id_text": ("id", "string"),
    "title": ("title", "string"),
    "ns_text": ("ns", "string"),
    "redirect": ("redirect", "struct<`_title`: string>"),
    "rev_id_text": ("revision.id", "string"),
    "parent_id_text": ("revision.parentid", "string"),
    "rev_timestamp": ("revision.timestamp", "string"),
    "comment": ("revision.comment", "string"),
    "username": ("revision.contributor.username", "string"),
    "user_id_text": ("revision.contributor.id", "string"),
    "model": ("revision.model", "string"),
    "format": ("revision.format", "string"),
    "text": ("revision.text", "string"),
    "sha1": ("revision.sha1", "string"),
}

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _substr(s: Column, pos: Column, length: Column | None = None) -> Column:
    if length is None:
        return F.call_function("substr", s, pos)
    return F.call_function("substr", s, pos, length)


def _tail(record: Column) -> Column:
    """The record from its first ``<page>`` on; the whole record if it has none."""
    return _substr(record, F.greatest(F.instr(record, PAGE_OPEN), F.lit(1)))


def page_text(record: Column) -> Column:
    """Text from the first ``<page>`` through the next ``</page>``; NULL if absent or cut off."""
    start = F.instr(record, PAGE_OPEN)
    tail = _tail(record)
    end = F.instr(tail, PAGE_CLOSE)
    return F.when((start > 0) & (end > 0), _substr(tail, F.lit(1), end + F.lit(len(PAGE_CLOSE) - 1)))


def record_state(record: Column) -> Column:
    """'complete', 'truncated' (a ``<page>`` with no later ``</page>``) or 'none'."""
    start = F.instr(record, PAGE_OPEN)
    return (
        F.when(start == 0, F.lit("none"))
        .when(F.instr(_tail(record), PAGE_CLOSE) == 0, F.lit("truncated"))
        .otherwise(F.lit("complete"))
    )


def page_schema(fields) -> str:
    """DDL for ``from_xml`` holding only ``fields`` (keys of PAGE_FIELDS)."""
    top: dict[str, str] = {}
    revision: dict[str, str] = {}
    contributor: dict[str, str] = {}
    for name in fields:
        path, typ = PAGE_FIELDS[name]
        parts = path.split(".")
        target = (top, revision, contributor)[len(parts) - 1]
        target[parts[-1]] = typ
    if contributor:
        revision["contributor"] = "struct<" + ", ".join(f"`{k}`: {v}" for k, v in contributor.items()) + ">"
    if revision:
        top["revision"] = "struct<" + ", ".join(f"`{k}`: {v}" for k, v in revision.items()) + ">"
    return ", ".join(f"`{k}` {v}" for k, v in top.items())


# Fields that sit after the revision text; every other field comes before it.
AFTER_TEXT = {"text", "sha1"}


def before_text(text: Column) -> Column:
    """The page cut at its ``<text`` element, with the open tags closed again.

    Element text is escaped, so a raw ``<text`` can only be the revision's text
    element. Without one the page is returned unchanged.
    """
    return F.when(
        F.instr(text, "<text") > 0,
        F.concat(F.substring_index(text, "<text", 1), F.lit("</revision></page>")),
    ).otherwise(text)


def parse_page(text: Column, fields) -> Column:
    """Struct of the requested fields, parsed from a page occurrence.

    When no requested field lies after the revision text, only the part
    before it is parsed: the article body, most of a page's bytes, is never
    tokenised.
    """
    source = text if AFTER_TEXT & set(fields) else before_text(text)
    return F.from_xml(source, page_schema(fields), XML_OPTIONS)


def field_of(parsed: Column, name: str) -> Column:
    """Column for field ``name`` of a struct made by :func:`parse_page`."""
    col = parsed
    for part in PAGE_FIELDS[name][0].split("."):
        col = col.getField(part)
    return col


def strict_long(text: Column) -> Column:
    """An optionally signed decimal integer that fits in 64 bits, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """An optionally signed decimal integer that fits in 32 bits, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def header_has(text: Column, tag: str) -> Column:
    """True when ``<tag`` appears in the page before its ``<revision>``.

    Element text is escaped in XML, so a raw ``<tag`` can only be markup; the
    part before ``<revision`` holds the page's own child elements.
    """
    return F.instr(F.substring_index(text, "<revision", 1), f"<{tag}") > 0


def utf8_length(s: Column) -> Column:
    """Size of a string in UTF-8 bytes."""
    return F.octet_length(s).cast("bigint")
