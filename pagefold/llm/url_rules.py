"""URL rules carried over redirects, in DataFrame functions only.

A rule names a host, with all its subdomains, and the start of a path. Pages
without a rule of their own take the decision of their aliases: pages that
redirects and canonical links join to them, directly or through others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.components import connected_components
from pagefold.llm.exact_duplicates import lower_ascii
from pagefold.llm.storage import saved

#: ``(verdict, host, path)``: the longest rule that fits decides.
Rule = tuple[str, str, str]

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"""(?i)\brel\s*=\s*["']?canonical\b"""
_LINK = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_TO = r"""(?is)\bcontent\s*=\s*["']?\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"'>\s]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


def _address(url: Column) -> Column:
    """Host, path and query: one address for all schemes and fragments. NULL without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query))


def _linked(html: Column, url: Column) -> Column:
    """URLs that a page names as its canonical address or sends its readers on to."""
    tags = F.regexp_extract_all(html, F.lit(_TAG), F.lit(0))
    canonical = F.transform(F.filter(tags, lambda t: t.rlike(_CANONICAL)), lambda t: F.regexp_extract(t, _LINK, 1))
    refresh = F.transform(F.filter(tags, lambda t: t.rlike(_REFRESH)), lambda t: F.regexp_extract(t, _REFRESH_TO, 1))
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)

    def absolute(link: Column) -> Column:
        return (
            F.when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(scheme, F.lit("//"), host_of(url), link))
            .otherwise(link)
        )

    return F.transform(F.concat(canonical, refresh), absolute)


def alias_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: addresses that a canonical link or an immediate redirect in ``html`` joins."""
    url, html = F.col("url"), F.col("html")
    return (
        pages.where(F.lower(html).rlike("canonical|refresh"))
        .select(_address(url).alias("a"), F.explode(_linked(html, url)).alias("link"))
        .select("a", _address(F.col("link")).alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    )


def _own_rule(rules: Sequence[Rule]) -> Column:
    """The longest of a few rules that fits ``host`` and ``path``, as ``(rule, verdict)``; else NULL."""
    host, path, found = F.col("host"), F.col("path"), F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        one = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, one).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``redirects`` adds links ``(a, b)`` between URLs, from a crawler's log for
    instance, to those found in the pages. Among aliases, a page that a rule
    allows outweighs those that rules block; a page with a rule keeps to it.
    Pages without rule or judged alias are allowed, also those with a NULL or
    malformed URL. Each of several equal rows is judged. No pages give an empty
    result.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(_address(F.col("a")), _address(F.col("b"))))
    parts = connected_components(links)
    judged = saved(
        pages.select(
            F.col("page_id"),
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            _address(F.col("url")).alias("node"),
        ).withColumn("own", _own_rule(rules)),
        "judged",
    )
    grouped = judged.join(parts, "node", "left").withColumn("alias", F.coalesce("component", "node"))
    # "allow" comes before "block".
    decisions = grouped.where("own IS NOT NULL").groupBy("alias").agg(F.min("own.verdict").alias("decision"))
    return grouped.join(decisions, "alias", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "decision", F.lit("allow")).alias("verdict"),
    )
