"""Title spellings and URL coding as JVM-side column expressions.

View feeds write titles with ``_`` for spaces and sometimes percent-encode
non-ASCII letters; dumps write spaces and XML entities. These helpers bring the
spellings together without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def spaces(title: Column) -> Column:
    """Every ``_`` becomes a space, nothing else changes."""
    return F.replace(title, F.lit("_"), F.lit(" "))


def underscores(title: Column) -> Column:
    """Every space becomes ``_`` (the spelling of view feeds)."""
    return F.replace(title, F.lit(" "), F.lit("_"))


def percent_decode(s: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8; keep ``s`` unchanged if they do not decode.

    ``+`` is protected first because form decoding would turn it into a space.
    A malformed escape makes ``try_url_decode`` return NULL; a byte sequence
    that is not UTF-8 shows up as U+FFFD, which the input did not contain.
    """
    decoded = F.try_url_decode(F.replace(s, F.lit("+"), F.lit("%2B")))
    bad = decoded.isNull() | (
        (F.instr(decoded, REPLACEMENT_CHAR) > 0) & (F.instr(s, REPLACEMENT_CHAR) == 0)
    )
    return F.when(F.instr(s, "%") == 0, s).when(bad, s).otherwise(decoded)


def view_title(raw: Column) -> Column:
    """Normalised article name of a view row: percent-decoded, then ``_`` to space."""
    return spaces(percent_decode(raw))


def percent_encode(s: Column) -> Column:
    """UTF-8 percent-encoding keeping only ``A-Za-z0-9-._~`` literal, upper-case hex.

    ``url_encode`` is form encoding: it writes a space as ``+``, keeps ``*`` and
    escapes ``~``. A literal ``+`` is always escaped to ``%2B``, so every ``+``
    left in its output stands for a space.
    """
    enc = F.url_encode(s)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def utc_date(ts: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_timestamp(text: Column) -> Column:
    """A date or local time as text, read as UTC."""
    return F.to_timestamp(F.concat(text, F.when(F.length(text) > 10, "Z").otherwise(" 00:00:00Z")))
