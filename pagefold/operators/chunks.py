"""Chunking dump files at page boundaries, and writing the chunks.

Two numbering rules:

* ``prefix``: a page's chunk is the byte total of the earlier pages of its file
  integer-divided by the threshold, plus 1. It is a running sum, computed with
  :func:`pagefold.operators.sequence.exclusive_running_sum`.
* ``greedy``: pages join the current chunk; once its total reaches the
  threshold the chunk closes and the next page starts a new one at total 0.
  The reset makes this a sequential rule. It is evaluated as a parallel scan:
  each block of pages becomes a piecewise function "incoming total ->
  (closures, outgoing total)", the functions are composed up a binary tree per
  file, incoming states are pushed back down, and every block relabels its own
  pages. A function has one piece per page that can close the first chunk in
  its range, so pieces stay within about threshold / page size per node and no
  task holds a file.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.operators.dumps import occurrences
from pagefold.operators.sequence import DEFAULT_BLOCK, exclusive_running_sum
from pagefold.session import ship_package

DEFAULT_MAX_BYTES = 157_286_400

PIECES_SCHEMA = "file string, node long, lo long, hi long, shift boolean, a long, c long"
CHUNK_SCHEMA = "file string, pos long, bytes long, chunk long"


def page_sizes(records: DataFrame, keep_text: bool = False) -> DataFrame:
    """``(file, pos, bytes[, page_text])`` of complete pages, bytes being UTF-8 length."""
    occ = occurrences(records, keep_text=True)
    cols = ["file", "pos", "bytes"] + (["page_text"] if keep_text else [])
    return occ.select(*cols)


def assign_prefix(pages: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``bytes_before`` and ``chunk`` = bytes_before div max_bytes + 1."""
    with_before = exclusive_running_sum(pages, "file", "pos", "bytes", "bytes_before", block)
    return with_before.withColumn(
        "chunk", (F.floor(F.col("bytes_before") / F.lit(int(max_bytes))) + 1).cast("bigint")
    )


def manifest(assigned: DataFrame) -> DataFrame:
    """Pages and bytes per (file, chunk)."""
    return assigned.groupBy("file", "chunk").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("bytes").alias("bytes")
    )


# ---------------------------------------------------------------- greedy scan


def _prefix(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _chains(prefix: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """From each start (state 0) run the rule to the block end: (closures, final total)."""
    n = len(prefix) - 1
    starts = starts.astype(np.int64).copy()
    closes = np.zeros(len(starts), dtype=np.int64)
    active = starts < n
    while active.any():
        nxt = np.searchsorted(prefix, prefix[starts] + limit, side="left")
        closing = active & (nxt <= n)
        closes += closing
        starts = np.where(closing, nxt, starts)
        active = closing & (starts < n)
    return closes, prefix[n] - prefix[starts]


def _leaf(sizes: np.ndarray, limit: int) -> list[tuple]:
    """Pieces (lo, hi, shift, a, c) of one block's function over incoming totals [0, limit)."""
    prefix = _prefix(sizes)
    total = int(prefix[-1])
    pieces = []
    if total < limit:
        pieces.append((0, limit - total, True, total, 0))
    first = np.nonzero((prefix[:-1] < limit) & (sizes > 0))[0]
    lo = np.maximum(limit - prefix[first + 1], 0)
    hi = limit - prefix[first]
    keep = lo < hi
    first, lo, hi = first[keep], lo[keep], hi[keep]
    if len(first):
        closes, out = _chains(prefix, first + 1, limit)
        for i in range(len(first)):
            pieces.append((int(lo[i]), int(hi[i]), False, int(out[i]), int(closes[i]) + 1))
    pieces.sort()
    return pieces


def _evaluate(pieces: list[tuple], s: int, los: list[int] | None = None) -> tuple[int, int]:
    """(outgoing total, closures) of a function at incoming total ``s``; pieces sorted by ``lo``."""
    los = los if los is not None else [p[0] for p in pieces]
    i = bisect.bisect_right(los, s) - 1
    if i < 0 or not (pieces[i][0] <= s < pieces[i][1]):
        raise ValueError(f"state {s} outside the function's domain")
    lo, hi, shift, a, c = pieces[i]
    return (s + a, 0) if shift else (a, c)


def _compose(left: list[tuple], right: list[tuple]) -> list[tuple]:
    """Pieces of "apply ``left``, then ``right``" (both sorted by ``lo``)."""
    los = [p[0] for p in right]
    out = []
    for lo, hi, shift, a, c in left:
        if not shift:
            s2, c2 = _evaluate(right, a, los)
            out.append((lo, hi, False, s2, c + c2))
            continue
        i = max(bisect.bisect_right(los, lo + a) - 1, 0)
        while i < len(right) and right[i][0] < hi + a:
            rlo, rhi, rshift, ra, rc = right[i]
            nlo, nhi = max(lo, rlo - a), min(hi, rhi - a)
            if nlo < nhi:
                out.append((nlo, nhi, True, a + ra, 0) if rshift else (nlo, nhi, False, ra, rc))
            i += 1
    out.sort()
    return out


def _identity(limit: int) -> list[tuple]:
    return [(0, limit, True, 0, 0)]


def _rows(file: str, node: int, pieces: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "file": [file] * len(pieces),
            "node": [node] * len(pieces),
            "lo": [p[0] for p in pieces],
            "hi": [p[1] for p in pieces],
            "shift": [p[2] for p in pieces],
            "a": [p[3] for p in pieces],
            "c": [p[4] for p in pieces],
        }
    )


def _as_pieces(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(
        zip(pdf["lo"].astype(int), pdf["hi"].astype(int), pdf["shift"].astype(bool), pdf["a"].astype(int), pdf["c"].astype(int))
    )


def _relabel(sizes: np.ndarray, s_in: int, chunk_in: int, limit: int) -> np.ndarray:
    """Chunk number of every page of a block entered with total ``s_in`` in chunk ``chunk_in``."""
    prefix = _prefix(sizes)
    n = len(sizes)
    closing_pages = []
    nxt = int(np.searchsorted(prefix, limit - s_in, side="left"))
    while nxt <= n:
        closing_pages.append(nxt - 1)
        start = nxt
        if start >= n:
            break
        nxt = int(np.searchsorted(prefix, prefix[start] + limit, side="left"))
    closing = np.asarray(closing_pages, dtype=np.int64)
    before = np.searchsorted(closing, np.arange(n), side="left")
    return chunk_in + before


def assign_greedy(
    pages: DataFrame,
    max_bytes: int = DEFAULT_MAX_BYTES,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``chunk`` under the greedy rule, numbered from 1 per file.

    ``pages`` has ``file, pos, bytes``; ``pos`` orders pages within a file.
    Intermediate function tables are checkpointed to the session's shared
    checkpoint folder, which cuts lineage between the tree levels.
    """
    limit = int(max_bytes)
    if limit < 1:
        raise ValueError("max_bytes must be positive")
    ship_package(pages.sparkSession)
    tagged = pages.select("file", "pos", "bytes").withColumn(
        "blk", F.floor(F.col("pos") / F.lit(int(block))).cast("bigint")
    )

    def leaf(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        return _rows(pdf["file"].iloc[0], int(pdf["blk"].iloc[0]), _leaf(pdf["bytes"].to_numpy(np.int64), limit))

    level = tagged.groupBy("file", "blk").applyInPandas(leaf, PIECES_SCHEMA).checkpoint()
    max_blk = tagged.agg(F.max("blk")).first()[0]
    depth = 0 if max_blk is None else max(0, math.ceil(math.log2(max_blk + 1)))

    def up(pdf: pd.DataFrame) -> pd.DataFrame:
        parent = int(pdf["parent"].iloc[0])
        left = pdf[pdf["node"] == 2 * parent]
        right = pdf[pdf["node"] == 2 * parent + 1]
        lp = _as_pieces(left) if len(left) else _identity(limit)
        rp = _as_pieces(right) if len(right) else _identity(limit)
        return _rows(pdf["file"].iloc[0], parent, _compose(lp, rp))

    levels = [level]
    for _ in range(depth):
        parent = levels[-1].withColumn("parent", F.shiftright(F.col("node"), 1))
        levels.append(parent.groupBy("file", "parent").applyInPandas(up, PIECES_SCHEMA).checkpoint())

    states = tagged.select("file").distinct().select(
        "file", F.lit(0).cast("bigint").alias("node"), F.lit(0).cast("bigint").alias("s"), F.lit(1).cast("bigint").alias("k")
    )
    for k in range(depth, 0, -1):
        table = levels[k - 1]
        st = states.alias("st")
        tb = table.alias("tb")
        cond = (
            (F.col("st.file") == F.col("tb.file"))
            & (F.col("tb.node") == F.col("st.node") * 2)
            & (F.col("tb.lo") <= F.col("st.s"))
            & (F.col("st.s") < F.col("tb.hi"))
        )
        joined = st.join(tb, cond, "left")
        right_s = F.when(F.col("tb.node").isNull(), F.col("st.s")).when(
            F.col("tb.shift"), F.col("st.s") + F.col("tb.a")
        ).otherwise(F.col("tb.a"))
        right_k = F.col("st.k") + F.coalesce(F.col("tb.c"), F.lit(0))
        children = joined.select(
            F.col("st.file").alias("file"),
            F.array(
                F.struct((F.col("st.node") * 2).alias("node"), F.col("st.s").alias("s"), F.col("st.k").alias("k")),
                F.struct((F.col("st.node") * 2 + 1).alias("node"), right_s.alias("s"), right_k.alias("k")),
            ).alias("kids"),
        )
        states = children.select("file", F.inline("kids")).checkpoint()

    entered = tagged.join(states.withColumnRenamed("node", "blk"), ["file", "blk"])

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        chunks = _relabel(pdf["bytes"].to_numpy(np.int64), int(pdf["s"].iloc[0]), int(pdf["k"].iloc[0]), limit)
        return pd.DataFrame({"file": pdf["file"], "pos": pdf["pos"], "bytes": pdf["bytes"], "chunk": chunks})

    return entered.groupBy("file", "blk").applyInPandas(label, CHUNK_SCHEMA)


def greedy_reference(sizes, max_bytes: int) -> list[int]:
    """The greedy rule run sequentially over one file's page sizes (for checks)."""
    chunk, total, out = 1, 0, []
    for size in sizes:
        out.append(chunk)
        total += size
        if total >= max_bytes:
            chunk, total = chunk + 1, 0
    return out


# ---------------------------------------------------------------- chunk files


def file_key(file_col):
    """A folder-safe name for a dump file, different for every file: its percent-encoded path."""
    return F.url_encode(file_col)


def write_chunks(assigned: DataFrame, out: str, codec: str = "bzip2") -> None:
    """Write each (file, chunk) as one compressed text file of its pages in order.

    Folders are ``file_key=<file>/chunk=<000001>``, so chunk folders sort in
    chunk order. Each chunk is one task (at most the threshold plus one page),
    and pages are sorted by position inside it.
    """
    rows = assigned.select(
        file_key(F.col("file")).alias("file_key"),
        F.format_string("%06d", F.col("chunk")).alias("chunk"),
        "pos",
        "page_text",
    )
    (
        rows.repartition("file_key", "chunk")
        .sortWithinPartitions("file_key", "chunk", "pos")
        .select("page_text", "file_key", "chunk")
        .write.mode("errorifexists")
        .partitionBy("file_key", "chunk")
        .option("compression", codec)
        .text(out)
    )


def read_chunks(spark: SparkSession, out: str) -> DataFrame:
    """Complete pages of written chunk files: ``(file_key, chunk, bytes)``."""
    raw = spark.read.option("lineSep", "</page>").text(out)
    pages = raw.where(F.instr("value", "<page>") > 0).select(
        "file_key",
        F.col("chunk").cast("int").alias("chunk"),
        F.octet_length(F.concat(F.substring_index("value", "<page>", -1), F.lit("</page>"))).alias("bytes"),
    )
    return pages.withColumn("bytes", F.col("bytes") + F.lit(len("<page>")))
