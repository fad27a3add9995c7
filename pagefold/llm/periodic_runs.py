"""Periodic runs: stretches of a text in which the same few words repeat over and over.

Periods are searched by octave: ``half`` to ``2 * half - 1`` words. For each
octave a text is laid out in overlapping tiles, one around every multiple of
``2 * half`` words. A run of at least three repeats always passes such a
boundary, and two Z-functions, from the boundary on and backwards from it, tell
how far the words around it repeat at every distance of the octave. So a tile is
solved by itself in time that grows with its length only. What tiles find of a
run is put together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefold.llm.storage import saved
from pagefold.llm.text import mix, slices
from pagefold.session import ship_package


def z_function(items: list) -> list[int]:
    """For every position, how many items from there on equal those at the beginning."""
    n = len(items)
    same = [0] * n
    begin = end = 0
    for i in range(1, n):
        k = 0
        if i < end:
            k = same[i - begin]
            if k < end - i:
                same[i] = k
                continue
            k = end - i
        while i + k < n and items[k] == items[i + k]:
            k += 1
        same[i] = k
        begin, end = i, i + k
    return same


@lru_cache(1 << 16)
def _prime_divisors(n: int) -> tuple[int, ...]:
    found, divisor = [], 2
    while divisor * divisor <= n:
        if n % divisor == 0:
            found.append(divisor)
            while n % divisor == 0:
                n //= divisor
        divisor += 1
    return (*found, n) if n > 1 else tuple(found)


def solve_tile(before: list, after: list, half: int) -> Iterator[tuple[int, int, int]]:
    """``(period, back, ahead)`` for periods from ``half`` to ``2 * half - 1``.

    Around the boundary between ``before`` and ``after``, each of the last
    ``back`` words before it and the first ``ahead`` after it equals the word one
    period later. Only stretches of ``2 * half`` such words or more are given,
    and no period that consists of repeats itself.
    """
    size = 2 * half
    near = after[:size]
    ahead = z_function(after) + [0]
    back = z_function(before[::-1] + [None] + near[::-1] + before[::-1])
    periods = np.arange(half, min(size, len(after) + 1))
    ahead_by = np.minimum(np.array(ahead)[periods], size)
    back_by = np.array(back)[len(before) + 1 + len(near) - periods]
    for k in np.flatnonzero(ahead_by + back_by >= size):
        period = int(periods[k])
        if all(ahead[period // d] < period - period // d for d in _prime_divisors(period)):
            yield period, int(back_by[k]), int(ahead_by[k])


def _may_repeat(prints: np.ndarray, boundaries: np.ndarray, half: int) -> np.ndarray:
    """Whether ``half`` words beside each boundary come again at some distance of the octave."""
    if half > len(boundaries):
        return np.array(
            [
                (prints[b] == prints[b + half : b + 2 * half]).any() or (prints[b - half] == prints[b : b + half]).any()
                for b in boundaries
            ]
        )
    found = np.zeros(len(boundaries), dtype=bool)
    after, before = prints[boundaries], prints[boundaries - half]
    for period in range(half, 2 * half):
        found |= (after == prints[boundaries + period]) | (before == prints[boundaries + period - half])
    return found


def find_fragments(words: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """``(period, begin, end)``: every word from ``begin`` to ``end`` equals the one a period later.

    ``words`` holds a number for each word, of texts with up to ``longest`` words.
    Tiles without equal fingerprints beside their boundary are left out; these
    are made for ``half`` words at a time and doubled from octave to octave.
    """
    half, prints = 1, mix(words.astype(np.uint64))
    while half * repeats <= longest:
        size = 2 * half
        boundaries = np.arange(0, len(words), size)
        padded = np.concatenate([prints, mix(np.arange(2 * size + half, dtype=np.uint64) + np.uint64(1 << 63))])
        for b in boundaries[_may_repeat(padded, boundaries, half)].tolist():
            before, after = words[max(b - size, 0) : b].tolist(), words[b : b + 2 * size].tolist()
            for period, back, ahead in solve_tile(before, after, half):
                yield period, b - back, b + ahead
        prints = mix(prints[:-half] * np.uint64(0x9E3779B97F4A7C15) + prints[half:])
        half = size


def _fragments(batches: Iterator[pa.RecordBatch], repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            number, fresh, texts = {}, count(), []
            for text in part.column("text").cast(pa.large_binary()).to_pylist():
                words = text.split() if text else []
                texts.append(np.fromiter(map(number.setdefault, words, fresh), np.int64, len(words)))
                texts.append(np.array([next(fresh)]))  # equals no word, so that no run goes on in the next text
            sizes = np.array([len(t) for t in texts]).reshape(-1, 2).sum(axis=1)
            first = np.cumsum(sizes) - sizes
            found = np.array(
                list(find_fragments(np.concatenate(texts), int(sizes.max()) - 1, repeats)), dtype=np.int64
            ).reshape(-1, 3)
            text = np.searchsorted(first, found[:, 1], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text)),
                    part.column("text_hash").take(pa.array(text)),
                    pa.array(found[:, 0]),
                    pa.array(found[:, 1] - first[text]),
                    pa.array(found[:, 2] - first[text]),
                ],
                names=["doc_id", "text_hash", "period", "begin", "end"],
            )


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def find_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4) -> DataFrame:
    """``(doc_id, text_hash, start, length, period)`` for every run of every text.

    A run is a stretch of words with smallest period ``period`` that no word
    beside it continues. It has at least ``least_words`` words and ``repeats``
    periods, 3 at least. ``start`` counts words from 0; words are runs of
    characters other than ASCII white space, and equal only if identical.

    ``text_hash`` tells texts apart that share an id; rows equal in both give
    their runs once. NULL and empty texts have no runs.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than 3 repeats can lie between the boundaries of tiles")
    ship_package(docs.sparkSession)
    text = ["doc_id", "text_hash", "period"]
    fragments = _hashed(docs).mapInArrow(
        lambda batches: _fragments(batches, repeats),
        "doc_id bigint, text_hash bigint, period bigint, begin bigint, end bigint",
    )
    in_order = Window.partitionBy(*text).orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn("opens", F.when(F.col("begin") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*text, "run")
        .agg(F.min("begin").alias("start"), (F.max("end") - F.min("begin") + F.col("period")).alias("length"))
        .where((F.col("length") >= least_words) & (F.col("length") >= repeats * F.col("period")))
        .select("doc_id", "text_hash", "start", "length", "period")
    )


def collapse_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4) -> DataFrame:
    """``(doc_id, runs, collapsed)``: every text with one period left of each of its runs.

    ``runs`` lists ``start, length, period`` by start, then period. A word goes if
    it lies behind the first period of any run. The others are joined by one
    space; a text without words, or NULL, gives an empty one. Each row of ``docs``
    gives one row, also where ids repeat or are NULL.
    """
    runs = saved(
        find_runs(docs, least_words, repeats)
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")),
        "periodic-runs",
    )
    known = runs.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "runs").hint("merge")
    same_text = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    listed = F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = []
                for text, found in zip(
                    part.column("text").cast(pa.large_binary()).to_pylist(), part.column("runs").to_pylist(), strict=True
                ):
                    words = text.split() if text else []
                    if found:
                        kept = np.ones(len(words), dtype=bool)
                        for run in found:
                            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                        words = [words[k] for k in np.flatnonzero(kept)]
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("runs"), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    return (
        _hashed(docs)
        .join(known, same_text, "left")
        .select("doc_id", "text", listed)
        .mapInArrow(collapse, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    )
