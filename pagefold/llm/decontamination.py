"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item is short and a document may be long, so their similarity is tiny
even where the document holds the whole item; what counts is the share of the
item that the document contains. An item's sketch is its lowest shingle
hashes. Items are partitioned by size, and each partition's sketch is long
enough that a document with the wanted share of an item must hold one of its
sketch's shingles. Documents that do are compared with the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.llm.text import HashSet, owners, shingle_sets, slices, split_terms, windows
from pagefold.session import ship_package


@dataclass(frozen=True)
class Containment:
    """A document leaks an item when it has ``percent`` of its ``shingle_words``-word shingles.

    Items with fewer words count as one shingle, their whole sequence.
    ``block_shingles`` bounds the items that a task holds at a time; a larger
    benchmark is searched for in several passes.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2_000_000


@dataclass
class Items:
    """Test items with shingles of one length, and the sketches that find them."""

    words: int
    ids: np.ndarray
    shingles: list[np.ndarray]
    sketch: HashSet
    #: For each hash of the sketch, the items that have it there.
    behind: list[list[int]]


def _sketch_length(size: int, percent: int) -> int:
    """Shingles kept of an item: one more than a leaking document may lack, for its size class."""
    largest = 1 << (size - 1).bit_length()
    return min(size, max(8, largest * (100 - percent) // 100 + 1))


def _prepare(rows: list, containment: Containment) -> list[Items]:
    """Group a block of items by the length of their shingles."""
    texts = pa.array([row["text"] for row in rows], pa.string())
    counts = split_terms(texts).counts
    groups = []
    for n in range(1, containment.shingle_words + 1):
        own = np.flatnonzero(counts == n if n < containment.shingle_words else counts >= n)
        if not len(own):
            continue
        hashes, first = shingle_sets(split_terms(texts.take(pa.array(own))), n)
        shingles = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        lowest = [s[: _sketch_length(len(s), containment.percent)] for s in shingles]
        sketch = HashSet(np.concatenate(lowest))
        behind: list[list[int]] = [[] for _ in sketch.hashes]
        for item, part in enumerate(lowest):
            for k in np.searchsorted(sketch.hashes, part):
                behind[k].append(item)
        groups.append(Items(n, np.array([rows[i]["item_id"] for i in own], dtype=object), shingles, sketch, behind))
    return groups


def _leaks(texts: pa.Array, groups: list[Items], percent: int) -> list[tuple[int, int, int, int]]:
    """``(text, item_id, shingles of the item, of them in the text)`` for each leak."""
    terms, found = split_terms(texts), []
    for group in groups:
        hashes, first = windows(terms, group.words)
        at, index = group.sketch.find(hashes)
        candidates = {(d, i) for d, k in zip(owners(first, at).tolist(), index.tolist(), strict=True) for i in group.behind[k]}
        for d, i in sorted(candidates):
            item = group.shingles[i]
            common = int(np.isin(item, hashes[first[d] : first[d + 1]]).sum())
            if 100 * common >= percent * len(item):
                found.append((d, group.ids[i], len(item), common))
    return found


def _blocks(benchmark: DataFrame, containment: Containment) -> Iterator[list[Items]]:
    """The benchmark in parts that fit into a task's memory; nothing for an empty one."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // (5 * containment.block_shingles))
    for k in range(n):
        groups = _prepare(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect(), containment)
        if groups:
            yield groups


def leaked_items(docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_common, containment)`` for each item that a document leaks.

    Terms are compared without case or punctuation. NULL and empty documents
    leak nothing, and NULL and empty items are leaked by nothing. Each of
    several equal items is reported, and each of several rows with one id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id bigint, item_id bigint, n_shingles bigint, n_common bigint"
    found = spark.createDataFrame([], schema)
    for groups in _blocks(benchmark, containment):

        def search(batches: Iterator[pa.RecordBatch], groups: list[Items] = groups) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    leaks = _leaks(part.column("text"), groups, containment.percent)
                    text, item, size, common = zip(*leaks, strict=True) if leaks else ((), (), (), ())
                    doc = part.column("doc_id").take(pa.array(text, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [doc, *(pa.array(x, pa.int64()) for x in (item, size, common))],
                        names=["doc_id", "item_id", "n_shingles", "n_common"],
                    )

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found.withColumn("containment", F.col("n_common") / F.col("n_shingles"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()) -> DataFrame:
    """The documents that leak no item, with all their columns."""
    ship_package(docs.sparkSession)
    for groups in _blocks(benchmark, containment):

        def keep(batches: Iterator[pa.RecordBatch], groups: list[Items] = groups) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[[leak[0] for leak in _leaks(part.column("text"), groups, containment.percent)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
