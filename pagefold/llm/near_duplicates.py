"""Near-duplicate groups by SuperMinHash, banding, exact verification and union-find.

SuperMinHash deals every shingle one permutation of the signature's slots and
gives slot ``p`` the rank of ``p`` in that permutation plus a random fraction.
The slots of one shingle thus have different ranks, so a signature varies less
than one from independent hash functions. Ranks are dealt in ascending order
and stop as soon as no slot of a document can fall any further: after two or
three ranks for an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.components import connected_components
from pagefold.llm.storage import saved
from pagefold.llm.text import mix, shingle_sets, slices, split_words
from pagefold.session import ship_package


@dataclass(frozen=True)
class Linking:
    """When two texts are near duplicates, and how their candidates are found.

    Two texts are linked when ``100 * common >= percent * all`` for their sets
    of ``shingle_words``-word shingles. ``bands`` times ``rows`` is the length
    of a signature, a power of two up to 256. With 32 bands of 4 rows a pair at
    80 percent escapes every band with probability 5e-8.
    """

    shingle_words: int = 5
    percent: int = 80
    fold_case: bool = True
    bands: int = 32
    rows: int = 4

    @property
    def slots(self) -> int:
        return self.bands * self.rows


_FRACTION_BITS = np.uint64(24)


def signatures(hashes: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of each set ``hashes[first[d]:first[d + 1]]``, as rank and fraction."""
    n_sets, bits = len(first) - 1, slots.bit_length() - 1
    mask, fold = np.uint64(slots - 1), np.uint64(max(1, bits // 2))
    lowest = np.full(n_sets * slots, np.iinfo(np.uint32).max, dtype=np.uint32)
    owner = np.repeat(np.arange(n_sets), np.diff(first))
    add, odd, odd_again = (mix(hashes + np.uint64(k)) for k in (1, 2, 3))
    odd, odd_again = odd | np.uint64(1), odd_again | np.uint64(1)
    for rank in range(slots):
        # Each step is a bijection of the slots: together they permute them.
        slot = (np.uint64(rank) * odd + add) & mask
        slot ^= slot >> fold
        slot = (slot * odd_again + (add >> np.uint64(32))) & mask
        slot ^= slot >> fold
        fraction = mix(hashes + np.uint64(1000 + rank)) >> (np.uint64(64) - _FRACTION_BITS)
        value = (np.uint64(rank) << _FRACTION_BITS) | fraction
        np.minimum.at(lowest, owner * slots + slot.astype(np.int64), value.astype(np.uint32))
        open_sets = lowest.reshape(n_sets, slots).max(axis=1) >= ((rank + 1) << int(_FRACTION_BITS))
        keep = open_sets[owner]
        if not keep.all():
            owner, hashes, add, odd, odd_again = (x[keep] for x in (owner, hashes, add, odd, odd_again))
        if not len(owner):
            break
    return lowest.reshape(n_sets, slots)


def _band_keys(signature: np.ndarray, linking: Linking) -> np.ndarray:
    parts = signature.reshape(len(signature), linking.bands, linking.rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(linking.bands, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(linking.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys


def _fixed_lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)), pa.array(values.reshape(-1))
    )


#: Bits of the map that says which ranges of hashes a set has shingles in.
MAP_BITS = 2048


def _bit_maps(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set ``hashes[first[d]:first[d + 1]]``, which of ``MAP_BITS`` ranges its hashes fall in."""
    taken = np.zeros((len(first) - 1, MAP_BITS), dtype=bool)
    ranges = hashes >> np.uint64(64 - (MAP_BITS.bit_length() - 1))
    taken[np.repeat(np.arange(len(taken)), np.diff(first)), ranges.astype(np.int64)] = True
    return np.packbits(taken, axis=1)


def most_common(maps: np.ndarray, crowded: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """How many shingles set ``one`` can have in common with each of ``others`` at most.

    ``maps`` are in 64-bit words, and ``crowded`` is how many shingles each set
    has beyond one for each of its ranges. Common shingles fall in common
    ranges, and those beyond one for each are crowded in both sets.
    """
    shared = np.bitwise_count(maps[others] & maps[one]).sum(axis=1, dtype=np.int64)
    return shared + np.minimum(crowded[others], crowded[one])


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rows of bytes cut from ``data`` at ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _sketches(docs: DataFrame, linking: Linking) -> DataFrame:
    """Per document: set size, 128-bit key of the set, slot bytes, bit map and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), linking.fold_case)
                hashes, first = shingle_sets(words, linking.shingle_words)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                keys = np.zeros((2, part.num_rows), dtype=np.uint64)
                signature = np.zeros((part.num_rows, linking.slots), dtype=np.uint32)
                if len(full):
                    for k in range(2):
                        keys[k, full] = np.add.reduceat(mix(hashes + np.uint64(77 + k)), first[:-1][full])
                    signature = signatures(hashes, first, linking.slots)
                low = (signature & np.uint32(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        _binaries(low, np.arange(part.num_rows + 1) * linking.slots),
                        _binaries(_bit_maps(hashes, first), np.arange(part.num_rows + 1) * (MAP_BITS // 8)),
                        _fixed_lists(_band_keys(signature, linking).view(np.int64)),
                    ],
                    names=["id", "n", "key1", "key2", "slots", "map", "bands"],
                )

    return docs.mapInArrow(
        sketch, "id bigint, n bigint, key1 bigint, key2 bigint, slots binary, map binary, bands array<bigint>"
    )


def _sets(docs: DataFrame, linking: Linking) -> DataFrame:
    """Each document's whole shingle set, as sorted 64-bit hashes."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(
                    split_words(part.column("text"), linking.fold_case), linking.shingle_words
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _binaries(hashes.view(np.uint8), first * 8)], names=["id", "hashes"]
                )

    return docs.mapInArrow(full_sets, "id bigint, hashes binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, linking: Linking) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("x"), batch.column("y")
            linked = []
            for x, y in zip(left, right, strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= linking.percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], names=["a", "b"]
            ).filter(pa.array(linked, pa.bool_()))

    x = sets.select(F.col("id").alias("a"), F.col("hashes").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("hashes").alias("y"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").mapInArrow(confirm, "a bigint, b bigint")


#: Members of a bucket that are compared in one group; larger buckets are dealt over several.
BLOCK = 1024


def _open_pairs(members: DataFrame, linking: Linking, nearest_only: bool) -> DataFrame:
    """Pairs from different components that share a bucket and can be similar enough.

    A bucket of ``n`` members is dealt over pairs of blocks, so that no group
    holds more than two blocks. Sizes and bit maps rule out only pairs that fall
    short of the limit for certain, yet most of these, so that groups of merely
    related texts leave few pairs to compare in full. ``nearest_only``: of each
    member, just the partner with the closest signature.
    """

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        parts, sizes = group.column("component").to_numpy(), group.column("n").to_numpy()
        blocks, (i, j) = group.column("block").to_numpy(), (group.column(k)[0].as_py() for k in ("i", "j"))
        slots = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in group.column("slots").combine_chunks()])
        maps = np.stack([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("map").combine_chunks()])
        crowded = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        found = []
        rows = np.flatnonzero(blocks == i)
        others = rows if i == j else np.flatnonzero(blocks == j)
        for r in rows if len(set(parts.tolist())) > 1 else ():
            rest = others[parts[others] != parts[r]]
            smaller, larger = np.minimum(sizes[rest], sizes[r]), np.maximum(sizes[rest], sizes[r])
            rest = rest[100 * smaller >= linking.percent * larger]
            common = most_common(maps, crowded, r, rest)
            rest = rest[(100 + linking.percent) * common >= linking.percent * (sizes[rest] + sizes[r])]
            if nearest_only:
                same = (slots[rest] == slots[r]).mean(axis=1)
                rest = rest[np.lexsort((ids[rest], -same))[:1]]
            found += [(min(ids[r], ids[o]), max(ids[r], ids[o])) for o in rest]
        found = np.array(sorted(set(found)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    counts = members.groupBy("band").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    n_blocks = F.ceil(F.col("members") / F.lit(BLOCK)).cast("int")
    dealt = (
        members.join(counts.where("low < high"), "band")
        .withColumn("blocks", n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band",
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            "block",
            "id",
            "component",
            "n",
            "slots",
            "map",
        )
    )
    return dealt.groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, linking: Linking = Linking(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked by ``linking``; a component holds all that links
    reach, and the document with its smallest id is kept.

    Texts with one set are compared once. Of those that share a bucket with
    others, each is first checked against the bucket leader that it meets most
    often, which joins most groups; then every remaining pair of a bucket whose
    ends are still in different components is compared by size and bit map, and
    by full sets unless these rule it out. So no link between components is left out, and
    a group of copies never becomes all its pairs.

    A NULL text and one without words have no shingles and are kept. A text
    shorter than a shingle is one shingle. Rows with one id count as one
    document, and each gets the same answer. A row with a NULL id is kept, with
    a NULL component. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(_sketches(texts, linking), "sketches")
    named = sketches.where("id IS NOT NULL AND n > 0")
    leaders = named.groupBy("key1", "key2", "n").agg(F.min("id").alias("leader"))
    same_set = named.select("id", "key1", "key2", "n").join(leaders, ["key1", "key2", "n"]).select("id", "leader")
    same_set = saved(same_set.distinct(), "same-sets")
    distinct_sets = leaders.select(F.col("leader").alias("id"))

    banded = named.join(distinct_sets, "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    members = saved(banded.join(shared.select("band", "a"), "band"), "buckets")
    met = members.where("a < id").groupBy("a", F.col("id").alias("b")).agg(F.count("*").alias("bands"))
    nearest = met.groupBy("b").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a"))

    candidates = members.select("id").distinct()
    sets = saved(_sets(texts.join(candidates, "id", "left_semi"), linking), "shingle-sets").dropDuplicates(["id"])
    links = saved(_confirmed(nearest, sets, linking), "links")
    slots = named.select("id", "n", "slots", "map").join(candidates, "id", "left_semi").dropDuplicates(["id"])
    for nearest_only in (True, False):
        grouped = _in_components(slots, links)
        pairs = _open_pairs(members.select("id", "band").join(grouped, "id"), linking, nearest_only)
        links = saved(links.union(_confirmed(pairs, sets, linking)), "links")

    grouped = _in_components(same_set.withColumnRenamed("id", "doc").withColumnRenamed("leader", "id"), links)
    component = grouped.groupBy("doc").agg(F.min("component").alias("component"))
    found = F.coalesce("component", "id")
    return sketches.join(component, F.col("doc") == F.col("id"), "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        found.alias("component_id"),
        _kept(found).alias("kept"),
    )


def _kept(component: Column) -> Column:
    return F.coalesce(F.col("id") == component, F.lit(True))


def _in_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``id``, itself where it has no link."""
    parts = connected_components(links)
    return (
        rows.join(parts, F.col("node") == F.col("id"), "left")
        .withColumn("component", F.coalesce("component", "id"))
        .drop("node")
    )


def without_near_duplicates(docs: DataFrame, linking: Linking = Linking()) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, columns unchanged.

    Of several rows with that id one stays. Rows with a NULL id all stay.
    """
    groups = near_duplicates(docs, linking).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(groups, docs["doc_id"] == F.col("_dropped"), "left_anti")
    # Rows without an id get a number each, so that none of them counts as repeated.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_own", own).dropDuplicates(["doc_id", "_own"]).drop("_own")
