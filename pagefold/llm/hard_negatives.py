"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of integers, and exact. Several rows are multiplied at
once: their components lie side by side in the bits of one wide integer, so one
product with an anchor's component serves them all. The wide integers stay
within 53 bits, which floating-point matrix products add without rounding.

Anchors and rows are cut into blocks, and each pair of blocks is one group of
bounded size. Only the best few scores of a group leave it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefold.session import ship_package

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Integers beyond this are held at it, so that scores of 1,024 components fit 64 bits.
LARGEST = 1 << 26

#: Components of a block at most: 65,536 rows of 64.
BLOCK_COMPONENTS = 1 << 22

#: Scores that are in memory at a time.
TILE = 1 << 21

#: Bits that a double adds without rounding.
EXACT_BITS = 53


@dataclass
class Vectors:
    """Rows in the order of their ids, each id once, with integer components."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    source: np.ndarray


def read_vectors(table: pa.Table) -> Vectors:
    """The usable rows of ``vec_id, label, embedding``; ``source`` is their place in the table.

    Of rows with one id, that with the smallest label, then vector, is used.
    Shorter vectors are filled up with zeros.
    """
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = np.zeros((len(lengths), int(lengths.max(initial=0))))
    values[row, place] = vectors.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        values = np.floor(values * SCALE)
    usable = np.flatnonzero(np.isfinite(values).all(axis=1))
    ids, labels = (table[c].to_numpy()[usable] for c in ("vec_id", "label"))
    components = np.clip(values[usable], -LARGEST, LARGEST).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*components.T[::-1], labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    return Vectors(ids[order], labels[order], components[order], usable[order])


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Every anchor's exact score with every row.

    Components of rows are biased, so that none is negative, and packed into
    fields that hold any score. Where not even one score fits, plain 64-bit
    integers are multiplied.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    bias = int(rows.min())
    reach = int(np.abs(anchors).sum(axis=1).max()) * max(int(rows.max()) - bias, 1)
    width = (2 * reach).bit_length()
    fields = EXACT_BITS // max(width, 1)
    if not fields:
        return anchors @ rows.T
    n_wide = -(-len(rows) // fields)
    wide = np.zeros((n_wide, rows.shape[1]), dtype=np.int64)
    for k in range(fields):
        part = rows[k * n_wide : (k + 1) * n_wide]
        wide[: len(part)] += (part - bias) << (k * width)
    totals = (anchors.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    totals += sum(reach << (k * width) for k in range(fields))
    unpacked = [(totals >> (k * width)) & ((1 << width) - 1) for k in range(fields)]
    scores = np.concatenate(unpacked, axis=1)[:, : len(rows)]
    return scores + (bias * anchors.sum(axis=1) - reach)[:, None]


def _fit(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with the number of components of the longer."""
    longest = max(one.shape[1], other.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, longest - x.shape[1]))) for x in (one, other))


def _highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines and columns of each line's ``k`` highest allowed scores; ties go to the earlier column."""
    if scores.shape[1] > k:
        lowest = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(lowest, -k, axis=1)[:, -k :][:, :1])
    line, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.searchsorted(line, line)
    best = np.arange(len(line)) - first < k
    return line[best], column[best]


def _tiles(anchors: Vectors, rows: Vectors):
    """Slices of the anchors, with their scores against all rows."""
    of_anchors, of_rows = _fit(anchors.components, rows.components)
    step = max(1, TILE // max(len(of_rows), 1))
    for begin in range(0, len(of_anchors), step):
        part = slice(begin, begin + step)
        yield part, inner_products(of_anchors[part], of_rows)


def _blocks(df: DataFrame, name: str, n_blocks: int, copies: str, n_copies: int) -> DataFrame:
    """Rows with the block that their id belongs to, once for each block of the other side."""
    return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn(
        copies, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored. An
    anchor's positives are the ``positives`` rows of its label that score highest
    with it. For each of them, the negatives are the ``negatives`` highest-scoring
    rows of other labels with at least ``least_percent`` of the positive's score,
    and at most all of it. Smaller ids win ties.

    Rows with a NULL id, label or vector, or a component that is NULL or not
    finite, take no part. Rows that repeat an id count once. An anchor without
    positives or negatives gives no rows, nor does an empty table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select("vec_id", "label", "embedding").dropna()
    anchors = usable.where(is_anchor)
    size = usable.agg(
        F.count("*").alias("n"), F.count(F.when(is_anchor, 1)).alias("anchors"), F.max(F.size("embedding")).alias("d")
    ).first()
    per_block = max(1, BLOCK_COMPONENTS // max(size["d"] or 1, 1))
    n_anchor_blocks = -(-size["anchors"] // per_block) or 1
    n_row_blocks = max(-(-size["n"] // per_block), 2 * spark.sparkContext.defaultParallelism)
    pair = ["anchor_block", "row_block"]
    own_columns = [F.col(c).alias(c) for c in usable.columns]  # tells the two sides of the cogroup apart
    rows = _blocks(usable.select(own_columns), "row_block", n_row_blocks, "anchor_block", n_anchor_blocks).groupBy(*pair)

    def with_rows(of_anchors: DataFrame):
        copied = _blocks(of_anchors, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks)
        return copied.groupBy(*pair).cogroup(rows)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ours, theirs = read_vectors(left), read_vectors(right)
        found = [np.zeros((0, 3), dtype=np.int64)]
        for part, scores in _tiles(ours, theirs):
            ids = ours.ids[part]
            same = (ours.labels[part][:, None] == theirs.labels) & (ids[:, None] != theirs.ids)
            line, column = _highest(scores, same, positives)
            found.append(np.column_stack([ids[line], theirs.ids[column], scores[line, column]]))
        return pa.table(list(np.concatenate(found).T), names=["vec_id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ours, theirs = read_vectors(left), read_vectors(right)
        known = left["positives"].combine_chunks().take(pa.array(ours.source))
        count = known.value_lengths().to_numpy()
        first = np.cumsum(count) - count
        positive_ids, positive_scores = (known.flatten().field(k).to_numpy() for k in ("positive_id", "positive_score"))
        found = [np.zeros((0, 5), dtype=np.int64)]
        for part, scores in _tiles(ours, theirs):
            other = ours.labels[part][:, None] != theirs.labels
            for k in range(positives):
                has = np.flatnonzero(count[part] > k)
                at = first[part][has] + k
                most = positive_scores[at]
                hundreds, rest = np.divmod(most, 100)
                least = least_percent * hundreds - (-least_percent * rest) // 100
                own = scores[has]
                fits = other[has] & (own <= most[:, None]) & (own >= least[:, None])
                line, column = _highest(own, fits, negatives)
                found.append(
                    np.column_stack(
                        [ours.ids[part][has][line], positive_ids[at][line], theirs.ids[column], most[line], own[line, column]]
                    )
                )
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(list(np.concatenate(found).T), names=names)

    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        with_rows(anchors)
        .applyInArrow(find_positives, "vec_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    closest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    return (
        with_rows(anchors.join(chosen, "vec_id"))
        .applyInArrow(find_negatives, schema)
        .withColumn("rank", F.row_number().over(closest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
