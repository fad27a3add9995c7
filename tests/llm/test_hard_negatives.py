"""Hard negatives against brute force over small made-up vectors, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagefold.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id bigint, label int, embedding array<float>, positive_id string, row_block string"


def _brute(rows: list[tuple], every: int, k: int) -> list[tuple]:
    usable = {}
    for vec_id, label, vector, *_ in sorted(rows, key=repr):
        if None not in (vec_id, label, vector) and None not in vector and np.isfinite(vector).all():
            ints = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, ints)), (label, ints))
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, (_, v) in usable.items() if i != anchor)
        for positive, p in [(i, -s) for s, i in scores if usable[i][0] == label][:k]:
            fits = [(i, -s) for s, i in scores if usable[i][0] != label and 80 * p <= -100 * s <= 100 * p][:k]
            found += [(anchor, positive, place + 1, i, p, s) for place, (i, s) in enumerate(fits)]
    return sorted(found)


def _rows(n: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 12))
    rows = []
    for k in range(n):
        vector = centres[k % 5] + rng.normal(size=12) * 0.2
        rows.append((k, int(rng.integers(3)), [float(x) for x in vector], "x", "y"))
    same = rows[0][2]
    odd = [(n + k, k % 2, same, None, None) for k in range(30)]
    odd += [(n + 40, None, same), (n + 41, 1, None), (None, 1, same), (n + 42, 1, [*same[:-1], None]), (n + 43, 1, [*same[:-1], float("nan")])]
    odd += [(n + 44, 1, []), (n + 45, 1, same[:5]), (n + 46, 2, [1000.0, *same[1:]]), rows[10], (20, 2, same), (n + 47, 0, [0.0] * 12)]
    return rows + [(*r, None, None)[:5] for r in odd]


def test_matches_brute_force(spark):
    rows = _rows(300)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 4, 4)
    found = sorted(tuple(r) for r in got.collect())
    assert found == _brute(rows, 10, 4)
    assert len(found) > 100


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(nothing, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "", "")], SCHEMA)
    assert hard_negatives(one, F.lit(True)).count() == 0
    assert hard_negatives(one, F.lit(False)).count() == 0


@pytest.mark.parametrize("largest", [1, 200, 70_000, 1 << 26])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(2)
    anchors, rows = (rng.integers(-largest, largest + 1, (n, 40)) for n in (7, 11))
    assert (inner_products(anchors, rows) == anchors @ rows.T).all()
    assert (inner_products(anchors, -abs(rows)) == anchors @ -abs(rows).T).all()
    assert not inner_products(anchors * 0, rows).any()
