"""Level shifts against all possible cuts, category trees with cycles, on made-up input."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from pagefold.operators.categories import category_trees
from pagefold.operators.levels import cut_series


def _all_cuts(levels: list[int], shortest: int, per_cut: int) -> tuple[int, ...]:
    """The best cuts by trying every set of them."""
    best = None
    for n in range(len(levels) // shortest):
        for cuts in combinations(range(shortest, len(levels) - shortest + 1), n):
            edges = (0, *cuts, len(levels))
            runs = [levels[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            if min(map(len, runs)) >= shortest:
                cost = sum(np.abs(np.array(run) - np.median(run)).sum() for run in runs) + per_cut * n
                best = min(best or (np.inf,), (cost, n, cuts))
    return best[2]


@pytest.mark.parametrize("per_cut", [0, 2, 10])
def test_cuts_are_the_best_ones(per_cut):
    rng = np.random.default_rng(3)
    levels = rng.integers(0, 4, (60, 13)) + np.repeat(rng.integers(0, 9, (60, 4)), [3, 4, 2, 4], axis=1)
    levels[0] = 5
    for row, cuts in zip(levels, cut_series(levels, 3, per_cut), strict=True):
        assert tuple(np.flatnonzero(cuts)) == _all_cuts(row.tolist(), 3, per_cut)
    assert not cut_series(levels[:, :5], 3, 0).any()


def _daily(title: str, weekly: list[int]) -> list[tuple]:
    start = dt.date(2024, 1, 1)
    return [("p", title, start + dt.timedelta(weeks=k), "desktop", "user", views) for k, views in enumerate(weekly) if views]


def test_trees_with_cycles_and_two_ways_down(spark):
    within = [("b", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("a", "d"), ("e", "d"), ("x", "x"), ("e", "d")]
    names = spark.createDataFrame([("a",), ("e",), ("x",), ("alone",), ("a",)], "category string")
    got = category_trees(names, spark.createDataFrame(within, "category string, parent string"))
    trees = {name: "".join(sorted(r["below"] for r in got.collect() if r["category"] == name)) for name in ("a", "e", "x", "alone")}
    assert trees == {"a": "abcde", "e": "e", "x": "x", "alone": "alone"}
    assert got.count() == 8
