"""Reports over article texts: reference SQL, and small made-up graphs and texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pagefold.operators import graph
from pagefold.operators.graph import follow, page_rank
from pagefold.sources.tables import stored


def _dense_ranks(nodes: list[int], links: set[tuple[int, int]]) -> dict[int, float]:
    """Solve the rank equation directly."""
    at, n = {node: k for k, node in enumerate(nodes)}, len(nodes)
    passes = np.zeros((n, n))
    for a, b in links:
        passes[at[b], at[a]] = 1
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    return dict(zip(nodes, ranks, strict=True))


@pytest.mark.parametrize("links", [[], [(1, 2), (2, 1), (1, 2), (3, 3)], [(1, 2), (2, 3), (3, 4), (4, 2), (5, 1)]])
def test_page_rank_of_small_graphs(spark, links):
    nodes = spark.createDataFrame([(k,) for k in range(1, 7)], "id bigint")
    got = page_rank(nodes, spark.createDataFrame(links, "from_id bigint, to_id bigint"))
    want = _dense_ranks(list(range(1, 7)), {(a, b) for a, b in links if a != b})
    assert {r["id"]: r["rank"] for r in got.collect()} == pytest.approx(want, abs=1e-9)
    assert page_rank(nodes.limit(0), spark.createDataFrame(links, "from_id bigint, to_id bigint")).count() == 0


def test_ranks_of_well_linked_pages_settle_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, job: rounds.append(job) or stored(df, job))
    links = {(k, (k * m + m) % 101) for k in range(100) for m in (2, 3, 5, 7, 11)}
    nodes = spark.createDataFrame([(k,) for k in range(101)], "id bigint")
    got = page_rank(nodes, spark.createDataFrame(list(links), "from_id bigint, to_id bigint"))
    want = _dense_ranks(list(range(101)), {(a, b) for a, b in links if a != b})
    assert {r["id"]: r["rank"] for r in got.collect()} == pytest.approx(want, abs=1e-9)
    assert rounds.count("page-rank") <= 12


def test_chains_are_followed_and_loops_left_out(spark):
    steps = {f"c{k}": f"c{k + 1}" for k in range(37)}
    steps |= {"x": "y", "y": "z", "z": "x", "into": "x", "self": "self", "short": "end", "nowhere": None, "far": "nowhere"}
    ends = {r["source"]: r["target"] for r in follow(spark.createDataFrame(list(steps.items()), "source string, target string")).collect()}
    assert ends == {f"c{k}": "c37" for k in range(37)} | {"short": "end", "nowhere": None, "far": None}
    assert follow(spark.createDataFrame([], "source string, target string")).count() == 0


def _read(spark, text: str, column) -> list:
    return spark.createDataFrame([(text,)], "text string").select(column(F.col("text"))).first()[0]
