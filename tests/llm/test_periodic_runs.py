"""Periodic runs against a search over all periods of small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from pagefold.llm.periodic_runs import collapse_runs, find_runs, z_function

SCHEMA = "doc_id bigint, text string, runs string, period string"


def _brute(text: str | None, least_words: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    words, found = (text or "").encode().split(), {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                length = k - start + period
                if length >= max(least_words, repeats * period):
                    found.setdefault((start, length), period)
                start = k + 1
    return sorted((*place, period) for place, period in found.items())


def _texts() -> list[str | None]:
    """Repeats of all sizes, also nested, touching, of one word, next to each other in a batch, and none."""
    rng = np.random.default_rng(4)
    texts = ["a a a a a a", "a a a a a", "a b a b a b a b", "a b a b a b a", "x" + " a" * 5000, None, "", " \t\n", "b", "b b b", "b b b b b"]
    texts += [" ".join("ab"[k] for k in rng.integers(0, 2, 300)) for _ in range(20)]
    for _ in range(60):
        parts = []
        for _ in range(int(rng.integers(1, 5))):
            base = [f"w{k}" for k in rng.integers(0, 40, int(rng.integers(1, 70)))]
            if rng.random() < 0.3:
                base = (base[:3] * 5 + base)[:70]
            parts += (base * 12)[: int(len(base) * rng.uniform(0.5, 9))]
        texts.append("\x0b".join(parts))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", "y") for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (0, "c c c c c c c", "", ""), (None, "d d d d d d", "", ""), rows[2]], SCHEMA).repartition(2)


def test_runs_match_search_over_all_periods(docs):
    found = {k: [] for k in range(len(_texts()))}
    for r in find_runs(docs.where("doc_id > 0")).collect():
        found[r["doc_id"]].append((r["start"], r["length"], r["period"]))
    for k, text in enumerate(_texts()[1:], 1):
        assert sorted(found[k]) == _brute(text), text
    assert max(len(runs) for runs in found.values()) > 3


def test_three_repeats_are_enough(docs):
    found = find_runs(docs.where("doc_id > 10"), least_words=3, repeats=3)
    got = sorted((r["doc_id"], r["start"], r["length"], r["period"]) for r in found.collect())
    assert got == sorted((k, *run) for k, text in enumerate(_texts()) if k > 10 for run in _brute(text, 3, 3))
    with pytest.raises(ValueError):
        find_runs(docs, repeats=2)


def test_one_period_is_left(spark, docs):
    want = []
    texts = [*enumerate(_texts()), (0, "c c c c c c c"), (None, "d d d d d d"), (2, _texts()[2])]
    for doc_id, text in texts:
        words = (text or "").encode().split()
        gone = {k for start, length, period in _brute(text) for k in range(start + period, start + length)}
        want.append((doc_id, _brute(text), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_z_function():
    assert z_function(list("aabaab")) == [0, 1, 0, 3, 1, 0]
    assert z_function([]) == []
