"""Title classification with a user-supplied scorer, and its CSV sink.

The scorer (a zero-shot model in production, the keyword scorer in tests) is
built once per task by ``scorer_factory`` and scores Arrow batches of titles
inside ``mapInPandas``. A batch that fails is split and retried, so only the
titles that cannot be scored become 'uncategorized'. A factory that fails
fails the job: there is no silent fallback to another scorer.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.functions.topics import LABELS, UNCATEGORIZED
from pagefold.session import ship_package

SCORE_SCHEMA = "title string, label string, score double, category string"

CSV_OPTIONS = {
    "header": "true",
    "sep": "||",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _format(label: str, score: float) -> str:
    return f"{label} ({score:.2f})"


def _best(scorer, titles: list[str], labels: tuple[str, ...]) -> list[tuple[str, float] | None]:
    """Best (label, score) per title; a failing batch is halved until the bad titles are alone.

    Only titles that fail on their own become None, and a batch with one bad
    title costs about log2(batch size) extra calls instead of one per title.
    """
    try:
        scores = np.asarray(scorer.score(titles), dtype="float64")
    except Exception:
        if len(titles) == 1:
            return [None]
        mid = len(titles) // 2
        return _best(scorer, titles[:mid], labels) + _best(scorer, titles[mid:], labels)
    idx = scores.argmax(axis=1)
    return [(labels[i], float(scores[r, i])) for r, i in enumerate(idx)]


def _score_partition(scorer_factory: Callable, labels: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = None
        for pdf in batches:
            if pdf.empty:
                continue
            if scorer is None:
                scorer = scorer_factory(labels)
            titles = pdf["title"].tolist()
            best = _best(scorer, titles, labels)
            yield pd.DataFrame(
                {
                    "title": titles,
                    "label": [b[0] if b else None for b in best],
                    "score": [b[1] if b else None for b in best],
                    "category": [_format(*b) if b else UNCATEGORIZED for b in best],
                }
            )

    return run


def classify_titles(
    titles: DataFrame,
    scorer_factory: Callable,
    labels=LABELS,
    partitions: int | None = None,
) -> DataFrame:
    """``(title, label, score, category)`` for every row of ``titles``, duplicates kept.

    Distinct titles are scored once (the model is the expensive part), spread
    over ``partitions`` tasks, and joined back to every input row.
    ``argmax`` picks the earliest label on ties.
    """
    labels = tuple(labels)
    ship_package(titles.sparkSession)
    distinct = titles.select("title").distinct()
    partitions = partitions or int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.repartition(partitions)
    scored = distinct.mapInPandas(_score_partition(scorer_factory, labels), SCORE_SCHEMA)
    return titles.select("title").join(scored, "title", "left")


def write_categorized(df: DataFrame, out: str) -> None:
    """Write ``title||category`` CSV files to ``out`` that read back unchanged.

    Each call writes a folder ``run=<time>`` of its own, so a nightly export
    replaces the last one for readers without deleting anything.
    """
    writer = df.select("title", "category").write
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(f"{out}/run={time.time_ns()}")


def read_categorized(spark: SparkSession, out: str) -> DataFrame:
    """The newest files that :func:`write_categorized` wrote to ``out``."""
    reader = spark.read.schema("title string, category string, run bigint")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    rows = reader.csv(out)
    newest = max((int(name.rpartition("run=")[2].partition("/")[0]) for name in rows.inputFiles()), default=0)
    return rows.where(F.col("run") == newest).drop("run")


def nonempty(titles: DataFrame) -> DataFrame:
    """Drops titles equal to the empty string (and NULL); whitespace-only titles stay."""
    return titles.where(F.col("title") != "")
