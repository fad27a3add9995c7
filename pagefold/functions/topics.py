"""Topic labels and the keyword scorer.

The keyword scorer is a transparent stand-in for a zero-shot model: a label
weighs 10 when the lower-cased title contains it and 1 otherwise, and its score
is its share of the total weight. It exists twice on purpose: as JVM column
expressions for reports that aggregate over all titles, and as a Python scorer
(:class:`KeywordScorer`) that plugs into the same slot as a real model in
:func:`pagefold.operators.topics.classify_titles`.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 candidate topic labels, in the order that breaks ties.
LABELS = (
    "technology", "science", "history", "art", "sports", "politics", "education",
    "medicine", "business", "culture", "literature", "health", "finance", "law",
    "music", "engineering", "mathematics", "environment", "philosophy", "economics",
    "media", "psychology", "geography", "agriculture", "space", "sociology",
)

UNCATEGORIZED = "uncategorized"
HIT_WEIGHT = 10.0
MISS_WEIGHT = 1.0
# Titles with this prefix make the keyword scorer fail, to exercise the
# per-title failure path of the classifier.
UNSCORABLE_PREFIX = "Été"


def keyword_label(title: Column) -> Column:
    """Best label by the keyword rule: the first label contained in the title, else the first label."""
    lowered = F.lower(title)
    chain = reduce(
        lambda acc, label: acc.when(F.instr(lowered, label) > 0, F.lit(label)),
        LABELS[1:],
        F.when(F.instr(lowered, LABELS[0]) > 0, F.lit(LABELS[0])),
    )
    return chain.otherwise(F.lit(LABELS[0]))


def keyword_matched(title: Column) -> Column:
    """True when at least one label is contained in the lower-cased title."""
    lowered = F.lower(title)
    return reduce(lambda acc, label: acc | (F.instr(lowered, label) > 0), LABELS, F.lit(False))


def keyword_topic(title: Column) -> Column:
    """Label with the unscorable prefix mapped to 'uncategorized'."""
    return F.when(title.startswith(UNSCORABLE_PREFIX), F.lit(UNCATEGORIZED)).otherwise(keyword_label(title))


class KeywordScorer:
    """Batch scorer with the keyword rule; same interface as a model scorer.

    ``score(titles)`` returns an array of shape (n, len(labels)). It raises for
    a batch holding an unscorable title, as a model may fail on bad input.
    """

    def __init__(self, labels=LABELS):
        self.labels = tuple(labels)

    def score(self, titles: list[str]) -> np.ndarray:
        bad = [t for t in titles if t.startswith(UNSCORABLE_PREFIX)]
        if bad:
            raise ValueError(f"cannot score {bad[0]!r}")
        lowered = pd.Series(titles, dtype="object").str.lower()
        hits = np.column_stack([lowered.str.contains(label, regex=False).to_numpy() for label in self.labels])
        weights = np.where(hits, HIT_WEIGHT, MISS_WEIGHT)
        return weights / weights.sum(axis=1, keepdims=True)


def keyword_scorer_factory(labels=LABELS) -> KeywordScorer:
    return KeywordScorer(labels)
