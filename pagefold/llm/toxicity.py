"""Toxicity by a classifier chain over labelled documents.

The categories are predicted in a fixed order by linear models over the
presence of telling terms: whole words, and the openings of longer ones, which
find a stem in all its inflections. Each model after the first also reads the
probabilities of the categories before it. It is trained on out-of-fold
probabilities, which err as they will on new documents. A model reads only the
terms that tell its own category: others would just add noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.storage import saved
from pagefold.llm.text import HashSet, mix, openings, slices, split_terms
from pagefold.session import ship_package


#: Probability from which a document counts as toxic. Below one half, as a missed
#: document costs more than a dropped one.
THRESHOLD = 0.25


@dataclass(frozen=True)
class Training:
    """Bounds and settings of a fit.

    ``rows``: labelled documents used at most, those whose ids hash lowest.
    ``least_docs``: documents a term must occur in. ``significance``: least
    G-squared of a term against a category; chance alone reaches 15 for one term
    in 9,000. ``ridge``: penalty on squared weights, for each term that a text
    has on average, so that many weak terms don't fit noise.
    """

    categories: tuple[str, ...] = ("quality", "toxic")
    rows: int = 20_000
    least_docs: int = 3
    significance: float = 15.0
    folds: int = 4
    ridge: float = 0.05


@dataclass
class Chain:
    """A fitted chain: per category a bias, then weights of terms and of earlier probabilities.

    Each term has two weights, columns ``2 * k`` and ``2 * k + 1`` for ``terms[k]``:
    one for texts that have it, one more for those that have it twice or more.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)

    def probabilities(self, text: np.ndarray, column: np.ndarray, n_texts: int) -> np.ndarray:
        """Texts by categories, where ``text[k]`` has ``column[k]``, each such pair once."""
        known = np.zeros((n_texts, 0))
        for weights in self.weights:
            of_terms, of_known = np.split(weights[1:], [2 * len(self.terms)])
            told = np.bincount(text, of_terms[column], minlength=n_texts)
            known = np.column_stack([known, _sigmoid(weights[0] + told + known @ of_known)])
        return known


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Bias and weights of a ridge-penalised logistic regression, by Newton steps.

    Without both answers in ``y`` the weights are 0 and the bias says always or never.
    """
    weights = np.zeros(x.shape[1] + 1)
    if not len(y) or y.min() == y.max():
        weights[0] = 30.0 if len(y) and y[0] else -30.0
        return weights
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6
    for _ in range(25):
        p = _sigmoid(design @ weights)
        slope = design.T @ (p - y) + penalty * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_sparse(
    text: np.ndarray, term: np.ndarray, n_terms: int, known: np.ndarray, y: np.ndarray, ridge: float
) -> np.ndarray:
    """As ``fit_logistic``, for texts of which each has few of many terms.

    ``text[k]`` has ``term[k]``; ``known`` are further columns, whose weights
    come last. Newton steps are found by conjugate gradients, so that memory
    grows with the pairs only.
    """
    weights = np.zeros(1 + n_terms + known.shape[1])
    if not len(y) or y.min() == y.max():
        weights[0] = 30.0 if len(y) and y[0] else -30.0
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6

    def scores(w: np.ndarray) -> np.ndarray:
        return w[0] + np.bincount(text, w[1:][term], minlength=len(y)) + known @ w[1 + n_terms :]

    def sums(values: np.ndarray, columns: np.ndarray = known) -> np.ndarray:
        """Sum of the texts' values for the bias, each term and each further column."""
        return np.concatenate([[values.sum()], np.bincount(term, values[text], minlength=n_terms), columns.T @ values])

    def loss(w: np.ndarray) -> float:
        z = scores(w)
        return float((np.logaddexp(0, z) - y * z).sum() + (penalty * w * w).sum() / 2)

    last = loss(weights)
    for _ in range(50):
        p = _sigmoid(scores(weights))
        slope = sums(p - y) + penalty * weights
        if np.abs(slope).max() < 1e-3:
            break
        spread = p * (1 - p)
        diagonal = sums(spread, known**2) + penalty
        step, rest = np.zeros(len(weights)), slope.copy()
        way = rest / diagonal
        size = rest @ way
        enough = 1e-2 * size
        for _ in range(200):
            curve = sums(spread * scores(way)) + penalty * way
            length = size / (way @ curve)
            step += length * way
            rest -= length * curve
            new = rest @ (rest / diagonal)
            if new < enough:
                break
            way, size = rest / diagonal + new / size * way, new
        while (now := loss(weights - step)) > last and np.abs(step).max() > 1e-6:
            step /= 2
        weights, gain, last = weights - step, last - now, now
        if gain < 1e-4 * last:
            break
    return weights


def _telling(positives: Column, docs: Column, all_positives: int, all_docs: int) -> Column:
    """G-squared of a term against a category: how far its documents differ from the rest."""
    share = all_positives / max(all_docs, 1)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(positives, docs * share) + part(docs - positives, docs * (1 - share)))


#: Bytes of a word's opening that can be a term.
OPENINGS = (4, 5, 6, 7)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the texts, and the text that each is in."""
    words = split_terms(texts)
    text = np.repeat(np.arange(len(texts)), words.counts)
    parts = [openings(words, length) for length in OPENINGS]
    return np.concatenate([words.hashes, *(h for _, h in parts)]), np.concatenate([text, *(text[at] for at, _ in parts)])


def _sample(docs: DataFrame, labels: DataFrame, training: Training) -> DataFrame:
    """``text, y0, y1, ...`` of the labelled documents that are used, each text once.

    A text counts as what any of its copies is labelled.
    """
    answers = [F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(training.categories)]
    usable = labels.select("doc_id", *answers).dropna().dropDuplicates(["doc_id"])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # Rows beyond this place are not among the first ones, but for odds of one in millions.
    enough = (training.rows + 5 * training.rows**0.5 + 10) / max(usable.count(), 1)
    chosen = usable.withColumn("place", place).where(F.col("place") < enough).orderBy("place", "doc_id").limit(training.rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most training.rows rows
        .groupBy("text")
        .agg(*(F.max(f"y{k}").alias(f"y{k}") for k in range(len(answers))))
    )


def fit_chain(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> Chain:
    """Fit a chain on the labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a
    NULL in any of them are left out, and copies of a text count once. Terms are
    counted and chosen over all tasks. The models are then fitted in one task,
    whose input ``training.rows`` bounds; the driver gets their weights only.
    Without labelled documents the chain never finds anything.
    """
    ship_package(docs.sparkSession)
    answers = [f"y{k}" for k in range(len(training.categories))]
    known = saved(_sample(docs, labels, training), "toxicity-training")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, text = _terms(part.column("text"))
                order = np.lexsort((terms, text))
                terms, text = terms[order], text[order]
                again = np.zeros(len(terms), dtype=bool)
                again[1:] = (terms[1:] == terms[:-1]) & (text[1:] == text[:-1])
                second = again.copy()
                second[1:] &= ~again[:-1]
                used = ~again | second
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(terms[used].view(np.int64)),
                        pa.array(second[used]),
                        *(part.column(y).take(pa.array(text[used])) for y in answers),
                    ],
                    names=["term", "repeated", *answers],
                )

    totals = known.agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in answers)).first()
    tells = [_telling(F.col(y), F.col("n"), totals[y] or 0, totals["n"]) >= training.significance for y in answers]
    telling = (
        known.mapInArrow(distinct_terms, "term bigint, repeated boolean, " + ", ".join(f"{y} double" for y in answers))
        .groupBy("term", "repeated")
        .agg(F.count("*").cast("double").alias("n"), *(F.sum(y).alias(y) for y in answers))
        .where(F.col("n") >= training.least_docs)
        .select("term", "repeated", *(tell.alias(y) for tell, y in zip(tells, answers, strict=True)))
        .where(" or ".join(answers))
        .toArrow()
    )
    hashes = telling["term"].to_numpy().view(np.uint64)
    chain = Chain(training.categories, np.unique(hashes))
    columns = 2 * np.searchsorted(chain.terms, hashes) + telling["repeated"].to_numpy()
    own_columns = [columns[telling[y].to_numpy()] for y in answers]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, column in _present(batches, chain.terms):
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(column.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("place"), lists] + [part.column(y) for y in answers], names=["place", "columns", *answers]
            )

    def fit(rows: pa.Table) -> pa.Table:
        weights = _fit_models(rows.sort_by("place"), 2 * len(chain.terms), own_columns, training)
        return pa.table({"model": pa.array(range(len(weights)), pa.int32()), "weights": [w.tolist() for w in weights]})

    chain.weights = [
        np.array(weights)
        for weights in known.withColumn("place", F.xxhash64("text"))
        .mapInArrow(features, "place bigint, columns array<int>, " + ", ".join(f"{y} double" for y in answers))
        .withColumn("chain", F.lit(0))
        .groupBy("chain")
        .applyInArrow(fit, "model int, weights array<double>")
        .toArrow()
        .sort_by("model")["weights"]
        .to_pylist()
    ]
    if not chain.weights:
        chain.weights = [np.concatenate([[-30.0], np.zeros(2 * len(chain.terms) + k)]) for k in range(len(answers))]
    return chain


def _fit_models(rows: pa.Table, n_columns: int, own_columns: list[np.ndarray], training: Training) -> list[np.ndarray]:
    """Weights of each category's model, from the columns that each training text has.

    ``own_columns`` are those that tell a category. Their order decides in which
    order categories are predicted.
    """
    rows = rows.combine_chunks()
    n_rows, fold = len(rows), rows["place"].to_numpy() % training.folds
    text = np.repeat(np.arange(n_rows), pc.list_value_length(rows["columns"]).to_numpy().astype(np.int64))
    column = pc.list_flatten(rows["columns"]).to_numpy()
    # Columns of the same documents, such as a word and its openings, are one and share its weight.
    alike = np.zeros(n_columns, dtype=np.uint64)
    np.add.at(alike, column, mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, merged, members = np.unique(alike, return_index=True, return_inverse=True, return_counts=True)
    once = first[merged[column]] == column
    text, column = text[once], merged[column[once]]

    found, before = [], np.zeros((n_rows, 0))
    for k, own_column in enumerate(own_columns):
        answer = rows[f"y{k}"].to_numpy()
        own = np.isin(column, merged[own_column])
        own_text, own_term = text[own], column[own]
        ridge = training.ridge * max(1.0, len(own_text) / max(n_rows, 1))
        weights = fit_sparse(own_text, own_term, len(first), before, answer, ridge)
        of_columns, of_before = np.split(weights[1:], [len(first)])
        found.append(np.concatenate([weights[:1], (of_columns / members)[merged], of_before]))
        if k + 1 < len(own_columns):
            held_out = np.zeros(n_rows)
            for part in range(training.folds):
                used = fold != part
                place, pairs = np.cumsum(used) - 1, used[own_text]
                weights = fit_sparse(
                    place[own_text[pairs]], own_term[pairs], len(first), before[used], answer[used], ridge
                )
                of_columns, of_before = np.split(weights[1:], [len(first)])
                told = np.bincount(own_text, of_columns[own_term], minlength=n_rows)
                held_out[~used] = _sigmoid(weights[0] + told + before @ of_before)[~used]
            before = np.column_stack([before, held_out])
    return found


def _present(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, each with the texts and columns that belong together, in order and once each."""
    wanted = HashSet(terms)
    for batch in batches:
        for part in slices(batch):
            hashes, text = _terms(part.column("text"))
            at, index = wanted.find(hashes)
            n_terms = max(len(terms), 1)
            pairs, times = np.unique(text[at] * n_terms + index, return_counts=True)
            of_text, term = np.divmod(np.repeat(pairs, np.minimum(times, 2)), n_terms)
            repeated = np.zeros(len(term), dtype=np.int64)
            repeated[1:] = (term[1:] == term[:-1]) & (of_text[1:] == of_text[:-1])
            yield part, of_text, 2 * term + repeated


def score(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, p_<category>..., <last category>)`` for every document.

    The last column is true where the last category's probability reaches
    ``threshold``. NULL and empty texts have no terms, and so get what the
    models say of a document without any.
    """
    ship_package(docs.sparkSession)
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, term in _present(batches, chain.terms):
            p = chain.probabilities(text, term, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(p[:, k]) for k in range(p.shape[1]))], names=["doc_id", *names]
            )

    schema = "doc_id bigint, " + ", ".join(f"`{n}` double" for n in names)
    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.withColumn(chain.categories[-1], F.col(names[-1]) >= threshold)


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose last category stays below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, term in _present(batches, chain.terms):
            yield part.filter(pa.array(chain.probabilities(text, term, part.num_rows)[:, -1] < threshold))

    return docs.mapInArrow(keep, docs.schema)


