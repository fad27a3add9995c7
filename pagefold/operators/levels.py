"""Lasting shifts in weekly view counts, found by an optimal cut of each series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.functions.text import view_title
from pagefold.operators.views import distinct_facts
from pagefold.session import ship_package

#: Series that are cut at a time.
BATCH = 4096


def cut_series(levels: np.ndarray, shortest: int = 8, per_cut: int = 1000) -> np.ndarray:
    """Where each row of integer ``levels`` is cut: true at the first week of a new run.

    Runs have at least ``shortest`` weeks. Together, the distances of all levels
    from their run's median and ``per_cut`` for every cut are as small as
    possible; then there are as few cuts, and these as early, as possible.
    """
    n_series, n = levels.shape
    cuts = np.zeros(levels.shape, dtype=bool)
    if not n_series or n < 2 * shortest:
        return cuts
    distance = {}
    for length in range(shortest, n + 1):
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(levels, length, axis=1), axis=2)
        distance[length] = ordered[:, :, -(length // 2) :].sum(axis=2) - ordered[:, :, : length // 2].sum(axis=2)
    # Costs count in units of more than all cuts, so that the number of cuts only breaks ties.
    unit = n
    best = np.zeros((n, n_series), dtype=np.int64)
    then = np.full((n, n_series), n)
    for begin in range(n - shortest, -1, -1):
        best[begin] = distance[n - begin][:, begin] * unit
        for cut in range(n - shortest, begin + shortest - 1, -1):
            cost = (distance[cut - begin][:, begin] + per_cut) * unit + 1 + best[cut]
            better = cost <= best[begin]  # equal costs have equally many cuts, and the earlier one wins
            best[begin] = np.where(better, cost, best[begin])
            then[begin] = np.where(better, cut, then[begin])
    at, series = then[0], np.arange(n_series)
    while (on := at < n).any():
        series, at = series[on], at[on]
        cuts[series, at] = True
        at = then[at, series]
    return cuts


def level_shifts(views: DataFrame, first_week: dt.date, weeks: int = 52) -> DataFrame:
    """``(project, title, week, before, after)`` for every lasting change of a title's weekly views.

    Weeks count from ``first_week``. ``before`` and ``after`` are the median
    weekly views of the runs on both sides. A level is 100 times the binary
    logarithm of a week's views plus one, rounded.
    """
    ship_package(views.sparkSession)
    week = F.floor(F.datediff("day", F.lit(first_week)) / 7).cast("int")
    inside = week.between(0, weeks - 1)
    # Titles whose only views lie outside the weeks have a constant series.
    totals = (
        distinct_facts(views.where(inside))
        .groupBy("project", view_title(F.col("title")).alias("title"), week.alias("week"))
        .agg(F.sum("views").alias("views"))
        .groupBy("project", "title")
        .agg(F.collect_list("week").alias("weeks"), F.collect_list("views").alias("views"))
    )

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH):
                part = batch.slice(begin, BATCH)
                lengths = part.column("weeks").value_lengths().to_numpy()
                totals = np.zeros((part.num_rows, weeks), dtype=np.int64)
                row = np.repeat(np.arange(part.num_rows), lengths)
                totals[row, part.column("weeks").flatten().to_numpy()] = part.column("views").flatten().to_numpy()
                cuts = cut_series(np.rint(100 * np.log2(1 + totals)).astype(np.int64))
                series, at = np.nonzero(cuts)
                medians = []
                for k, cut in zip(series, at, strict=True):
                    edges = [0, *np.flatnonzero(cuts[k]), weeks]
                    place = edges.index(cut)
                    medians.append([np.median(totals[k, edges[place + j] : edges[place + j + 1]]) for j in (-1, 0)])
                before, after = np.array(medians, dtype=float).reshape(-1, 2).T
                days = np.datetime64(first_week) + 7 * at.astype("timedelta64[D]")
                chosen = pa.array(series)
                yield pa.RecordBatch.from_arrays(
                    [part.column("project").take(chosen), part.column("title").take(chosen), pa.array(days), pa.array(before), pa.array(after)],
                    names=["project", "title", "week", "before", "after"],
                )

    return totals.mapInArrow(shifts, "project string, title string, week date, before double, after double")
