"""ChiMerge: joining neighbouring intervals whose classes are distributed alike.

The intervals are kept in rank order, each task holding a range of them with
their class counts. A pass tests all disjoint pairs of neighbours, and only where
a pair lies across two tasks do they need something of each other: the class
counts of that one interval, and whether an odd number of intervals comes before.
These few numbers go through the driver. Each job repeats the passes so far from
the stored first counts, so nothing else has to be kept between jobs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.distributions import chi2_sf
from prepkit.sources.catalog import scratch_dir

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Starts that stand for an interval of the task before or after.
_BEFORE, _AFTER = -1, np.iinfo(np.int64).max


@dataclass
class _Edge:
    """What a task has to know of its neighbours in one pass; intervals as {class: rows}."""

    before: dict[str, int] = field(default_factory=dict)
    after: dict[str, int] = field(default_factory=dict)


def _largest_statistic(dof: int, p_threshold: float) -> float:
    """The largest chi-square statistic whose p-value exceeds the threshold."""
    low, high = 0.0, 1.0
    while chi2_sf(high, dof) > p_threshold:
        high *= 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if chi2_sf(middle, dof) > p_threshold else (low, middle)
    return low


def _alike(interval: np.ndarray, label: np.ndarray, n: np.ndarray, p_threshold: float, limits: dict[int, float]) -> np.ndarray:
    """Whether intervals 2i and 2i + 1 are to be joined, for each i.

    The rows tell how often a class occurs in an interval. ``limits`` keeps the
    largest statistics found so far, by degrees of freedom.
    """
    order = np.lexsort((label, interval // 2))
    interval, label, n = interval[order], label[order], n[order].astype(float)
    pair = interval // 2
    new = np.append(True, (np.diff(pair) != 0) | (np.diff(label) != 0))[:len(pair)]
    of_class = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1]
    of_interval = np.bincount(interval, n)
    total = np.bincount(pair, n)
    statistic = (np.bincount(pair, n * n / (of_interval[interval] * of_class)) - 1) * total
    dof = np.bincount(pair, new).astype(int) - 1
    for d in set(dof[dof > 0].tolist()) - limits.keys():
        limits[d] = _largest_statistic(d, p_threshold)
    both = np.bincount(pair, interval % 2 == 1) > 0
    return both & (dof > 0) & (statistic <= np.array([limits.get(d, -math.inf) for d in dof]))


def _one_pass(live: pd.DataFrame, edge: _Edge, p_threshold: float, limits: dict[int, float]) -> tuple[pd.DataFrame, int]:
    """A task's intervals (start, label, n) after a pass, and how many were joined to the one before."""
    outside = [
        pd.DataFrame({"start": start, "label": list(counts), "n": list(counts.values())})
        for start, counts in ((_BEFORE, edge.before), (_AFTER, edge.after))
        if counts
    ]
    rows = pd.concat([live, *outside]).sort_values("start", kind="stable")
    starts, interval = np.unique(rows["start"].to_numpy(), return_inverse=True)
    label = pd.factorize(rows["label"], use_na_sentinel=False)[0]
    alike = _alike(interval, label, rows["n"].to_numpy(), p_threshold, limits)
    joined = alike[interval // 2] & (interval % 2 == 1)
    rows["start"] = np.where(joined, starts[np.maximum(interval - 1, 0)], rows["start"])
    rows = rows[(rows["start"] != _BEFORE) & (rows["start"] != _AFTER)]
    merged = int(alike.sum()) - int(len(alike) > 0 and bool(edge.before) and bool(alike[0]))
    return rows.groupby(["start", "label"], dropna=False, as_index=False)["n"].sum(), merged


def _replayed(counts: DataFrame, passes: list[dict[int, _Edge]], p_threshold: float, then: str) -> DataFrame:
    """The state after some passes: each task's ``edges``, or the ``starts`` of its intervals."""

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = pd.concat(list(batches) or [pd.DataFrame({"task": []})])
        if every.empty:
            return
        task, merged, limits = int(every["task"].iloc[0]), 0, {}
        live = every[["start", "label", "n"]].sort_values("start")
        for edges in passes:
            if len(live):
                live, merged = _one_pass(live, edges[task], p_threshold, limits)
            else:
                merged = 0
        starts = live["start"].unique()
        if then == "starts":
            yield pd.DataFrame({"start": starts})
            return
        first, last = (live[live["start"] == s] for s in (live["start"].min(), live["start"].max()))
        yield pd.DataFrame({
            "task": [task], "live": [len(starts)], "merged": [merged],
            "first_labels": [first["label"].tolist()], "first_n": [first["n"].tolist()],
            "last_labels": [last["label"].tolist()], "last_n": [last["n"].tolist()],
        })

    schema = "start long" if then == "starts" else (
        "task int, live long, merged long, first_labels array<string>, first_n array<long>, "
        "last_labels array<string>, last_n array<long>"
    )
    return counts.mapInPandas(replay, schema)


def _edges(tasks: pd.DataFrame) -> dict[int, _Edge]:
    """Which task's outer intervals are tested against which neighbour in the next pass."""
    edges = {int(t): _Edge() for t in tasks["task"]}
    some = tasks[tasks["live"] > 0].sort_values("task")
    odd = some["live"].cumsum().to_numpy() % 2 == 1  # the last interval has no partner among those up to it
    rows = list(some.itertuples())
    for one, other, across in zip(rows, rows[1:], odd):
        if across:
            edges[one.task].after = dict(zip(other.first_labels, other.first_n))
            edges[other.task].before = dict(zip(one.last_labels, one.last_n))
    return edges


def merged_starts(counts: DataFrame, label: str, p_threshold: float = 0.35, per_task: int = 20_000) -> DataFrame:
    """(start) of the intervals that are left of ``counts``, rows of (start, label, observed).

    Each pass tests the first interval against the second, the third against the
    fourth and so on, by a chi-square test over the classes that the two have,
    and joins them if the p-value exceeds ``p_threshold``. Passes end when one
    joins nothing. A task holds about ``per_task`` intervals.
    """
    scratch_dir(counts.sparkSession)
    rows = counts.select("start", F.col(label).cast("string").alias("label"), F.col("observed").alias("n"))
    tasks = max(1, math.ceil(rows.agg(F.count_distinct("start")).first()[0] / per_task))
    ranged = rows.repartitionByRange(tasks, "start") if tasks > 1 else rows.coalesce(1)
    stored = ranged.withColumn("task", F.spark_partition_id()).checkpoint()
    passes: list[dict[int, _Edge]] = []
    while True:
        # One row per task.
        state = _replayed(stored, passes, p_threshold, "edges").toPandas()
        if state.empty or (passes and not state["merged"].sum()):
            return _replayed(stored, passes, p_threshold, "starts")
        passes.append(_edges(state))
