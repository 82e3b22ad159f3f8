"""Recursive splitting of sorted values at the least weighted entropy.

A range that spans many rows is split by one job over all rows, which stay where
they are: only the best cut of each task and range moves. As soon as a range is
short enough for one task, it is split to the end there.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.operators.joins import first_row, join_small
from prepkit.operators.ordering import sequence_number

_EXACT = "decimal(38,12)"  # type of running sums of v ln v
_CUTS = "position bigint, value bigint"


def _entropy(s: Column, t: Column) -> Column:
    """H = ln S - sum(v ln v) / S for a slice with sum S; 0 when S = 0."""
    return F.when(s > 0, F.log(s.cast("double")) - t.cast("double") / s).otherwise(F.lit(0.0))


def _entropies(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """The same for many slices at once."""
    some = np.maximum(s, 1)
    return np.where(s > 0, np.log(some) - t.astype(float) / some, 0.0)


def _split_to_the_end(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that returns all cuts of a range, given its rows."""

    def cuts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        v = rows["v"].to_numpy(np.int64)
        s = np.append(0, np.cumsum(v))
        t = np.append(0, np.cumsum(v * np.log(np.maximum(v, 1)), dtype=np.longdouble))
        found, ranges = [], [(0, len(v) - 1)]
        while ranges:
            l, u = ranges.pop()
            if u - l < 2:
                continue
            i = np.arange(l + 1, u)
            left = _entropies(s[i + 1] - s[l], t[i + 1] - t[l])
            right = _entropies(s[u + 1] - s[i + 1], t[u + 1] - t[i + 1])
            scores = np.round(((i - l + 1) * left + (u - i) * right) / (u - l + 1), 9)
            best = int(scores.argmin())
            cut = l + 1 + best
            found.append(cut)
            if scores[best] >= threshold:
                ranges += [(l, cut), (cut, u)]
        return pd.DataFrame({"position": rows["pos"].to_numpy()[found], "value": v[found]})

    return cuts


def _in_ranges(rows: DataFrame, ranges: DataFrame, block: int) -> DataFrame:
    """Each row with every range that holds it; both ends belong to a range."""
    blocks = F.sequence(F.floor(F.col("l") / block), F.floor(F.col("u") / block))
    placed = rows.withColumn("block", F.floor(F.col("pos") / block))
    spans = ranges.withColumn("block", F.explode(blocks))
    return join_small(placed, spans, "block").filter("pos between l and u").drop("block")


def _best_cuts(rows: DataFrame, ranges: DataFrame, block: int) -> DataFrame:
    """One row per range with its best cut, scored from running sums."""
    i, l, u = F.col("pos"), F.col("l"), F.col("u")
    left = _entropy(F.col("S") - F.col("Sl"), F.col("T") - F.col("Tl"))
    right = _entropy(F.col("Su") - F.col("S"), F.col("Tu") - F.col("T"))
    score = F.round(((i - l + 1) * left + (u - i) * right) / (u - l + 1), 9)
    inner = _in_ranges(rows, ranges, block).filter("pos > l and pos < u")
    best = inner.withColumn("score", score).groupBy(ranges.columns).agg(
        F.min(F.struct("score", "pos", "v", "vlnv", "S", "T")).alias("best")
    )
    return best.select(*ranges.columns, "best.*")


def entropy_cuts(df: DataFrame, x: str, key: str, threshold: float = 5.2, task_rows: int = 200_000) -> DataFrame:
    """Cut points (position, value) by recursive minimum-entropy splitting.

    The sorted non-NULL values v[0..N-1] are treated as weights. A range
    [l, u] with u - l >= 2 is split at the i in l+1..u-1 minimising
    ((i-l+1) H(l..i) + (u-i) H(i+1..u)) / (u-l+1), compared after rounding
    to 9 decimals, smallest i on ties. The cut is recorded; if its score is
    below ``threshold`` the range stops, else [l, i] and [i, u] (sharing
    row i) are split in turn. Values must be whole numbers from 0 on; ``key``
    orders equal ones.

    Ranges of more than ``task_rows`` rows are split by jobs over all rows, with
    exact running sums, so that a short range far into a long table loses
    nothing. Shorter ones each go to one task. The cuts are the same either way.
    """
    spark = df.sparkSession
    v = F.col("v")
    vals = df.filter(F.col(x).isNotNull()).select(F.col(x).alias("v"), F.col(key).alias("_key"))
    least = first_row(vals.agg(F.min("v").alias("m"))).get("m")
    if least is not None and least < 0:
        raise ValueError("entropy_cuts needs non-negative values")
    vals = vals.withColumn("vlnv", F.when(v > 0, v * F.log(v.cast("double"))).otherwise(0.0).cast("decimal(32,12)"))
    rows = sequence_number(vals, ["v", "_key"], name="pos", running_sums=["v", "vlnv"]).select(
        "pos", "v", "vlnv", F.col("v_cum").alias("S"), F.col("vlnv_cum").cast(_EXACT).alias("T")
    ).checkpoint()
    last = first_row(rows.agg(F.max(F.struct("pos", "S", "T")).alias("last"))).get("last")
    if last is None or last["pos"] < 2:
        return spark.createDataFrame([], _CUTS)

    ranges = spark.createDataFrame(
        [(0, last["pos"], 0, Decimal(0), int(last["S"]), last["T"])],
        f"l bigint, u bigint, Sl bigint, Tl {_EXACT}, Su bigint, Tu {_EXACT}",
    )
    is_long = F.col("u") - F.col("l") >= task_rows
    short, found = ranges.filter(~is_long), spark.createDataFrame([], _CUTS)
    while not (ranges := ranges.filter(is_long)).isEmpty():
        best = _best_cuts(rows, ranges, task_rows).checkpoint()
        found = found.unionByName(best.select(F.col("pos").alias("position"), v.cast("long").alias("value")))
        before = [(F.col("S") - v).alias("Sl"), (F.col("T") - F.col("vlnv")).cast(_EXACT).alias("Tl")]
        open_ranges = best.filter(F.col("score") >= threshold)
        ranges = open_ranges.select(
            "l", F.col("pos").alias("u"), "Sl", "Tl", F.col("S").alias("Su"), F.col("T").alias("Tu")
        ).unionByName(open_ranges.select(F.col("pos").alias("l"), "u", *before, "Su", "Tu"))
        short = short.unionByName(ranges.filter(~is_long))
    inside = _in_ranges(rows.select("pos", "v"), short.select("l", "u"), task_rows)
    return found.unionByName(inside.groupBy("l").applyInPandas(_split_to_the_end(threshold), _CUTS))
