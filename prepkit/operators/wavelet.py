"""Stacking columns into signals and the multilevel Haar (db1) transform.

Per level, with length m: a[k] = (x[2k] + x[2k+1]) / sqrt(2) and
d[k] = (x[2k] - x[2k+1]) / sqrt(2) for k < ceil(m / 2); when m is odd the
last value pairs with that level's first value x[0] (periodic extension).
The approximation a feeds the next level.

Aligned blocks of 2^levels input values are independent through all levels,
so the transform runs as one pandas function per (signal, block) with at
most 2^levels values each, whatever the length of a signal. Only the partial
last block of a signal needs outside input: the first value of each level,
which comes from block 0 and reaches it through a small join.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepkit.functions.columns import present
from prepkit.operators.joins import join_small
from prepkit.operators.ordering import group_sizes, sequence_number

_SQRT2 = math.sqrt(2.0)

# Ship this module's code with the pandas functions, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stack_columns(df: DataFrame, cols: list[str], order_by: list[str],
                  group_by: list[str]) -> DataFrame:
    """Join ``cols`` end to end into one signal per group: (…group, idx, value).

    Rows with all ``cols`` present are numbered 0..n-1 per group in
    ``order_by`` order (which must be total); pollutant j of row i lands at
    idx = j * n + i.
    """
    complete = df.filter(reduce(lambda a, b: a & b, [present(c) for c in cols]))
    numbered = sequence_number(complete, order_by, group_by, name="_i")
    sizes = group_sizes(complete, group_by, name="_n")
    with_n = join_small(numbered, sizes, group_by)
    return with_n.select(
        *group_by,
        "_i",
        "_n",
        F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("_j", "value"),
    ).select(
        *group_by,
        (F.col("_j") * F.col("_n") + F.col("_i")).cast("long").alias("idx"),
        "value",
    )


def _transform(x: np.ndarray, levels: int, firsts: list[float] | None):
    """All levels of one segment; returns [(kind, level, k, value arrays)] and
    the first approximation value before each level."""
    out = []
    level_firsts = []
    cur = x
    for lev in range(1, levels + 1):
        first = cur[0] if firsts is None else firsts[lev - 1]
        level_firsts.append(cur[0])
        if len(cur) % 2 == 1:
            cur = np.append(cur, first)
        even, odd = cur[0::2], cur[1::2]
        out.append(("d", lev, (even - odd) / _SQRT2))
        cur = (even + odd) / _SQRT2
    out.append(("a", levels, cur))
    return out, level_firsts


def haar_decompose(signal: DataFrame, group_by: list[str], levels: int = 12) -> DataFrame:
    """Multilevel periodic Haar transform of each signal (…group, idx, value).

    Output (…group, kind, level, idx, value): the level-``levels``
    approximation (kind 'a') and the details of levels 1..``levels``
    (kind 'd'), idx from 0.
    """
    block = 2 ** levels
    sizes = group_sizes(signal, group_by, name="_len")
    with_len = join_small(signal, sizes, group_by).withColumn(
        "_blk", F.floor(F.col("idx") / block).cast("long")
    )
    group_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                          for f in signal.schema.fields if f.name in group_by)
    out_schema = StructType.fromDDL(
        f"{group_ddl}, kind string, level int, idx bigint, value double"
    )

    full = with_len.filter((F.col("_blk") + 1) * block <= F.col("_len"))
    part = with_len.filter((F.col("_blk") + 1) * block > F.col("_len"))

    def full_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        b = int(pdf["_blk"].iloc[0])
        coeffs, _ = _transform(pdf["value"].to_numpy(dtype="float64"), levels, None)
        frames = []
        keys = {g: pdf[g].iloc[0] for g in group_by}
        for kind, lev, vals in coeffs:
            base = b * (block >> lev)
            frames.append(pd.DataFrame({"kind": kind, "level": lev,
                                        "idx": base + np.arange(len(vals)), "value": vals}))
        res = pd.concat(frames, ignore_index=True)
        for g, v in keys.items():
            res[g] = v
        return res[list(out_schema.fieldNames())]

    full_out = full.groupBy(*group_by, "_blk").applyInPandas(full_blocks, out_schema)
    def level_firsts(pdf: pd.DataFrame) -> pd.DataFrame:
        _, firsts = _transform(pdf.sort_values("idx")["value"].to_numpy(dtype="float64"), levels, None)
        return pdf[group_by].head(1).assign(_firsts=[firsts])

    # The first values of all levels depend on a signal's first block alone.
    wraps = full.filter(F.col("_blk") == 0).groupBy(*group_by).applyInPandas(
        level_firsts, f"{group_ddl}, _firsts array<double>"
    )
    part_with = join_small(part, wraps, group_by, "left")

    def partial_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        b = int(pdf["_blk"].iloc[0])
        w = pdf["_firsts"].iloc[0]
        firsts = None if w is None else list(w)
        coeffs, _ = _transform(pdf["value"].to_numpy(dtype="float64"), levels, firsts)
        frames = []
        for kind, lev, vals in coeffs:
            base = b * (block >> lev)
            frames.append(pd.DataFrame({"kind": kind, "level": lev,
                                        "idx": base + np.arange(len(vals)), "value": vals}))
        res = pd.concat(frames, ignore_index=True)
        for g in group_by:
            res[g] = pdf[g].iloc[0]
        return res[list(out_schema.fieldNames())]

    part_out = part_with.groupBy(*group_by, "_blk").applyInPandas(partial_block, out_schema)
    return full_out.unionByName(part_out)
