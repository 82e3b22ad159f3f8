"""A uniform random shuffle into shards of exact sizes.

How many rows each partition sends to each shard is drawn first: those counts
follow the multivariate hypergeometric law, just as if all rows had been
shuffled in one place. Each partition then permutes its rows and deals them out
by its counts, and each shard permutes what it gets. Only the table of counts,
one row per partition, is made on the driver; rows are ranked without their
contents.
"""

from __future__ import annotations

from math import exp, lgamma
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.rows import ROW, numbered_rows
from prepkit.operators.ordering import sequence_number


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def hypergeometric(random: Random, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` from an urn, by inversion from the mode outwards."""
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    up = down = mode
    up_chance = down_chance = exp(
        _log_choose(good, mode) + _log_choose(bad, drawn - mode) - _log_choose(good + bad, drawn)
    )
    left = random.random() - up_chance
    while left >= 0 and (up < high or down > low):
        if up < high:
            up_chance *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= up_chance
            if left < 0:
                return up
        if down > low:
            down_chance *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= down_chance
            if left < 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, random: Random) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by at most one."""
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        sent, others = [], sum(room)
        for space in room:
            others -= space
            sent.append(hypergeometric(random, space, others, count))
            count -= sent[-1]
        room = [space - n for space, n in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Each row is dealt alone, so repeated rows and NULLs need no care, and slots
    count from 0 without gaps. Columns named ``shard`` or ``slot`` are replaced.
    The same input partitions and seed give the same result; an empty table
    stays empty.
    """
    spark = df.sparkSession
    stored = numbered_rows(df.drop("shard", "slot"))
    placed = stored.select(ROW, F.shiftright(ROW, 33).alias("part"))
    counts = sorted(placed.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, Random(seed))
    bounds = [
        (part, [sum(sent[: s + 1]) for s in range(shards)])
        for (part, _), sent in zip(counts, matrix, strict=True)
    ]
    shares = spark.createDataFrame(bounds, "part long, bounds array<long>")
    locally = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.lit("deal"), ROW), ROW)
    dealt = (
        placed.withColumn("place", F.row_number().over(locally))
        .join(F.broadcast(shares), "part")
        .select(
            ROW,
            F.size(F.filter("bounds", lambda bound: bound < F.col("place"))).alias("shard"),
            F.xxhash64(F.lit(seed), F.lit("shuffle"), ROW).alias("key"),
        )
    )
    slots = sequence_number(dealt, ["key", ROW], ["shard"], name="slot").select(ROW, "shard", "slot")
    return stored.join(slots, ROW).drop(ROW)
