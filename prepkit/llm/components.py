"""Connected components of a graph given as a table of links.

Alternates two steps until the links no longer change: every node passes its
smallest neighbour to its larger neighbours, then to its smaller ones. Each
step is an aggregate and a join, so a node with very many links is combined
before the shuffle and no neighbour list is ever built. What is left is one
link from each node to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.sources.catalog import scratch_dir


def _link(a, b) -> list:
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("root")]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, root)`` per node that has a link to another node.

    ``root`` is the smallest node of the component; the root itself has a row.
    Links with a NULL end and links of a node to itself are ignored, repeated
    links count once, and no links give an empty table.
    """
    scratch_dir(links.sparkSession)
    state = (
        links.select(*_link(F.col(a), F.col(b)))
        .filter("node <> root")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before:
            break
        before = mark
        both = state.unionByName(state.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        passed_up = (
            both.join(least, "node")
            .filter("root > node")
            .select(*_link(F.col("root"), F.col("low")))
            .distinct()
        )
        lowest = passed_up.groupBy("node").agg(F.min("root").alias("low"))
        state = (
            passed_up.join(lowest, "node")
            .select(*_link(F.col("root"), F.col("low")))
            .filter("node <> root")
            .unionByName(lowest.select("node", F.col("low").alias("root")))
            .distinct()
            .checkpoint()
        )
    roots = state.select(F.col("root").alias("node"), "root").distinct()
    return state.unionByName(roots)
