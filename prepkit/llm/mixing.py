"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to repeat or thin out
its documents that meet the target, the one closest to taking each document
once (least relative entropy) gives a document of ``size`` words the rate
``exp(tilt * size)``, up to the largest number of copies. The tilt minimises a
convex dual function, so Newton steps find it: each step sums over the
documents of a source, as counted by size.

Rates become whole copies per group of documents of one source and size. The
running sum of the rates is rounded, and what is left of the target is then
made up by single copies of fitting size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.rows import ROW, numbered_rows
from prepkit.operators.ordering import sequence_number
from prepkit.sources.catalog import scratch_dir

# Words between a source's expected total and its target at which Newton's method stops.
_TOLERANCE = 0.5
# Single copies that are added or left out per source after rounding.
_CORRECTIONS = 4


def target_sizes(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target``: shares of all words by ``weight``, at most ``max_copies`` times ``source_size``.

    What a source cannot take is shared among the others by weight, until no
    target is above its limit.
    """
    limit = F.col("source_size") * max_copies
    per_weight, full = None, -1
    while True:
        capped = F.lit(False) if per_weight is None else limit <= F.col("weight") * per_weight
        sums = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(capped, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0)),
            F.count(F.when(capped, 1)),
        ).first()
        if sums[3] == full:
            share = F.when(F.col("weight") > 0, F.least(limit, F.col("weight") * per_weight)).otherwise(0)
            return sources.withColumn("target", share.cast("double"))
        full = sums[3]
        per_weight = float(sums[0] - sums[1]) / float(sums[2]) if sums[2] else float("inf")


def _rate(max_copies: int) -> Column:
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(
        F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))
    )


def balanced_tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt``, found by Newton steps that stay within known bounds."""
    state = sources.select(
        "source",
        "target",
        F.greatest(F.col("source_size") / F.col("rows"), F.lit(1e-9)).alias("mean"),
        (F.col("target") >= F.col("source_size") * max_copies - _TOLERANCE).alias("full"),
        F.lit(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
    ).checkpoint()
    rate = _rate(max_copies)
    words = F.col("n") * F.col("size")
    slope = F.when(rate < max_copies, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
    while True:
        sums = (
            cells.join(state, "source")
            .groupBy("source")
            .agg(F.sum(words * rate).alias("expected"), F.sum(slope).alias("slope"))
        )
        gap = F.col("target") - F.col("expected")
        wrong = ~F.col("full") & (F.col("target") > 0) & (F.abs(gap) > _TOLERANCE)
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        reach = 4 * (1 + F.abs("tilt"))
        newton = F.col("tilt") + F.greatest(-reach, F.least(reach, F.try_divide(gap, F.col("slope"))))
        outside = newton.isNull() | F.coalesce(newton <= low, F.lit(False)) | F.coalesce(newton >= high, F.lit(False))
        moved = F.when(~outside, newton).otherwise(
            F.coalesce((low + high) / 2, F.col("tilt") + F.signum(gap) * reach)
        )
        state = state.join(sums, "source").select(
            "source", "target", "mean", "full",
            F.when(wrong & (moved != F.col("tilt")), moved).otherwise(F.col("tilt")).alias("tilt"),
            F.when(wrong, low).otherwise(F.col("low")).alias("low"),
            F.when(wrong, high).otherwise(F.col("high")).alias("high"),
            (wrong & (moved != F.col("tilt"))).alias("moving"),
        ).checkpoint()
        if not state.filter("moving").take(1):
            return state


def _whole_copies(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add ``copies`` of each (source, size) group, which together come near the target."""
    source = Window.partitionBy("source")
    so_far = source.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    most = F.col("n") * max_copies
    cells = cells.withColumn("rates", F.when(F.col("target") > 0, F.col("n") * _rate(max_copies)).otherwise(0.0))
    cells = cells.withColumn("sum", F.sum("rates").over(so_far)).withColumn(
        "copies",
        F.least(most, F.round("sum").cast("long") - F.round(F.col("sum") - F.col("rates")).cast("long")),
    )
    cells = cells.withColumn("copies", F.greatest(F.lit(0), "copies"))
    for _ in range(_CORRECTIONS):
        cells = cells.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        free = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        better = free & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("gap"))
        fit = F.when(better, F.struct(F.abs(F.abs("gap") - F.col("size")).alias("off"), "size"))
        chosen = F.min(fit).over(source)["size"] == F.col("size")
        cells = cells.withColumn(
            "copies", F.col("copies") + F.when(chosen, F.signum("gap").cast("long")).otherwise(0)
        )
    return cells


def copies_per_row(
    rows: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Whole ``copies`` (0 to ``max_copies``) of each row of (``_row``, source, size, order).

    ``weights`` gives (source, weight); sources without one are left out. Also
    returns ``source_size`` and ``target``, in words. Documents without words
    are taken once. ``order`` decides between documents of equal source and size.
    """
    scratch_dir(rows.sparkSession)
    # A struct is never NULL, so documents without a source form a source of their own.
    rows = rows.withColumn("source", F.struct("source"))
    weights = weights.select(F.struct("source").alias("source"), F.col("weight").cast("double").alias("weight"))
    cells = rows.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = cells.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("rows")
    )
    sources = sources.join(weights, "source", "left").fillna(0.0, ["weight"]).checkpoint()
    sources = target_sizes(sources, max_copies)
    tilts = balanced_tilts(cells, sources, max_copies)
    decided = _whole_copies(cells.join(tilts, "source"), max_copies).select(
        "source", "size",
        F.floor(F.col("copies") / F.col("n")).cast("long").alias("each"),
        (F.col("copies") % F.col("n")).alias("extra"),
    )
    ranked = sequence_number(
        rows.withColumn("key", F.xxhash64(F.lit(seed), "order")), ["key", "order", ROW], ["source", "size"], name="place"
    )
    return (
        ranked.join(decided, ["source", "size"])
        .join(sources.select("source", "source_size", "target"), "source")
        .select(
            ROW,
            (F.col("each") + (F.col("place") < F.col("extra")).cast("long")).alias("copies"),
            "source_size",
            "target",
        )
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    source_column: str = "source",
    order: Column | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to every document.

    ``size`` counts a document's words, ``order`` (a number, such as a hash of
    the document) makes reruns choose the same ones. Repeated rows are rows of
    their own, a NULL source is a source, and an empty table stays empty.
    """
    stored = numbered_rows(docs.drop("copies", "source_size", "target"))
    rows = stored.select(
        ROW,
        F.col(source_column).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.lit(0).cast("long").alias("order") if order is None else order.cast("long").alias("order"),
    )
    return stored.join(copies_per_row(rows, weights, max_copies, seed), ROW).drop(ROW)


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of a mixed table, each as often as its ``copies`` say."""
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return mixed.filter("copies > 0").withColumn("_time", times).drop("_time", "copies", "source_size", "target")
