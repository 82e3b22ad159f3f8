"""k-means clustering that reads the whole table only a few times.

The start comes from a sample. From there on, a pass over the table assigns each
point, adds up its cluster, and notes its margin: how much farther the second
nearest centre is than the nearest. As long as no centre has moved by half of
that, the point stays where it is, so only points with small margins have to be
compared again. The smallest margins are fetched without exception, larger ones by
a sample whose weights make up for the rest. The pass fetches them itself: the last
sample tells how many points to expect at each margin.

The sample predicts where many steps would lead. The next pass starts there and
checks that the centres fit better than before. So the ways get shorter, until one
ends among the margins that were fetched without exception. Its steps are exact
Lloyd steps over all rows, and only such steps can end the search.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from prepkit.operators.sampling import uniform_of
from prepkit.sources.catalog import stored

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 20_000
UNSURE_ROWS = 50_000
# Margins are put into classes, eight for each doubling, from 2 ** -50 on.
_PER_DOUBLING = 8
_SMALLEST = -400
_CLASSES = 1200
# Centres are settled once they move by less than this share of the distance between the nearest two.
_SETTLED = 1e-7
# Steps that rest on a sample end once they move by less than this share of the way since the last pass.
_PREDICTED = 1e-3
# Each pass draws its points anew: the numbers they are drawn by move on by this much.
_GOLDEN = (5**0.5 - 1) / 2


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every centre."""
    squares = np.zeros((len(centres), len(points)))
    # Column by column, in pieces that fit the cache: much faster than sums over the few coordinates of each row.
    for start in range(0, len(points), 4096):
        piece = slice(start, start + 4096)
        columns = np.ascontiguousarray(points[piece].T, dtype=float)
        for square, centre in zip(squares[:, piece], centres):
            for column, value in zip(columns, centre):
                difference = column - value
                difference *= difference
                square += difference
    return np.sqrt(squares, out=squares).T


def _assigned(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every point the nearest centre, the distance to it, and the margin to the second nearest."""
    apart = distances(points, centres)
    nearest = apart.argmin(axis=1)
    if len(centres) == 1:
        return nearest, apart[:, 0], np.full(len(points), np.inf)
    two = np.partition(apart, 1, axis=1)
    return nearest, two[:, 0], two[:, 1] - two[:, 0]


def _class_of(margin: np.ndarray) -> np.ndarray:
    """Class of each margin, from 0."""
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(_PER_DOUBLING * np.log2(margin)) - _SMALLEST, 0, _CLASSES - 1).astype(int)


def _smallest_margin(of: int) -> float:
    """Margin at which a class begins; infinite after the last one."""
    if of == 0:
        return 0.0
    return 2.0 ** ((of + _SMALLEST) / _PER_DOUBLING) if of < _CLASSES else np.inf


def _sums(points: np.ndarray, weights: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Per group the total weight and the weighted sum of each coordinate."""
    columns = [weights, *(points * weights[:, None]).T]
    return np.column_stack([np.bincount(group, c, groups) for c in columns])


def _means(sums: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), otherwise)


def _moved(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(((a - b) ** 2).sum(axis=1)).max())


def _is_settled(moved: float, centres: np.ndarray) -> bool:
    apart = distances(centres, centres) + np.diag(np.full(len(centres), np.inf))
    nearest = float(apart.min())
    return moved <= _SETTLED * (nearest if np.isfinite(nearest) else 0.0)


def _start(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres fitted to a sample: drawn far apart, then moved until they are settled."""
    random = np.random.default_rng(seed)
    centres = points[[random.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        chance = weights * distances(points, centres).min(axis=1) ** 2
        if chance.sum() <= 0:
            break
        centres = np.vstack([centres, points[random.choice(len(points), p=chance / chance.sum())]])
    while True:
        nearest = distances(points, centres).argmin(axis=1)
        new = _means(_sums(points, weights, nearest, len(centres)), centres)
        moved, centres = _moved(new, centres), new
        if _is_settled(moved, centres):
            return centres


def _packed(df: DataFrame, key: str, cols: list[str], seed: int) -> DataFrame:
    """The complete rows of ``cols`` in blocks, as few large rows reach Python much faster than many small ones.

    A block holds the values of one column after the other, and last a uniform
    number per point, made from its key. Values that single precision holds
    exactly are kept in it. The keys are beside them.
    """
    points = df.na.drop(subset=cols).select(
        F.col(key).alias("key"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)], uniform_of(seed, key).alias("draw")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = np.stack([column.to_numpy() for column in batch.columns[1:]])
            with np.errstate(over="ignore"):
                short = block.astype(np.float32)
            if np.array_equal(short[:-1], block[:-1]):
                block = short
            keys = pa.BufferOutputStream()
            with pa.ipc.new_stream(keys, batch.select(["key"]).schema) as stream:
                stream.write_batch(batch.select(["key"]))
            columns = [[batch.num_rows], [block.tobytes()], [keys.getvalue().to_pybytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["points", "block", "keys"])

    return stored(points.mapInArrow(pack, "points long, block binary, keys binary"))


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each block the points and their uniform numbers."""
    for batch in batches:
        for points, block in zip(batch["points"].to_pylist(), batch["block"]):
            data = block.as_buffer()
            single = data.size == 4 * points * (width + 1)
            values = np.frombuffer(data, np.float32 if single else np.float64).reshape(width + 1, points)
            yield values[:-1].T.astype(float), values[-1]


def _different(points: np.ndarray) -> np.ndarray:
    """The different rows, with the number of copies as last column."""
    return np.column_stack(np.unique(points, axis=0, return_counts=True))


def _sample(blocks: DataFrame, cols: list[str], share: float) -> DataFrame:
    """Different points of a sample, with their number of copies as ``weight``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, draw in _unpacked(batches, len(cols)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _different(x[draw < share]).T.copy()], [*cols, "weight"])

    schema = ", ".join(f"`{c}` double" for c in [*cols, "weight"])
    return blocks.select("points", "block").mapInArrow(pick, schema).groupBy(*cols).agg(F.sum("weight").alias("weight"))


def _spread(points: np.ndarray, stands_for: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of all points by cluster and class of margin, as a sample tells it."""
    nearest, _, margin = _assigned(points, centres)
    at = nearest * _CLASSES + _class_of(margin)
    return np.bincount(at, stands_for, len(centres) * _CLASSES).reshape(-1, _CLASSES)


def _shares(counts: np.ndarray, rows: int, least: float) -> np.ndarray:
    """Share of the points to fetch by cluster and class of margin, about ``rows`` in all.

    Half of the rows are those with the smallest margins, without exception. The
    rest is spread evenly, so that small clusters and rare margins have their rows.
    Where a sample has shown none, there may still be about ``least``.
    """
    below = int(np.searchsorted(counts.sum(axis=0).cumsum(), rows / 2, side="right"))
    others = np.sort(counts[:, below:][counts[:, below:] > 0])
    left = rows - counts[:, :below].sum()
    each = 0.0
    for i, count in enumerate(others):
        each = left / (len(others) - i)
        if count > each:
            break
        left -= count
    else:
        each = np.inf
    shares = np.minimum(each / np.maximum(counts, least), 1.0)
    shares[:, :below] = 1.0
    return shares


def _pass(
    blocks: DataFrame, cols: list[str], centres: np.ndarray, shares: np.ndarray, turn: int
) -> tuple[np.ndarray, np.ndarray, float, pd.DataFrame]:
    """Assign the whole table to ``centres``, and fetch some points by cluster and class of margin.

    Returns the number of points by cluster and class of margin, each cluster's
    count and coordinate sums, the sum of all squared distances, and the fetched
    points, with weights that make up for the rest.
    """
    k, width = len(centres), len(cols) + 1
    names = [*cols, "cluster", "margin"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, cost, drawn = np.zeros(k * _CLASSES), np.zeros((k, width)), 0.0, [np.zeros((0, len(names) + 1))]
        for x, draw in _unpacked(batches, len(cols)):
            nearest, apart, margin = _assigned(x, centres)
            group = _class_of(margin)
            counts += np.bincount(nearest * _CLASSES + group, minlength=k * _CLASSES)
            sums += _sums(x, np.ones(len(x)), nearest, k)
            cost += float(apart @ apart)
            at = np.flatnonzero((draw + turn * _GOLDEN) % 1 < shares[nearest, group])
            # Many rows may be equal; they travel as one.
            drawn.append(_different(np.column_stack([x[at], nearest[at], margin[at]])))
        columns = [np.concatenate(drawn).ravel(), np.concatenate([counts, sums.ravel(), [cost]])]
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns], ["drawn", "sums"])

    parts = blocks.select("points", "block").mapInArrow(add_up, "drawn array<double>, sums array<double>").toArrow()
    drawn, sums = (np.concatenate([chunk.flatten().to_numpy() for chunk in parts[c].chunks]) for c in ("drawn", "sums"))
    sums = sums.reshape(-1, k * (_CLASSES + width) + 1).sum(axis=0)
    near = pd.DataFrame(drawn.reshape(-1, len(names) + 1), columns=[*names, "weight"])
    near = near.groupby(["margin", *cols, "cluster"], as_index=False)["weight"].sum().astype({"cluster": int})
    near["stands_for"] = 1 / shares[near["cluster"], _class_of(near["margin"].to_numpy())]
    near["weight"] *= near["stands_for"]
    return sums[:k * _CLASSES].reshape(k, -1), sums[k * _CLASSES:-1].reshape(k, -1), float(sums[-1]), near


def _farthest(blocks: DataFrame, cols: list[str], centres: np.ndarray) -> np.ndarray:
    """The point that is farthest from its nearest centre."""

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _ in _unpacked(batches, len(cols)):
            apart = distances(x, centres).min(axis=1)
            best = apart.argmax()
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*x[best], apart[best])], [*cols, "apart"])

    schema = ", ".join(f"`{c}` double" for c in [*cols, "apart"])
    best = blocks.select("points", "block").mapInArrow(far, schema).agg(F.max(F.struct("apart", *cols)).alias("best")).first()["best"]
    return np.array(best[1:])


def _settle(
    blocks: DataFrame, cols: list[str], k: int, centres: np.ndarray, near: pd.DataFrame, unsure_rows: int
) -> np.ndarray:
    """Move centres until each is the mean of its points; there must be ``k`` different points.

    ``near`` is a sample that tells how many points to expect where.
    """
    best, sure, passes = np.inf, centres, 0
    while True:
        while len(centres) < k:
            centres = np.vstack([centres, _farthest(blocks, cols, centres)])
        stands_for = near["stands_for"].to_numpy()
        shares = _shares(_spread(near[cols].to_numpy(), stands_for, centres), unsure_rows, max(stands_for.sum() / max(len(near), 1), 1.0))
        passes += 1
        counts, totals, cost, near = _pass(blocks, cols, centres, shares, passes)
        if cost > best * (1 + 1e-12):
            # The sample led astray. Go on from the last centres that all rows agreed on.
            centres, best = sure, np.inf
            continue
        best = cost
        x, w, own, margin = (near[c].to_numpy() for c in (cols, "weight", "cluster", "margin"))

        # Rows keep their cluster until a centre has moved by half their margin. Up to ``reach`` every row that
        # may change is at hand, so steps are exact. Beyond it, a sample stands for the rows that change.
        reach = _smallest_margin(int(np.argmax([*((shares < 1) & (counts > 0)).any(axis=0), True]))) / 2
        at_pass, way = centres, 0.0
        while True:
            exact = way == 0 or way < reach
            some = slice(0, np.searchsorted(margin, 2 * way, side="right"))
            nearest = distances(x[some], centres).argmin(axis=1)
            changed = np.flatnonzero(nearest != own[some])
            sums = totals + _sums(x[changed], w[changed], nearest[changed], len(centres))
            sums -= _sums(x[changed], w[changed], own[changed], len(centres))
            filled = sums[:, 0] > 0.5
            if not filled.all():
                # A cluster lost all its rows; its place is taken by the row that fits worst.
                if exact:
                    centres, best = _means(sums, centres)[filled], np.inf
                break
            new = _means(sums, centres)
            moved, centres = _moved(new, centres), new
            way = _moved(centres, at_pass)
            if exact:
                sure = centres
                if _is_settled(moved, centres):
                    return centres
            elif moved <= _PREDICTED * way:
                break


def _fitted(blocks: DataFrame, width: int, k: int, seed: int, sample_rows: int, unsure_rows: int) -> np.ndarray:
    """Centres of ``k`` clusters of packed points with ``width`` values."""
    cols = [f"x{i}" for i in range(width)]
    count = blocks.agg(F.sum("points")).first()[0]
    if not count:
        return np.zeros((0, width))
    sample = _sample(blocks, cols, sample_rows / count).toPandas().sort_values(cols)
    if len(sample) < k:
        # Nearly all rows are equal, or there are few.
        sample = _sample(blocks, cols, np.inf).orderBy(F.desc("weight"), *cols).limit(max(k, 1)).toPandas()
        k = min(k, len(sample))
    centres = _start(sample[cols].to_numpy(float), sample["weight"].to_numpy(float), k, seed)
    expected = sample.assign(stands_for=sample["weight"] * count / sample["weight"].sum())
    return _settle(blocks, cols, k, centres, expected, unsure_rows)


def fit_centres(
    df: DataFrame, cols: list[str], k: int = 10, seed: int = 0, sample_rows: int = SAMPLE_ROWS, unsure_rows: int = UNSURE_ROWS
) -> np.ndarray:
    """Centres of ``k`` clusters, each the mean of the rows that are nearest to it.

    Rows with a missing value are left out. With fewer than ``k`` different rows
    there are as many centres as those. About ``sample_rows`` rows are taken for
    the start, and about ``unsure_rows`` are compared between two passes; all
    others still count in every step.
    """
    blocks = _packed(df.withColumn("_row", F.xxhash64(*df.columns)), "_row", cols, seed)
    return _fitted(blocks, len(cols), k, seed, sample_rows, unsure_rows)


def nearest_centre(cols: list[str], centres: np.ndarray) -> Column:
    """Index of the nearest centre, the lower one of equally near ones; NULL if a value is missing."""

    @F.pandas_udf("int")
    def nearest(*values: pd.Series) -> pd.Series:
        points = np.stack([v.to_numpy(float) for v in values]).T
        found = pd.Series(distances(points, centres).argmin(axis=1), dtype="Int32")
        return found.mask(np.isnan(points).any(axis=1))

    return nearest(*[F.col(c).cast("double") for c in cols])


def kmeans_labels(df: DataFrame, key: str, cols: list[str], k: int = 10, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Cluster the complete rows of ``cols`` (unscaled) into ``k`` groups.

    Returns (key, cluster) and (cluster, size). Every centre is the mean of its
    rows, and every row is nearest to its own centre. No cluster is empty; fewer
    than ``k`` different rows give as many clusters.
    """
    blocks = _packed(df, key, cols, seed)
    centres = _fitted(blocks, len(cols), k, seed, SAMPLE_ROWS, UNSURE_ROWS)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, (x, _) in zip(batch["keys"], _unpacked([batch], len(cols))):
                own = distances(x, centres).argmin(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ipc.open_stream(keys.as_buffer()).read_next_batch()["key"], pa.array(own)], [key, "cluster"])

    labels = stored(blocks.mapInArrow(label, StructType([df.schema[key], StructField("cluster", IntegerType())])))
    return labels, labels.groupBy("cluster").agg(F.count("*").alias("size"))
