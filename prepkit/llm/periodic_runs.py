"""Stretches of text that repeat one period over and over.

A run is a stretch of words in which words ``period`` apart are equal, which
holds at least ``repeats`` periods and can't be extended to either side. Runs
are found with a grammar of the text, made by recompression: in turns, blocks of
one symbol become a new symbol, then pairs of neighbouring symbols do. As equal
stretches are compressed alike, the grammar tells how far the text goes on
equally from two places in a few steps, however long the stretch.

In a run of period ``q`` the words equal those ``q`` places on for at least
``repeats - 1`` periods, so comparing the words on a grid of that width finds
every run. The grids of all periods together have little more places than the
text has words. Many short texts are compressed as one sequence, with a symbol of
its own between any two, which equals nothing else.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts are compressed together up to about so many bytes; a longer one is taken by itself.
_TOGETHER = 500_000


@dataclass
class _Level:
    """Symbols, and for each the symbol of the next level that it went into."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray  # place of each next symbol's first part; at the end the number of symbols
    blocks: bool  # whether blocks or pairs were joined

    def mirrored(self) -> _Level:
        above = len(self.first) - 2
        return _Level(
            self.symbols[::-1], above - self.parent[::-1], (len(self.symbols) - self.first)[::-1], self.blocks
        )


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same number for equal (a, b), counted from 0."""
    return pd.factorize(a * (int(b.max(initial=0)) + 1) + b)[0]


def _starts_of_parts(symbols: np.ndarray, blocks: bool, turn: int) -> np.ndarray:
    if blocks:
        return np.append(True, symbols[1:] != symbols[:-1])
    # Each symbol is a left or a right one, by a hash that changes every turn; a left and a right one form a pair.
    mixed = (symbols.astype(np.uint64) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    right = (mixed >> np.uint64(63)).astype(bool)
    return np.append(True, right[:-1] | ~right[1:])


def recompressed(symbols: np.ndarray) -> list[_Level]:
    """The levels of the grammar of a sequence, up to one where all symbols differ."""
    levels: list[_Level] = []
    while len(pd.unique(symbols)) < len(symbols):
        blocks = len(levels) % 2 == 0
        starts = _starts_of_parts(symbols, blocks, len(levels))
        first = np.flatnonzero(starts)
        ends = np.append(first[1:], len(symbols))
        levels.append(_Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks))
        length = ends - first
        # A pair is named by both symbols, a block by its symbol and length; 0 stands for no second symbol.
        second = length if blocks else np.where(length == 2, symbols[ends - 1] + 1, 0)
        symbols = _named(symbols[first], second)
    return levels


def common_extension(levels: list[_Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from the places ``x`` on equal those from ``y`` on, for different places."""
    start, x, y = x, x.copy(), y.copy()
    differs_at = np.full(len(x), len(levels))

    def advance(level: _Level, some: np.ndarray) -> np.ndarray:
        """Skip what is equal up to the end of the parts; returns where that leaves unequal rests."""
        left, right = x[some], y[some]
        equal = level.symbols[left] == level.symbols[right]
        if level.blocks:
            rest = level.first[level.parent[left] + 1] - left, level.first[level.parent[right] + 1] - right
            by, uneven = np.minimum(*rest), rest[0] != rest[1]
        else:
            by, uneven = 1, False
        x[some] += equal * by
        y[some] += equal * by
        return ~equal | uneven

    # Climb as long as both places begin a symbol of the next level, or can be moved to such.
    climbing = np.arange(len(x))
    for at, level in enumerate(levels):
        inside = (level.first[level.parent[x[climbing]]] != x[climbing]) | (level.first[level.parent[y[climbing]]] != y[climbing])
        some = climbing[inside]
        differs_at[some[advance(level, some)]] = at
        climbing = climbing[differs_at[climbing] > at]
        x[climbing], y[climbing] = level.parent[x[climbing]], level.parent[y[climbing]]
    # Then descend: of two different symbols, at most the first parts are equal.
    for at in range(len(levels) - 1, -1, -1):
        above = np.flatnonzero(differs_at > at)
        x[above], y[above] = levels[at].first[x[above]], levels[at].first[y[above]]
        advance(levels[at], np.flatnonzero(differs_at >= at))
    return x - start


def find_runs(texts: list[np.ndarray], repeats: int = 4, shortest: int = 6) -> list[np.ndarray]:
    """For each sequence of numbers its runs, rows of (start, length, period) in this order.

    A run holds at least ``repeats`` (two or more) periods and ``shortest`` places.
    """
    # The longest first, so that those long enough for a period lie together at the beginning.
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    begins = np.cumsum(lengths + 1) - lengths
    total = int(lengths.sum() + len(texts) + 1)
    joined, own = np.zeros(total, np.int64), np.ones(total, bool)
    for i, begin in zip(order, begins, strict=True):
        joined[begin:begin + len(texts[i])] = texts[i]
        own[begin:begin + len(texts[i])] = False
    separators = np.flatnonzero(own)
    joined[separators] = joined.max() + 1 + np.arange(len(separators))
    text_of = np.cumsum(own) - 1

    places, periods = [], []
    for period in range(1, int(lengths.max(initial=0)) // repeats + 1):
        needed = max(shortest, repeats * period)
        texts_left = int(np.searchsorted(-lengths, -needed, "right"))
        if not texts_left:
            break
        end = int(begins[texts_left - 1] + lengths[texts_left - 1]) - period
        grid = np.arange(needed - period, end, needed - period)
        hits = grid[joined[grid] == joined[grid + period]]
        places.append(hits)
        periods.append(np.full(len(hits), period))
    at, period = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, periods))
    one_text = text_of[at] == text_of[at + period]
    at, period = at[one_text], period[one_text]
    # Nearly all chance hits are gone once a neighbour is compared as well.
    near = np.maximum(shortest, repeats * period) - period < 2
    near |= (joined[at + 1] == joined[at + period + 1]) | (joined[at - 1] == joined[at + period - 1])
    at, period = at[near], period[near]

    runs = np.zeros((0, 3), np.int64)
    if len(at):
        levels = recompressed(pd.factorize(joined)[0])
        onwards = common_extension(levels, at, at + period)
        last = total - 1
        back = common_extension([x.mirrored() for x in levels], last - (at + period), last - at)
        # Going back, the place itself was counted already.
        start, length = at - back + 1, onwards + back - 1 + period
        long_enough = length >= np.maximum(shortest, repeats * period)
        found = np.column_stack([start, length, period])[long_enough]
        found = found[np.lexsort(found.T[::-1])]
        # One stretch is found with its smallest period and with multiples of it.
        fresh = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]
        runs = found[fresh]
    owner = text_of[runs[:, 0]]
    runs[:, 0] -= begins[owner]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    for i, a, b in zip(order, cuts, cuts[1:]):
        out[i] = runs[a:b][np.lexsort((runs[a:b, 2], runs[a:b, 0]))]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays."""
    if not len(runs):
        return words
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > _TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


_RESULT = pa.schema([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string()),
])


def _results(texts: Iterable[bytes], repeats: int, shortest: int) -> Iterator[pa.StructArray]:
    for group in _groups(texts):
        words = [text.split() for text in group]  # at ASCII white space
        codes = pd.factorize(np.array([w for of_text in words for w in of_text] + [b""], object))[0]
        runs = find_runs(np.split(codes[:-1], np.cumsum([len(x) for x in words])[:-1]), repeats, shortest)
        every = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
        kept = pa.array([b" ".join(_collapsed(w, r)) for w, r in zip(words, runs, strict=True)], pa.binary()).cast(pa.string())
        yield pa.StructArray.from_arrays([lists, kept], fields=list(_RESULT))


def periodic_runs(
    docs: DataFrame, text_column: str = "text", repeats: int = 4, shortest: int = 6
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` holds (start, length, period) of each run of words, by start, then
    period; words are separated by ASCII white space and numbered from 0.
    ``collapsed`` is the text with one period left of each run, its words joined
    by single spaces. NULL and empty texts have no runs and collapse to an empty
    text. Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        parts = list(_results((x.as_py() for x in texts), repeats, shortest))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(_RESULT)))

    found = docs.withColumn("runs", find(text))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})
