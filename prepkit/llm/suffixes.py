"""Removal of long passages that occur more than once in a corpus.

A passage of ``length`` bytes repeats if the suffixes that start with it are
neighbours in a sorted list of all suffixes. Sorting a suffix for every byte
moves many times the corpus, so only suffixes at anchors are sorted: in every
stretch of ``length`` bytes, the place whose next bytes have the smallest hash.
Equal passages have their anchor at the same place, so none is missed.

Stretches with the same anchor form a run. Runs are ordered by the anchor's
leading bytes, ranges of which are dealt to the tasks by sampled splitters.
Runs that are equal as a whole repeat in full. Where runs only share their
leading bytes, at the edges of copied passages, the passages are sorted one by
one and compared with their neighbours. Passages are ordered by hashes: that
puts equal ones side by side just as the order of their bytes does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.rows import stored

# Bytes at an anchor whose hash is compared.
_LEADING = 64
# Passage starts that are hashed at once; bounds the memory for very long texts.
_PIECE = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(1 << count.bit_length(), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


class _Hashes:
    """Hashes of all passages of a text, each from two sums over the text's beginnings."""

    def __init__(self, text: np.ndarray, base: int) -> None:
        self.powers = _powers_of(base, len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * _powers_of(pow(base, -1, 1 << 64), len(text)), out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.powers[start]


def _anchors(leading: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring hashes the place of the smallest, the first of equal ones."""
    mixed = (leading ^ (leading >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    placed = (mixed & ~_LOW) | np.arange(len(mixed), dtype=np.uint64)
    count = len(placed) - width + 1
    blocks = np.pad(placed, (0, -len(placed) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(backwards[:count], onwards[width - 1:width - 1 + count])
    return (smallest & _LOW).astype(np.int64)


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(first, last, anchor, leading, whole) of the runs of passages with one anchor.

    ``first`` and ``last`` are the starts of a run's first and last passage;
    ``leading`` hashes the bytes at the anchor and ``whole`` the entire run.
    """
    for start in range(0, len(text) - length + 1, _PIECE):
        piece = np.frombuffer(text, np.uint8)[start:start + _PIECE + length - 1]
        hashes = _Hashes(piece, _BASES[0])
        leading = hashes.of(slice(0, len(piece) - _LEADING + 1), slice(_LEADING, None))
        anchor = _anchors(leading, length - _LEADING + 1)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        at = anchor[first]
        whole = _Hashes(piece, _BASES[1]).of(first, last + length)
        shape = (at - first) * 1_000_003 + last - first
        yield first + start, last + start, at + start, leading[at].view(np.int64), whole.view(np.int64) ^ shape


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of all texts of (id, key, other_key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "other_key", "first", "last", "anchor", "leading", "whole"]
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in range(3)]
            for row, text in enumerate(batch.column(3)):
                for runs in anchored_runs(text.as_py(), length):
                    of_text = [np.full(len(runs[0]), key[row]) for key in keys]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*of_text, *runs)], names)

    schema = "id long, key long, other_key long, first long, last long, anchor long, leading long, whole long"
    return texts.filter(F.octet_length("text") >= length).mapInArrow(find, schema)


def _repeated_in_group(group: np.ndarray, passages: list[bytes], before: np.ndarray, length: int) -> list[np.ndarray]:
    """Starts within each run of the passages that another run of its group has at the same distance from the anchor."""
    found = []
    for of, run, to_anchor in zip(group.view(np.uint64), passages, before, strict=True):
        hashes = _Hashes(np.frombuffer(run, np.uint8), _BASES[0]).of(slice(0, len(run) - length + 1), slice(length, None))
        distance = (to_anchor - np.arange(len(hashes))).astype(np.uint64)
        found.append((hashes + distance * np.uint64(_BASES[1])) ^ of)
    order = np.argsort(joined := np.concatenate(found), kind="stable")
    same = joined[order][1:] == joined[order][:-1]
    repeated = np.zeros(len(joined), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [np.flatnonzero(x) for x in np.split(repeated, np.cumsum([len(x) for x in found])[:-1])]


def _compare_runs(runs: DataFrame, length: int) -> DataFrame:
    """(key, other_key, start, end) of repeated stretches in runs that share their leading bytes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table) -> pa.RecordBatch:
            rows = table.to_pandas().drop_duplicates(["bucket", "whole"])
            starts = _repeated_in_group(rows["bucket"].to_numpy(), list(rows["run"]), rows["before"].to_numpy(), length)
            out: list[tuple[int, int, int, int]] = []
            for row, repeated in zip(rows.itertuples(), starts, strict=True):
                for some in np.split(repeated, np.flatnonzero(np.diff(repeated) > 1) + 1):
                    if len(some):
                        out.append((row.key, row.other_key, row.first + some[0], row.first + some[-1] + length))
            columns = np.array(out, np.int64).reshape(-1, 4).T
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "other_key", "start", "end"])

        # Holds rows of one bucket only, which may go on in the next batch.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))
            if whole or (waiting and waiting[0].column(0)[0].as_py() != buckets[-1]):
                yield compared(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
                waiting = []
            waiting.append(batch.slice(whole))
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    ordered = runs.repartitionByRange("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(compare, "key long, other_key long, start long, end long")


def _cut_out(text: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int]:
    """What is left of a text without the given stretches, and how many separate ones these were."""
    kept, done, spans = [], 0, 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > done or not spans:
            kept.append(text[done:start])
            spans += 1
        done = max(done, end)
    return b"".join([*kept, text[done:]]), spans


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, chunk: int = 4096
) -> DataFrame:
    """Cut every byte that lies in a passage of ``length`` bytes which occurs more than once.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate removed stretches) and ``kept``, the remaining bytes,
    which may split a character. NULL texts count as empty, texts shorter than
    ``length`` stay as they are, and all copies of a repeated text are removed.
    """
    if length < _LEADING:
        raise ValueError(f"length must be at least {_LEADING}")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    # Two hashes of the text tell different texts apart; copies share their rows below.
    texts = docs.select(
        F.col(id_column).alias("doc"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit(1), text).alias("other_key"),
        text.alias("text"),
    )
    id_hash = F.xxhash64("doc")
    of_run = ["key", "other_key", "first", "last", "anchor", "leading", "whole"]
    runs = (
        _runs(texts.select(id_hash.alias("id"), "key", "other_key", "text"), length)
        .groupBy(*of_run)
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
    )
    # Most runs begin like no other, and go. Both sides use all columns of ``runs``, so it is computed and moved once.
    shared = runs.groupBy("leading").agg(F.sum("n").alias("n"), F.min("id").alias("id")).filter("n > 1 and id is not null")
    runs = stored(runs.join(shared.select("leading"), "leading", "left_semi"))
    different = stored(
        runs.groupBy("leading", "whole").agg(
            F.sum("n").alias("n"), F.min(F.struct("key", "other_key", "first", "last", "anchor", "id")).alias("one")
        )
    )
    equal = runs.join(different.filter("n > 1").select("leading", "whole"), ["leading", "whole"]).select(
        "key", "other_key", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )

    sharing = different.groupBy("leading").agg(F.count("*").alias("runs")).filter("runs > 1")
    chunks = F.ceil(F.col("runs") / chunk)
    unsure = (
        different.join(sharing, "leading")
        .withColumns({"own": F.pmod("whole", chunks), "with": F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))})
        .select(
            "one.*", "whole",
            F.xxhash64("leading", F.least("own", "with"), F.greatest("own", "with")).alias("bucket"),
        )
    )
    # Of equal texts only one is compared. That is no join key, so this join and the last share one exchange of the texts.
    one_copy = F.col("id").bitwiseXOR(id_hash) == 0
    cut = texts.join(unsure, ["key", "other_key"]).filter(one_copy).select(
        "bucket", "whole", "key", "other_key", "first",
        (F.col("anchor") - F.col("first")).alias("before"),
        F.substring("text", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + length).cast("int")).alias("run"),
    )
    stretches = (
        equal.unionByName(_compare_runs(cut, length))
        .groupBy("key", "other_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    )

    @F.pandas_udf("kept binary, n_spans long")
    def cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [
            (t, 0) if a is None else _cut_out(t, list(a), list(b)) for t, a, b in zip(texts, starts, ends, strict=True)
        ]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return (
        texts.join(stretches, ["key", "other_key"], "left")
        .withColumn("cut", cut_out("text", F.col("stretches.start"), F.col("stretches.end")))
        .select(
            F.col("doc").alias(id_column),
            F.octet_length("text").cast("long").alias("n_bytes"),
            (F.octet_length("text") - F.octet_length("cut.kept")).cast("long").alias("n_removed"),
            "cut.n_spans",
            "cut.kept",
        )
    )
