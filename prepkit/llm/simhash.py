"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles, so similar texts differ in few bits. Two fingerprints with
at most ``distance`` differing bits agree entirely in some ``blocks - distance``
of their ``blocks`` blocks (pigeonhole), so every close pair meets in a bucket
keyed by one choice of blocks. Inside the buckets the distance is measured.

Work is done on different fingerprints only, so exact copies cost nothing. A
bucket with many fingerprints is cut into chunks, and each pair of chunks is a
group of its own with a bounded number of rows. A group returns just enough
links to connect what is close in it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.sources.catalog import scratch_dir

HASH_SEED = 42
# Hashes whose bits are counted at once; bounds the memory for very long texts.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1:] or ends[-1:], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i:i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a string column as a long (NULL text: 0)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Bit masks of all choices of ``blocks - distance`` blocks, as signed integers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = [sum(some) for some in combinations(masks, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _spanning_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within each run of equal ``group``."""
    parent = np.arange(len(prints))

    def roots(nodes: np.ndarray) -> np.ndarray:
        found = parent[nodes]
        while not np.array_equal(up := parent[found], found):
            found = up
        return found

    ends: list[tuple[np.ndarray, np.ndarray]] = []
    first = np.arange(len(prints))
    step = 0
    while True:
        step += 1
        first = first[first + step < len(prints)]
        first = first[group[first] == group[first + step]]
        if not len(first):
            break
        differing = (prints[first] ^ prints[first + step]).view(np.uint64)
        a = first[np.bitwise_count(differing) <= distance]
        b = a + step
        while len(a):
            ra, rb = roots(a), roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            high, once = np.unique(np.maximum(ra, rb), return_index=True)
            parent[high] = np.minimum(ra, rb)[once]
            ends.append((a[once], b[once]))
    if not ends:
        return prints[:0], prints[:0]
    return prints[np.concatenate([x for x, _ in ends])], prints[np.concatenate([y for _, y in ends])]


def close_links(prints: DataFrame, column: str, distance: int, blocks: int, chunk: int) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``distance`` bits."""
    masks = F.array(*[F.lit(m) for m in block_masks(blocks, distance)])
    keyed = prints.select(
        F.col(column).alias("print"), F.posexplode(masks).alias("choice", "mask")
    ).select("print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("block"))
    sizes = keyed.groupBy("choice", "block").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk)
    own = F.pmod(F.xxhash64("print"), chunks)
    grouped = (
        keyed.join(sizes, ["choice", "block"])
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))})
        .select(
            F.xxhash64("choice", "block", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            "print",
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = prints_left = np.empty(0, np.int64)

        def linked(of: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _spanning_links(of, values, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
            prints_left = np.concatenate([prints_left, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield linked(bucket[:whole], prints_left[:whole])
                bucket, prints_left = bucket[whole:], prints_left[whole:]
        yield linked(bucket, prints_left)

    return (
        grouped.repartition("bucket")
        .sortWithinPartitions("bucket", "print")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def _grouped(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, distance: int, blocks: int, chunk: int
) -> DataFrame:
    """(id, text_key, print, root, component_id) of every row; ``root`` names its group."""
    scratch_dir(docs.sparkSession)
    marked = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_key"),
        fingerprint_column(F.col(text_column), shingle_words).alias("print"),
    ).checkpoint()
    prints = marked.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(close_links(prints, "print", distance, blocks, chunk), "a", "b")
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    blocks: int = 6,
    chunk: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links, the row
    itself included. Empty and NULL texts have fingerprint zero and are linked
    like others. A NULL id is passed over for ``component_id`` unless its
    component has no other. Other columns are ignored, repeated rows stay, and
    an empty table gives an empty result.
    """
    return _grouped(docs, id_column, text_column, shingle_words, distance, blocks, chunk).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    blocks: int = 6,
    chunk: int = 4096,
) -> DataFrame:
    """The documents without near-duplicates: the smallest id of each group stays.

    All columns are kept. Of rows that repeat both that id and its text, one stays.
    """
    groups = _grouped(docs, id_column, text_column, shingle_words, distance, blocks, chunk)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key"))
    kept = groups.groupBy("root").agg(first.alias("first")).select(
        F.col("first.id").alias("_kept_id"), F.col("first.text_key").alias("_kept_text")
    )
    keyed = docs.withColumn("_text_key", F.xxhash64(text_column))
    same = keyed[id_column].eqNullSafe(kept["_kept_id"]) & (keyed["_text_key"] == kept["_kept_text"])
    return (
        keyed.join(kept, same, "left_semi")
        .dropDuplicates([id_column, "_text_key"])
        .drop("_text_key")
    )
