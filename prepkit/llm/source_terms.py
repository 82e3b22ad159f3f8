"""Which words tell the sources of a corpus apart, and how far the sources differ.

Words are counted without a dictionary: every task puts a pointer at each word
start in the text buffer and sorts the pointers by multikey quicksort, with eight
bytes as one character. Pointers that are equal in one character are sorted by
the next. Equal words then lie side by side, ordered by group and document, so a
run gives the word's count and number of documents in each group. Spark adds up
these runs.

Shares of words are smoothed by one occurrence and kept in billionths, and all
arithmetic is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.sources.catalog import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts are sorted in slices of about so many bytes; a longer text is a slice by itself.
_SLICE = 8_000_000
_CHARACTER = 8
# Pairs of counts that are worked out at once.
_PAIRS = 2_000_000

_IN_WORD = np.zeros(256, bool)
_IN_WORD[128:] = _IN_WORD[ord("A"):ord("Z") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += ord("a") - ord("A")


def sorted_words(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words at ``start``, and which of them, in this order, differ from the one before.

    ``text`` holds bytes other than 0, and at least eight more after the last
    word. Equal words keep their order.
    """
    characters = np.ndarray(len(text) - _CHARACTER + 1, ">u8", text, strides=(1,))

    def character(words: np.ndarray, depth: int) -> np.ndarray:
        """The eight bytes from ``depth`` on, with zeros for what is beyond the word's end."""
        left = np.clip(length[words] - depth, 0, _CHARACTER)
        missing = ((_CHARACTER - left) % _CHARACTER * 8).astype(np.uint64)
        key = characters[start[words] + np.minimum(depth, length[words])].astype(np.uint64)
        return np.where(left > 0, (key >> missing) << missing, np.uint64(0))

    order = np.arange(len(start))
    fresh = np.zeros(len(start), bool)
    fresh[:1] = True
    # Places in the order whose words are not told apart yet, and the run that each is in.
    places, run, depth = order.copy(), np.zeros(len(start), np.int64), 0
    while len(places):
        key = character(order[places], depth)
        by = np.argsort(key, kind="stable") if depth == 0 else np.lexsort((key, run))
        order[places] = order[places[by]]
        key = key[by]
        fresh[places[1:]] |= (key[1:] != key[:-1]) & (run[1:] == run[:-1])
        depth += _CHARACTER
        # Only runs of several words of which one goes on need the next character compared.
        runs = np.cumsum(fresh[places])
        size, going = np.bincount(runs), np.bincount(runs, length[order[places]] > depth)
        unsure = (size > 1) & (going > 0)
        places, run = places[unsure[runs]], runs[unsure[runs]]
    return order, fresh


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        ends = np.cumsum(np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset:][:len(batch) + 1]))
        done = 0
        while done < len(batch):
            before = ends[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
            yield pa.Table.from_batches([batch.slice(done, upto - done)])
            done = upto


def _word_counts(table: pa.Table) -> pa.RecordBatch:
    """(group columns, term, count, documents) of a slice whose last column is the text."""
    groups = table.column_names[:-1]
    table = table.sort_by([(name, "ascending") for name in groups]).combine_chunks()
    column = table["text"].chunk(0)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    buffer = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    text = _LOWER[np.append(buffer, np.full(2 * _CHARACTER, ord(" "), np.uint8))]
    inside = _IN_WORD[text]
    edges = inside.copy()
    edges[1:] ^= inside[:-1]
    edges[(offsets - offsets[0])[:-1]] = inside[(offsets - offsets[0])[:-1]]
    # A word that ends a text is followed by the next text's first word at once.
    starts = np.flatnonzero(edges & inside)
    ends = np.flatnonzero(np.append(inside[:-1] & (~inside[1:] | (edges & inside)[1:]), False)) + 1
    document = np.searchsorted(offsets - offsets[0], starts, "right") - 1
    keys = [table[name].chunk(0) for name in groups]
    group = np.zeros(len(column), np.int64)
    for key in keys:
        codes = key.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        group[1:] |= codes[1:] != codes[:-1]
    group = np.cumsum(group)

    order, fresh = sorted_words(text, starts, ends - starts)
    of = document[order]
    new_document = fresh.copy()
    new_document[1:] |= of[1:] != of[:-1]
    fresh[1:] |= group[of[1:]] != group[of[:-1]]
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(order)))
    documents = np.add.reduceat(new_document, first, dtype=np.int64) if len(first) else first
    # The words' letters, gathered one after the other.
    begin, length = starts[order[first]], (ends - starts)[order[first]]
    bounds = np.append(0, np.cumsum(length))
    letters = text[np.repeat(begin - bounds[:-1], length) + np.arange(bounds[-1])]
    terms = pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]
    ).cast(pa.string())
    rows = pa.array(of[first])
    return pa.RecordBatch.from_arrays(
        [*(key.take(rows) for key in keys), terms, pa.array(count), pa.array(documents)],
        [*groups, "term", "count", "documents"],
    )


def term_counts(docs: DataFrame, groups: list[str], text_column: str = "text") -> DataFrame:
    """(groups, ``term``, ``count``, ``documents``): how often and in how many rows each group uses a term.

    Terms are stretches of letters: A to Z, taken as lower case, and everything
    beyond ASCII. NULL groups and texts count as empty text.
    """
    named = {f"group_{i}": F.coalesce(F.col(g).cast("string"), F.lit("")) for i, g in enumerate(groups)}
    rows = docs.select(
        *[c.alias(name) for name, c in named.items()], F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).filter("text <> ''")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            yield _word_counts(some)

    schema = ", ".join([*(f"{name} string" for name in named), "term string, count long, documents long"])
    return (
        rows.mapInArrow(count, schema)
        .groupBy(*named, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(*[F.col(name).alias(g) for name, g in zip(named, groups, strict=True)], "term", "count", "documents")
    )


def _share(count: np.ndarray | Column, total: np.ndarray | Column, divide: Callable) -> np.ndarray | Column:
    """1 + floor(billion * (count + 1) / total), in three steps so that large counts don't overflow."""
    left, share = count + 1, 0
    for _ in range(3):
        left = left * 1000
        share = share * 1000 + divide(left, total)
        left = left % total
    return share + 1


def _column_share(count: Column, total: Column) -> Column:
    return _share(count, total, lambda a, b: F.call_function("div", a, b))


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _summed_distances(source: np.ndarray, count: np.ndarray, degree: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The distances of all pairs of sources, summed over some terms.

    ``source`` and ``count`` hold the occurrences term by term; ``degree`` tells
    how many sources each term has. Most terms have few. So distances are first
    added up as if no term were in both sources, which only takes the number of
    terms for each count. Terms that both have are corrected after that.
    """

    def share(source: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        return _share(count, totals[source], np.floor_divide)

    every = np.arange(len(totals))
    absent = share(every, 0)
    neither = _distance(absent[:, None], absent)
    sums = len(degree) * neither
    (some, of_count), times = np.unique(np.stack([source, count]), axis=1, return_counts=True)
    step = max(1, _PAIRS // len(totals))
    for at in range(0, len(some), step):
        s, n = some[at:at + step], times[at:at + step, None]
        p = share(s, of_count[at:at + step])[:, None]
        np.add.at(sums, s, n * (_distance(p, absent) - neither[s]))
        np.add.at(sums.T, s, n * (_distance(absent, p) - neither.T[s]))

    last = np.cumsum(degree)
    blocks = np.flatnonzero(np.diff(np.cumsum(degree * degree) // _PAIRS, prepend=-1))
    for a, b in zip(blocks, np.append(blocks[1:], len(degree))):
        # Every two rows of a term, in both orders.
        rows = np.arange(last[a] - degree[a], last[b - 1])
        width = np.repeat(degree[a:b], degree[a:b])
        one = np.repeat(rows, width)
        other = np.repeat(np.repeat(last[a:b] - degree[a:b], degree[a:b]), width)
        other += np.arange(len(other)) - np.repeat(np.cumsum(width) - width, width)
        s, t = source[one], source[other]
        p, q = share(s, count[one]), share(t, count[other])
        both = _distance(p, q) - _distance(p, absent[t]) - _distance(absent[s], q) + neither[s, t]
        np.add.at(sums, (s, t), both)
    return sums


def _source_distances(terms: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """(lang, source, item, value) from one row per language and term; ``totals`` by language and source."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in totals.items()}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))["by_source"]
                rows, sizes = own.flatten(), totals[lang]
                place = pc.index_in(rows.field("source"), pa.array(sizes, pa.string())).to_numpy()
                degree = pc.list_value_length(own).to_numpy().astype(np.int64)
                count = rows.field("count").to_numpy()
                sums[lang] += _summed_distances(place, count, degree, np.array(list(sizes.values())))
        for lang, values in sums.items():
            names = np.array(list(totals[lang]), object)
            columns = [np.full(values.size, lang, object), np.repeat(names, len(names)), np.tile(names, len(names))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.string()) for x in columns), pa.array(values.ravel())],
                ["lang", "source", "item", "value"],
            )

    parts = terms.select("lang", "by_source").mapInArrow(add_up, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    min_documents: int = 3,
    top: int = 200,
) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has a row for
    each other source of the language, the value being the summed distance of
    the term shares. Part ``term`` has the up to ``top`` terms that the source
    uses more than its language does, with their distances. The distance of
    shares p and q, in billionths, is floor((p - q)^2 / q). Ranks begin at 1 with
    the largest value; equal values are ordered by item.

    Only terms in at least ``min_documents`` rows of a language count. NULL
    languages, sources and texts are taken as empty text; a source without terms
    takes part with all counts 0. The number of sources is what must fit into
    memory, as the result holds every pair of them.
    """
    spark = docs.sparkSession
    scratch_dir(spark)
    named = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.col(text_column).alias("text"),
    )
    terms = (
        term_counts(named, ["lang", "source"])
        .groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("count").alias("lang_count"),
            F.collect_list(F.struct("source", "count")).alias("by_source"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
        .checkpoint()
    )
    uses = terms.select("lang", "term", "lang_count", F.inline("by_source"))
    found = uses.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    groups = named.groupBy("lang", "source").count().drop("count").join(found, ["lang", "source"], "left")
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for lang, source, count in groups.sort("lang", "source").collect():
        totals.setdefault(lang, {})[source] = (count or 0) + kept.get(lang, 0)

    rows = [(lang, source, total) for lang, own in totals.items() for source, total in own.items()]
    sizes = spark.createDataFrame(rows, "lang string, source string, total long")
    other = sizes.select("lang", F.col("source").alias("item"))
    pairs = sizes.join(other, "lang").filter("source <> item").select("lang", "source", "item")
    summed = _source_distances(terms, {lang: own for lang, own in totals.items() if lang in kept})
    pairs = pairs.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    of_lang = spark.createDataFrame(
        [(lang, sum(own.values()) - (len(own) - 1) * kept.get(lang, 0)) for lang, own in totals.items()],
        "lang string, lang_total long",
    )
    p = _column_share(F.col("count"), F.col("total"))
    q = _column_share(F.col("lang_count"), F.col("lang_total"))
    # Both have a row per source at most, while the result has one per pair of sources.
    shares = uses.join(F.broadcast(sizes), ["lang", "source"]).join(F.broadcast(of_lang), "lang").select(
        "lang", "source", "term", p.alias("p"), q.alias("q")
    )
    marking = shares.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div q").alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(marking.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
