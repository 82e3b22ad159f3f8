"""Benchmark items inside training documents.

A short item is hidden in a long document when at least ``containment`` of the
item's word shingles occur there. Comparing whole MinHash signatures would miss
it, as the document's other shingles outnumber the item's. So items are
partitioned by size, and each keeps a sketch of its smallest shingle hashes:
one more than an item of that size class may lack. Whatever the missing
shingles are, a document that contains the item then has a hash of the sketch,
so the search over all documents loses nothing. Documents found this way are
compared with the item exactly, on all shingles.

Only hashes up to the largest one in any sketch leave a document, and they meet
the sketches in one join that Spark broadcasts or shuffles by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of anything but letters, marks and digits separate words.
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), "")


def _runs(found: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(found) - words),
        lambda i: F.xxhash64(*[F.get(found, i + j) for j in range(words)]),
    )
    return F.when(F.size(found) >= words, runs).otherwise(F.array().cast("array<bigint>"))


def _with_shingles(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add the hashes of the text's runs of so many words, each once."""
    # As a lambda's variable the words are split once, not for every run.
    hashes = F.transform(
        F.array(_words(F.col("text"))), lambda found: F.array_distinct(F.concat(*[_runs(found, n) for n in lengths]))
    )
    return df.withColumn("shingles", F.get(hashes, 0))


def _wanted(items: DataFrame, words: int) -> DataFrame:
    """(item, length, shingles) of each item with words; one shorter than a shingle is a single run of its length."""
    split = items.withColumn("found", _words(F.col("text"))).filter(F.size("found") > 0)
    length = F.least(F.size("found"), F.lit(words))
    # The hash of an array is that of its elements one after another.
    runs = F.when(length < words, F.array(F.xxhash64("found"))).otherwise(_runs(F.col("found"), words))
    return split.select("item", length.alias("length"), F.array_distinct(runs).alias("shingles")).distinct()


def _allowed_misses(size: Column, containment: float) -> Column:
    return size - F.ceil(size * F.lit(containment) - 1e-9)


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    """(item, hash) of each item's smallest hashes, as many as its size class needs."""
    largest_of_class = F.pow(2.0, F.ceil(F.log2(F.size("shingles")))).cast("long")
    kept = _allowed_misses(largest_of_class, containment) + 1
    return items.select(
        "item", F.explode(F.slice(F.array_sort("shingles"), 1, kept.cast("int"))).alias("hash")
    )


def items_in_documents(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """(text_key, item, found, size) for each different text that contains an item.

    ``text_key`` is ``xxhash64`` of the document text; ``found`` of the item's
    ``size`` different shingles occur in the document. An item shorter than a
    shingle is found wherever its words stand together in this order.
    Items and documents without words are never found.
    """
    named = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    wanted = _wanted(named, shingle_words)
    # Documents are cut into shingles and, where there are shorter items, into runs of their lengths.
    lengths = [r["length"] for r in wanted.select("length").distinct().collect()] or [shingle_words]
    wanted = wanted.drop("length")
    sketches = _sketches(wanted, containment)
    highest = sketches.agg(F.max("hash")).first()[0]
    texts = docs.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    hashes = _with_shingles(texts, lengths).select(
        "text_key", F.explode(F.filter("shingles", lambda h: h <= F.lit(highest))).alias("hash")
    )
    candidates = hashes.join(sketches, "hash").select("text_key", "item").distinct()
    candidates = candidates.join(wanted, "item").withColumnRenamed("shingles", "item_shingles")
    compared = _with_shingles(texts.join(candidates, "text_key"), lengths).select(
        "text_key",
        "item",
        F.size(F.array_intersect("item_shingles", "shingles")).alias("found"),
        F.size("item_shingles").alias("size"),
    )
    return compared.filter(
        F.col("size") - F.col("found") <= _allowed_misses(F.col("size"), containment)
    ).distinct()


def contaminated_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Returns the document's id, ``item_id``, ``shingles_found``,
    ``item_shingles`` and their ratio ``containment``. Repeated documents each
    have their rows, NULL texts have none, and NULL ids stay NULL.
    """
    found = items_in_documents(docs, items, **options)
    keys = docs.select(F.col(id_column), F.xxhash64(options.get("text_column", "text")).alias("text_key"))
    return keys.join(found, "text_key").select(
        id_column,
        F.col("item").alias("item_id"),
        F.col("found").alias("shingles_found"),
        F.col("size").alias("item_shingles"),
        (F.col("found") / F.col("size")).alias("containment"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = items_in_documents(docs, items, text_column=text_column, **options)
    found = found.select(F.col("text_key").alias("_found_text")).distinct()
    return docs.join(found, F.xxhash64(docs[text_column]) == found["_found_text"], "left_anti")
