"""Document fingerprints that tell how two versions of a text differ.

A text is the set of its paragraphs' digests, and its fingerprint an invertible
Bloom lookup table of that set: each digest is folded into three cells, one in
each part of the table, that keep a count, the digests' exclusive or and that of
their checksums. Subtracting the cells of another version cancels all shared
paragraphs. A cell with a single digest left reveals it; taking it out of its
other cells reveals more, until the table is empty and every difference is known.

A fingerprint resolves changes to about half of its text. If two texts differ by
more, larger tables are compared, and larger ones again for the few pairs whose
digests share all their cells. Subtracting fingerprints gives the same cells as
adding one text's digests and subtracting the other's, which is what is done here.

Cells are plain rows, which Spark adds up and peels by compiled aggregates. The
parts take turns at being peeled: in one part, no digest shows up twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.rows import stored

# A paragraph here has 80 characters and ends with the next sentence, line, or word whose last letter is one of a few.
# As that depends on the text alone, an edit leaves the parts away from it as they are. Text without any such place
# is cut after 250 characters.
_PARAGRAPH = r"(?s).{80,250}?(?:[.!?\n。！？]|(?<=[a-e])\s)|.{1,250}"
_PARTS = 3
# Times that each part is peeled before a table counts as too small.
_TURNS = 2
# A cell's slot tells its table and part: 0 to 2 for the difference of the fingerprints, 4 to 6 for a larger table.
# Slots 3 and 7 hold the digests that were recovered from them, each in a cell of its own.
_RECOVERED = 3
_LARGER = 4


def paragraph_digests(text: Column) -> Column:
    """Digests of a text's different paragraphs; none for a NULL or empty text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(F.trim(piece))))


def _cells_for(digests: Column) -> Column:
    """Cells in each part, a power of two, of a table that resolves so many digests."""
    return F.pow(2.0, F.greatest(F.lit(3), F.ceil(F.log2(digests / 2 + 1)))).cast("long")


def _place(digest: Column, slot: Column, cells: Column, seed: int) -> Column:
    """The cell of a digest in a slot; larger tables use other places, which change with ``seed``."""
    return F.xxhash64(digest, slot + F.when(slot >= _LARGER, 8 * seed).otherwise(0)).bitwiseAND(cells - 1)


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit(-1), digest).bitwiseAND(F.lit(0xFFFFFFFF))


def _added_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per cell that isn't empty."""
    sums = rows.groupBy(*keys, "cells", "slot", "cell").agg(
        F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")
    )
    return sums.filter("count <> 0 or digest <> 0")


def fingerprints(texts: DataFrame, keys: list[str], digests: str = "digests") -> DataFrame:
    """(keys, ``fingerprint``) of each row's set of digests; equal sets have equal ones.

    After the number of cells in a part, it lists the cells that aren't empty as
    ``part.cell.count.digest.checksum``, all in hexadecimal digits. Rows with an
    empty set have none. ``keys`` must tell rows apart.
    """
    digest, slot = F.col("digest"), F.col("slot")
    each = texts.select(*keys, _cells_for(F.size(digests) / 2).alias("cells"), F.explode(digests).alias("digest"))
    rows = each.select("*", F.explode(F.lit([*range(_PARTS)])).alias("slot")).select(
        *keys, "cells", "slot", _place(digest, slot, F.col("cells"), 0).alias("cell"),
        F.lit(1).alias("count"), "digest", _check(digest).alias("check"),
    )
    cell = F.lower(F.concat_ws(".", *[F.hex(c) for c in ("slot", "cell", "count", "digest", "check")]))
    listed = F.array_join(F.sort_array(F.collect_list(cell)), " ")
    return _added_up(rows, keys).groupBy(*keys).agg(
        F.concat_ws(" ", F.lower(F.hex(F.max("cells"))), listed).alias("fingerprint")
    )


def _tables(pairs: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Cells of both tables of each pair, in which the second text's digests are subtracted."""
    signed = F.concat(
        F.transform("a", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("count"))),
        F.transform("b", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("count"))),
    )
    # Fingerprints of different sizes are compared at the smaller one: the larger folds into it.
    small, large = _cells_for(F.least(F.size("a"), F.size("b")) / 2), _cells_for(F.size("a") + F.size("b"))
    each = pairs.select(*keys, small.alias("small"), (2 * large * 2**seed).alias("large"), F.inline(signed))
    slots = [t + part for t in (0, _LARGER) for part in range(_PARTS)]
    rows = each.select("*", F.explode(F.lit(slots)).alias("slot")).withColumn(
        "cells", F.when(F.col("slot") >= _LARGER, F.col("large")).otherwise(F.col("small"))
    )
    place = _place(F.col("digest"), F.col("slot"), F.col("cells"), seed)
    return _added_up(
        rows.select(*keys, "cells", "slot", place.alias("cell"), "count", "digest", _check(F.col("digest")).alias("check")), keys
    )


def _peeled(cells: DataFrame, keys: list[str], part: int, seed: int) -> DataFrame:
    """Take the digests that are alone in a cell of one part out of the other parts, and keep them as recovered."""
    slot, count, digest = F.col("slot"), F.col("count"), F.col("digest")
    single = (slot % _LARGER == part) & (F.abs(count) == 1) & (F.col("check") == _check(digest))
    # Where such a digest goes: to the recovered ones, and out of both other parts.
    goes_to = [_RECOVERED, *(other for other in range(_PARTS) if other != part)]
    rows = cells.select("*", F.explode(F.when(single, F.lit(goes_to)).otherwise(F.lit([-1]))).alias("to"))
    to = F.col("to")
    new = F.when(to < 0, slot).otherwise(slot - slot % _LARGER + to)
    rows = rows.withColumn("new", new)
    cell = F.when(to < 0, F.col("cell")).when(to == _RECOVERED, digest).otherwise(
        _place(digest, F.col("new"), F.col("cells"), seed)
    )
    taken = F.when((to < 0) | (to == _RECOVERED), count).otherwise(-count)
    return _added_up(
        rows.select(*keys, "cells", F.col("new").alias("slot"), cell.alias("cell"), taken.alias("count"), "digest", "check"), keys
    )


def _compared(pairs: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """(keys, only_a, only_b), both NULL if neither table could be emptied."""
    cells = _tables(pairs, keys, seed)
    for turn in range(_TURNS * _PARTS):
        cells = _peeled(cells, keys, turn % _PARTS, seed)
    slot = F.col("slot")

    def left(table: int) -> Column:
        return F.count_if((slot >= table) & (slot < table + _RECOVERED))

    def digests(table: int, sign: int) -> Column:
        return F.collect_list(F.when((slot == table + _RECOVERED) & (F.col("count") == sign), F.col("digest")))

    return cells.groupBy(*keys).agg(*[
        F.when(left(0) == 0, digests(0, sign)).when(left(_LARGER) == 0, digests(_LARGER, sign)).alias(name)
        for name, sign in (("only_a", 1), ("only_b", -1))
    ])


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, ``only_a``, ``only_b``): the digests that just one of the sets ``a`` and ``b`` has.

    They are recovered from the sets' subtracted sketches, with larger ones as
    long as some pair fails. Equal sets have no row. ``keys`` must tell pairs
    apart; keep ``pairs`` dealt by the first of them to save shuffles.
    """
    done, seed = None, 0
    while True:
        found = stored(_compared(pairs, keys, seed))
        solved = found.filter("only_a is not null")
        done = solved if done is None else done.unionByName(solved)
        failed = found.filter("only_a is null")
        if failed.isEmpty():
            return done
        # Joined by the first key alone, pairs that are dealt by it stay where they are.
        again = failed.groupBy(keys[0]).agg(F.collect_list(F.struct(*keys)).alias("_again"))
        pairs = pairs.join(again, keys[0]).filter(F.array_contains("_again", F.struct(*keys))).drop("_again")
        seed += 1


def likeness(size_a: Column, size_b: Column, differing: Column) -> Column:
    """Share (0 to 1) of two sets that they have in common; two empty sets are alike."""
    both = size_a + size_b
    return F.when(both == 0, 1.0).otherwise(1 - F.coalesce(differing, F.lit(0)) / both)
