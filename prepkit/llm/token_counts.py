"""Exact token totals for every context limit from one histogram.

Documents are counted by their encoded length. Sums from the longest length
down then answer any question about totals: how many documents and tokens there
are, any quantile of the length, and how many tokens are left if documents are
cut at a context limit. The histogram has a row per different length, however
many documents there are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.operators.ordering import sequence_number
from prepkit.sources.catalog import scratch_dir

# Splits a text into letters, digits, other signs and white space before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern takes white space as one piece, but for its last character if a word follows. The tokenizer
# can't split off very long pieces, so they are taken out here. Python's \s has four signs more than the pattern's.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def _pieces(text: str) -> Iterator[tuple[bool, str]]:
    """(whether it is one piece, part) for the parts of a text, cut at very long white space."""
    done = 0
    for space in _LONG_SPACE.finditer(text):
        yield False, text[done:space.start()]
        done = space.end() - (space.end() < len(text))
        yield True, text[space.start():done]
    yield False, text[done:]


def token_count(text: Column, rank_file: str) -> Column:
    """Number of tokens of a string column by the byte-pair ranks in ``rank_file``.

    The file is read here and sent to the tasks; its size is that of a
    vocabulary. NULL and empty texts have no tokens.
    """
    with open(rank_file, "rb") as file:
        lines = file.read()
    made: list[tuple[tiktoken.Encoding, tiktoken.Encoding]] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not made:
            pairs = (line.split() for line in lines.splitlines() if line.strip())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            made.append(tuple(
                tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                for pattern in (SPLIT_PATTERN, r"(?s).+")
            ))
        by_piece = made[0]
        return pd.Series(
            [sum(len(by_piece[whole].encode_ordinary(x)) for whole, x in _pieces(t)) if t else 0 for t in texts], dtype="int64"
        )

    return count(text)


def length_histogram(docs: DataFrame, tokens: Column) -> DataFrame:
    """One row per document length in ``tokens``, with sums over this and longer documents.

    ``documents`` have exactly this length; ``documents_from`` and
    ``tokens_from`` count those at least as long. ``tokens_truncated`` is what
    remains of all documents if each is cut to this length. NULL counts as
    length 0, repeated documents count each, and an empty table gives no rows.
    """
    scratch_dir(docs.sparkSession)
    counts = (
        docs.select(F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
        .groupBy("tokens")
        .agg(F.count("*").alias("documents"))
        .withColumns({"longest_first": -F.col("tokens"), "sum": F.col("tokens") * F.col("documents")})
        .checkpoint()
    )
    total = counts.agg(F.coalesce(F.sum("sum"), F.lit(0))).first()[0]
    summed = sequence_number(counts, ["longest_first"], running_sums=["documents", "sum"])
    return summed.select(
        "tokens",
        "documents",
        F.col("documents_cum").alias("documents_from"),
        F.col("sum_cum").alias("tokens_from"),
        (total - F.col("sum_cum") + F.col("tokens") * F.col("documents_cum")).alias("tokens_truncated"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain if every document is cut to ``limit`` tokens."""
    total = histogram.agg(F.coalesce(F.max("tokens_from"), F.lit(0))).first()[0]
    reaching = histogram.filter(F.col("tokens") >= limit)
    longer, tokens = reaching.agg(F.max("documents_from"), F.max("tokens_from")).first()
    return total if longer is None else total - tokens + limit * longer


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed; None without documents."""
    total = histogram.agg(F.max("documents_from")).first()[0]
    if total is None:
        return None
    shorter_or_equal = total - F.col("documents_from") + F.col("documents")
    return histogram.filter(shorter_or_equal >= share * total).agg(F.min("tokens")).first()[0]
