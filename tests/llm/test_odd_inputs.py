"""Inputs that could end a job: deeply nested pages and very long white space; sources without a weight."""

import base64

import pytest
import tiktoken
from pyspark.sql import functions as F

from prepkit.llm import html_text, mixing, token_counts


def test_deeply_nested_pages():
    page = "<html><body><nav>Menu</nav>" + "<div>" * 5000 + "<p>{}</p>"  # end tags are left out
    assert html_text.main_text(page.format("One text."), page.format("Another text.")) == "One text."


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A small vocabulary made for the tests: all bytes and some runs of spaces."""
    tokens = [bytes([i]) for i in range(256)] + [b" " * 2**i for i in range(1, 6)]
    path = tmp_path_factory.mktemp("ranks") / "made.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    return path, {t: i for i, t in enumerate(tokens)}


def test_token_counts_with_long_white_space(spark, ranks):
    path, known = ranks
    encoding = tiktoken.Encoding("made", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    texts = [
        f"{before}{' ' * n}{after}" for n in (999, 1000, 1001, 2500) for before in ("", "ab", ".\n\n") for after in ("", "cd", "\x1c", "7", "\n")
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", token_counts.token_count(F.col("text"), str(path)).alias("n")).collect()
    assert {r["text"]: r["n"] for r in found} == {t: len(encoding.encode_ordinary(t)) for t in texts}
    endless = spark.createDataFrame([("a" + " " * 1_000_000 + "b",)], "text string")
    assert endless.select(token_counts.token_count(F.col("text"), str(path))).first()[0] == 2 + 999_999 // 32 + 5 + 1


def test_sources_without_weight_get_nothing(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 10, None), ("c", 5, 0)], "source string, source_size long, weight int")
    assert {r["source"]: r["target"] for r in mixing.target_sizes(sources, 2).collect()} == {"a": 20.0, "b": 0.0, "c": 0.0}
