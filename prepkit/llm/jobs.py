"""The corpus operators applied to the tables of a corpus.

Every job is a function of a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import (
    decontamination,
    html_text,
    language,
    mixing,
    periodic_runs,
    quality,
    sharding,
    simhash,
    source_terms,
    suffixes,
    token_counts,
    toxicity,
)
from prepkit.operators.ordering import sequence_number
from prepkit.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
SHARDS = 8


def _remainder(id_column: str, divisor: int) -> Column:
    """Splits ids evenly and alike on every run, to hold some out of training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(divisor))


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights in turn for the sources in code point order, NULL last."""
    named = docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    placed = sequence_number(named, ["unnamed", "source"], name="place")
    choice = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))
    return placed.select("source", choice.alias("weight"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", _words("text").alias("size"), F.xxhash64("doc_id", "text").alias("order")
    )
    mixed = mixing.mix(docs, repeating_weights(docs), F.col("size"), order=F.col("order"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as the weighted mix takes them: some left out, some repeated."""
    order = F.xxhash64("doc_id", "text")
    return mixing.repeated(mixing.mix(docs, repeating_weights(docs), _words("text"), order=order))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in random order, in shards whose row counts differ by at most one."""
    docs = read_table(spark, base, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_rows(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    cut = suffixes.remove_repeated_passages(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of all documents by their length in tokens, with sums for every context limit."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, base, "documents")
    return token_counts.length_histogram(docs, token_counts.token_count(F.col("text"), ranks))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned without a fifth of them."""
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    docs = read_table(spark, base, "documents")
    model = language.fit_language(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _toxicity_held_out() -> Column:
    return F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))


def _learned_toxicity(spark: SparkSession, base: str) -> toxicity.ToxicityModel:
    """Learned without a quarter of the labels, which are held out for tests."""
    labels = read_table(spark, base, "labels").filter(~_toxicity_held_out())
    return toxicity.fit_toxicity(read_table(spark, base, "documents"), labels)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", _toxicity_held_out().alias("held_out"), "text")
    scored = toxicity.score_toxicity(docs, _learned_toxicity(spark, base))
    return scored.select("doc_id", "held_out", "score", "predicted")


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents whose toxicity is below the threshold."""
    # The verdict is a column of its own, as the documents may have a score from elsewhere.
    texts = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(texts, _learned_toxicity(spark, base)).filter("predicted = 0").select("row.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return decontamination.contaminated_documents(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the longest one, and digests of all and of the text without them."""
    lines = F.array_join(
        F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""
    )
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("period"))))
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.before"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned without a third of the labels."""
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    docs = read_table(spark, base, "documents").select("doc_id", held_out.alias("held_out"), "text")
    rows = quality.with_statistics(docs)
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = quality.fit_quality(rows.filter("not held_out").join(labels, "doc_id"))
    return quality.score_quality(rows, model)


def source_terms_report(spark: SparkSession, base: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_terms.source_divergence(read_table(spark, base, "documents"))
