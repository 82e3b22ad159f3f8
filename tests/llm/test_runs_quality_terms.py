"""Periodic runs, text quality and source terms against direct versions, on small rows made for the tests."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.llm import jobs, periodic_runs, quality, source_terms

SCHEMA = "doc_id long, text string, lang string, source string, score string, runs string, term string"


def runs_by_comparison(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Every run, found by comparing all words for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if length >= max(shortest, repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repeating(random: Random, letters: str, parts: int) -> list[str]:
    words = []
    for _ in range(parts):
        words += [random.choice(letters) for _ in range(random.randint(1, 6))] * random.randint(1, 8)
    return words


@pytest.fixture(scope="module")
def odd_documents(spark):
    """NULLs in every column, empty and long texts, repeated rows, and columns named like results."""
    random = Random(3)
    texts = [" ".join(repeating(random, "abc", random.randint(0, 5))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "é É Straße\u00a0x STRASSE", "x " * 70_000, "ab " * 7 + "ab\u3000ab", "-- 12 ..", texts[3]]
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[1], None, None, None, None, None)], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("seed", range(60))
def test_runs_are_those_of_a_comparison_of_all_words(seed):
    random = Random(seed)
    texts = [repeating(random, "ab" if seed % 2 else "abcde", random.randint(0, 6)) for _ in range(random.randint(1, 9))]
    codes = [np.array([ord(w) for w in words], np.int64) for words in texts]
    for repeats, shortest in ((4, 6), (2, 2), (3, 10)):
        found = periodic_runs.find_runs(codes, repeats, shortest)
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [
            runs_by_comparison(words, repeats, shortest) for words in texts
        ]


def test_common_extension_reaches_the_first_difference():
    random = Random(9)
    text = np.array([*map(ord, "ab" * 40 + "".join(random.choice("ab") for _ in range(200)) + "a" * 50), 1000])
    levels = periodic_runs.recompressed(text)
    x, y = np.array([(a, b) for a in range(0, 320, 3) for b in range(0, 320, 7) if a != b]).T
    for a, b, n in zip(x, y, periodic_runs.common_extension(levels, x, y)):
        assert (text[a:a + n] == text[b:b + n]).all() and text[a + n] != text[b + n]


def test_periodic_runs_of_odd_rows(odd_documents, no_documents):
    rows = periodic_runs.periodic_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = [(0, len(words), 1)] if len(words) == 70_000 else runs_by_comparison(words)
        assert [tuple(r) for r in row["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs.periodic_runs(no_documents).collect() == []


def test_report_of_runs_names_the_longest(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 10), (2, "a b c"), (3, None)], "doc_id long, text string")
    report = {row["doc_id"]: row for row in jobs.periodic_run_report(docs).collect()}
    assert tuple(report[1])[1:6] == (2, 0, 10, 2, 5000)
    assert report[2]["n_runs"] == 0 and report[2]["start"] is None
    assert report[3]["runs_sha256"] == report[2]["runs_sha256"] == report[3]["collapsed_sha256"]


def made_texts(count: int) -> list[tuple[int, str, int]]:
    """Sentences, and bad texts of two kinds: repeated words and symbols after every word."""
    random = Random(11)
    vocabulary = ["".join(random.choice("aeioulmnrst") for _ in range(random.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(count):
        words = [random.choice(vocabulary) for _ in range(random.randint(5, 200))]
        if i % 5 == 0:
            words = [w for w in words for _ in range(6)] if i % 2 else [w + random.choice(["%%%", "&&&"]) for w in words]
        rows.append((i, " ".join(words).capitalize() + ".", int(i % 5 > 0)))
    return rows


def test_quality_of_texts_that_were_held_out(spark):
    rows = quality.with_statistics(spark.createDataFrame(made_texts(1500), "doc_id long, text string, quality int"))
    model = quality.fit_quality(rows.filter("doc_id % 3 <> 0"))
    scored = quality.score_quality(rows.filter("doc_id % 3 = 0"), model).collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.98


def test_density_is_that_of_a_normal_distribution(spark):
    rows = quality.with_statistics(spark.createDataFrame(made_texts(300), "doc_id long, text string, quality int"))
    model = quality.fit_quality(rows)
    for of_class in (0, 1):
        covariance = np.linalg.inv(model.factors[of_class].T @ model.factors[of_class])
        for statistics, found in rows.select("statistics", model.log_density(of_class)).limit(20).collect():
            off = np.array(statistics) - model.means[of_class]
            direct = np.log(model.shares[of_class]) - (np.linalg.slogdet(covariance)[1] + off @ np.linalg.solve(covariance, off)) / 2
            assert found == pytest.approx(direct, rel=1e-6)


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    rows = quality.with_statistics(odd_documents.withColumn("statistics", F.lit(1)))
    for label, expected in ((F.lit(None), 0.5), (F.lit(1), 1.0), (F.lit(0), 0.0)):
        model = quality.fit_quality(rows.withColumn("quality", label))
        assert {r["score"] for r in quality.score_quality(rows, model).collect()} == {expected}
    model = quality.fit_quality(rows.withColumn("quality", F.col("doc_id") % 2))
    scored = quality.score_quality(rows, model).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_quality(quality.with_statistics(no_documents).withColumn("quality", F.lit(1))).shares == [0.5, 0.5]


def divergence_by_counting(rows: list[tuple], top: int) -> set[tuple]:
    uses, documents, groups = defaultdict(Counter), Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [
            "".join(c.lower() if c.isascii() else c for c in term)
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
        documents.update((lang, term) for term in set(terms))

    out = set()
    for lang, source in groups:
        kept = [term for (of, term), n in documents.items() if of == lang and n >= 3]

        def shares(of, lang=lang, kept=kept):
            total = sum(uses[lang, of][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (uses[lang, of][t] + 1) // total for t in kept}

        own, whole = shares(source), shares(None)
        found = {"pair": [], "term": []}
        for _, other in (g for g in groups if g[0] == lang and g[1] != source):
            q = shares(other)
            found["pair"].append((other, sum((own[t] - q[t]) ** 2 // q[t] for t in kept)))
        for t in kept:
            if uses[lang, source][t] and own[t] > whole[t]:
                found["term"].append((t, (own[t] - whole[t]) ** 2 // whole[t]))
        for part, items in found.items():
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            limit = top if part == "term" else len(items)
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return out


def test_divergence_is_that_of_direct_counts(odd_documents, no_documents):
    random = Random(2)
    words = ["abcdefgh", "abcdefghi", "ABCDEFGHabcdefgh", "abcdefghabcdefgh", "é", "É", "a", "b", "été", "x-y", "n0te"]
    rows = [
        (i, " ".join(random.choice(words) for _ in range(random.randint(0, 30))), random.choice(["en", "fr", None]),
         random.choice(["s1", "s2", "s3", "s4", None]), None, None, None)
        for i in range(150)
    ]
    docs = odd_documents.unionByName(odd_documents.sparkSession.createDataFrame([*rows, (999, "", "xx", "only", None, None, None), (998, None, "xx", "too", None, None, None)], SCHEMA))
    found = source_terms.source_divergence(docs, top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = divergence_by_counting(docs.select("text", "lang", "source").collect(), top=4)
    assert {tuple(r) for r in found.collect()} == expected
    assert source_terms.source_divergence(no_documents).collect() == []


def test_summed_distances_need_no_more_pairs_at_once_than_allowed(monkeypatch):
    random = np.random.default_rng(4)
    degree = random.integers(1, 6, 50)
    source = np.concatenate([random.permutation(6)[:n] for n in degree])
    count = random.integers(1, 9, len(source))
    totals = np.full(6, 10_000)
    at_once = source_terms._summed_distances(source, count, degree, totals)
    monkeypatch.setattr(source_terms, "_PAIRS", 20)
    assert (source_terms._summed_distances(source, count, degree, totals) == at_once).all()
