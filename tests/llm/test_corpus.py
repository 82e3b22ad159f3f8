"""Corpus operators against direct versions, on small rows made for the tests."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from prepkit.llm import decontamination, html_text, language, mixing, paragraph_sketch, sharding, simhash, suffixes
from prepkit.llm import token_counts, toxicity
from prepkit.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi ner ost pru".split() for b in "ban dol fis gur".split()]
SCHEMA = "doc_id long, text string, source string, shard string"


def sentence(random: Random, n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Near and exact copies, repeated rows, NULLs, empty and long texts, and a clashing column."""
    random = Random(5)
    texts = [" ".join(sentence(random, random.randint(3, 12)) for _ in range(random.randint(1, 40))) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", texts[2][:500] + texts[3][200:900], "", "  ", None, "a", "ü" * 900, " ".join(texts[:20])]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[5], None, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_are_those_of_a_search(spark):
    random = Random(1)
    links = [(random.randrange(80), random.randrange(80)) for _ in range(60)] + [(200, i) for i in range(150, 200)]
    neighbours = defaultdict(set)
    for a, b in links:
        neighbours[a].add(b)
        neighbours[b].add(a)

    def smallest(start):
        seen, waiting = {start}, [start]
        while waiting:
            for other in neighbours[waiting.pop()] - seen:
                seen.add(other)
                waiting.append(other)
        return min(seen)

    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    alone = {a for a in neighbours if neighbours[a] == {a}}
    assert dict(found) == {a: smallest(a) for a in neighbours if a not in alone}


def test_near_duplicates_link_all_close_fingerprints(documents, empty):
    def expected_print(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    rows = documents.select("doc_id", "text").collect()
    prints = [expected_print(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None) for g in group}
    expected = Counter((r["doc_id"], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    # A small chunk makes even these few fingerprints go through split buckets.
    assert Counter(map(tuple, simhash.near_duplicates(documents, chunk=2).collect())) == expected
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_match_a_comparison_of_all(documents, empty):
    length = 80
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in documents.collect()]
    seen = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, t in rows:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        expected[doc_id, len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept] += 1
    for chunk in (1, 4096):
        found = suffixes.remove_repeated_passages(documents, length=length, chunk=chunk).collect()
        assert Counter((*r[:4], bytes(r[4])) for r in found) == expected
    assert suffixes.remove_repeated_passages(empty).count() == 0


def test_runs_of_a_group_are_compared_across_batches(spark):
    random = Random(6)
    shared = random.randbytes(80)
    # The first batch of four rows ends inside group 2, which fills the second one.
    rows = [(group, i, i, i, 0, 20, random.randbytes(110)) for i, group in enumerate([1, 1, 1, 2, 2, 2, 2, 2])]
    rows = [(*r[:6], r[6][:20] + shared + r[6][100:]) if r[1] in (3, 7) else r for r in rows]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 4, "spark.sql.shuffle.partitions": 1}
    usual = {name: spark.conf.get(name) for name in settings}
    columns = "bucket long, whole long, key long, other_key long, first long, before long, run binary"
    runs = spark.createDataFrame(rows, columns).coalesce(1)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = suffixes._compare_runs(runs, 80).collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found)) == [(3, 3, 20, 100), (7, 7, 20, 100)]


def test_benchmark_items_are_found_by_containment(spark, documents, empty):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    inside = " ".join(texts[7].upper().split()[3:33])
    partly = " ".join(texts[8].split()[2:32]) + " and some words that are new here but not very many"
    items = spark.createDataFrame(
        [(1, inside), (2, "nothing like it occurs in any text at all"), (3, None), (4, ""), (5, partly), (6, "a"),
         (7, " ".join(texts[9].split()[4:7])), (8, "a word and another")],
        "item_id long, text string",
    )

    def words_of(text):
        return re.findall(r"\w+", (text or "").lower())

    def shingles(text, n=5):
        words = words_of(text)
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    lengths = {i: min(5, len(words_of(t))) for i, t in items.collect()}
    wanted = {i: shingles(t, lengths[i]) if lengths[i] else set() for i, t in items.collect()}
    expected = Counter(
        (r["doc_id"], i)
        for r in documents.collect()
        for i, item in wanted.items()
        if item and len(item & shingles(r["text"], lengths[i])) >= 0.8 * len(item)
    )
    found = decontamination.contaminated_documents(documents, items)
    assert Counter((r["doc_id"], r["item_id"]) for r in found.collect()) == expected
    assert {1, 6, 7} <= {i for _, i in expected} < set(range(1, 8))
    left = decontamination.remove_contaminated(documents, items)
    assert left.columns == documents.columns
    assert left.count() == sum(r["doc_id"] not in {d for d, _ in expected} for r in documents.collect())
    assert decontamination.contaminated_documents(empty, items).count() == 0
    assert decontamination.contaminated_documents(documents, items.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, documents, empty):
    size, order = F.size(F.split("text", " ")), F.xxhash64("doc_id", "text")
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 3), (None, 30)], "source string, weight long")
    rows = mixing.mix(documents, weights, size, order=order).withColumn("size", F.greatest(size, F.lit(0)))
    rows = rows.select("doc_id", "source", "size", "copies", "source_size", "target").collect()
    assert len(rows) == documents.count()
    assert all(0 <= r["copies"] <= 3 for r in rows)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"] + 5
    again = mixing.mix(documents, weights, size, order=order)
    assert Counter((r["doc_id"], r["copies"]) for r in rows) == Counter(map(tuple, again.select("doc_id", "copies").collect()))
    repeated = mixing.repeated(again)
    assert repeated.columns == documents.columns
    assert repeated.count() == sum(r["copies"] for r in rows)
    assert mixing.mix(empty, weights, size).count() == 0


def test_shards_have_exact_sizes(documents, empty):
    rows = sharding.shard_rows(documents, 4, seed=3).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in documents.collect())
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shard_rows(empty, 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_variance():
    random = Random(2)
    drawn = np.array([sharding.hypergeometric(random, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05
    assert abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.1


def test_token_histogram_answers_totals(spark, empty):
    lengths = [0, 3, 3, 5, 9, 9, 9, 40, None]
    rows = spark.createDataFrame([(n,) for n in lengths], "n long")
    known = sorted(n or 0 for n in lengths)
    histogram = token_counts.length_histogram(rows, F.col("n")).cache()
    for limit in (0, 1, 3, 4, 9, 39, 40, 99):
        assert token_counts.truncated_total(histogram, limit) == sum(min(n, limit) for n in known)
    for share in (0.1, 0.5, 0.9, 1.0):
        assert token_counts.length_quantile(histogram, share) == known[int(np.ceil(share * len(known))) - 1]
    assert all(r["tokens_truncated"] == sum(min(n, r["tokens"]) for n in known) for r in histogram.collect())
    nothing = token_counts.length_histogram(empty, F.lit(1))
    assert token_counts.truncated_total(nothing, 5) == 0
    assert token_counts.length_quantile(nothing, 0.5) is None


def test_language_gradients_and_held_out_accuracy(spark):
    random = np.random.default_rng(1)
    windows, languages = random.integers(0, 5, (3, 6)).astype(np.uint8), np.array([0, 1, 1])
    shapes = {"out": (2,), "out_f": (2, 3), "out_b": (2, 3)}
    for side in ("_f", "_b"):
        shapes |= {"in" + side: (9, 256), "rec" + side: (9, 3), "bias" + side: (3,)}
    p = {k: random.normal(0, 0.5, shape) for k, shape in shapes.items()}

    def loss():
        return -np.log(language._label(windows, p)[0][:, languages, np.arange(3)]).mean()

    for name, slope in language._gradients(windows, languages, p).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        p[name][at] += 1e-3
        above = loss()
        p[name][at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=0.02, abs=1e-4)
        p[name][at] += 1e-3

    pick = Random(3)
    syllables = {"north": "ska vik und ost".split(), "south": "ora lia mente que".split()}
    texts = [(" ".join("".join(pick.choices(s, k=3)) for _ in range(30)), name) for name, s in syllables.items() for _ in range(60)]
    odd = [(None, "north"), ("", "north"), ("12 %", "south")]
    rows = spark.createDataFrame([*texts, *odd], "text string, lang string")
    model = language.fit_language(rows.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == 0), steps=80)
    found = language.identify_language(rows, model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found if len(r["text"] or "") > 5]) > 0.95
    assert [r["lang_pred"] for r in found[-3:]] == ["und"] * 3
    assert language.fit_language(rows.limit(0)) is None


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    random = Random(2)
    texts = [(sentence(random, 20), "xx") for _ in range(2_000)]
    learned = []
    monkeypatch.setattr(language, "train", lambda windows, *rest: learned.append(windows))
    for copies in (0, 3_000):
        rows = spark.createDataFrame(texts + texts[:1] * copies, "text string, lang string")
        language.fit_language(rows, max_windows=300)
    assert len(learned[0]) == 300 and (learned[0] == learned[1]).all()


def test_toxic_terms_are_found_with_one_edit(spark):
    automaton = toxicity.LexiconAutomaton(["rotten", "vile"], fuzzy_from=6)
    for word in ("rotten", "roten", "rottten", "rotxen", "rottem"):
        assert automaton.match(word) == ("rotten", int(word != "rotten"))
    assert [automaton.match(w) for w in ("rooten1", "vlie", "vil", "cotton", "")] == [None] * 5

    random = Random(4)
    rows = []
    for i in range(200):
        words = sentence(random, 30).split()
        if i % 4 == 0:
            words[5:5] = random.sample(["rotten", "vermin", "stinker"], 2)  # made-up abuse
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 120").select("doc_id", "toxic"))
    assert {"rotten", "vermin", "stinker"} <= set(model.weights)
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(scored[i] == toxic for i, _, toxic in rows if i >= 120)
    assert scored[900] == scored[901] == 0


def test_terms_with_combining_marks_are_found_again(spark):
    random = Random(9)
    abuse = "दुष्ट"  # made up for the test; some of its letters are combining marks
    rows = [(i, f"{sentence(random, 20)} {abuse if i % 4 == 0 else 'दिन'} {sentence(random, 5)}", int(i % 4 == 0)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 80").select("doc_id", "toxic"))
    assert set(model.weights) == {abuse}
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 80"), model).collect()
    assert [r["predicted"] for r in scored] == [r["toxic"] for r in scored]


def test_short_misspelt_terms_count_unless_clean_texts_use_them(spark):
    random = Random(8)
    rows = []
    for i in range(160):
        words = sentence(random, 30).split()
        words[5:5] = random.sample(["vile", "moron", "idiot"], 2) if i % 4 == 0 else ["oron"]  # made-up abuse
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    plain = sentence(random, 30)
    new = [(f"{word} {plain}", toxic) for word, toxic in (("morron idiott", 1), ("ville idot", 1), ("oron oron", 0), ("", 0))]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "text string, toxic int"), model).collect()
    assert [r["predicted"] for r in scored] == [r["toxic"] for r in scored]


def test_sketches_recover_all_differences(documents, spark):
    rows = documents.select("text", F.lead("text").over(mixing.Window.orderBy("doc_id")).alias("other")).collect()
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, text string, other string")
    pairs = texts.select("id", *[paragraph_sketch.paragraph_digests(F.col(c)).alias(n) for c, n in (("text", "a"), ("other", "b"))])
    found = {r["id"]: r for r in paragraph_sketch.differences(pairs, ["id"]).collect()}
    for r in pairs.collect():
        a, b = set(r["a"]), set(r["b"])
        assert (set(found[r["id"]]["only_a"]), set(found[r["id"]]["only_b"])) == (a - b, b - a) if a != b else r["id"] not in found or not found[r["id"]]["only_a"]


def test_an_edit_of_a_text_without_stops_changes_only_nearby_digests(spark):
    random = Random(9)
    words = [random.choice(WORDS) for _ in range(600)]
    texts = [" ".join(words), "".join(words), "kaban " * 600]
    rows = [(t, t[: len(t) * 3 // 4] + "new " + sentence(random, 100)) for t in texts]
    a, b = (paragraph_sketch.paragraph_digests(F.col(c)) for c in ("text", "edited"))
    found = spark.createDataFrame(rows, "text string, edited string").select(F.size(F.array_intersect(a, b)) / F.size(a))
    assert all(share > 0.6 for share, in found.collect())


PAGE = (
    "<html><head><title>No</title></head><body><nav><a>Menu {0}</a></nav><div class='ad'>Buy {0}</div><div id=c><h2>Head {0}"
    "</h2><p>One &amp; {0}<br> two<p>Three {0}</div><div class=comments><p>Me {0}</div><div>Made by us</div><footer>F</footer>"
)


def test_main_text_is_what_the_template_leaves_open(spark):
    pages = [(i, "http://h.example/x", PAGE.format(i)) for i in range(3)] + [
        (8, None, None), (9, "no url", ""), (10, "http://one.example/", "<article><p>Only  text</p></article><aside>x</aside>"),
    ]
    rows = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in rows}
    assert {i: texts[i] for i in range(3)} == {i: f"Head {i}\n\nOne & {i} two\n\nThree {i}" for i in range(3)}
    assert (texts[8], texts[9], texts[10]) == ("", "", "Only text")


def test_pages_stay_where_they_are_if_their_references_are_small(spark, monkeypatch):
    pages = [(i, f"http://h{i % 2}.example/x", PAGE.format("long" * i)) for i in range(8)] + [(8, "http://h0.example/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = html_text.extract_text(df)
        plan = few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(html_text, "_SMALL_BYTES", 0)
        many = html_text.extract_text(df)
        assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
        assert sorted(few.collect()) == sorted(many.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{0}</article><div class=sidebar>Aside {1}</div></div>",
    "<div class='sidebar-layout'><div>{0}</div><div class=sidebar>Aside {1}</div></div>",
    "<div class=no-sidebar><p>{0}</div><div class=comments>Me {0} {0}</div>",
    "<form action=x><div>Top</div><div><p>{0}</div><div class=ad>Buy {1}</div></form>",
    "<main><div class=elementor-widget>{0}</div></main><div class=widget>Other {0} {0}</div>",
    "<div class=ad-layout><article>{0}</article></div><div class=related><a>More {1}</a></div>",
    "<article>{0}</article><div class=sidebar><article>Teaser {0} {0}</article></div>",
    "<div>{0}</div><div class=related><article>Teaser {1}</article></div>",
])
def test_layout_wrappers_keep_the_article(page):
    texts = [f"Some words about the thing with number {i}" for i in range(2)]
    pages = [f"<body><nav>Menu</nav>{page.format(text, i)}</body>" for i, text in enumerate(texts)]
    assert [html_text.main_text(*p) for p in (pages, pages[::-1])] == texts


def test_digest_of_kept_bytes_is_stable():
    assert hashlib.sha256(suffixes._cut_out(b"abcdefgh", [4, 1], [6, 3])[0]).digest() == hashlib.sha256(b"adgh").digest()
