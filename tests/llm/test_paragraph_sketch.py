"""Paragraph sketches against the sets they were made from."""

import re
from random import Random

from pyspark.sql import functions as F

from prepkit.llm import paragraph_sketch
from prepkit.llm.paragraph_sketch import differences, fingerprints, likeness, paragraph_digests

SENTENCES = [f"Sentence {i} says something about the number {i * i} and then it comes to its own end." for i in range(400)]


def pairs_of(spark, pairs):
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id long, a array<long>, b array<long>")
    return {r["id"]: (sorted(r["only_a"]), sorted(r["only_b"])) for r in differences(df, ["id"]).collect()}


def test_peeling_recovers_exactly_the_differing_digests(spark):
    numbers = [hash((i, "made")) for i in range(2000)]
    pairs = [(numbers[:n], numbers[k:n + k]) for n in (1, 5, 30, 300, 1500) for k in (1, 2, 9, 200)]
    pairs += [([], numbers[:40]), (numbers[:3], []), (numbers[:900], numbers[1000:1002])]
    found = pairs_of(spark, pairs)
    assert found == {i: (sorted(set(a) - set(b)), sorted(set(b) - set(a))) for i, (a, b) in enumerate(pairs)}


def test_equal_and_empty_sets_do_not_differ(spark):
    assert pairs_of(spark, [([1, 2], [2, 1]), ([], [])]) == {}
    assert spark.range(1).select(likeness(F.lit(0), F.lit(0), F.lit(None))).first()[0] == 1.0


def test_fingerprints_hold_the_digests(spark):
    texts = [" ".join(SENTENCES[:40]), " ".join(SENTENCES[:40]), " ".join(SENTENCES[1:41]), "", None, "short"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", paragraph_digests(F.col("text")).alias("digests"))
    found = {r["id"]: r["fingerprint"] for r in fingerprints(df, ["id"]).collect()}
    digests = {r["id"]: r["digests"] for r in df.collect()}
    assert set(found) == {0, 1, 2, 5} and found[0] == found[1] != found[2]
    for i, text in found.items():
        cells = [[int(x, 16) for x in cell.split(".")] for cell in text.split(" ")[1:]]
        for part in range(3):
            own = [c for c in cells if c[0] == part]
            folded = 0
            for c in own:
                folded ^= c[3]
            expected = 0
            for d in digests[i]:
                expected ^= d & (2**64 - 1)
            assert sum(c[2] for c in own) == len(digests[i]) and folded == expected


def test_an_edit_at_the_start_leaves_what_follows(spark):
    random = Random(3)
    text = " ".join("".join(random.choice("abcdefghij") for _ in range(random.randint(1, 9))) for _ in range(4000))
    df = spark.createDataFrame([(text,), ("Something new " + text,)], "text string")
    before, after = (set(r[0]) for r in df.select(paragraph_digests(F.col("text"))).collect())
    assert len(before & after) > 0.9 * len(before)


def test_pairs_that_are_compared_again_stay_dealt_by_the_first_key(spark, monkeypatch, capsys):
    seen, compared = [], paragraph_sketch._compared

    def fails_at_first(pairs, keys, seed):
        seen.append(pairs)
        nothing = F.lit(None).cast("array<long>")
        found = compared(pairs, keys, seed)
        return found if seed else found.withColumns({"only_a": nothing, "only_b": nothing})

    monkeypatch.setattr(paragraph_sketch, "_compared", fails_at_first)
    rows = [(i, v, [i, 77], [77, 100 + v]) for i in range(20) for v in (0, 1)]
    df = spark.createDataFrame(rows, "id long, version int, a array<long>, b array<long>").repartition("id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {(r["id"], r["version"]): (r["only_a"], r["only_b"]) for r in differences(df, ["id", "version"]).collect()}
        seen[1].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(i, v): ([i], [100 + v]) for i, v, _, _ in rows}
    assert not re.search(r"hashpartitioning\(id#\d+L?, version#", capsys.readouterr().out)
