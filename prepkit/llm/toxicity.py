"""Toxicity of documents from a learned lexicon and misspelling-tolerant matching.

The lexicon holds the words that labelled toxic documents use far more often
than clean ones. A Levenshtein automaton is run together with the lexicon's
trie: a state is the set of (trie node, edits so far) pairs that a prefix can
reach, and its successors are built when first needed. So a word is compared
with all terms at once, and most words leave the automaton after a few letters.
Words that clean texts use are no misspellings, however close they are to a term.

Each hit adds its term's weight to one of three sums: plain, misspelled or
quoted. It is quoted if quotation marks enclose it within a window of words.
A logistic regression on the sums and the text length gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What words consist of, for Spark and Python alike: letters, the marks that combine with them, and digits.
_IN_WORDS = r"\p{L}\p{M}\p{N}"
_BETWEEN_WORDS = f"[^{_IN_WORDS}]+"
_QUOTES = "\"“”„«»‹›"
_WORD = regex.compile(f"[{_IN_WORDS}]+|[{_QUOTES}]")
# Words remembered by a Python process with the term they match, before it starts afresh.
_REMEMBERED = 200_000


class LexiconAutomaton:
    """Finds the lexicon term within one edit of a word.

    Terms of fewer than ``fuzzy_from`` letters must match exactly, and so must ``own_words``.
    """

    def __init__(self, terms: list[str], fuzzy_from: int, own_words: frozenset[str] = frozenset()) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(None)
                node = self.children[node][letter]
            self.term_at[node] = term
        self.fuzzy_from, self.own_words = fuzzy_from, own_words
        self.states = [self._closed({(0, 0)})]
        self.number = {self.states[0]: 0}
        self.moves: list[dict[str, int]] = [{}]
        self.seen: dict[str, tuple[str, int] | None] = {}

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in pairs if not edits for child in self.children[node].values()}
        exact = {node for node, edits in pairs if not edits}
        return frozenset((n, e) for n, e in pairs | skipped if not e or n not in exact)

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter, or -1 if no term can follow."""
        pairs = set()
        for node, edits in self.states[state]:
            if (child := self.children[node].get(letter)) is not None:
                pairs.add((child, edits))
            if not edits:
                pairs.add((node, 1))
                pairs.update((other, 1) for other in self.children[node].values())
        reached = self._closed(pairs)
        if not reached:
            to = -1
        elif (to := self.number.get(reached, -1)) < 0:
            to = self.number[reached] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
        self.moves[state][letter] = to
        return to

    def _matched(self, word: str) -> tuple[str, int] | None:
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return None
        ends = [(edits, self.term_at[node]) for node, edits in self.states[state] if self.term_at[node]]
        ends = [(e, t) for e, t in ends if not e or len(t) >= self.fuzzy_from]
        if not ends:
            return None
        edits, term = min(ends)
        return None if edits and word in self.own_words else (term, edits)

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the nearest term, or None."""
        try:
            return self.seen[word]
        except KeyError:
            if len(self.seen) >= _REMEMBERED:
                self.seen.clear()
            found = self.seen[word] = self._matched(word)
            return found


@dataclass
class ToxicityModel:
    """A lexicon with weights, and the logistic regression over its evidence."""

    weights: dict[str, float]
    coefficients: list[float]
    fuzzy_from: int
    window: int
    own_words: frozenset[str] = frozenset()

    def features(self, automaton: LexiconAutomaton, text: str | None) -> list[float]:
        """(plain, misspelled, quoted) evidence and the logarithm of the word count."""
        words = _WORD.findall((text or "").lower())
        sums = [0.0, 0.0, 0.0]
        match, seen = automaton.match, automaton.seen
        for i, word in enumerate(words):
            hit = seen[word] if word in seen else match(word)
            if hit:
                before = words[max(0, i - self.window):i]
                after = words[i + 1:i + 1 + self.window]
                opened = sum(w in _QUOTES for w in before) % 2 == 1
                quoted = opened and any(w in _QUOTES for w in after)
                sums[2 if quoted else hit[1]] += self.weights[hit[0]]
        return [*np.log1p(sums).tolist(), float(np.log1p(len(words)))]

    def feature_column(self, text: Column) -> Column:
        """The features of a string column as an array of doubles."""
        made: list[LexiconAutomaton] = []

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            if not made:
                made.append(LexiconAutomaton(sorted(self.weights), self.fuzzy_from, self.own_words))
            return pd.Series([self.features(made[0], t) for t in texts], dtype="object")

        return features(text)

    def score_column(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic; NULL counts as empty."""
        constant, *slopes = map(F.lit, self.coefficients)
        return F.get(
            F.transform(
                F.array(self.feature_column(text)),
                lambda x: 1 / (1 + F.exp(-sum((w * F.get(x, i) for i, w in enumerate(slopes)), constant))),
            ),
            0,
        )


def _probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ coefficients[1:] + coefficients[0], -50, 50)))


def _logistic_regression(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the constant first, by Newton steps on the ridge-penalised likelihood."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = ridge * np.diag([0.0001, *np.ones(features.shape[1])])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(features, w)
        step = np.linalg.solve(
            (x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w
        )
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def _near_terms(words: DataFrame, terms: list[str], fuzzy_from: int) -> DataFrame:
    """The rows whose ``word`` is a misspelt term by its letters."""
    made: list[LexiconAutomaton] = []

    @F.pandas_udf("boolean")
    def near(words: pd.Series) -> pd.Series:
        if not made:
            made.append(LexiconAutomaton(terms, fuzzy_from))
        return pd.Series([(made[0].match(w) or ("", 0))[1] == 1 for w in words], dtype=bool)

    return words.filter(near("word"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labels: int = 20_000,
    min_documents: int = 4,
    min_ratio: float = 20.0,
    fuzzy_from: int = 4,
    window: int = 12,
) -> ToxicityModel:
    """Learn lexicon and regression from the texts that ``labels`` marks.

    Of more than ``max_labels`` labels, that many are used, chosen by a hash of
    the id; this bound lets them be sent to the documents. A word enters the
    lexicon if at least ``min_documents`` toxic texts use it, ``min_ratio``
    times as often as clean ones. Terms of at least ``fuzzy_from`` letters are
    also found with one edit, unless a clean text uses the word so formed. NULL
    ids, texts and labels are ignored, repeated rows count each. Without toxic texts the lexicon is empty, and without labels every
    score is 0.5.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(max_labels)
    )
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .dropna()
        .join(F.broadcast(chosen), "id")
    )
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    clean = total["n"] - total["toxic"]
    words = rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))).alias("word"))
    ratio = ((F.col("bad") + 0.5) / (total["toxic"] + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    counted = words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    terms = (
        counted.filter(F.col("bad") >= min_documents)
        .withColumn("ratio", ratio)
        .filter(F.col("ratio") >= min_ratio)
        .orderBy("word")
        .collect()
    )
    weights = {r["word"]: float(np.log(r["ratio"])) for r in terms}
    in_clean = counted.filter("n > bad").select("word", (F.col("n") - F.col("bad")).alias("clean"))
    own = _near_terms(in_clean, sorted(weights), fuzzy_from).collect() if weights else []
    model = ToxicityModel(weights, [0.0] * 5, fuzzy_from, window, frozenset(r["word"] for r in own))
    # A clean text is judged by the words of the other clean texts, as a new one will be.
    of_others = replace(model, own_words=frozenset(r["word"] for r in own if r["clean"] > 1))
    marked = [
        (r["features"], toxic)
        for toxic, judge in ((0, of_others), (1, model))
        for r in rows.filter(F.col("toxic") == toxic).select(judge.feature_column(F.col("text")).alias("features")).collect()
    ]
    if marked:
        features, toxic = np.array([f for f, _ in marked]), np.array([t for _, t in marked], float)
        # Labelled texts may hold few misspelt terms, so each is learned from with its terms misspelt too.
        misspelt = features.copy()
        misspelt[:, 1] = np.log1p(np.expm1(features[:, 0]) + np.expm1(features[:, 1]))
        misspelt[:, 0] = 0
        model.coefficients = _logistic_regression(np.vstack([features, misspelt]), np.tile(toxic, 2)).tolist()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Columns of these names are replaced. Empty and NULL texts are scored too.
    """
    scored = docs.withColumn("score", model.score_column(F.col(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
