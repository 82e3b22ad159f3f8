"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read a window of bytes forwards and backwards; their
joined states label every position with language probabilities, and a text's
probabilities are the mean over all its positions. Texts are cut into windows,
so that many windows advance together, one position at a time, and memory does
not depend on a text's length.

The network is small and trained by backpropagation through time on windows of
labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Windows that advance together; bounds the memory of a task.
_TOGETHER = 2048
Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by way of the faster hyperbolic tangent."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(windows: np.ndarray, order: range, p: Parameters, side: str, trace: list | None = None) -> np.ndarray:
    """States (position, unit, window) of one gated recurrent layer."""
    inputs, recurrent, bias = p["in" + side], p["rec" + side], p["bias" + side]
    units = len(bias)
    state = np.zeros((units, len(windows)), np.float32)
    states = np.empty((windows.shape[1], units, len(windows)), np.float32)
    columns = np.ascontiguousarray(windows.T, np.intp)
    for t in order:
        given = inputs.take(columns[t], axis=1, mode="clip")  # without the slower check of bounds
        kept = recurrent @ state
        given[: 2 * units] += kept[: 2 * units]
        gates = _sigmoid(given[: 2 * units])
        update, reset = gates[:units], gates[units:]
        kept_new = kept[2 * units:] + bias[:, None]
        new = given[2 * units:]
        new += reset * kept_new
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((t, state, update, reset, new, kept_new))
        state = new + update * (state - new)
        states[t] = state
    return states


def _label(windows: np.ndarray, p: Parameters, traces: tuple[list | None, list | None] = (None, None)):
    """Language probabilities (position, language, window) and the states behind them."""
    length = windows.shape[1]
    forward = _read(windows, range(length), p, "_f", traces[0])
    backward = _read(windows, range(length - 1, -1, -1), p, "_b", traces[1])
    scores = p["out_f"] @ forward + p["out_b"] @ backward + p["out"][:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, forward, backward


def _layer_gradients(windows: np.ndarray, error: np.ndarray, trace: list, p: Parameters, side: str) -> Parameters:
    recurrent = p["rec" + side]
    units = recurrent.shape[1]
    to_recurrent = np.zeros_like(recurrent)
    to_bias = np.zeros_like(p["bias" + side])
    to_inputs = np.empty((windows.shape[1], 3 * units, len(windows)), np.float32)
    carried = np.zeros_like(error[0])
    for t, before, update, reset, new, kept_new in reversed(trace):
        down = error[t] + carried
        d_new = down * (1 - update) * (1 - new * new)
        d_update = down * (before - new) * update * (1 - update)
        d_reset = d_new * kept_new * reset * (1 - reset)
        d_kept = np.concatenate([d_update, d_reset, d_new * reset])
        to_recurrent += d_kept @ before.T
        to_bias += d_kept[2 * units:].sum(axis=1)
        to_inputs[t] = np.concatenate([d_update, d_reset, d_new])
        carried = down * update + recurrent.T @ d_kept
    read = windows.T.ravel()
    by_byte = [np.bincount(read, row.ravel(), 256) for row in to_inputs.transpose(1, 0, 2)]
    return {"in" + side: np.array(by_byte, np.float32), "rec" + side: to_recurrent, "bias" + side: to_bias}


def _gradients(windows: np.ndarray, languages: np.ndarray, p: Parameters) -> Parameters:
    traces: tuple[list, list] = ([], [])
    scores, forward, backward = _label(windows, p, traces)
    scores[:, languages, np.arange(len(windows))] -= 1
    scores /= windows.size
    return {
        "out": scores.sum(axis=(0, 2)),
        "out_f": np.einsum("tcw,tuw->cu", scores, forward),
        "out_b": np.einsum("tcw,tuw->cu", scores, backward),
        **_layer_gradients(windows, p["out_f"].T @ scores, traces[0], p, "_f"),
        **_layer_gradients(windows, p["out_b"].T @ scores, traces[1], p, "_b"),
    }


def _cut(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The text as rows of ``window`` bytes, the last one filled up with zeros, and their lengths."""
    rows = -(-len(text) // window)
    lengths = np.full(rows, window)
    lengths[-1:] -= rows * window - len(text)
    return np.frombuffer(text.ljust(rows * window, b"\0"), np.uint8).reshape(rows, window), lengths


@dataclass
class LanguageModel:
    """Trained parameters and the languages they tell apart."""

    languages: list[str]
    parameters: Parameters
    window: int

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text; zeros for an empty one."""
        sums = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def label_waiting() -> None:
            windows, lengths, owners = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
            waiting.clear()
            scores = _label(windows, self.parameters)[0]
            scores *= (np.arange(self.window)[:, None] < lengths)[:, None, :]
            np.add.at(sums, owners, scores.sum(axis=0).T)

        count = 0
        for i, text in enumerate(texts):
            for start in range(0, len(text), _TOGETHER * self.window):
                windows, lengths = _cut(text[start:start + _TOGETHER * self.window], self.window)
                waiting.append((windows, lengths, np.full(len(windows), i)))
                count += len(windows)
                if count >= _TOGETHER:
                    label_waiting()
                    count = 0
        if waiting:
            label_waiting()
        return sums / np.maximum(1, [len(t) for t in texts])[:, None]

    def language_column(self, text: Column) -> Column:
        """``struct(language, probability)`` of a string column; NULL and empty texts have probability 0."""

        @F.pandas_udf("language string, probability double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            found = self.probabilities([t or b"" for t in texts])
            best = found.argmax(axis=1)
            return pd.DataFrame({
                "language": [self.languages[i] for i in best],
                "probability": np.minimum(1.0, found.max(axis=1)),
            })

        return identify(text.cast("binary"))


def train(
    windows: np.ndarray, languages: np.ndarray, count: int, units: int, steps: int, batch: int = 256, seed: int = 0
) -> Parameters:
    """Fit the network to windows of bytes with Adam."""
    random = np.random.default_rng(seed)
    shapes = {"out": (count,), "out_f": (count, units), "out_b": (count, units)}
    for side in ("_f", "_b"):
        shapes |= {"in" + side: (3 * units, 256), "rec" + side: (3 * units, units), "bias" + side: (units,)}
    p = {k: (random.normal(0, 0.3, shape) * (len(shape) > 1)).astype(np.float32) for k, shape in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(windows), batch)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in _gradients(windows[chosen], languages[chosen], p).items():
            slope = np.clip(slope, -1, 1)
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope * slope - square[k])
            size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6
            p[k] -= (rate * mean[k] / (1 - 0.9**step) / size).astype(np.float32)
    return p


def fit_language(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_windows: int = 20_000,
    window: int = 64,
    units: int = 6,
    steps: int = 400,
) -> LanguageModel | None:
    """Train on one window from each of at most ``max_windows`` labelled texts.

    Texts and the place of the window are chosen by a hash of the text, so a
    rerun learns the same, and copies of a text count once. Rows with a NULL text or language and texts without
    a letter are ignored; without any others there is no model (None).
    """
    text = F.col("text").cast("binary")
    place = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.octet_length("text") - window + 1)).cast("int")
    texts = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    # Hashes up to this one belong to somewhat more texts than wanted; the others stay where they are.
    different = texts.agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).first()[0]
    highest = min(2**63 - 1, 2**64 * 6 * max_windows // (5 * max(1, different)) - 2**63)
    rows = (
        texts.filter((F.xxhash64("text") <= highest) & F.col("text").rlike(r"\p{L}"))
        .select("language", F.xxhash64("text").alias("key"), F.substring(text, place + 1, F.lit(window)).alias("bytes"))
        .distinct()
        .orderBy("key", "language")
        .limit(max_windows)
        .collect()
    )
    if not rows:
        return None
    names = sorted({r["language"] for r in rows})
    windows = np.concatenate([_cut(bytes(r["bytes"]), window)[0] for r in rows])
    languages = np.array([names.index(r["language"]) for r in rows])
    return LanguageModel(names, train(windows, languages, len(names), units, steps), window)


def identify_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row.

    NULL texts, texts without a letter and all texts without a model are
    ``und`` with score 0. Columns of these names are replaced.
    """
    unclear = F.coalesce(~F.col(text_column).rlike(r"\p{L}"), F.lit(True))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return (
        docs.withColumn("_found", model.language_column(F.col(text_column)))
        .withColumn("lang_pred", F.when(unclear, UNDETERMINED).otherwise(F.col("_found.language")))
        .withColumn("score", F.when(unclear, 0.0).otherwise(F.col("_found.probability")))
        .drop("_found")
    )
