"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table of scores by bin, and a few pairs
of features have a two-way table. The tables are learned by boosting shallow
trees, one feature after the other in turn; scoring a text only looks up its
bins and adds the entries, so each score can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import fold, words_of
from fxlake.session import ship_package

FEATURES = (
    "log_words", "word_length", "long_words", "distinct_words", "distinct_pairs", "distinct_lines",
    "capitals", "digits", "punctuation", "symbols", "bars", "exclamations", "non_ascii", "line_words",
)
PUNCTUATION = b".,;:?\"'()-"
SYMBOLS = b"#*$%&<>@=+~^_/\\{}[]"


def features(text: str | None) -> tuple[float, ...]:
    """The ``FEATURES`` of a whole text, mostly shares of its words or characters; zeros without text."""
    words = words_of(text)
    if not words:
        return (0.0,) * len(FEATURES)
    raw, n = text.encode(), len(words)
    size = len(raw)
    share = lambda chars: (size - len(raw.translate(None, chars))) / size
    lines = [line for line in raw.split(b"\n") if line]
    return (
        float(np.log1p(n)),
        size / n,
        sum(len(w) > 20 for w in words) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        len(set(lines)) / len(lines),
        share(bytes(range(65, 91))),
        share(bytes(range(48, 58))),
        share(PUNCTUATION),
        share(SYMBOLS),
        share(b"|"),
        share(b"!"),
        share(bytes(range(128, 256))),
        n / len(lines),
    )


@dataclass
class AdditiveModel:
    """``edges``: bin limits per feature. ``tables``: scores per feature and bin. ``pairs``: two-way tables."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], x[:, a]), np.searchsorted(self.coarse[b], x[:, b])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _limits(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray, cuts: int, smooth: float) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value per bin."""
    values = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    for _ in range(cuts):
        best = (1e-9, None)
        for low, high in parts:
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            gain = g[:-1] ** 2 / (w[:-1] + smooth) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + smooth) - g[-1] ** 2 / (w[-1] + smooth)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (low, low + int(gain.argmax()) + 1, high))
        if best[1] is None:
            break
        low, cut, high = best[1]
        parts.remove((low, high))
        parts += [(low, cut), (cut, high)]
    for low, high in parts:
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + smooth)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each of two features: its gain and its value per pair of bins."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(s: np.ndarray) -> list[np.ndarray]:
        a, top, left = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return [a, top - a, left - a, s[-1, -1] - top - left + a]

    value = [x / (y + smooth) for x, y in zip(corners(g), corners(w))]
    gain = sum(x * v for x, v in zip(corners(g), value))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :] = value[0][i, j], value[1][i, j]
    out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value[2][i, j], value[3][i, j]
    return float(gain[i, j]), out


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 6,
    bins: int = 48, coarse_bins: int = 10, rate: float = 0.15, smooth: float = 5.0,
) -> AdditiveModel:
    """Learn the tables from feature rows ``x`` and labels ``y`` (0 or 1).

    With no rows every text scores one half; with a single class the tables
    stay flat and every text scores near that class.
    """
    n_features = x.shape[1]
    if not len(y):
        return AdditiveModel(0.0, [np.empty(0)] * n_features, [np.zeros(1)] * n_features)
    start = (y.sum() + 1) / (len(y) + 2)
    edges = [_limits(x[:, f], bins) for f in range(n_features)]
    model = AdditiveModel(float(np.log(start / (1 - start))), edges, [np.zeros(len(e) + 1) for e in edges])
    at = [np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]
    total = np.full(len(y), model.intercept)
    for _ in range(rounds):
        for f, b in enumerate(at):
            p = 1 / (1 + np.exp(-total))
            size = len(edges[f]) + 1
            step = rate * _tree(np.bincount(b, y - p, size), np.bincount(b, p * (1 - p), size), 3, smooth)
            model.tables[f] += step
            total += step[b]

    model.coarse = [_limits(x[:, f], coarse_bins) for f in range(n_features)]
    wide = [np.searchsorted(e, x[:, f]) for f, e in enumerate(model.coarse)]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        cell = wide[a] * shape[1] + wide[b]
        count = lambda v: np.bincount(cell, v, shape[0] * shape[1]).reshape(shape)
        return _quadrants(count(y - p), count(p * (1 - p)), smooth)

    gains = {pair: pair_tree(*pair)[0] for pair in combinations(range(n_features), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:n_pairs]
    model.pairs = {(a, b): np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for a, b in chosen}
    for _ in range(pair_rounds):
        for a, b in chosen:
            step = rate * pair_tree(a, b)[1]
            model.pairs[a, b] += step
            total += step[wide[a], wide[b]]
    return model


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([features(t) for t in texts])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, folds: int = 5) -> AdditiveModel:
    """Fit the model to at most ``max_rows`` labelled documents outside fold 0.

    The sample is the labelled ids with the smallest hashes, so it is bounded,
    the same on every run and independent of the order of rows. Rows without
    an id or a label are not used.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.filter(F.col("quality").isNotNull() & (fold("doc_id", folds) != 0))
        .select("doc_id", F.col("quality").cast("double").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_quality")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select(F.pandas_udf(_features, "array<double>")("text").alias("x"), "_quality").toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["_quality"].to_numpy(dtype=float))


def quality(model: AdditiveModel, text: str | Column = "text") -> Column:
    """The model's probability that a text is of good quality, as a column; null texts count as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x))

    return F.pandas_udf(score, "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that a model trained on them and ``labels`` scores ``at_least`` or higher."""
    return docs.filter(quality(train(docs, labels)) >= at_least)
