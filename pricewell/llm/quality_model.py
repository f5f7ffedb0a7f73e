"""A quality classifier whose every part can be read: an additive model with pairwise interactions.

Each feature has a lookup table over its bins, and a few pairs of features have
tables over both. The tables are learned by boosting: shallow trees are fitted to
the residuals of one feature after another, in many small rounds, and add up.
A document's score is the sum of one entry per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.words import texts

MAX_LABELLED = 20_000
"""Labelled documents that a model is fitted on; of more, those with the smallest hash of their id."""
BINS, PAIR_BINS = 48, 12
PAIRS = 6
ROUNDS = 150
RATE = 0.15

FEATURES = ("log_words", "word_length", "symbols_per_word", "bars_per_word", "exclamations_per_word", "capital_share",
            "digit_share", "punctuation_per_word", "repeated_next_word", "distinct_words", "distinct_triples",
            "distinct_lines")


def _mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOLS, _DIGITS, _POINTS = _mask("#*$%&<>{}=~^@"), _mask("0123456789"), _mask(".,;:?'\"()-")
_UPPER = _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _mask("abcdefghijklmnopqrstuvwxyz")


def features(text: bytes | None) -> list[float]:
    """The measures in FEATURES of one text; none depends on its language."""
    text = text or b""
    words = text.split()
    n = max(len(words), 1)
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x]
    triples = max(len(words) - 2, 1)
    # Bytes 128 to 191 continue a character, so words are measured in characters.
    return [
        float(np.log1p(len(words))), (len(text) - int(bytes_[128:192].sum()) - len(words)) / n, float(bytes_[_SYMBOLS].sum()) / n,
        float(bytes_[ord("|")]) / n, float(bytes_[ord("!")]) / n,
        float(bytes_[_UPPER].sum()) / max(1.0, float(bytes_[_LETTERS].sum())),
        float(bytes_[_DIGITS].sum()) / max(len(text), 1), float(bytes_[_POINTS].sum()) / n,
        sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:]))) / triples, len(set(lines)) / max(len(lines), 1)]


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a shallow tree on one feature, from the bins' gradient and curvature sums."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate((_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)))
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values per cell) of the best tree that cuts the first feature once and each side by the second."""
    top_g, top_h = np.cumsum(g, axis=0)[:-1], np.cumsum(h, axis=0)[:-1]
    gains, cuts = 0.0, []
    for side_g, side_h in ((top_g, top_h), (g.sum(axis=0) - top_g, h.sum(axis=0) - top_h)):
        a, b = np.cumsum(side_g, axis=1), np.cumsum(side_h, axis=1)
        gain = _gain(a, b) + _gain(a[:, -1:] - a, b[:, -1:] - b)
        cuts.append(np.argmax(gain, axis=1) + 1)
        gains = gains + gain.max(axis=1)
    row, values = int(np.argmax(gains)), np.empty_like(g)
    for part, cut in ((slice(0, row + 1), cuts[0][row]), (slice(row + 1, None), cuts[1][row])):
        for cells in (slice(0, cut), slice(cut, None)):
            values[part, cells] = _leaf(g[part, cells].sum(), h[part, cells].sum())
    return float(gains[row] - _gain(g.sum(), h.sum())), values


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features, over bins between `edges`."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row of features."""
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], "right")]
        coarse = {f: np.searchsorted(self.pair_edges[f], x[:, f], "right") for pair in self.pairs for f in pair}
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """An additive model of 0/1 labels. Without labels, or with one kind only, it scores all rows alike."""
    model = AdditiveModel([_edges(c, BINS) for c in x.T])
    model.intercept = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(set(y.tolist())) < 2:
        return model
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            g, h = (np.bincount(bins[f], s, len(table)) for s in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[f]]

    model.pair_edges = [_edges(c, PAIR_BINS) for c in x.T]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, x.T)]
    shape = [len(e) + 1 for e in model.pair_edges]

    def pair_step(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[a] * shape[b] + coarse[b]
        return _pair_tree(*(np.bincount(cell, s, shape[a] * shape[b]).reshape(shape[a], shape[b]) for s in slopes()))

    candidates = [p for p in combinations(range(x.shape[1]), 2) if shape[p[0]] > 1 and shape[p[1]] > 1]
    chosen = sorted(candidates, key=lambda p: -pair_step(*p)[0])[:PAIRS]
    model.pairs = {(a, b): np.zeros((shape[a], shape[b])) for a, b in chosen}
    for _ in range(ROUNDS // 3):
        for (a, b), table in model.pairs.items():
            step = RATE * pair_step(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                      max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """A model of a 0/1 label, fitted on the texts of up to `max_labelled` labelled documents.

    Rows with a null id or label are ignored. Only the chosen labels are sent to
    the documents, and only their features come back.
    """
    chosen = (labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("double").alias("_label"))
              .dropna().distinct().orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([features(t) for t in texts(b)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], ["id", "label", "features"])

    found = (rows.select(F.col("doc_id").cast("long"), F.col("_label"), "text")
             .mapInArrow(run, "id long, label double, features array<double>").collect())
    found.sort(key=lambda r: (r["id"], r["label"], r["features"]))
    x = np.array([r["features"] for r in found]).reshape(len(found), len(FEATURES))
    return fit(x, np.array([r["label"] for r in found], float))


def _scores(model: AdditiveModel, batch: pa.RecordBatch) -> np.ndarray:
    return model.score(np.array([features(t) for t in texts(batch)]).reshape(batch.num_rows, len(FEATURES)))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of every document, the score being the probability of label 1.

    Null texts are scored as empty ones. Repeated rows and null ids are kept.
    Only `doc_id` and `text` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(_scores(shared.value, b))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns, that score at least `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(_scores(shared.value, b) >= threshold))

    return docs.mapInArrow(run, docs.schema)
