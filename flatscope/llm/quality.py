"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a dozen shares and sizes. The model holds one lookup table
for each of them and a small square table for some pairs; cyclic boosting
fills the tables with the leaves of shallow trees. A score is the sum of the
table entries that a text's values fall into, so scoring is a handful of
vectorised look-ups, and each table can be read on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.labelled import training_rows, with_texts
from flatscope.llm.texts import TEXT_MASK, WHITE_SPACE, counted, distinct_words, find_words, slices, text_bytes

FEATURES = ("words", "word_bytes", "capital_pairs", "digits", "bars", "exclamations", "signs", "other_marks",
            "beyond_ascii", "repeated_neighbours", "distinct_words", "lines")
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 120, 40, 0.2, 2.0

_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_SIGNS = np.isin(np.arange(256), list(b"#$%&*@^~<>{}[]\\="))
_MARKS = np.isin(np.arange(256), list(b".,;:?\"'()-_/+"))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty or null text is all zeros."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ~WHITE_SPACE)
    n_bytes, n_words = np.diff(offsets), np.diff(words.of_text)
    upper = _UPPER[data]
    # Second capitals of a word in the basic alphabet, and second bytes of accented capitals' pairs, both mark shouting.
    pairs = np.zeros(len(data), bool)
    pairs[1:] = upper[1:] & upper[:-1]
    pairs[offsets[:-1][n_bytes > 0]] = False
    same = np.zeros(len(words.start), bool)
    same[1:] = words.hash[1:] == words.hash[:-1]
    same[words.of_text[:-1][n_words > 0]] = False
    distinct = distinct_words(words.hash, words.text_no()) & np.uint64(TEXT_MASK)
    by_byte, by_word = 1 / np.maximum(n_bytes, 1), 1 / np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(n_words), counted(~WHITE_SPACE[data], offsets) * by_word, counted(pairs, offsets) * by_byte,
        counted(_DIGIT[data], offsets) * by_byte, counted(data == ord("|"), offsets) * by_word,
        counted(data == ord("!"), offsets) * by_word, counted(_SIGNS[data], offsets) * by_word,
        counted(_MARKS[data], offsets) * by_word, counted(data >= 128, offsets) * by_byte,
        counted(same, words.of_text) * by_word, np.bincount(distinct.astype(np.int64), minlength=len(n_words)) * by_word,
        counted(data == 10, offsets) * by_word,
    ]).astype(np.float64)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A shallow regression tree over ordered bins, as the value of each bin."""
    total = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    g, h = total(gradient), total(weight)
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + SMOOTHING)
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    a, b = np.array(cuts[:-1]), np.array(cuts[1:])
    return np.repeat((g[b] - g[a]) / (h[b] - h[a] + SMOOTHING), b - a)


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree with one cut of the first feature and a cut of the second on either side: its gain and values."""
    best, values = 0.0, np.zeros(gradient.shape)
    for cut in range(1, len(gradient)):
        halves = [(gradient[part].sum(0), weight[part].sum(0)) for part in (slice(None, cut), slice(cut, None))]
        leaves = [_tree(g, h, leaves=2) for g, h in halves]
        gain = sum(float((2 * v * g - v * v * (h + SMOOTHING / len(h))).sum()) for v, (g, h) in zip(leaves, halves))
        if gain > best:
            best, values = gain, np.vstack([np.tile(leaves[0], (cut, 1)), np.tile(leaves[1], (len(gradient) - cut, 1))])
    return best, values


@dataclass
class QualityModel:
    """Bin edges and lookup tables; the sum of a text's entries is the log-odds of good quality."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "left")]
        coarse = [np.searchsorted(edges, column, "left") for column, edges in zip(features.T, self.pair_edges)]
        for (i, j), table in self.pair_tables.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Quantiles between the distinct values, so that a value held by most rows doesn't hide the rest."""
    values, share = np.unique(column, return_counts=True)
    capped = np.cumsum(np.minimum(share, max(1, len(column) // bins)))
    at = np.unique(np.searchsorted(capped, capped[-1] * np.arange(1, bins) / bins)) if len(values) else []
    at = [i for i in at if i + 1 < len(values)]
    return (values[at] + values[np.add(at, 1)]) / 2 if len(at) else np.zeros(0)


def fit(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Boost the tables in turn; without rows of both kinds the model is the share of good rows, 0.5 without any."""
    share = (good.sum() + 1) / (len(good) + 2)
    n = features.shape[1]
    edges, coarse = ([_edges(c, bins) for c in features.T] for bins in (BINS, PAIR_BINS))
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if len(np.unique(good)) < 2:
        return model
    binned = [np.searchsorted(e, c, "left") for e, c in zip(edges, features.T)]
    total = np.full(len(good), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(n):
            size = len(model.tables[f])
            step = RATE * _tree(*(np.bincount(binned[f], x, size) for x in slopes()))
            model.tables[f] += step
            total += step[binned[f]]
    cells = {(i, j): np.searchsorted(coarse[i], features[:, i], "left") * (len(coarse[j]) + 1)
             + np.searchsorted(coarse[j], features[:, j], "left") for i, j in combinations(range(n), 2)}
    shape = lambda pair: tuple(len(coarse[i]) + 1 for i in pair)
    squares = lambda pair: [np.bincount(cells[pair], x, np.prod(shape(pair))).reshape(shape(pair)) for x in slopes()]
    chosen = sorted(cells, key=lambda pair: -_pair_tree(*squares(pair))[0])[:PAIRS]
    model.pair_tables = {pair: np.zeros(shape(pair)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * _pair_tree(*squares(pair))[1]
            model.pair_tables[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, good as 0 or 1) and the texts of ``documents``.

    At most ``most`` labelled rows are used. Rows without a label are left
    out; of repeated labels of a document the lowest counts.
    """
    clean = labels.filter("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))

    def described(batches):
        for batch in slices(batches, 0):
            rows = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], ["x", "good"])

    rows = (with_texts(documents, training_rows(clean, most)).select("text", F.col("good").cast("int").alias("good"))
            .mapInArrow(described, "x array<double>, good int").toArrow())
    x = np.array(rows["x"].to_pylist(), np.float64).reshape(-1, len(FEATURES))
    return fit(x, rows["good"].to_numpy().astype(np.float64))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability, 0 to 1, that the whole text is of good quality.

    Null and empty texts are scored as texts without words. Other columns of
    ``documents`` are not read, so their names don't matter.
    """

    def scored(batches):
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(text_features(batch.column(1))))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is at least ``least``."""
    position = documents.columns.index("text")

    def kept(batches):
        for batch in slices(batches, position):
            yield batch.filter(pa.array(model.score(text_features(batch.column(position))) >= least))

    return documents.mapInArrow(kept, documents.schema)
