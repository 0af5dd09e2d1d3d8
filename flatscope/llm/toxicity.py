"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other. Each has a logistic model
over the words of a text and over the probabilities of all earlier categories,
so a later model can lean on what the earlier ones found. While training,
those earlier probabilities come from models that did not see the row
(out-of-fold), as they do for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.labelled import training_rows, with_texts
from flatscope.llm.texts import LETTERS, LOWER, TEXT_BITS, TEXT_MASK, distinct_words, find_words, range_hashes, slices, text_bytes
from flatscope.session import work_dir

TRAINING_ROWS = 10_000
VOCABULARY = 4096
BEGINNINGS = (4, 5)
LEAST_TEXTS, LEAST_EVIDENCE = 3, 4.0
FOLDS, STEPS, RIDGE = 3, 150, 1e-4
TOXIC_WEIGHT = 5.0  # a missed toxic text weighs more than a false alarm


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text, ignoring the case of A-Z: text numbers and keys.

    Beginnings carry over to forms of a word that no training text has.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, LETTERS)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = [words.end, *[np.minimum(words.end, words.start + n) for n in BEGINNINGS]]
    keys = distinct_words(range_hashes(data, words.start, *ends), np.tile(words.text_no(), len(ends)))
    row = (keys & np.uint64(TEXT_MASK)).astype(np.int64)
    order = np.argsort(row, kind="stable")
    return row[order], (keys >> np.uint64(TEXT_BITS)).astype(np.int64)[order]


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4) / (1 - np.clip(p, 1e-4, 1 - 1e-4)))


@dataclass
class Linear:
    """A logistic model: weights of the words, weights of the earlier categories' log-odds, and a base."""

    words: np.ndarray
    earlier: np.ndarray
    base: float

    def probability(self, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = np.bincount(row, self.words[word], len(earlier)) + earlier @ self.earlier + self.base
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(row: np.ndarray, word: np.ndarray, n_words: int, earlier: np.ndarray, y: np.ndarray) -> Linear:
    """Logistic regression with a ridge penalty, by gradient steps scaled for each weight (Adam)."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Linear(np.zeros(n_words), np.zeros(earlier.shape[1]), float(_logit(np.array(share))))
    if len(np.unique(y)) < 2:
        return model
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.words, model.earlier, np.zeros(1))]
    for step in range(1, STEPS + 1):
        off = (model.probability(row, word, earlier) - y) * np.where(y > 0, TOXIC_WEIGHT, 1.0) / len(y)
        slopes = (np.bincount(word, off[row], n_words) + RIDGE * model.words,
                  off @ earlier + RIDGE * model.earlier, np.array([off.sum()]))
        moves = []
        for slope, s in zip(slopes, state):
            s[0] += 0.1 * (slope - s[0])
            s[1] += 0.01 * (slope**2 - s[1])
            moves.append(0.15 * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.99**step)) + 1e-8))
        model.words, model.earlier = model.words - moves[0], model.earlier - moves[1]
        model.base -= float(moves[2][0])
    return model


@dataclass
class ToxicityChain:
    """The categories in order, the vocabulary as sorted word keys, and a model for each category."""

    categories: list[str]
    vocabulary: np.ndarray
    models: list[Linear]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column for each category."""
        row, key = word_keys(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, key), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[at] == key if len(self.vocabulary) else np.zeros(len(key), bool)
        return self._chain(row[known], at[known], len(texts))

    def _chain(self, row: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        found = np.zeros((n, 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(row, word, _logit(found))])
        return found


def fit_chain(row: np.ndarray, word: np.ndarray, vocabulary: np.ndarray, y: np.ndarray, categories: list[str]) -> ToxicityChain:
    """``row`` and ``word`` list the known words of each training text, ``y`` has a 0/1 column for each category."""
    n, models, held = len(y), [], np.arange(len(y)) % FOLDS
    earlier = np.zeros((n, 0))
    for k in range(len(categories)):
        apart = np.zeros(n)
        for fold in range(FOLDS):
            rest = held != fold
            use = rest[row]
            model = _fit((np.cumsum(rest) - 1)[row[use]], word[use], len(vocabulary), earlier[rest], y[rest, k])
            apart[~rest] = model.probability(row, word, earlier)[~rest]
        models.append(_fit(row, word, len(vocabulary), earlier, y[:, k]))
        earlier = np.column_stack([earlier, _logit(apart)])
    return ToxicityChain(categories, vocabulary, models)


def train(documents: DataFrame, labels: DataFrame, terms: dict[str, list[str]], most: int = TRAINING_ROWS) -> ToxicityChain:
    """Learn the chain from ``labels`` (doc_id, toxic as 0 or 1) and the texts of ``documents``.

    The chain predicts one category for each entry of ``terms`` - toxic texts
    with one of its words - and ``toxic`` itself last. At most ``most``
    labelled rows are used; rows without a label are left out, and repeated
    labels of a document count as toxic if one of them does. The vocabulary is
    made of the words and word beginnings whose share of texts differs most
    between toxic texts and others. Without labelled rows every probability is
    one half.
    """
    categories = [*terms, "toxic"]
    known = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    has = {name: F.coalesce(F.lower("text").rlike(rf"(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})"), F.lit(False))
           for name, words in terms.items()}
    rows = with_texts(documents, training_rows(known, most)).withColumns(
        {name: F.col("toxic") * found.cast("int") for name, found in has.items()})

    def listed(batches):
        for batch in slices(batches, 1):
            row, key = word_keys(batch.column(1))
            at = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(at), pa.array(key)), *batch.columns[2:]],
                ["doc_id", "words", *categories])

    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, words array<long>"
    listing = (rows.select("doc_id", "text", *categories)
               .mapInArrow(listed, ", ".join([kinds, *[f"{c} int" for c in categories]])))
    work_dir(documents.sparkSession)
    listing = listing.checkpoint()
    last = F.col(categories[-1])
    n, n_last = listing.agg(F.count(F.lit(1)), F.coalesce(F.sum(last), F.lit(0))).first()
    share = n_last / max(n, 1)
    spread = max((share * (1 - share)) ** 0.5, 1e-6)
    counts = listing.select(F.explode("words").alias("word"), last.alias("y")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("with"))
    evidence = F.abs(F.col("with") - F.lit(share) * F.col("n")) / (F.lit(spread) * F.sqrt("n"))
    chosen = (counts.filter(F.col("n") >= LEAST_TEXTS).select("word", evidence.alias("evidence"))
              .filter(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(VOCABULARY))
    vocabulary = np.array(sorted(r.word for r in chosen.collect()), np.int64)
    # Only the chosen words of the bounded training rows reach the model.
    in_vocabulary = F.array_intersect("words", F.array(*[F.lit(int(w)) for w in vocabulary]).cast("array<long>"))
    sample = listing.select("doc_id", in_vocabulary.alias("words"), *categories).toArrow().sort_by("doc_id")
    words = sample["words"].combine_chunks()
    size = np.diff(words.offsets.to_numpy()) if len(words) else np.zeros(0, np.int64)
    y = np.column_stack([sample[c].to_numpy() for c in categories]).astype(np.float64)
    return fit_chain(np.repeat(np.arange(len(size)), size), np.searchsorted(vocabulary, words.flatten().to_numpy()),
                     vocabulary, y, categories)


def score(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """doc_id and one probability column for each category, for every row and its whole text.

    Null and empty texts are scored as texts without words. Other columns of
    ``documents`` are not read.
    """

    def scored(batches):
        for batch in slices(batches, 1):
            found = chain.probabilities(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in found.T]], ["doc_id", *chain.categories])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scored, ", ".join([f"doc_id {kind}", *[f"{c} double" for c in chain.categories]]))


def keep(documents: DataFrame, chain: ToxicityChain, most: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose probability of being toxic is under ``most``."""
    position = documents.columns.index("text")

    def kept(batches):
        for batch in slices(batches, position):
            yield batch.filter(pa.array(chain.probabilities(batch.column(position))[:, -1] < most))

    return documents.mapInArrow(kept, documents.schema)
