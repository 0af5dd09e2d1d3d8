"""Languages of the words of a text by a linear-chain conditional random field.

Every word has features: its beginning and end, its letter n-grams, and
whether it stands in the lexicon of frequent words. Learned weights turn them
into a score for each language, and learned transitions say how likely the
language changes from one word to the next. The forward-backward algorithm
gives each word's probabilities within its chain, so a text that switches
between languages is labelled word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.labelled import training_rows, with_texts
from flatscope.llm.texts import LETTERS, find_words, slices, text_bytes

TRAINING_ROWS = 3000
TRAINING_LETTERS = 1500  # of each training row, from a place chosen by its id
LEXICON = 4096
BUCKETS = 1 << 15
CHAIN, MARGIN = 64, 8  # words of a chain, and those that it shares with the next one on either side of their border
EPOCHS, CHAINS_AT_ONCE, STEP = 3, 500, 0.15


def word_features(texts: pa.Array, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, the words' n + 1 offsets into them, and the texts' offsets into the words.

    Letter pairs and triples include the gaps around a word, so those at its
    ends are its affixes. Numbers from 2 * BUCKETS on are the lexicon's words;
    the last one stands for all others.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    words = find_words(data, offsets, LETTERS)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), words.of_text
    size = words.end - words.start
    at = np.repeat(words.start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    inside = np.zeros(len(data) + 2, np.int64)
    inside[at + 1] = data[at]
    # A neighbouring text's letter is not part of this word.
    before, after = inside[at], inside[at + 2]
    before[np.cumsum(size) - size] = 0
    after[np.cumsum(size) - 1] = 0
    own = inside[at + 1]
    triples = ((before * 65_599 + own) * 65_599 + after) * 0x9E3779B1 >> 12 & (BUCKETS - 1)
    pairs = (before * 65_599 + own) * 0x9E3779B1 >> 12 & (BUCKETS - 1)
    place = np.minimum(np.searchsorted(lexicon, words.hash), max(0, len(lexicon) - 1))
    known = lexicon[place] == words.hash if len(lexicon) else np.zeros(len(place), bool)
    ends = np.concatenate([[0], np.cumsum(2 * size + 1)])
    features = np.empty(ends[-1], np.int64)
    whole = ends[1:] - 1
    letters = np.ones(len(features), bool)
    letters[whole] = False
    features[letters] = np.column_stack([triples, pairs + BUCKETS]).ravel()
    features[whole] = 2 * BUCKETS + np.where(known, place, len(lexicon))
    return features, ends, words.of_text


def forward_backward(score: np.ndarray, there: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities [step, chain, label] of each word, and the expected number of label changes [from, to].

    ``score`` [step, chain, label] and ``change`` [from, to] are logarithms;
    ``there`` [step, chain] is false behind a chain's last word.
    """
    steps = len(score)
    emit = np.exp(score - score.max(axis=2, keepdims=True))
    move = np.exp(change)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[t - 1] @ move) * emit[t]
        ahead[t] = np.where(there[t][:, None], now / now.sum(axis=1, keepdims=True), ahead[t - 1])
    for t in range(steps - 2, -1, -1):
        now = (back[t + 1] * emit[t + 1]) @ move.T
        back[t] = np.where(there[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1.0)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    both = ahead[:-1, :, :, None] * move * (emit[1:] * back[1:])[:, :, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    return chance, (both * there[1:, :, None, None]).sum(axis=(0, 1))


@dataclass
class LanguageModel:
    """The languages, the lexicon as sorted word hashes, the features' weights and the transitions."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and the texts' offsets into the words."""
        features, ends, of_text = word_features(texts, self.lexicon)
        n, labels = len(ends) - 1, len(self.languages)
        if not n:
            return np.zeros((0, labels)), of_text
        score = np.add.reduceat(self.weights[features], ends[:-1], axis=0)
        size, step = np.diff(of_text), CHAIN - 2 * MARGIN
        chains = -(-size // step)
        before = np.cumsum(chains) - chains
        number = np.arange(int(chains.sum())) - np.repeat(before, chains)
        first = np.repeat(of_text[:-1], chains) + np.maximum(number * step - MARGIN, 0)
        word = first + np.arange(CHAIN)[:, None]
        there = word < np.repeat(of_text[1:], chains)
        chance = self._chances(np.where(there[:, :, None], score[np.minimum(word, n - 1)], np.float32(0)), there)
        # Each word's result comes from the chain that knows most words around it.
        own = np.repeat(before, size) + (np.arange(n) - np.repeat(of_text[:-1], size)) // step
        return chance[np.arange(n) - first[own], own], of_text

    def _chances(self, score: np.ndarray, there: np.ndarray) -> np.ndarray:
        return forward_backward(score, there, self.change.astype(np.float32))[0]


def fit(texts: list[str], language: list[str]) -> LanguageModel:
    """Learn from texts of known language.

    The training chains switch language: each is put together from pieces of 4
    to 32 words of different texts. Weights move by gradient steps scaled for
    each weight (AdaGrad).
    """
    languages = sorted(set(language))
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros((0, 0)))
    labels = len(languages)
    data, offsets = text_bytes(pc.utf8_lower(pa.array(texts, pa.string())))
    seen, often = np.unique(find_words(data, offsets, LETTERS).hash, return_counts=True)
    lexicon = np.sort(seen[np.lexsort((seen, -often))[:LEXICON]])
    features, ends, of_text = word_features(pa.array(texts, pa.string()), lexicon)
    gold = np.repeat(np.searchsorted(languages, language), np.diff(of_text))
    weights = np.zeros((2 * BUCKETS + len(lexicon) + 1, labels))
    change = np.zeros((labels, labels))
    squares, change_squares = np.full(weights.shape, 1e-3), np.full(change.shape, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        cuts = np.unique(np.concatenate([of_text, np.cumsum(rng.integers(4, 33, len(gold) // 4 + 1))]))
        cuts = cuts[cuts <= len(gold)]
        pieces = rng.permutation(len(cuts) - 1)
        size = np.diff(cuts)[pieces]
        order = np.repeat(cuts[pieces] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        for at in range(0, len(order), CHAIN * CHAINS_AT_ONCE):
            chosen = order[at:at + CHAIN * CHAINS_AT_ONCE]
            length = ends[chosen + 1] - ends[chosen]
            own = features[np.repeat(ends[chosen] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))]
            score = np.add.reduceat(weights[own], np.cumsum(length) - length, axis=0)
            chains = -(-len(chosen) // CHAIN)
            pad = lambda x: np.swapaxes(np.concatenate([x, np.zeros((chains * CHAIN - len(x), *x.shape[1:]), x.dtype)])
                                        .reshape(chains, CHAIN, *x.shape[1:]), 0, 1)
            there, y = pad(np.ones(len(chosen), bool)), pad(gold[chosen])
            chance, changes = forward_backward(pad(score), there, change)
            off = np.swapaxes(np.eye(labels)[y] - chance, 0, 1).reshape(-1, labels)[:len(chosen)]
            slope = np.column_stack([np.bincount(own, np.repeat(off[:, k], length), len(weights)) for k in range(labels)])
            squares += slope**2
            weights += STEP * slope / np.sqrt(squares)
            real = there[1:]
            counts = np.bincount((y[:-1] * labels + y[1:])[real], minlength=labels**2).reshape(labels, labels)
            change_squares += (counts - changes)**2
            change += STEP * (counts - changes) / np.sqrt(change_squares)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), change)


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``labels`` (doc_id, lang) and the texts of ``documents``.

    At most ``most`` rows are used, each with ``TRAINING_LETTERS`` letters
    from a place that its id decides; rows with a null language or text are
    left out. Without any row the model knows no language.
    """
    known = (labels.filter("doc_id IS NOT NULL AND lang IS NOT NULL").groupBy("doc_id").agg(F.min("lang").alias("lang")))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - TRAINING_LETTERS, F.lit(1))) + 1
    rows = (with_texts(documents, training_rows(known, most)).filter("text IS NOT NULL").orderBy("doc_id")
            .select("lang", F.substring("text", start.cast("int"), F.lit(TRAINING_LETTERS)).alias("text")).toArrow())
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans for every row and its whole text.

    ``spans`` lists the runs of words of one language in order: language and
    number of words. ``lang_pred`` is the language with the highest mean
    probability over all words, and ``score`` that mean. A text that is null
    or has no letters is ``und`` with score 0 and no spans. Only doc_id and
    text are read.
    """
    names = np.array([*model.languages, "und"], dtype=object)

    def labelled(batches):
        for batch in slices(batches, 1):
            texts = batch.column(1)
            # A text without A-Z may still hold letters; only then each character is looked at.
            data, offsets = text_bytes(texts)
            plain = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 128))])
            lettered = plain[offsets[1:]] > plain[offsets[:-1]]
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
            if model.languages:
                chance, of_text = model.words(texts)
            else:
                chance, of_text = np.zeros((0, 1)), np.zeros(len(texts) + 1, np.int64)
            total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=np.float64)])
            mean = (total[of_text[1:]] - total[of_text[:-1]]) / np.maximum(np.diff(of_text), 1)[:, None]
            lettered &= np.diff(of_text) > 0
            best = np.where(lettered, mean.argmax(axis=1), len(names) - 1)
            word = chance.argmax(axis=1) if len(chance) else np.zeros(0, np.int64)
            first = np.ones(len(word), bool)
            first[1:] = word[1:] != word[:-1]
            first[of_text[:-1][np.diff(of_text) > 0]] = True
            first &= np.repeat(lettered, np.diff(of_text))
            begin = np.flatnonzero(first)
            stop = np.minimum(np.append(begin[1:], len(word)), of_text[np.searchsorted(of_text, begin, "right")])[:len(begin)]
            spans = pa.StructArray.from_arrays([pa.array(names[word[begin]], pa.string()), pa.array(stop - begin, pa.int32())], ["lang", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.where(lettered, np.clip(mean.max(axis=1), 0, 1), 0.0)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, of_text), pa.int32()), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        labelled, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang: string, words: int>>")
