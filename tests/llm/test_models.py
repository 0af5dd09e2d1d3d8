"""Model sums and chains against plain loops, and repeated queries, on values made up for the tests."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from flatscope.llm import language, quality, topk, toxicity


def test_forward_backward_equals_all_label_paths():
    rng = np.random.default_rng(2)
    steps, labels = 5, 3
    score, change = rng.normal(size=(steps, 2, labels)), rng.normal(size=(labels, labels))
    there = np.ones((steps, 2), bool)
    there[3:, 1] = False
    chance, changes = language.forward_backward(score, there, change)
    want_changes = np.zeros((labels, labels))
    for chain, length in enumerate((5, 3)):
        weight = {path: math.exp(sum(score[t, chain, y] for t, y in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
                  for path in product(range(labels), repeat=length)}
        total = sum(weight.values())
        for t in range(length):
            assert chance[t, chain] == pytest.approx([sum(w for path, w in weight.items() if path[t] == y) / total for y in range(labels)])
        for path, w in weight.items():
            for a, b in zip(path, path[1:]):
                want_changes[a, b] += w / total
    assert changes == pytest.approx(want_changes)


def test_words_at_chain_borders_know_their_neighbours(monkeypatch):
    rng = np.random.default_rng(4)
    syllables = {"xa": ["lor", "min", "ta", "sed"], "xb": ["ska", "vne", "pro", "dzy"]}
    words = {lang: ["".join(rng.choice(s, 2)) for _ in range(300)] for lang, s in syllables.items()}
    model = language.fit([" ".join(w) for w in words.values()], list(words))
    mixed = ["ta", *words["xa"][:130], "q", *words["xb"][:90], "x", "y"]
    texts = pa.array([" ".join(mixed), None, "", "lor", " ".join(mixed[:48]), " ".join(mixed[:49])])
    parts, offsets = model.words(texts)
    assert offsets.tolist() == [0, 224, 224, 224, 225, 273, 322]
    monkeypatch.setattr(language, "CHAIN", 1000)
    whole, _ = model.words(texts)
    assert np.abs(parts - whole).max() < 0.01


def test_quality_is_the_sum_of_its_tables():
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(500, 4)), 1)
    model = quality.fit(x, (x[:, 0] * x[:, 1] + x[:, 2] > 0).astype(float))
    assert model.pair_tables
    for row, got in zip(x, model.score(x)):
        place = lambda edges, value: sum(edge < value for edge in edges)
        total = model.base + sum(table[place(edges, v)] for v, edges, table in zip(row, model.edges, model.tables))
        total += sum(table[place(model.pair_edges[i], row[i]), place(model.pair_edges[j], row[j])] for (i, j), table in model.pair_tables.items())
        assert got == pytest.approx(1 / (1 + math.exp(-total)))


def test_toxicity_leans_on_earlier_categories():
    texts = ["one two", "two three two", "", None, "three"] * 20
    y = np.array([[1, 1], [0, 1], [0, 0], [0, 0], [0, 0]] * 20, float)
    row, key = toxicity.word_keys(pa.array(texts))
    vocabulary = np.unique(key)
    chain = toxicity.fit_chain(row, np.searchsorted(vocabulary, key), vocabulary, y, ["first", "toxic"])
    found = chain.probabilities(pa.array([*texts[:5], "unknown"]))
    for i, text in enumerate([*texts[:5], "unknown"]):
        words = toxicity.word_keys(pa.array([text], pa.string()))[1]
        earlier = []
        for k, model in enumerate(chain.models):
            total = model.base + sum(model.words[list(vocabulary).index(w)] for w in words if w in vocabulary)
            sure = [min(max(p, 1e-4), 1 - 1e-4) for p in earlier]
            total += sum(weight * math.log(p / (1 - p)) for weight, p in zip(model.earlier, sure))
            earlier.append(1 / (1 + math.exp(-total)))
            assert found[i, k] == pytest.approx(earlier[-1], abs=1e-3)
    assert chain.models[1].earlier[0] != 0


def test_a_repeated_query_is_asked_once(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([rows[0], rows[0], (1, [2.0, 0.0])], vectors.schema)
    got = topk.nearest(vectors, queries, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 256 * 128), (1, 2, 3, 0)]
