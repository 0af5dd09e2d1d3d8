"""Shared passages against a search for every window, on texts made up for the tests."""

import random
import re

from flatscope.llm import contamination

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, tests):
    answer = []
    for doc_id, text in docs:
        own, hit, items = words(text), set(), set()
        for item_id, test in tests:
            asked = words(test)
            n = min(len(asked), 10)
            windows = {tuple(asked[i:i + n]) for i in range(len(asked) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items.add(item_id)
        answer.append((doc_id, len(own), len(hit), sorted(items)))
    return sorted(answer, key=str)


def test_passages_equal_a_search_for_every_window(spark):
    rng = random.Random(3)
    some = lambda n: rng.choices(["ab", "CD", "é", "7", "ef"], k=n)
    tests = [(f"t{i}", rng.choice([" ", ", ", "\n"]).join(some(rng.choice([1, 3, 6, 9, 10, 11, 30])) + ["x"] * (i % 3))) for i in range(40)]
    tests = [t for t in tests if len(words(t[1])) > 2] + [("t1", "one two"), ("t98", None), ("t99", "...")]
    docs = []
    for i in range(300):
        parts = [" ".join(some(rng.randrange(25)))]
        for _ in range(rng.randrange(3)):
            asked = words(rng.choice(tests)[1])
            start = rng.randrange(max(1, len(asked) - 9))
            parts += ["-".join(asked[start:start + rng.randrange(8, 25)]), "zz " * rng.randrange(2)]
        docs.append((i // 2, " ".join(parts)))
    docs += [(900, None), (901, ""), (902, "ab " * 30_000), (903, "a" * 50_000), (None, tests[0][1]), (904, "One, TWO!")]
    documents = spark.createDataFrame([(i, t, "r", 1, "w") for i, t in docs], "doc_id long, text string, row string, salt int, window string")
    benchmark = spark.createDataFrame([(i, t, "h") for i, t in tests], "item_id string, text string, hash string")
    got = contamination.shared_passages(documents, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got), key=str) == expected(docs, tests)
    assert all(r.n_hit == len({w for p in r.places for w in range(p.start, p.behind)}) for r in got)
    assert contamination.shared_passages(documents, benchmark.filter("item_id = ''")).filter("n_hit = 0").count() == len(docs)
    assert contamination.shared_passages(documents.filter("doc_id < 0"), benchmark).count() == 0
