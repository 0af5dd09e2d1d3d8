"""Close spellings against the distances of all pairs, on texts made up for the tests."""

import random

from flatscope.operators.spellings import close_spellings, location_spelling_matches


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _digits(text):
    return [c for c in text if c in "0123456789"]


def test_close_spellings_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = {""} | {"".join(rng.choices("ab1", k=rng.randrange(6))) for _ in range(100)}
    for length in (3, 20, 62, 64, 66, 68, 80, 130, 3000):
        base = rng.choices("abcdeł😀 1", k=length)
        for _ in range(30 if length < 1000 else 3):
            text = list(base)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.randrange(2)] = rng.choice(["", "x", "1", "ł"])
            texts.add("".join(text))
    texts = sorted(texts)
    want = {(a, b, _distance(a, b)) for i, a in enumerate(texts) for b in texts[i + 1:]
            if abs(len(a) - len(b)) <= 2 and _digits(a) == _digits(b)}
    got = [tuple(r) for r in close_spellings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert sorted(got) == sorted(pair for pair in want if pair[2] <= 2)


def test_cards_of_one_text_are_added_up(spark):
    counted = spark.createDataFrame([("olx", "Town, Est", 2), ("ot", "Town, Est", 3), ("ot", "Town, East", 9), ("ot", "Town, East 1", 1),
                                     ("ot", "Town, East 2", 1)], "source string, raw_location string, cards long")
    assert [tuple(r) for r in location_spelling_matches(counted).collect()] == [("Town, East", "Town, Est", 1, 9, 5)]
    assert location_spelling_matches(counted.limit(0)).count() == 0


def test_counted_cards_are_read_once(spark, scratch):
    rows = [("Town, Est", 2), ("Town, East", 9), ("", 1), ("x", 4), ("Town, Est", 2), (None, 3), (None, 1)]
    spark.createDataFrame(rows, "raw_location string, cards long").write.parquet(f"{scratch}/counted")
    matches = location_spelling_matches(spark.read.parquet(f"{scratch}/counted"))
    assert matches.inputFiles() == []
    assert sorted(tuple(r) for r in matches.collect()) == [("", "x", 1, 1, 4), ("Town, East", "Town, Est", 1, 9, 4)]
