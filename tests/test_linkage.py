"""Flats matched across portals by learned weights, on offers made up for the tests."""

import datetime as dt
import random

from flatscope.operators.linkage import flat_match_probabilities, learn_match_probabilities
from flatscope.sources.tables import LISTING_SCHEMA

DAY = dt.date(2026, 5, 5)


def _records(spark, rows):
    """Records from (portal, price, m2, title, url)."""
    return spark.createDataFrame([(i, DAY, source, "Town, East", price, m2, None, None, title, url)
                                  for i, (source, price, m2, title, url) in enumerate(rows)], LISTING_SCHEMA)


def test_weights_of_a_known_mixture_are_found():
    # Of 10,000 pairs three in ten are matches; facts vary independently within matches and within the rest.
    match = [(0.05, 0.05, 0.3, 0.6), (0.1, 0.3, 0.6), (0.05, 0.05, 0.5, 0.4)]
    chance = [(0.7, 0.2, 0.08, 0.02), (0.6, 0.3, 0.1), (0.5, 0.4, 0.08, 0.02)]
    patterns, truth = {}, {}
    for p in range(4):
        for a in range(3):
            for t in range(4):
                yes, no = (share * w[0][p] * w[1][a] * w[2][t] for share, w in ((0.3, match), (0.7, chance)))
                patterns[p, a, t], truth[p, a, t] = round(1_000_000 * (yes + no)), yes / (yes + no)
    learned = learn_match_probabilities(patterns)
    assert all(abs(learned[k] - truth[k]) < 0.02 for k in truth)
    assert learn_match_probabilities({}) == {}


def test_edited_offers_are_matched(spark):
    rng = random.Random(3)
    words = ["sunny", "quiet", "large", "new", "cosy", "green", "old", "bright", "garden", "river", "balcony", "lift"]
    rows, twins = [], set()
    for i in range(400):
        price, m2, title = float(rng.randrange(300, 900) * 1000), rng.randrange(250, 900) / 10, rng.sample(words, 5)
        rows.append(("olx", price, m2, " ".join(title).upper(), f"a{i}"))
        if i % 2:
            rows.append(("ot", price * rng.choice([1, 0.97]), m2, "  " + " ".join(title[:4]), f"b{i}"))
            twins.add((f"a{i}", f"b{i}"))
        else:
            rows.append(("ot", float(rng.randrange(300, 900) * 1000), m2, " ".join(rng.sample(words, 5)), f"b{i}"))
    got = flat_match_probabilities(_records(spark, rows + rows[:50])).collect()
    found = {(r.olx_url, r.ot_url) for r in got}
    assert len(found) == len(got) and all(0.5 <= r.match_probability <= 1 for r in got)
    assert len(found & twins) >= 0.95 * len(twins) and len(found & twins) >= 0.95 * len(found)


def test_odd_offers(spark):
    rows = [("olx", 0.0, 0.0, "", "a"), ("ot", 0.0, 0.0, " ", "b"), ("ot", None, 1.0, "t", "c"), ("ot", 1.0, 1.0, None, "d"), ("nd", 0.0, 0.0, "", "e")]
    assert {(r.olx_url, r.ot_url) for r in flat_match_probabilities(_records(spark, rows)).collect()} <= {("a", "b")}
    assert flat_match_probabilities(_records(spark, rows[:1])).count() == 0
