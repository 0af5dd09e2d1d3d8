"""Table-level behaviour of conformance, rejects, plausibility and dedup."""

import re

from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.operators import cards
from flatscope.sources.tables import OFFER_CARDS_SCHEMA, PORTALS_SCHEMA, Portal

PORTALS = {"olx": Portal("olx", "A", "https://a.example", "/", "page", "div.c", "h4", "p", "p", None, "span",
                         "a", "a", True),
           "ot": Portal("ot", "B", "https://b.example", "/", "strona", "div.d", "h2", "p", "p", "span", "p",
                        "a", "a", True)}

CARD_COLS = "card_id bigint, source string, title string, price_text string, location_text string, " \
            "date_text string, area_text string, href string"


def _cards(spark, rows):
    return spark.createDataFrame(rows, CARD_COLS)


def test_reasons_in_order(spark):
    # Card texts made up for the test.
    rows = [
        (1, "olx", None, "500 000 zł", "Wyrwin, Oak - dziś", None, "50 m²", "/d/1"),
        (2, "olx", "", "500 000 zł", "Wyrwin, Oak - dziś", None, "50 m²", "/d/2"),
        (3, "olx", "t", "500 000 zł", "Wyrwin, Oak - dziś", None, "50 m²", ""),
        (4, "ot", "t", "Zapytaj o cenę", "Wyrwin, Oak", "dziś", "50 m2", "https://b/4"),
        (5, "ot", "t", "500 000 zł", "Wyrwin, Oak", "dziś", "50,5 m²", "https://b/5"),
        (6, "olx", "t", "500 000 zł", "Wyrwin, Oak - dziś", None, "0 m²", "/d/6"),
        (7, "ot", "t", "500 000 zł", "Wyrwin, Oak", None, "50 m2", "https://b/7"),
    ]
    conformed = cards.conform_cards(_cards(spark, rows), PORTALS, keep_raw=True)
    got = dict(cards.with_reject_reason(conformed).select("card_id", "reason").collect())
    assert got == {1: "missing_field", 2: None, 3: "bad_link", 4: "bad_price", 5: "bad_area", 6: "zero_area",
                   7: "missing_field"}
    valid, rejects = cards.reject_malformed(conformed)
    assert sorted(r.card_id for r in valid.collect()) == [2]
    assert rejects.filter(F.col("card_id") == 3).first().href == ""


def test_prices_of_odd_cards(spark):
    # Card texts made up for the test.
    texts = [None, "", " \u00a0", "Zapytaj o cenę", "Nowa cena 600 000 zł 550 000", "Nowa cena", "499 999,50 zł do negocjacji", "550000"]
    rows = [(i, source, "t", price, "Wyrwin", "dziś", "50 m2", "/d/1") for source in ("olx", "ot", "other", None) for i, price in enumerate(texts)]
    got = cards.conform_cards(_cards(spark, rows + rows[-1:] + rows[:1]), PORTALS).select("source", "card_id", "price").collect()
    olx = [None] * 6 + [499999.5, 550000.0]
    ot = [None] * 4 + [600000550000.0, None, 499999.5, 550000.0]
    want = [(source, i, price) for source, prices in (("olx", olx), ("ot", ot), ("other", [None] * 8), (None, [None] * 8))
            for i, price in enumerate(prices)]
    assert [tuple(r) for r in got] == want + want[-1:] + want[:1]


def test_plausibility_thresholds_are_strict(spark):
    df = spark.createDataFrame(
        [(1, 300000.0, 15.0), (2, 300000.0, 15.1), (3, 300000.0, 20.0), (4, 50000.0, 50.0), (5, 50001.0, 50.0)],
        "id int, price double, m2 double").withColumn("price_per_m2", F.col("price") / F.col("m2"))
    assert sorted(r.id for r in cards.filter_plausible(df).collect()) == [2, 3, 5]


def test_dedup_is_per_portal_and_day_and_idempotent(spark):
    row = ("Wyrwin, Oak", 1.0, 2.0, 0.5, "d", "t", "u")
    df = spark.createDataFrame(
        [("olx", "2026-05-01", *row), ("olx", "2026-05-01", *row), ("ot", "2026-05-01", *row),
         ("olx", "2026-05-02", *row), ("olx", "2026-05-01", *row[:4], "other date", *row[5:])],
        "source string, run_date string, location string, price double, m2 double, price_per_m2 double, "
        "date_text string, title string, url string")
    once = cards.dedup_listings(df)
    assert once.count() == 4
    assert cards.dedup_listings(once).exceptAll(once).count() == 0


def test_funnel_adds_up_and_matches_listings(spark, data_root):
    root = f"{data_root}/sf0.01"
    funnel = jobs.card_funnel_counts(spark, root).collect()
    assert funnel
    for r in funnel:
        assert r.cards == r.rejected + r.implausible + r.duplicates + r.listings
    listings = jobs.cards_to_listings(spark, root)
    assert sum(r.listings for r in funnel) == listings.count()
    nulls = listings.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in listings.columns]).first()
    assert all(v == 0 for v in nulls)


def test_conform_plan_has_no_python(spark, data_root):
    df = jobs.conform_cards(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_rejects_keep_their_texts_and_nothing_else_is_held(spark, scratch, monkeypatch):
    # Cards made up for the test: a good one delivered twice, rejects, a card of no portal and one without an id.
    texts = {1: ("t", "500 000 zł", "Wyrwin - dziś", None, "50 m²", "/d/1"), 2: ("t", None, "Wyrwin", None, "50 m²", "/d/2"),
             3: ("t", "500 000 zł", " Wyrwin ", None, "0 m²", "/d/3"), None: (None,) * 6}
    rows = [(i, "olx", "c", 1, 1, *texts[i], None, None) for i in (1, 2, 3, None, 1)] + [(4, None, "c", 1, 1, *texts[1], None, None)]
    spark.createDataFrame(rows, OFFER_CARDS_SCHEMA).write.parquet(f"{scratch}/offer_cards.parquet")
    spark.createDataFrame([], PORTALS_SCHEMA).write.parquet(f"{scratch}/portals.parquet")
    seen = []

    def quarantine(rejects, path):
        seen.append((rejects._jdf.queryExecution().withCachedData().toString(), {r.card_id: tuple(r)[2:] for r in rejects.collect()}))

    monkeypatch.setattr(jobs, "write_quarantine", quarantine)
    got = {r.card_id: (r.source, r.reason) for r in jobs.reject_malformed(spark, scratch).collect()}
    assert got == {1: ("olx", None), 2: ("olx", "missing_field"), 3: ("olx", "zero_area"), None: ("olx", "missing_field"), 4: (None, "bad_price")}
    [(plan, rejects)] = seen
    assert rejects == {2: (*texts[2], "missing_field"), 3: ("t", "500 000 zł", "Wyrwin", None, "0 m²", "/d/3", "zero_area"),
                       None: (*texts[None], "missing_field"), 4: (*texts[1], "bad_price")}
    held = re.search(r"InMemoryRelation \[(.*?)\]", plan)[1]
    assert [c.split("#")[0] for c in held.split(", ")] == ["card_id", "source", "reason", "raw"]
