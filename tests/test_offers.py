"""Offers beside their like, price index laws, cards as CSV, and restated reports, on rows made up for the tests."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from flatscope.operators import offers
from flatscope.plans import restatements
from flatscope.sinks.card_csv import read_cards_csv, write_cards_csv
from flatscope.sources.tables import LISTING_SCHEMA, OFFER_CARDS_SCHEMA, load_portals, read_table

DAY = dt.date(2026, 5, 5)


def _records(spark, rows):
    """Records from (day, url, price, m2) or with a date text as fifth value."""
    full = [(i, DAY + dt.timedelta(days=r[0]), "olx", "Town, East", r[2], r[3], None, (*r, None)[4], "t", r[1])
            for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def test_posting_dates(spark):
    cases = {
        " Odświeżono dnia 3 maja 2026": (dt.date(2026, 5, 3), True, 2), "A-B - DZIŚ": (DAY, False, 0),
        "wczoraj  o 23:59": (dt.date(2026, 5, 4), False, 1), "6.05.2026": (dt.date(2026, 5, 6), False, -1),
        "31.02.2026": (None, False, None), "3 may 2026": (None, False, None), "": (None, False, None),
        "odświeżono dnia dzisiaj o 7:00": (None, True, None), None: (None, False, None),
    }
    records = _records(spark, [(0, "u", 1.0, 1.0, text) for text in cases])
    got = {r.record_id: (r.posted_on, r.refreshed, r.age_days) for r in offers.offer_posting_dates(records).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_comparables_among_many_offers_of_one_area(spark):
    rows = [(0, f"u{i:03}", float(i + 1), 50.0) for i in range(200)] + [(0, "near", 7.0, 50.5), (0, "near", 7.0, 50.5)]
    got = {}
    for r in offers.comparable_offers(_records(spark, rows)).orderBy("rank").collect():
        got.setdefault(r.url, []).append(r.comparable_url)
    first = [f"u{i:03}" for i in range(6)]
    assert got["u199"] == got["near"] == first[:5]
    assert got["u002"] == [u for u in first if u != "u002"]
    assert offers.comparable_offers(_records(spark, rows[:1])).count() == 0


def test_price_index_ignores_a_changing_mix(spark):
    rows = [(0, "a", 100.0, 1.0), (0, "gone", 900.0, 1.0), (2, "a", 110.0, 1.0), (2, "new", 5.0, 1.0),
            (3, "other", 1.0, 1.0), (4, "a", 220.0, 1.0), (4, "other", 2.0, 1.0), (4, "other", 2.0, 1.0)]
    got = offers.matched_price_index(_records(spark, rows)).orderBy("run_date").collect()
    assert [r.matched for r in got] == [0, 1, 0, 1]
    assert [round(r.price_index, 6) for r in got] == [100, 110, 110, 220]


def test_card_texts_survive_csv(spark, scratch):
    texts = [None, "", " ", "\\N", "\\\\N", "\\", 'a\\"', '"', 'a"b,c', "\r", "a\r\nb\nc", " x ", "😀", "#", "x" * 200_000]
    at = dt.datetime(2026, 3, 29, 1, 30, 0, 123456)
    cards = spark.createDataFrame([(i, "olx", "c", 1, i, *[text] * 6, at, at) for i, text in enumerate(texts)],
                                  OFFER_CARDS_SCHEMA)
    for _ in range(2):
        write_cards_csv(cards, f"{scratch}/cards")
        assert read_cards_csv(spark, f"{scratch}/cards").orderBy("card_id").collect() == cards.collect()


def test_only_restated_days_are_published_again(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    runs = read_table(spark, root, "crawl_runs").select("crawl_id", "run_date")
    first_day = runs.agg(F.min("run_date")).first()[0]
    # All cards of the first day are on time, so only later days can change.
    on_time = F.when(F.col("run_date") == F.lit(first_day), F.col("scraped_at")).otherwise(F.col("ingested_at"))
    cards = read_table(spark, root, "offer_cards").join(runs, "crawl_id").withColumn("ingested_at", on_time)
    editions = restatements.location_editions(cards, load_portals(spark, root))
    restated = {f"run_date={r.run_date}" for r in editions.filter("restated").collect()}

    def files():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/reports/*/*.csv")}

    restatements.publish_edition(editions, "first", f"{scratch}/reports")
    before = files()
    restatements.republish_restated(editions, f"{scratch}/reports")
    after = files()
    kept = {os.path.basename(os.path.dirname(path)) for path, _ in before.items() & after.items()}
    replaced = {os.path.basename(os.path.dirname(path)) for path in before.keys() - after.keys()}
    assert replaced == restated and f"run_date={first_day}" in kept
