"""What was known of offers at past moments, on cards made up for the tests."""

import datetime as dt
import pathlib
import random

from pyspark.sql import functions as F

from flatscope.operators import knowledge
from flatscope.plans import arrivals
from flatscope.sources.tables import Portal

PORTALS = {"ot": Portal("ot", "B", "https://b.example", "/f/", "strona", None, None, None, None, None, None, None, None, True)}
T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
CARD = ("run_date date, source string, ingested_at timestamp, title string, price_text string, location_text string, date_text string, "
        "area_text string, href string")


def card(day, hour, price, url="https://b.example/x", location="Wyrwin, Oak"):
    return (T0.date() + dt.timedelta(days=day), "ot", T0 + dt.timedelta(hours=hour), "Flat", f"{price} zł", location, "dziś", "50 m2", url)


def test_every_past_view_can_be_reproduced(spark):
    rng = random.Random(1)
    rows = [card(day := rng.randrange(8), 24 * day + rng.choice([1, 1, 2, 30, 75, 200]), 100_000 * rng.randrange(2, 6), f"https://b.example/{rng.randrange(9)}")
            for _ in range(250)]
    known = knowledge.known_offers(spark.createDataFrame(rows + rows[:20], CARD), PORTALS).cache()
    for hour in range(0, 420, 7):
        seen = {}
        for run_date, _, at, _, price, _, _, _, url in rows:
            if at <= T0 + dt.timedelta(hours=hour):
                days = seen.setdefault(url, {})
                days[run_date] = min(days.get(run_date, 1e9), float(price.split()[0]))
        want = {("ot", url, day, next((d for d in sorted(days) if d > day), None), price) for url, days in seen.items() for day, price in days.items()}
        got = [tuple(r) for r in knowledge.as_of(known, F.lit(T0 + dt.timedelta(hours=hour))).collect()]
        assert len(got) == len(want) and set(got) == want
    spans = known.orderBy("url", "valid_from", "known_from").collect()
    for a, b in zip(spans, spans[1:]):
        if (a.url, a.valid_from) == (b.url, b.valid_from):
            assert a.known_to == b.known_from and (a.price, a.valid_to) != (b.price, b.valid_to)


def test_reports_carried_on_day_by_day_equal_those_of_all_cards(spark, scratch):
    rng = random.Random(2)
    rows = [card(day := rng.randrange(6), 24 * day + rng.choice([1, 2, 26, 50]), 100_000 * rng.randrange(2, 9), location=f"Wyrwin, {rng.choice('ABC')}")
            for _ in range(120)]
    rows.append(card(1, 200, 200_000, location="Wyrwin, A"))
    cards = spark.createDataFrame(rows, CARD)
    arrived = arrivals.utc_date(F.col("ingested_at"))
    days = sorted({(r[2]).date() for r in rows})

    def reports(state):
        return sorted(tuple(r) for r in arrivals.location_reports(spark, state).collect())

    for day in days:
        arrivals.add_arrivals(cards.filter(arrived == F.lit(day)), PORTALS, f"{scratch}/single")
    arrivals.add_arrivals(cards, PORTALS, f"{scratch}/together")
    single = reports(f"{scratch}/single")
    assert single == reports(f"{scratch}/together")
    first = {}
    for run_date, _, at, _, price, location, *_ in rows:
        listing = (run_date, price, location)
        first[listing] = min(first.get(listing, at.date()), at.date())
    want = []
    for day in sorted(set(first.values())):
        for location in {x[2] for x, d in first.items() if d <= day}:
            prices = [float(x[1].split()[0]) for x, d in first.items() if d <= day and x[2] == location]
            want.append((day, location, len(prices), round(sum(prices) / len(prices), 2), round(sum(prices) / len(prices) / 50, 2)))
    assert [r[:3] for r in single] == [r[:3] for r in sorted(want)]
    assert all(abs(a - b) < 0.011 for x, y in zip(single, sorted(want)) for a, b in zip(x[3:], y[3:]))
    for day in (days[2], days[-1], days[0]):
        arrivals.add_arrivals(cards.filter(arrived == F.lit(day)), PORTALS, f"{scratch}/single")
        assert reports(f"{scratch}/single") == single


def test_a_new_day_reads_only_the_run_dates_of_its_cards(spark, scratch):
    for day in range(4):
        arrivals.add_arrivals(spark.createDataFrame([card(day, 24 * day + 1, 300_000)], CARD), PORTALS, scratch)
    # An old run date whose stored listings can't be read any more.
    for file in pathlib.Path(scratch, "listings", "run_date=2026-05-01").glob("*.parquet"):
        file.write_bytes(b"not a table")
    arrivals.add_arrivals(spark.createDataFrame([card(4, 97, 300_000), card(3, 98, 400_000)], CARD), PORTALS, scratch)
    assert arrivals.location_reports(spark, scratch).orderBy(F.desc("arrival_date")).first().offer_count == 6
