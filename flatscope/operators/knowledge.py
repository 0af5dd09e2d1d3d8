"""What was known of every offer at any moment.

Two times count: the day an offer was listed, and the moment its card arrived. A late
card changes what is known of a past day, so every row is valid for days and known
for a span of time. The market as it looked at a moment is a filter on that span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators import cards

OFFER_DAYS = "source string, url string, valid_from date, valid_to date, known_from_us long, known_to_us long, price double"


def _next_dates(arrived: list[int], day: int, farther: list[int]) -> Iterator[tuple[int, int | None]]:
    """(moment, next known day) in falling order of moments, for the offer's day number ``day``.

    ``farther[k]`` is the nearest later day whose first card arrived before that of day k.
    """
    at = day + 1
    while at < len(arrived):
        yield max(arrived[at], arrived[day]), at
        if arrived[at] <= arrived[day]:
            return
        at = farther[at]
    yield arrived[day], None


def offer_spans(days: list[tuple[dt.date, list[tuple[int, float]]]]) -> Iterator[tuple]:
    """(valid_from, valid_to, known_from, known_to, price) of one offer.

    ``days``: each run date in order, with the moments at which a lower price of that day arrived.
    """
    arrived = [prices[0][0] for _, prices in days]
    farther = [0] * len(days)
    for day in range(len(days) - 1, -1, -1):
        next_day = day + 1
        while next_day < len(days) and arrived[next_day] >= arrived[day]:
            next_day = farther[next_day]
        farther[day] = next_day
        date, prices = days[day]
        prices, until = list(prices), None
        for moment, following in _next_dates(arrived, day, farther):
            while until is None or until > moment:
                start = max(moment, prices[-1][0])
                if until is None or start < until:
                    yield date, None if following is None else days[following][0], start, until, prices[-1][1]
                until = start
                if prices[-1][0] >= moment and len(prices) > 1:
                    prices.pop()
                if start == moment:
                    break


def known_offers(counted: DataFrame, portals: dict) -> DataFrame:
    """(source, url, valid_from, valid_to, known_from, known_to, price): all that was ever known of each offer.

    ``counted``: cards of successful crawls with ``run_date`` and
    ``ingested_at``. An offer's price on a day is the least among the cards that had
    arrived; it is valid until the offer's next day known by then. A null end is open.
    Repeated cards change nothing.
    """
    arrivals = (cards.plausible_cards(counted.select("run_date", "source", "ingested_at", *cards.RAW_CARD_FIELDS), portals)
                .groupBy("source", "url", "run_date", "price").agg(F.min(F.unix_micros("ingested_at")).alias("at")))

    def spans(batches):
        offer, days = None, []
        for batch in batches:
            found = []
            for source, url, run_date, price, at in zip(*(c.to_pylist() for c in batch.columns)):
                if (source, url) != offer:
                    found += [(*offer, *span) for span in offer_spans(days)] if offer else []
                    offer, days = (source, url), []
                if not days or days[-1][0] != run_date:
                    days.append((run_date, []))
                if not days[-1][1] or price < days[-1][1][-1][1]:
                    days[-1][1].append((at, price))
            yield packed(found)
        if offer:
            yield packed([(*offer, *span) for span in offer_spans(days)])

    types = [pa.string(), pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int64(), pa.float64()]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          [c.split()[0] for c in OFFER_DAYS.split(", ")])

    return (arrivals.repartition("source", "url").sortWithinPartitions("source", "url", "run_date", "at", "price")
            .mapInArrow(spans, OFFER_DAYS)
            .select("source", "url", "valid_from", "valid_to", F.timestamp_micros("known_from_us").alias("known_from"),
                    F.timestamp_micros("known_to_us").alias("known_to"), "price"))


def as_of(known: DataFrame, moment: Column) -> DataFrame:
    """The offers and their valid days as they were known at ``moment``."""
    return (known.filter((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
            .select("source", "url", "valid_from", "valid_to", "price"))


# Expected-result SQL (DuckDB, over the stored tables as views), used to test the
# spans: the state at every arrival, with equal neighbours joined.
OFFERS_AS_OF_SQL = f"""WITH {cards.COUNTED_SQL},
arrivals AS (
  SELECT DISTINCT s.source, s.url, s.run_date, s.price, o.ingested_at AS arrived
  FROM staged s JOIN (SELECT DISTINCT card_id, ingested_at FROM offer_cards) o USING (card_id) WHERE stage = 'plausible'),
moments AS (SELECT DISTINCT source, url, arrived AS moment FROM arrivals),
states AS (
  SELECT m.source, m.url, m.moment, a.run_date, min(a.price) AS price,
         lead(a.run_date) OVER (PARTITION BY m.source, m.url, m.moment ORDER BY a.run_date) AS valid_to
  FROM moments m JOIN arrivals a ON a.source = m.source AND a.url = m.url AND a.arrived <= m.moment
  GROUP BY m.source, m.url, m.moment, a.run_date),
changes AS (
  SELECT *, lag(moment) OVER same IS NULL OR price <> lag(price) OVER same OR valid_to IS DISTINCT FROM lag(valid_to) OVER same AS new
  FROM states WINDOW same AS (PARTITION BY source, url, run_date ORDER BY moment))
SELECT source, url, run_date AS valid_from, valid_to, moment AS known_from,
       lead(moment) OVER (PARTITION BY source, url, run_date ORDER BY moment) AS known_to, price
FROM changes WHERE new
"""
