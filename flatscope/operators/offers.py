"""Judging an offer: its age, the offers most like it, and how asking prices move.

The three analyses work on one row per offer or per offer and day, reduced
with partial aggregates before anything is shuffled by location, because one
popular district can hold a large share of all offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import text

OFFER = ["source", "url"]
MARKET = ["source", "location"]


def offer_posting_dates(records: DataFrame) -> DataFrame:
    """The day each record's offer was posted or refreshed, read from the portal's date words, and its age in days."""
    words = records.select("record_id", "run_date", text.date_words(F.col("date_text")).alias("words"))
    refreshed = F.coalesce(F.col("words").startswith(text.REFRESHED), F.lit(False))
    dated = words.select("record_id", "run_date", refreshed.alias("refreshed"),
                         text.posted_on(F.col("words"), F.col("run_date")).alias("posted_on"))
    return dated.select("record_id", "posted_on", "refreshed",
                        F.datediff("run_date", "posted_on").alias("age_days"))


def latest_offers(records: DataFrame) -> DataFrame:
    """One row per offer link: location, price and m2 of its latest day that has all three.

    Of several rows on that day the smallest price counts, then the smallest m2, then the first location.
    """
    complete = records.dropna(subset=["url", "location", "price", "m2"])
    newest_first = F.struct((-F.unix_date("run_date")).alias("age"), "price", "m2", "location")
    return (complete.groupBy(*OFFER).agg(F.min(newest_first).alias("latest"))
            .select(*OFFER, "latest.location", "latest.price", "latest.m2"))


def comparable_offers(records: DataFrame, k: int = 5) -> DataFrame:
    """For each offer, the k other offers of its portal and location whose floor area is nearest.

    Offers of one area share their neighbours, so these are found once per
    distinct area: its k + 1 first links and those of the k next smaller and
    larger areas hold the k nearest of every offer, itself left out. A
    location's window thus runs over its distinct areas, not over its offers.
    """
    offers = latest_offers(records)
    by_link = F.row_number().over(Window.partitionBy(*MARKET, "m2").orderBy("url"))
    areas = (offers.withColumn("place", by_link).filter(F.col("place") <= k + 1)
             .groupBy(*MARKET, "m2").agg(F.collect_list(F.struct("m2", "url", "price")).alias("links")))
    around = Window.partitionBy(*MARKET).orderBy("m2").rowsBetween(-k, k)
    by_gap = F.transform(F.flatten(F.collect_list("links").over(around)),
                         lambda o: F.struct(F.abs(o["m2"] - F.col("m2")).alias("m2_gap"),
                                            o["url"].alias("comparable_url"), o["price"].alias("comparable_price")))
    nearest = areas.select(*MARKET, "m2", F.slice(F.array_sort(by_gap), 1, k + 1).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda o: o["comparable_url"] != F.col("url")), 1, k)
    return (offers.join(nearest, [*MARKET, "m2"])
            .select(*OFFER, F.posexplode(others).alias("place", "other"))
            .select(*OFFER, (F.col("place") + 1).alias("rank"), "other.comparable_url", "other.m2_gap",
                    "other.comparable_price"))


def matched_price_index(records: DataFrame) -> DataFrame:
    """A price index per location that compares each offer only with itself.

    An offer's day price is its smallest price of the day. Each day's step is
    the geometric mean of new by old day price over the offers that were also
    listed on the location's previous day with prices; the index starts at 100
    and is multiplied by the steps.
    """
    days = (records.filter(F.col("location").isNotNull() & F.col("url").isNotNull() & (F.col("price") > 0))
            .groupBy("location", *OFFER, "run_date").agg(F.min("price").alias("price")))
    offer = Window.partitionBy("location", *OFFER).orderBy("run_date")
    changes = days.select("location", "run_date", F.lag("run_date").over(offer).alias("since"),
                          F.ln(F.col("price") / F.lag("price").over(offer)).alias("change"))
    # From here on there is a row per location, day and day of the previous sighting.
    sightings = changes.groupBy("location", "run_date", "since").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("change").alias("change"))
    earlier = (Window.partitionBy("location").orderBy(F.unix_date("run_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    matches = F.col("since") == F.col("previous")
    steps = (sightings.withColumn("previous", F.max("run_date").over(earlier))
             .groupBy("location", "run_date")
             .agg(F.coalesce(F.sum(F.when(matches, F.col("offers"))), F.lit(0)).alias("matched"),
                  F.coalesce(F.sum(F.when(matches, F.col("change"))), F.lit(0.0)).alias("change"))
             .withColumn("step", F.col("change") / F.greatest("matched", F.lit(1))))
    so_far = Window.partitionBy("location").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("location", "run_date", "matched", F.exp("step").alias("step"),
                        (100 * F.exp(F.sum("step").over(so_far))).alias("price_index"))


def pareto_offers(records: DataFrame) -> DataFrame:
    """Each day's offers that no other one at the same location beats on price and floor area.

    An offer is beaten by one that costs no more and is no smaller, and is better in
    one of both. Only the largest area of each price can be unbeaten, so a
    location's day is reduced to its different prices before these are compared.
    """
    rows = records.filter("location IS NOT NULL AND price IS NOT NULL AND m2 IS NOT NULL AND url IS NOT NULL").select(
        "run_date", "location", "source", "url", "price", "m2").distinct()
    cheaper = Window.partitionBy("run_date", "location").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = (rows.groupBy("run_date", "location", "price").agg(F.max("m2").alias("m2"))
                .withColumn("largest_cheaper", F.max("m2").over(cheaper))
                .filter("largest_cheaper IS NULL OR m2 > largest_cheaper").drop("largest_cheaper"))
    return rows.join(unbeaten, ["run_date", "location", "price", "m2"], "left_semi").select("run_date", "location", "source", "url", "price", "m2")


# Expected-result SQL (DuckDB, over the stored tables as views), used to test
# the analyses: every offer is compared with every other one of its location.
OFFER_POSTING_DATES_SQL = r"""
WITH w AS (
  SELECT record_id, run_date,
         lower(trim(regexp_replace(regexp_replace(date_text, '^.*-', '', 's'), '[\s\x{A0}]+', ' ', 'g'))) AS x
  FROM listing_records),
r AS (SELECT *, coalesce(starts_with(x, 'odświeżono dnia '), false) AS refreshed,
             regexp_replace(x, '^odświeżono dnia ', '') AS y FROM w),
m AS (SELECT *, list_position(['stycznia', 'lutego', 'marca', 'kwietnia', 'maja', 'czerwca', 'lipca', 'sierpnia',
                               'września', 'października', 'listopada', 'grudnia'],
                              regexp_extract(y, '^[0-9]{1,2} (\S+) [0-9]{4}$', 1)) AS month FROM r),
d AS (
  SELECT record_id, run_date, refreshed,
         CASE WHEN regexp_matches(y, '^(dzisiaj|dziś)( o [0-9]{2}:[0-9]{2})?$') THEN run_date
              WHEN regexp_matches(y, '^wczoraj( o [0-9]{2}:[0-9]{2})?$') THEN run_date - 1
              WHEN month > 0 THEN TRY_CAST(regexp_replace(y, '^([0-9]+) \S+ ([0-9]+)$', '\2-' || month || '-\1') AS DATE)
              WHEN regexp_matches(y, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
              THEN TRY_CAST(regexp_replace(y, '^([0-9]+)\.([0-9]+)\.([0-9]+)$', '\3-\2-\1') AS DATE) END AS posted_on
  FROM m)
SELECT record_id, CAST(posted_on AS DATE) AS posted_on, refreshed,
       date_diff('day', CAST(posted_on AS DATE), run_date) AS age_days FROM d
"""

COMPARABLE_OFFERS_SQL = """
WITH o AS (
  SELECT source, url, location, price, m2 FROM listing_records
  WHERE url IS NOT NULL AND location IS NOT NULL AND price IS NOT NULL AND m2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY run_date DESC, price, m2, location) = 1),
p AS (
  SELECT a.source, a.url, b.url AS comparable_url, abs(a.m2 - b.m2) AS m2_gap, b.price AS comparable_price
  FROM o a JOIN o b ON a.source = b.source AND a.location = b.location AND a.url <> b.url)
SELECT source, url, row_number() OVER (PARTITION BY source, url ORDER BY m2_gap, comparable_url) AS rank,
       comparable_url, m2_gap, comparable_price
FROM p QUALIFY rank <= 5
"""

MATCHED_PRICE_INDEX_SQL = """
WITH d AS (
  SELECT location, source, url, run_date, min(price) AS price FROM listing_history
  WHERE location IS NOT NULL AND url IS NOT NULL AND price > 0 GROUP BY ALL),
c AS (SELECT location, run_date, lag(run_date) OVER (PARTITION BY location ORDER BY run_date) AS previous
      FROM (SELECT DISTINCT location, run_date FROM d)),
s AS (
  SELECT c.location, c.run_date, count(old.price) AS matched,
         coalesce(exp(avg(ln(new.price / old.price))), 1) AS step
  FROM c JOIN d new USING (location, run_date)
  LEFT JOIN d old ON old.location = c.location AND old.run_date = c.previous
                 AND old.source = new.source AND old.url = new.url
  GROUP BY c.location, c.run_date)
SELECT location, run_date, matched, step,
       100 * exp(sum(ln(step)) OVER (PARTITION BY location ORDER BY run_date)) AS price_index
FROM s
"""

PARETO_OFFERS_SQL = """
WITH r AS (SELECT DISTINCT run_date, location, source, url, price, m2 FROM listing_records
           WHERE location IS NOT NULL AND price IS NOT NULL AND m2 IS NOT NULL AND url IS NOT NULL)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM r b WHERE b.run_date = r.run_date AND b.location = r.location AND b.price <= r.price AND b.m2 >= r.m2
                      AND (b.price < r.price OR b.m2 > r.m2))
"""
