"""Location reports that late cards have changed since they were first published.

A day's reports are published a day after its crawl. Cards that land later
still belong to that day, so its reports are compared with what all cards
give by now, and those of the changed days are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.operators import cards
from flatscope.sources.tables import Portal

ON_TIME_SECONDS = 24 * 3600
MEASURES = {"offer_count": "offers", "avg_price_per_m2": "avg", "avg_price": "price"}


def location_editions(counted: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """The first and the final edition of every day's location reports, side by side.

    ``counted``: cards of successful crawls with ``run_date``, ``scraped_at``
    and ``ingested_at``. A listing belongs to the first edition if any of its
    cards landed within a day of being scraped, so both editions come from one
    pass over the cards.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("scraped_at")
    timed = counted.select("run_date", "source", *cards.RAW_CARD_FIELDS,
                           (delay <= ON_TIME_SECONDS * 1_000_000).alias("on_time"))
    reasoned = cards.with_reject_reason(cards.conform_cards(timed, portals, keep_raw=True))
    listings = (cards.filter_plausible(reasoned.filter(F.col("reason").isNull()))
                .groupBy(*cards.LISTING_KEY).agg(F.max("on_time").alias("on_time")))

    def first(value):
        return F.when(F.col("on_time"), value)

    return (listings.groupBy("run_date", "location")
            .agg(F.count(first(F.lit(1))).alias("offers_first"), F.count(F.lit(1)).alias("offers_final"),
                 F.avg(first(F.col("price_per_m2"))).alias("avg_first"), F.avg("price_per_m2").alias("avg_final"),
                 F.avg(first(F.col("price"))).alias("price_first"), F.avg("price").alias("price_final"))
            .withColumn("restated", F.col("offers_final") > F.col("offers_first")))


def publish_edition(editions: DataFrame, edition: str, folder: str) -> None:
    """Write the location reports of the days in ``editions``, one CSV file a day, in ``run_date=...`` folders.

    ``edition`` is "first" or "final". The folders of exactly these days are
    replaced; those of other days stay as they are.
    """
    report = editions.filter(F.col(f"offers_{edition}") > 0).select(
        "run_date", F.col("location").alias("Location"),
        *[F.round(f"{column}_{edition}", 2).alias(name) for name, column in MEASURES.items()])
    (report.repartition("run_date").sortWithinPartitions("run_date", "Location")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("run_date").csv(folder))


def republish_restated(editions: DataFrame, folder: str) -> None:
    """Replace the reports of the days on which any location was restated."""
    days = editions.filter("restated").select("run_date").distinct()
    publish_edition(editions.join(days, "run_date", "left_semi"), "final", folder)


# Expected-result SQL (DuckDB, over the stored tables as views), used to test
# the comparison: the listings are built twice, from on-time and from all cards.
REPORT_RESTATEMENTS_SQL = f"""WITH {cards.COUNTED_SQL},
plausible AS (
  SELECT s.*, o.ingested_at <= o.scraped_at + INTERVAL 24 HOUR AS on_time
  FROM staged s JOIN (SELECT DISTINCT card_id, scraped_at, ingested_at FROM offer_cards) o USING (card_id)
  WHERE stage = 'plausible'),
early AS (SELECT DISTINCT source, run_date, location, price, m2, price_per_m2, date_text_c, title_c, url
          FROM plausible WHERE on_time),
every AS (SELECT DISTINCT source, run_date, location, price, m2, price_per_m2, date_text_c, title_c, url
          FROM plausible),
e AS (SELECT run_date, location, count(*) AS n, avg(price_per_m2) AS mean FROM early GROUP BY ALL),
f AS (SELECT run_date, location, count(*) AS n, avg(price_per_m2) AS mean FROM every GROUP BY ALL)
SELECT f.run_date, f.location, coalesce(e.n, 0) AS offers_first, f.n AS offers_final,
       e.mean AS avg_first, f.mean AS avg_final, f.n > coalesce(e.n, 0) AS restated
FROM f LEFT JOIN e USING (run_date, location)
"""
