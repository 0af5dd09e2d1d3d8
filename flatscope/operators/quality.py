"""Data-quality checks of the crawl and of the listing hand-over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions import text
from flatscope.operators.cards import MIN_M2, MIN_UNIT_PRICE
from flatscope.sources.tables import LISTING_FIELDS

UNIT_PRICE_TOLERANCE = 1e-9


def listing_problem():
    """The first rule a typed listing breaks, or null."""
    expected = text.unit_price(F.col("price"), F.col("m2"))
    null_field = None
    for c in LISTING_FIELDS:
        cond = F.col(c).isNull()
        null_field = cond if null_field is None else (null_field | cond)
    mismatch = expected.isNull() | (
        F.abs(F.col("price_per_m2") - expected) > F.lit(UNIT_PRICE_TOLERANCE) * F.abs(expected))
    implausible = (F.col("price_per_m2") <= MIN_UNIT_PRICE) | (F.col("m2") <= MIN_M2)
    return (F.when(null_field, F.lit("null_field"))
            .when(mismatch, F.lit("unit_price_mismatch"))
            .when(implausible, F.lit("implausible")))


def validate_listing_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (passing rows, quarantined rows with the first broken rule as ``problem``)."""
    checked = records.withColumn("problem", listing_problem())
    return (checked.filter(F.col("problem").isNull()).drop("problem"),
            checked.filter(F.col("problem").isNotNull()))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of records equal in run_date, source and the seven fields, delivered two or more times."""
    return (records.groupBy("run_date", "source", *LISTING_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("keep_record_id"))
            .filter(F.col("copies") >= 2)
            .select("run_date", "source", "url", "copies", "keep_record_id"))


def crawl_run_outcomes(runs: DataFrame) -> DataFrame:
    """Per portal and day: attempts, successes, failures, unfinished runs and whether a restart is needed."""
    status = F.lower(text.ustrip(F.col("status")))
    return (runs.groupBy("source", "run_date")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(status == "success", 1)).alias("successes"),
                 F.count(F.when(status == "failed", 1)).alias("failures"),
                 F.count(F.when(F.col("finished_at").isNull(), 1)).alias("unfinished"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("finished_at").alias("last_finished_at"))
            .withColumn("needs_restart", F.col("successes") == 0)
            .select("source", "run_date", "attempts", "successes", "failures", "unfinished",
                    "needs_restart", "first_started_at", "last_finished_at"))


def promoted_card_repeats(cards: DataFrame) -> DataFrame:
    """Offer links shown on two or more pages of one crawl (promoted cards repeat on every page)."""
    distinct_cards = (cards.filter(F.col("href").isNotNull() & (F.col("href") != ""))
                      .select("card_id", "crawl_id", "source", "href", "page_no")
                      .dropDuplicates(["card_id"]))
    return (distinct_cards.groupBy("crawl_id", "href")
            .agg(F.first("source").alias("source"),
                 F.countDistinct("page_no").alias("pages"),
                 F.count(F.lit(1)).alias("cards"),
                 F.min("page_no").alias("first_page"))
            .filter(F.col("pages") >= 2)
            .select("crawl_id", "source", "href", "pages", "cards", "first_page"))


# Expected-result SQL (DuckDB, over the stored tables as views) of the checks, used
# to test them.
VALIDATE_LISTING_RECORDS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN m2 = 0 THEN NULL ELSE price / m2 END AS expected FROM listing_records)
SELECT record_id, problem FROM (
  SELECT record_id,
         CASE WHEN location IS NULL OR price IS NULL OR m2 IS NULL OR price_per_m2 IS NULL
                   OR date_text IS NULL OR title IS NULL OR url IS NULL THEN 'null_field'
              WHEN expected IS NULL OR abs(price_per_m2 - expected) > 1e-9 * abs(expected)
                   THEN 'unit_price_mismatch'
              WHEN price_per_m2 <= 1000 OR m2 <= 15 THEN 'implausible'
         END AS problem
  FROM e)
WHERE problem IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT run_date, source, url, count(*) AS copies, min(record_id) AS keep_record_id
FROM listing_records
GROUP BY run_date, source, location, price, m2, price_per_m2, date_text, title, url
HAVING count(*) >= 2
"""

DEDUP_LISTINGS_SQL = """
SELECT DISTINCT run_date, source, location, price, m2, price_per_m2, date_text, title, url
FROM listing_records
"""

DERIVE_UNIT_PRICE_SQL = """
SELECT record_id, CASE WHEN m2 = 0 THEN NULL ELSE price / m2 END AS unit_price FROM listing_records
"""

LOAD_LISTING_RECORDS_SQL = "SELECT * FROM listing_records"

UNION_SOURCES_SQL = """
SELECT * FROM listing_records
WHERE source IN ('olx', 'ot') AND source IN (SELECT source FROM portals WHERE enabled)
"""

CRAWL_RUN_OUTCOMES_SQL = """
SELECT source, run_date, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(status)) = 'success') AS successes,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failures,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       count(*) FILTER (WHERE lower(trim(status)) = 'success') = 0 AS needs_restart,
       min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
FROM crawl_runs GROUP BY source, run_date
"""

PROMOTED_CARD_REPEATS_SQL = """
WITH c AS (
  SELECT DISTINCT card_id, crawl_id, source, href, page_no FROM offer_cards
  WHERE href IS NOT NULL AND href <> '')
SELECT crawl_id, min(source) AS source, href, count(DISTINCT page_no) AS pages, count(*) AS cards,
       min(page_no) AS first_page
FROM c GROUP BY crawl_id, href HAVING count(DISTINCT page_no) >= 2
"""
