"""A portal's whole daily job: stored result pages -> deduplicated plausible listings.

Pages are narrowed before any HTML is parsed: to the portal and status 200
(pushed into the scan), to one row per fetch, and to the successful crawls of
the run. Each page is parsed once; the parse yields both the pager outline,
which selects the pages, and the cards, which are then joined to the selected
pages. The crawl table and the list of repeated fetches are small next to the
pages, so Spark sends them to the scan; every join after the parse runs on
small card and key rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators import cards, extract, pages
from flatscope.plans.listings import build_listings
from flatscope.session import fresh_dir
from flatscope.sources.tables import Portal, load_portals, read_distinct_fetches, read_table

CARD_KEY = ["crawl_id", "page_no", "fetched_at", "card_pos"]


def _successful(runs: DataFrame, source: str, run_date=None) -> DataFrame:
    ok = cards.successful_runs(runs.filter(F.col("source") == source))
    if run_date is not None:
        ok = ok.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    return ok


def portal_cards(result_pages: DataFrame, runs: DataFrame, portals: dict[str, Portal],
                 source: str, run_date=None) -> tuple[DataFrame, DataFrame]:
    """(cards of the pages the portal's crawler reads, persisted parse) for successful crawls.

    The caller unpersists the parse when done with the cards.
    """
    crawls = _successful(runs, source, run_date)
    stored = result_pages.filter((F.col("source") == source) & (F.col("http_status") == 200))
    if run_date is not None:
        # The crawls of one day.
        stored = stored.join(F.broadcast(crawls.select("crawl_id")), "crawl_id", "left_semi")
    # Over all days the pages of failed crawls, a few, are parsed too; their cards find no crawl below.
    parsed = extract.parse_pages(stored, portals).persist()
    outline = extract.outline_rows(parsed)
    keys = stored.select("source", "crawl_id", "page_no", "fetched_at", "url", "http_status")
    if source == "olx":
        chosen = pages.read_counted_pages(outline, pages.latest_fetch(keys)).select(
            "crawl_id", "page_no", "fetched_at")
    else:
        chosen = pages.select_linked_pages(outline, pages.distinct_fetches(keys)).select(
            "crawl_id", "page_no", "fetched_at")
    found = (extract.card_rows(parsed)
             .join(chosen, ["crawl_id", "page_no", "fetched_at"], "left_semi")
             .join(crawls, "crawl_id"))
    return found, parsed


def portal_listings(spark: SparkSession, root: str, source: str, run_date=None) -> DataFrame:
    portals = load_portals(spark, root)
    if source not in portals or not portals[source].can_extract:
        return _empty_listings(spark)
    found, parsed = portal_cards(read_distinct_fetches(spark, root),
                                 read_table(spark, root, "crawl_runs"), portals, source, run_date)
    try:
        return build_listings(spark, found, portals, CARD_KEY, fresh_dir(spark, f"{source}_listings"))
    finally:
        parsed.unpersist()


LISTINGS_SCHEMA = ("source string, run_date date, location string, price double, m2 double, "
                   "price_per_m2 double, date_text string, title string, url string")


def _empty_listings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LISTINGS_SCHEMA)


def olx_listings(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """First portal: pages 1 .. N-1 from the landing pager, to deduplicated plausible listings."""
    return portal_listings(spark, root, "olx", run_date)


def ot_listings(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Second portal: pages along the pager chain, to deduplicated plausible listings."""
    return portal_listings(spark, root, "ot", run_date)
