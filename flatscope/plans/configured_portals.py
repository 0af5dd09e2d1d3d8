"""From stored pages to listings for portals that are known only by a configuration row.

A row of the portal rules names the portal's selectors, its kind of paging
and how its numbers, links and places are written. Selectors and paging steer
the page parser; the number, link and place rules are columns joined to the
cards, so a new portal needs a new row and no code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.functions import text
from flatscope.operators import cards, extract, pages
from flatscope.plans.listings import LISTINGS_TABLE_SCHEMA
from flatscope.sinks.files import read_back, write_quarantine, write_table
from flatscope.sources.tables import Portal

CRAWL_PAGE = ["source", "crawl_id", "page_no"]


def _selectors(rules: DataFrame) -> dict[str, Portal]:
    """The parser's settings, read to the driver: one small configuration row per portal."""
    named = [name for name in rules.columns if name.endswith("_selector")]
    return {row["source"]: Portal(source=row["source"], display_name=None, base_url=None, list_path=None,
                                  page_param=None, enabled=True, **{name: row[name] for name in named})
            for row in rules.select("source", *named).collect()}


def number(printed: Column, drop_texts: Column, decimal_mark: Column) -> Column:
    """A printed number by a portal's rule: white space and the listed texts go, the decimal mark becomes a point."""
    bare = F.aggregate(drop_texts, text.remove_ws(printed), lambda rest, drop: F.replace(rest, drop, F.lit("")))
    return text.to_number(F.replace(bare, decimal_mark, F.lit(".")))


def conform(found: DataFrame, rules: DataFrame) -> DataFrame:
    """Cards with the listing columns by their portal's rules, and the reason that rejects a card (else null)."""
    drop_texts, decimal_mark = F.col("drop_texts"), F.col("decimal_mark")
    missing = F.lit(False)
    for field in ("title", "price", "location", "date", "area"):
        column = field if field == "title" else f"{field}_text"
        missing = missing | (F.col(f"{field}_selector").isNotNull() & F.col(column).isNull())
    relative = F.coalesce(F.col("href").startswith(F.col("link_prefix")), F.lit(False))
    conformed = found.join(rules, "source").select(
        *found.columns, missing.alias("missing"),
        text.normalize_location(F.col("location_text"), F.col("city_length")).alias("location"),
        number(F.col("price_text"), drop_texts, decimal_mark).alias("price"),
        number(F.col("area_text"), drop_texts, decimal_mark).alias("m2"),
        F.when(relative, F.concat("base_url", "href")).otherwise(F.col("href")).alias("url"))
    reason = (F.when(F.col("missing"), "missing_field")
              .when(F.coalesce(F.col("href"), F.lit("")) == "", "bad_link")
              .when(F.col("price").isNull(), "bad_price")
              .when(F.col("m2").isNull(), "bad_area")
              .when(F.col("m2") == 0, "zero_area"))
    return (conformed.withColumn("reason", reason).drop("missing")
            .withColumn("price_per_m2", text.unit_price(F.col("price"), F.col("m2"))))


def _read_pages(outline: DataFrame, stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys of the stored pages that each portal's kind of paging reads."""
    def of(paging: str, df: DataFrame) -> DataFrame:
        return df.join(rules.filter(F.col("paging") == paging).select("source"), "source", "left_semi")

    counted = pages.read_counted_pages(of("counted", outline), of("counted", stored))
    linked = pages.select_linked_pages(of("linked", outline), of("linked", stored))
    return counted.select("crawl_id", "page_no").unionByName(linked.select("crawl_id", "page_no"))


def configured_portal_listings(spark: SparkSession, fetches: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicated plausible listings of every portal with an enabled row in ``rules``.

    ``fetches``: status-200 fetches, one per page. Rejected cards are written
    to ``out_dir/quarantine`` with their texts and reason, the listings to
    ``out_dir/listings`` by run date, from where they are returned.
    """
    rules = rules.filter("enabled")
    # Crawl numbers are unique within a portal only.
    stored = (fetches.join(rules.select("source"), "source", "left_semi")
              .withColumn("crawl_id", F.concat_ws("/", "source", F.col("crawl_id").cast("string"))))
    parsed = extract.parse_pages(stored, _selectors(rules)).persist()
    try:
        keys = stored.select(*CRAWL_PAGE, "run_date", "fetched_at", "http_status", F.lit(None).alias("url"))
        chosen = _read_pages(extract.outline_rows(parsed), keys, rules)
        found = (extract.card_rows(parsed).join(chosen, ["crawl_id", "page_no"], "left_semi")
                 .join(keys.select(*CRAWL_PAGE, "run_date"), CRAWL_PAGE))
        reasoned = conform(found, rules).persist()
        try:
            write_quarantine(reasoned.filter(F.col("reason").isNotNull()).select(
                *CRAWL_PAGE, "card_pos", "run_date", *cards.RAW_CARD_FIELDS, "reason"), f"{out_dir}/quarantine")
            listings = cards.dedup_listings(cards.filter_plausible(reasoned.filter(F.col("reason").isNull())))
            write_table(cards.listing_columns(listings), f"{out_dir}/listings", partition_by=["run_date"])
        finally:
            reasoned.unpersist()
    finally:
        parsed.unpersist()
    return cards.listing_columns(read_back(spark, f"{out_dir}/listings", LISTINGS_TABLE_SCHEMA))
