"""Ready-made jobs: each reads the tables of one data folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
stored tables (``<root>/<table>.parquet``). Jobs that write (quarantine,
listing tables, reports) write under the session's shared work folder (see
``flatscope.session.work_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.functions import text
from flatscope.operators import analytics, cards, extract, history, knowledge, matching, model, offers, ordering, periods, quality, reports, spellings, templates
from flatscope.operators import pages as page_ops
from flatscope.plans import arrivals, configured_portals, daily, portal_runs, restatements
from flatscope.plans.listings import LISTINGS_TABLE_SCHEMA
from flatscope.session import fresh_dir
from flatscope.sinks.card_csv import read_cards_csv, write_cards_csv
from flatscope.sinks.clustered import answer_searches, write_clustered
from flatscope.sinks.files import read_back, write_quarantine, write_table
from flatscope.sinks.page_archive import read_page_archive, write_page_archive
from flatscope.sources.tables import (LISTING_FIELDS, load_portals, read_distinct_fetches,
                                      read_latest_portal_pages, read_table)
from flatscope.sources.tables import load_listing_records as read_listing_records


# ---------------------------------------------------------------- offer cards


def _distinct_cards(spark: SparkSession, root: str, *columns: str, source: str | None = None) -> DataFrame:
    """Offer cards reduced to ``columns``, each card_id once (repeated deliveries are identical rows)."""
    df = read_table(spark, root, "offer_cards")
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df.select("card_id", *columns).dropDuplicates(["card_id"])


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each card's price text parsed by the first portal's price rule."""
    df = _distinct_cards(spark, root, "price_text")
    return df.select("card_id", "price_text", text.clean_price(F.col("price_text")).alias("price"))


def resolve_reduced_prices(spark: SparkSession, root: str) -> DataFrame:
    """Second-portal price texts parsed by its rule ('ask for price', reduced prices)."""
    df = _distinct_cards(spark, root, "price_text", source="ot")
    return df.select("card_id", "price_text", text.resolve_reduced_price(F.col("price_text")).alias("price"))


def clean_olx_areas(spark: SparkSession, root: str) -> DataFrame:
    """First-portal area texts in square metres."""
    df = _distinct_cards(spark, root, "area_text", source="olx")
    return df.select("card_id", "area_text", text.clean_olx_area(F.col("area_text")).alias("m2"))


def clean_ot_areas(spark: SparkSession, root: str) -> DataFrame:
    """Second-portal area texts in square metres."""
    df = _distinct_cards(spark, root, "area_text", source="ot")
    return df.select("card_id", "area_text", text.clean_ot_area(F.col("area_text")).alias("m2"))


def split_location_date(spark: SparkSession, root: str) -> DataFrame:
    """First-portal location texts split into location head and date part."""
    df = _distinct_cards(spark, root, "location_text", source="olx")
    return df.select("card_id",
                     text.split_location_head(F.col("location_text")).alias("location_head"),
                     text.split_date_part(F.col("location_text")).alias("date_part"))


def _raw_location(portal_source: str = "source") -> F.Column:
    src = F.col(portal_source)
    return (F.when(src == "olx", text.split_location_head(F.col("location_text")))
            .when(src == "ot", text.ustrip(F.col("location_text"))))


def normalize_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each card's location in 'City, district' form by the six-letter-city rule."""
    df = _distinct_cards(spark, root, "source", "location_text")
    return df.select("card_id", text.normalize_location(_raw_location()).alias("location"))


def absolutize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each card's link, first-portal relative '/d/' links made absolute."""
    portals = load_portals(spark, root)
    base = portals["olx"].base_url if "olx" in portals else None
    df = _distinct_cards(spark, root, "source", "href")
    return df.select("card_id", text.absolutize_url(F.col("source"), F.col("href"),
                                                    F.lit(base).cast("string")).alias("url"))


def location_normalization_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which raw location texts become which normalised locations, and how many cards each covers."""
    df = _distinct_cards(spark, root, "source", "location_text").filter(F.col("location_text").isNotNull())
    raw = text.collapse_ws(_raw_location())
    counted = (df.select("source", raw.alias("raw_location"))
               .filter(F.col("raw_location").isNotNull())
               .groupBy("source", "raw_location").agg(F.count(F.lit(1)).alias("cards")))
    loc = text.normalize_location(F.col("raw_location"))
    return counted.select("source", "raw_location", loc.alias("location"), "cards",
                          loc.endswith(text.REGION_NOT_SPECIFIED).alias("unspecified"))


def location_spelling_matches(spark: SparkSession, root: str) -> DataFrame:
    """Location texts of the cards that are probably one place spelled in two ways."""
    return spellings.location_spelling_matches(location_normalization_audit(spark, root))


def _conformed(spark: SparkSession, root: str, keep_raw: bool) -> DataFrame:
    portals = load_portals(spark, root)
    raw = read_table(spark, root, "offer_cards").select(
        "card_id", "source", *cards.RAW_CARD_FIELDS).dropDuplicates(["card_id"])
    return cards.conform_cards(raw, portals, keep_raw=keep_raw)


CONFORMED_COLUMNS = ["card_id", "source", *LISTING_FIELDS]


def conform_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every card cleaned by its portal's rules into the common listing columns (nulls kept)."""
    return _conformed(spark, root, keep_raw=False).select(*CONFORMED_COLUMNS)


def misread_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose price or area the cleaning rules misread or lose."""
    return cards.misread_card_numbers(_conformed(spark, root, keep_raw=True).filter(F.col("source").isin("olx", "ot")))


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Every card with the reason it is rejected (null when well-formed); rejects are quarantined."""
    # Only what the two tables below hold is kept: no listing fields, and the card's texts for rejects alone.
    reasoned = cards.with_reject_reason(_conformed(spark, root, keep_raw=True)).select(
        "card_id", "source", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")).persist()
    try:
        rejects = reasoned.filter(F.col("reason").isNotNull()).select(
            "card_id", "source", *[F.col("raw")[c].alias(c) for c in cards.RAW_CARD_FIELDS], "reason")
        write_quarantine(rejects, fresh_dir(spark, "quarantine/cards"))
        out = fresh_dir(spark, "reject_malformed")
        write_table(reasoned.select("card_id", "source", "reason"), out)
    finally:
        reasoned.unpersist()
    return read_back(spark, out)


def filter_plausible(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed cards whose unit price and area are above the plausibility thresholds."""
    valid, _ = cards.reject_malformed(_conformed(spark, root, keep_raw=True))
    return cards.filter_plausible(valid).select(*CONFORMED_COLUMNS)


# ------------------------------------------------------------ cards to listings


def _counted_cards(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "offer_cards")
    runs = read_table(spark, root, "crawl_runs")
    return cards.cards_of_successful_crawls(raw, runs)


def cards_to_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed, plausible listings of each portal and day from the cards of successful crawls.

    Rejected cards go to quarantine with their reason; the listings are
    written partitioned by run_date and returned from the written table.
    """
    portals = load_portals(spark, root)
    counted = _counted_cards(spark, root).select("card_id", "run_date", "source", *cards.RAW_CARD_FIELDS)
    reasoned = cards.with_reject_reason(cards.conform_cards(counted, portals, keep_raw=True)).persist()
    try:
        rejects = (reasoned.filter(F.col("reason").isNotNull())
                   .select("card_id", "run_date", "source",
                           *[F.col("raw")[c].alias(c) for c in cards.RAW_CARD_FIELDS], "reason")
                   .dropDuplicates(["card_id"]))
        write_quarantine(rejects, fresh_dir(spark, "quarantine/cards"))
        valid = reasoned.filter(F.col("reason").isNull())
        # A repeated card delivery is an identical row, so the per-day dedup
        # below removes it together with repeated listings: no separate
        # card_id shuffle is needed.
        listings = cards.dedup_listings(cards.filter_plausible(valid))
        out = fresh_dir(spark, "listings")
        write_table(cards.listing_columns(listings), out, partition_by=["run_date"])
    finally:
        reasoned.unpersist()
    return cards.listing_columns(read_back(spark, out, LISTINGS_TABLE_SCHEMA))


def card_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per portal and day: cards, rejected, implausible, duplicates and listings (they add up)."""
    portals = load_portals(spark, root)
    counted = (_counted_cards(spark, root)
               .select("card_id", "run_date", "source", *cards.RAW_CARD_FIELDS)
               .dropDuplicates(["card_id"]))
    reasoned = cards.with_reject_reason(cards.conform_cards(counted, portals, keep_raw=True))
    staged = reasoned.withColumn(
        "stage",
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(~cards.plausible(), F.lit("implausible"))
        .otherwise(F.lit("plausible")))
    per_listing = (staged.groupBy("source", "run_date", *LISTING_FIELDS, "stage")
                   .agg(F.count(F.lit(1)).alias("n")))
    is_listing = F.col("stage") == "plausible"
    return (per_listing.groupBy("source", "run_date")
            .agg(F.sum("n").alias("cards"),
                 F.sum(F.when(F.col("stage") == "rejected", F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("stage") == "implausible", F.col("n")).otherwise(0)).alias("implausible"),
                 F.sum(F.when(is_listing, F.col("n") - 1).otherwise(0)).alias("duplicates"),
                 F.count(F.when(is_listing, 1)).alias("listings"))
            .select("source", "run_date", *[F.col(c).cast("bigint") for c in
                                            ("cards", "rejected", "implausible", "duplicates", "listings")]))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected cards by portal, day and reason, with their share of the day's cards."""
    portals = load_portals(spark, root)
    counted = (_counted_cards(spark, root)
               .select("card_id", "run_date", "source", *cards.RAW_CARD_FIELDS)
               .dropDuplicates(["card_id"]))
    reasoned = cards.with_reject_reason(cards.conform_cards(counted, portals, keep_raw=True))
    per_reason = reasoned.groupBy("source", "run_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source", "run_date"))
    return (per_reason.withColumn("total", total)
            .filter(F.col("reason").isNotNull())
            .select("source", "run_date", "reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("total")).alias("share")))


def raw_cards_csv(spark: SparkSession, root: str, csv_root: str | None = None) -> DataFrame:
    """All offer cards saved as CSV files in ``<csv_root>/offer_cards``, each card_id once, and read back."""
    out = f"{csv_root or fresh_dir(spark, 'csv')}/offer_cards"
    write_cards_csv(read_table(spark, root, "offer_cards").dropDuplicates(["card_id"]), out)
    return read_cards_csv(spark, out)


def report_restatements(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Per day and location: what late cards changed since the first report; changed days are published again.

    The reports are in ``<report_root>/location_reports``. Without a
    ``report_root`` there are no earlier ones, so all first editions are written before.
    """
    editions = restatements.location_editions(_counted_cards(spark, root), load_portals(spark, root))
    out = fresh_dir(spark, "report_restatements")
    write_table(editions, out)
    editions = read_back(spark, out)
    folder = f"{report_root or fresh_dir(spark, 'reports')}/location_reports"
    if report_root is None:
        restatements.publish_edition(editions, "first", folder)
    restatements.republish_restated(editions, folder)
    return editions.select("run_date", "location", "offers_first", "offers_final", "avg_first", "avg_final", "restated")


def incremental_location_reports(spark: SparkSession, root: str, state: str | None = None, single_days: int = 3) -> DataFrame:
    """The location reports over all listings at the end of every arrival date, carried on from day to day.

    Cards that arrived before the last ``single_days`` dates are added at once, then one date
    after the other. With a ``state`` folder of an earlier run, known dates change nothing.
    """
    counted, portals = _counted_cards(spark, root), load_portals(spark, root)
    state = state or fresh_dir(spark, "location_reports")
    arrived = arrivals.utc_date(F.col("ingested_at"))
    days = sorted(r.day for r in read_table(spark, root, "offer_cards").select(arrived.alias("day")).distinct().collect())
    single = days[-single_days:] if single_days else []
    arrivals.add_arrivals(counted.filter(~arrived.isin(single)), portals, state)
    for day in single:
        arrivals.add_arrivals(counted.filter(arrived == F.lit(day)), portals, state)
    return arrivals.location_reports(spark, state)


def offers_as_of(spark: SparkSession, root: str) -> DataFrame:
    """All that was ever known of each offer: days on which a price is valid, and the time in which that was known."""
    return knowledge.known_offers(_counted_cards(spark, root), load_portals(spark, root))


def promoted_card_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Offer links repeated on several pages of one crawl."""
    return quality.promoted_card_repeats(read_table(spark, root, "offer_cards"))


def crawl_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Crawl attempts per portal and day and whether the day needs a restart."""
    return quality.crawl_run_outcomes(read_table(spark, root, "crawl_runs"))


# ------------------------------------------------------------ listing records


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_listing_records(spark, root)


def load_listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Listing records exactly as stored, under the fixed listing schema."""
    return _records(spark, root)


def derive_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Each record's price per square metre recomputed from price and area."""
    return _records(spark, root).select(
        "record_id", text.unit_price(F.col("price"), F.col("m2")).alias("unit_price"))


def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    """Records with repeats inside one portal and day collapsed."""
    return cards.dedup_listings(_records(spark, root)).select("run_date", "source", *LISTING_FIELDS)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once for the same portal and day."""
    return quality.duplicate_deliveries(_records(spark, root))


def validate_listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that break a hand-over rule, with the first broken rule; they are quarantined."""
    _, bad = quality.validate_listing_records(_records(spark, root))
    out = fresh_dir(spark, "quarantine/listing_records")
    write_quarantine(bad, out)
    return read_back(spark, out).select("record_id", "problem")


def _reported(spark: SparkSession, root: str, report, report_root: str | None) -> DataFrame:
    """The report's rows, after writing them as one CSV file to ``<report_root>/<report>``."""
    rows = report(_records(spark, root))
    daily.write_report(rows, report.__name__, f"{report_root or fresh_dir(spark, 'reports')}/{report.__name__}")
    return rows


def avg_price_per_m2(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Mean unit price per location (a mean of ratios), half-up to 2 decimals, cheapest first."""
    return _reported(spark, root, reports.avg_price_per_m2, report_root)


def avg_price(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Mean asking price per location, half-up to 2 decimals, cheapest first."""
    return _reported(spark, root, reports.avg_price, report_root)


def offer_count(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Rows per location, most first."""
    return _reported(spark, root, reports.offer_count, report_root)


def top_largest(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The five largest flats with all listing fields (null area last, fixed tie order)."""
    return _reported(spark, root, reports.top_largest, report_root)


def top_smallest(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The five smallest flats with all listing fields (null area first, fixed tie order)."""
    return _reported(spark, root, reports.top_smallest, report_root)


def mean_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Overall mean unit price, unrounded; null without values."""
    return reports.mean_unit_price(_records(spark, root))


def approx_median_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Overall median unit price from a quantile sketch, within a 5 % rank error."""
    return reports.approx_median_unit_price(_records(spark, root))


def listing_stats(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The statistics report: overall mean and sketch median unit price, 2 decimals, one row."""
    return _reported(spark, root, reports.listing_stats, report_root)


def profile_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listing table's columns with types, the row count and non-null counts."""
    return reports.profile_listings(_records(spark, root))


def preview_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first five records in url order, the first one flagged."""
    return reports.preview_listings(_records(spark, root))


def sort_by_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """All records, cheapest per square metre first, numbered from 1 without a single-task sort."""
    return ordering.sort_by_unit_price(_records(spark, root))


def listings_csv_export(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """The listing export as ordered text parts in ``export_path``; returns the lines with their numbers.

    The table is sorted and stored once; the parts and the returned lines are both read from there.
    """
    lines = ordering.export_lines(_records(spark, root))
    ordering.write_export(lines, export_path or fresh_dir(spark, "export"))
    return lines


def clustered_listing_table(spark: SparkSession, root: str, table: str | None = None, files: int = 64) -> DataFrame:
    """All records stored by price and area, and how few files a buyer's searches by both then read."""
    table = table or fresh_dir(spark, "clustered_listings")
    write_clustered(read_table(spark, root, "listing_records"), table, files)
    return answer_searches(spark, table, range(200_000, 1_000_000, 100_000), range(20, 100, 10))


def union_sources(spark: SparkSession, root: str, olx: bool = True, ot: bool = True) -> DataFrame:
    """Records of the switched-on, enabled portals, UNION ALL."""
    portals = load_portals(spark, root)
    wanted = [s for s, on in (("olx", olx), ("ot", ot)) if on and s in portals and portals[s].enabled]
    records = _records(spark, root)
    return records.filter(F.col("source").isin(wanted)) if wanted else records.limit(0)


def reports_by_run_date(spark: SparkSession, root: str) -> DataFrame:
    """The three location reports for every run date at once."""
    return analytics.reports_by_run_date(_records(spark, root))


def unit_price_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean unit price per location and its change from the previous week with rows."""
    return analytics.unit_price_trend_weekly(_records(spark, root))


def cheapest_locations_daily(spark: SparkSession, root: str) -> DataFrame:
    """For every run date, the three locations with the lowest rounded mean unit price."""
    return analytics.cheapest_locations_daily(_records(spark, root))


def source_location_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per location: offers and rounded mean unit price on each portal, and the gap."""
    return analytics.source_location_comparison(_records(spark, root))


def location_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete quartiles of the unit price per location, by a distributed rank."""
    return analytics.location_price_quartiles(_records(spark, root))


def unit_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per portal and 1000-złoty unit-price bucket."""
    return analytics.unit_price_histogram(_records(spark, root))


def approx_location_median(spark: SparkSession, root: str) -> DataFrame:
    """Per location: listings and a sketch median of the unit price (a member of the data)."""
    return analytics.approx_location_median(_records(spark, root))


def approx_distinct_offers(spark: SparkSession, root: str) -> DataFrame:
    """Per portal and day: rows and an estimate of distinct offer links (HyperLogLog++, 1 % error)."""
    return analytics.approx_distinct_offers(_records(spark, root))


def approx_unit_price_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of the unit price over all listings from one sketch, within a 1 % rank error."""
    return analytics.approx_unit_price_deciles(_records(spark, root))


def offer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per offer link: first and last sighting, days seen, price range, first and last day price."""
    return history.offer_lifecycle(_records(spark, root))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an offer's day price between consecutive priced days."""
    return history.price_change_events(_records(spark, root))


def new_offers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per portal and day: distinct links seen, and those seen for the first time."""
    return history.new_offers_daily(_records(spark, root))


def delisted_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer links last seen before their portal's latest run date, with last price and days listed."""
    return history.delisted_offers(_records(spark, root))


def offer_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the days of the records, the last ones one by one, into a table of current offers; return the table."""
    return history.offer_history_upsert(_records(spark, root), fresh_dir(spark, "offer_history"))


def offer_posting_dates(spark: SparkSession, root: str) -> DataFrame:
    """When each record's offer was posted or refreshed, and its age in days."""
    return offers.offer_posting_dates(_records(spark, root))


def comparable_offers(spark: SparkSession, root: str) -> DataFrame:
    """For each offer, the five offers of its portal and location that are nearest in floor area."""
    return offers.comparable_offers(_records(spark, root))


def pareto_offers(spark: SparkSession, root: str) -> DataFrame:
    """Each day's offers that no other one at the same location beats on both price and floor area."""
    return offers.pareto_offers(_records(spark, root))


def offer_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per portal, the share of the followed offers that stay up longer than each number of days."""
    return history.offer_survival_curves(read_table(spark, root, "listing_history"))


def matched_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Asking-price index per location and day over the followed flats, each compared only with itself."""
    return offers.matched_price_index(read_table(spark, root, "listing_history"))


def unit_price_quantiles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of each location's unit price for every period of weeks, from stored weekly sketches."""
    out = fresh_dir(spark, "unit_price_sketches")
    write_table(periods.week_sketches(read_table(spark, root, "listing_history")), out)
    return periods.period_quartiles(read_back(spark, out))


# --------------------------------------------------------------- result pages


def scan_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored page fetches under the declared schema, each once, status 200 only; others quarantined."""
    fetches = read_distinct_fetches(spark, root)
    ok = F.col("http_status") == 200
    write_quarantine(fetches.filter(~ok | F.col("http_status").isNull()),
                     fresh_dir(spark, "result_pages") + "/quarantine")
    return fetches.filter(ok)


def page_archive_source(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """All stored fetches, kept as web archive files in a new folder and read back from them."""
    archive = archive or fresh_dir(spark, "page_archive")
    write_page_archive(read_distinct_fetches(spark, root), archive)
    return read_page_archive(spark, archive)


def page_template_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored fetches grouped by their markup, and when each group was first seen."""
    return templates.page_template_groups(read_distinct_fetches(spark, root))


def _pages_and_portals(spark: SparkSession, root: str):
    """Stored page fetches, each once, and the portal configuration."""
    return read_distinct_fetches(spark, root), load_portals(spark, root)


CARD_KEY = ["crawl_id", "page_no", "fetched_at", "card_pos"]


def explode_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer card of each stored page, in document order, with the card's markup."""
    stored, portals = _pages_and_portals(spark, root)
    return extract.explode_cards(stored, portals)


def _fields(spark: SparkSession, root: str, source: str) -> DataFrame:
    stored, portals = _pages_and_portals(spark, root)
    if source not in portals or not portals[source].can_extract:
        return spark.createDataFrame([], extract.CARD_SCHEMA)
    return extract.extract_cards(stored.filter(F.col("source") == source), portals)


def extract_olx_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, price, combined location-and-date and area text of each first-portal card."""
    return _fields(spark, root, "olx").select(
        "crawl_id", "page_no", "fetched_at", "card_pos", "title", "price_text", "location_text",
        "date_text", "area_text")


def extract_ot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, price, location, date and area text of each second-portal card."""
    return _fields(spark, root, "ot").select(
        "crawl_id", "page_no", "fetched_at", "card_pos", "title", "price_text", "location_text",
        "date_text", "area_text")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Each card's offer link from its title anchor, '&' written back as '&amp;'."""
    stored, portals = _pages_and_portals(spark, root)
    return (extract.extract_cards(stored, portals).select(*CARD_KEY, "href"))


def _landing_outline(spark: SparkSession, root: str, source: str | None = None):
    stored, portals = _pages_and_portals(spark, root)
    landing = stored.filter((F.col("page_no") == 0) & (F.col("http_status") == 200))
    if source is not None:
        landing = landing.filter(F.col("source") == source)
    return extract.page_outline(landing, portals), portals


def plan_counted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages each first-portal crawl reads: 1 .. N-1 from the landing page's last pager label."""
    outline, portals = _landing_outline(spark, root, "olx")
    return page_ops.plan_counted_pages(outline, portals["olx"])


def select_linked_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored second-portal pages reached along the pager chain, each once."""
    stored, portals = _pages_and_portals(spark, root)
    ot = stored.filter(F.col("source") == "ot")
    outline = extract.page_outline(page_ops.ok_pages(ot), portals)
    keys = page_ops.distinct_fetches(ot.select("source", "crawl_id", "page_no", "fetched_at", "url", "http_status"))
    return page_ops.select_linked_pages(outline, keys).select("crawl_id", "page_no", "url")


def crawl_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per stored crawl: announced, stored, failed and missing pages, and repeated rows."""
    raw = read_table(spark, root, "result_pages").select("source", "crawl_id", "page_no", "fetched_at",
                                                         "http_status")
    outline, _ = _landing_outline(spark, root)
    return page_ops.crawl_page_coverage(page_ops.distinct_fetches(raw), raw, outline)


def empty_page_detection(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 result pages (page 1 on) of enabled portals on which no offer card is found."""
    stored, portals = _pages_and_portals(spark, root)
    enabled = [s for s, p in portals.items() if p.enabled]
    candidates = stored.filter((F.col("http_status") == 200) & (F.col("page_no") >= 1)
                               & F.col("source").isin(enabled))
    return (extract.page_outline(candidates, portals).filter(F.col("cards") == 0)
            .select("source", "crawl_id", "page_no", "fetched_at", "html_length"))


def olx_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first portal's daily job over every stored successful crawl."""
    return portal_runs.olx_listings(spark, root)


def ot_listings(spark: SparkSession, root: str) -> DataFrame:
    """The second portal's daily job over every stored successful crawl."""
    return portal_runs.ot_listings(spark, root)


def configured_portal_listings(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from stored pages to listings for all portals that have a configuration row."""
    return configured_portals.configured_portal_listings(
        spark, read_latest_portal_pages(spark, root), read_table(spark, root, "portal_rules"),
        fresh_dir(spark, "configured_portals"))


def _latest_page_run_date(spark: SparkSession, root: str):
    """The latest run date of a successful crawl that has stored pages."""
    runs = cards.successful_runs(read_table(spark, root, "crawl_runs"))
    stored = read_table(spark, root, "result_pages").select("crawl_id").distinct()
    return runs.join(stored, "crawl_id", "left_semi").agg(F.max("run_date")).first()[0]


def daily_market_reports(spark: SparkSession, root: str, run_date=None, olx: bool = True, ot: bool = True,
                         report_root: str | None = None) -> DataFrame:
    """The daily run for one date (default: the latest with stored pages) with its six dated reports."""
    run_date = run_date or _latest_page_run_date(spark, root) or dt.date.today()
    report_root = report_root or fresh_dir(spark, "reports")
    return daily.daily_market_reports(spark, root, run_date, report_root, olx, ot)


def restart_daily_run(spark: SparkSession, root: str, run_date=None, olx: bool = True, ot: bool = True,
                      report_root: str | None = None) -> DataFrame:
    """Rerun a daily run: rewrite the date's missing, partial or stale reports only."""
    run_date = run_date or _latest_page_run_date(spark, root) or dt.date.today()
    report_root = report_root or fresh_dir(spark, "reports")
    return daily.daily_market_reports(spark, root, run_date, report_root, olx, ot, restart=True)


def write_daily_snapshot(spark: SparkSession, root: str, run_date=None, report_root: str | None = None) -> DataFrame:
    """The six reports of one date's listing records (default: the latest date), under dated names."""
    records = _records(spark, root)
    run_date = run_date or daily.latest_run_date(spark, records) or dt.date.today()
    report_root = report_root or fresh_dir(spark, "reports")
    day = records.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    return daily.write_daily_reports(spark, day, report_root, run_date)


def market_reports(spark: SparkSession, root: str) -> DataFrame:
    """All six reports of the listing records at once, as one long table (report, rank, location, value)."""
    out = fresh_dir(spark, "reports")
    records = _records(spark, root)
    written = daily.write_daily_reports(spark, records, out, daily.latest_run_date(spark, records) or dt.date.today())
    return daily.reports_long_table(spark, written)


# ---------------------------------------------------------- matching and model


def cross_portal_twins(spark: SparkSession, root: str) -> DataFrame:
    """Same-day pairs of listings of one flat on both portals."""
    return matching.cross_portal_twins(_records(spark, root))


def same_flat_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Offer links grouped into clusters of the same flat, following matches transitively."""
    return matching.same_flat_clusters(_records(spark, root))


def relisted_offer_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of links under which one flat was relisted, with time on market across them."""
    return matching.relisted_offer_chains(_records(spark, root))


def unit_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Unit prices of later days predicted from location, area and portal learned on earlier days."""
    return model.unit_price_model(_records(spark, root))


def underpriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced well below the unit price the model expects for their location and size."""
    return model.underpriced_listings(_records(spark, root))


def portal_overlap_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and location: links on each portal and the share of first-portal links with a same-day twin."""
    return matching.portal_overlap_by_location(_records(spark, root))


def time_on_market_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location and portal: flats and the exact median and upper-quartile days on market, relistings chained."""
    return matching.time_on_market_by_location(_records(spark, root))
