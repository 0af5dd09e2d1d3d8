"""Cards of one or more crawls to the listing table, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators import cards
from flatscope.sinks.files import read_back, write_quarantine, write_table
from flatscope.sources.tables import Portal

# The written listing table: listing columns, then the run_date partition column.
LISTINGS_TABLE_SCHEMA = ("source string, location string, price double, m2 double, price_per_m2 double, "
                         "date_text string, title string, url string, run_date date")


def build_listings(spark: SparkSession, counted: DataFrame, portals: dict[str, Portal],
                   card_key: list[str], out_dir: str) -> DataFrame:
    """Conform, quarantine rejects, keep plausible rows and dedup per portal and day.

    ``counted``: cards with ``run_date``, ``source``, the raw card texts and
    the ``card_key`` columns. Rejected cards are written to
    ``out_dir/quarantine`` (one row per card with raw texts and reason); the
    listings to ``out_dir/listings`` partitioned by run_date, and returned
    from there. The conformed cards are persisted for the two writes and
    released afterwards.
    """
    reasoned = cards.with_reject_reason(
        cards.conform_cards(counted.select(*card_key, "run_date", "source", *cards.RAW_CARD_FIELDS),
                            portals, keep_raw=True)).persist()
    try:
        rejects = (reasoned.filter(F.col("reason").isNotNull())
                   .select(*card_key, "run_date", "source",
                           *[F.col("raw")[c].alias(c) for c in cards.RAW_CARD_FIELDS], "reason")
                   .dropDuplicates(card_key))
        write_quarantine(rejects, f"{out_dir}/quarantine")
        listings = cards.dedup_listings(cards.filter_plausible(reasoned.filter(F.col("reason").isNull())))
        write_table(cards.listing_columns(listings), f"{out_dir}/listings", partition_by=["run_date"])
    finally:
        reasoned.unpersist()
    return cards.listing_columns(read_back(spark, f"{out_dir}/listings", LISTINGS_TABLE_SCHEMA))
