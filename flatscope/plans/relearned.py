"""Cards of portals whose markup classes have changed, read with selectors learned anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatscope.operators import extract, selectors
from flatscope.sinks.files import read_back, write_table
from flatscope.sources.tables import Portal


def cards_with_learned_selectors(spark: SparkSession, pages: DataFrame, known: DataFrame, portals: dict[str, Portal], folder: str) -> DataFrame:
    """Learn each portal's selectors from its ``known`` cards, save them in ``folder``, and extract the cards of all ``pages``.

    Pages of portals without known cards give no rows.
    """
    write_table(selectors.learn_selectors(pages, known), folder)
    return extract.extract_cards(pages, selectors.with_selectors(portals, read_back(spark, folder)))
