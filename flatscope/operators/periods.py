"""Quartiles of the unit price for any period, from stored weekly summaries.

A KLL sketch keeps a weighted sample from which any quantile can be read with a small
rank error, and two sketches merge into that of both data sets. One is stored for
each location and week, so a period of any length costs as many small rows as it has weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keeps the rank error of a quantile at about a quarter of a percent; sketches of fewer values are exact.
SKETCH_SIZE = 2048
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def week_sketches(records: DataFrame) -> DataFrame:
    """(location, week, listings, sketch) of the rows that have a location and a unit price; a week is its Monday.

    Sketches are built before the shuffle and merged behind it, so a location
    with very many rows costs one sketch for each task that reads some.
    """
    return (records.filter("location IS NOT NULL AND price_per_m2 IS NOT NULL")
            .groupBy("location", F.date_sub("run_date", F.weekday("run_date")).alias("week"))
            .agg(F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double("price_per_m2", F.lit(SKETCH_SIZE)).alias("sketch")))


def period_quartiles(sketches: DataFrame) -> DataFrame:
    """Quartiles of every period between two weeks in which the location has rows, merged week by week."""
    starts = sketches.select("location", F.col("week").alias("from_week"))
    so_far = Window.partitionBy("location", "from_week").orderBy("week")
    merged = (sketches.join(starts, "location").filter("week >= from_week")
              .select("location", "from_week", F.col("week").alias("to_week"), F.sum("listings").over(so_far).alias("listings"),
                      F.kll_merge_agg_double("sketch").over(so_far).alias("sketch")))
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select("location", "from_week", "to_week", "listings", *[quantile(p).alias(name) for name, p in QUARTILES.items()])
