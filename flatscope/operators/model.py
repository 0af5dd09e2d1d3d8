"""Learning the unit price of a flat from its location, area and portal.

The model is a set of means, each kept as a small table and applied with a
join, from the most to the least specific: flats of one location, area and
portal; flats of one location and size band; all flats of the location; all
flats. A mean counts only if its rows stem from several training days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.session import work_dir

TRAIN_UNTIL = dt.date(2026, 7, 1)

# Listings priced this far below their expected unit price are flagged.
UNDERPRICED_RATIO = 0.7


# Floor areas within so many square metres share a size band.
BAND = 10
# Training days that the mean of a kind of flat must rest on.
LEAST_DAYS = 2

FLAT = ["location", "m2", "source"]
SIZE_BAND = ["location", "band"]


@dataclass
class UnitPriceModel:
    """Means of the unit price by columns, the most specific first, and the overall mean."""

    means: list[tuple[list[str], DataFrame]]
    overall_mean: float


def fit_unit_price_model(train: DataFrame, kinds: list[list[str]]) -> UnitPriceModel:
    """Fit on rows with a location, a positive area and a positive unit price.

    ``kinds`` lists the column sets, besides the location alone, whose means
    are learned. The tables are written once, so that all scoring reads the same.
    """
    work_dir(train.sparkSession)
    rows = (train.filter(F.col("location").isNotNull() & (F.col("m2") > 0) & (F.col("price_per_m2") > 0))
            .withColumn("band", F.floor(F.col("m2") / BAND)))
    overall = rows.agg(F.avg("price_per_m2")).first()[0]
    means = []
    for columns in (*kinds, ["location"]):
        mean = rows.groupBy(*columns).agg(F.avg("price_per_m2").alias("mean"), F.count_distinct("run_date").alias("days"))
        least = 1 if columns == ["location"] else LEAST_DAYS
        means.append((columns, mean.filter(F.col("days") >= least).drop("days").checkpoint()))
    return UnitPriceModel(means, overall if overall is not None else 1.0)


def predict_unit_price(model: UnitPriceModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_price_per_m2`` (finite, positive) to rows with a location."""
    found = rows.withColumn("band", F.floor(F.col("m2") / BAND))
    names = []
    for i, (columns, means) in enumerate(model.means):
        names.append(f"mean_{i}")
        found = found.join(means.withColumnRenamed("mean", names[-1]), columns, "left")
    return found.withColumn("predicted_price_per_m2", F.coalesce(*names, F.lit(model.overall_mean))).drop("band", *names)


def unit_price_model(records: DataFrame, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Predict later days' unit prices from a model fitted on earlier days.

    Training: run_date before ``train_until`` with location, m2 and unit
    price. Scored: run_date on or after it with location and m2.
    """
    cut = F.lit(train_until).cast("date")
    model = fit_unit_price_model(records.filter((F.col("run_date") < cut) & F.col("m2").isNotNull()), [FLAT])
    later = records.filter((F.col("run_date") >= cut) & F.col("location").isNotNull() & F.col("m2").isNotNull())
    return predict_unit_price(model, later.select("record_id", "location", "source", "m2")).select(
        "record_id", "predicted_price_per_m2")


def underpriced_listings(records: DataFrame, ratio: float = UNDERPRICED_RATIO) -> DataFrame:
    """Listings whose unit price is below ``ratio`` times what the model expects for them.

    The model is fitted on all listings with a unit price and expects the mean
    of the listing's location and size band, not of the flat itself; a listing is
    flagged when price_per_m2 / predicted < ratio.
    """
    model = fit_unit_price_model(records, [SIZE_BAND])
    scored = predict_unit_price(model, records.filter(F.col("price_per_m2").isNotNull()
                                                      & F.col("location").isNotNull()))
    return (scored.withColumn("ratio", F.col("price_per_m2") / F.col("predicted_price_per_m2"))
            .filter(F.col("ratio") < ratio)
            .select("record_id", "run_date", "source", "location", "m2", "price", "price_per_m2",
                    "predicted_price_per_m2", "ratio", "url"))
