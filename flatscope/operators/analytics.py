"""Market analyses over the listing history: per-day reports, trends, spreads, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.session import work_dir

from flatscope.operators.reports import QUANTILE_ACCURACY

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def reports_by_run_date(records: DataFrame) -> DataFrame:
    """The three location reports for every run date at once, in one aggregate."""
    return records.groupBy("run_date", "location").agg(
        F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"),
        F.round(F.avg("price"), 2).alias("avg_price"),
        F.count(F.lit(1)).alias("offer_count"),
    )


def unit_price_trend_weekly(records: DataFrame) -> DataFrame:
    """Weekly (Monday-based) mean unit price per location and its change from the location's previous week."""
    weekly = (records
              .filter(F.col("location").isNotNull() & F.col("price_per_m2").isNotNull())
              .groupBy("location", F.trunc("run_date", "week").alias("week_start"))
              .agg(F.avg("price_per_m2").alias("mean_price_per_m2"), F.count(F.lit(1)).alias("listings")))
    # After the aggregate each location has one row per week, so its window is small.
    prev = F.lag("mean_price_per_m2").over(Window.partitionBy("location").orderBy("week_start"))
    return weekly.withColumn("change", F.try_divide(F.col("mean_price_per_m2"), prev) - 1)


def cheapest_locations_daily(records: DataFrame, top: int = 3) -> DataFrame:
    """For each run date, the ``top`` locations with the lowest rounded mean unit price."""
    daily = (records
             .filter(F.col("location").isNotNull() & F.col("price_per_m2").isNotNull())
             .groupBy("run_date", "location")
             .agg(F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2")))
    rank = F.row_number().over(
        Window.partitionBy("run_date").orderBy(F.col("avg_price_per_m2").asc(), F.col("location").asc()))
    return (daily.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("run_date", "rank", "location", "avg_price_per_m2"))


def source_location_comparison(records: DataFrame, first: str = "olx", second: str = "ot") -> DataFrame:
    """Per location: offers and rounded mean unit price on each of two portals, and the gap between them."""
    src = F.col("source")
    ppm2 = F.col("price_per_m2")
    out = (records.filter(F.col("location").isNotNull() & src.isin(first, second))
           .groupBy("location")
           .agg(F.count(F.when(src == first, 1)).alias("olx_offers"),
                F.count(F.when(src == second, 1)).alias("ot_offers"),
                F.round(F.avg(F.when(src == first, ppm2)), 2).alias("olx_avg"),
                F.round(F.avg(F.when(src == second, ppm2)), 2).alias("ot_avg")))
    return out.withColumn("gap", F.col("ot_avg") - F.col("olx_avg"))


def unit_price_histogram(records: DataFrame, width: float = 1000.0) -> DataFrame:
    """Rows per portal and unit-price bucket of ``width`` złoty."""
    bucket = (F.floor(F.col("price_per_m2") / width) * width).cast("double")
    return (records.filter(F.col("price_per_m2").isNotNull())
            .groupBy("source", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("listings")))


def approx_location_median(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per location: exact count and a sketch median of the unit price (a member of the data)."""
    return (records.filter(F.col("location").isNotNull() & F.col("price_per_m2").isNotNull())
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.percentile_approx("price_per_m2", 0.5, accuracy).alias("median_price_per_m2")))


def approx_distinct_offers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per portal and day: exact rows and a HyperLogLog++ estimate of distinct offer links."""
    return (records.filter(F.col("url").isNotNull())
            .groupBy("source", "run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("url", rsd).alias("distinct_offers")))


def approx_unit_price_deciles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles of the unit price over all rows from one sketch; one row per decile."""
    probs = F.array(*[F.lit(p) for p in DECILES])
    values = records.agg(F.percentile_approx("price_per_m2", probs, accuracy).alias("v"))
    return values.select(
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))).alias("i", "z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def location_price_quartiles(records: DataFrame) -> DataFrame:
    """Exact lower quartile, median and upper quartile of the unit price per location.

    Each qp is the smallest value v with at least p of the location's values
    at most v (a member of the data, no interpolation).
    """
    vals = records.filter(F.col("location").isNotNull() & F.col("price_per_m2").isNotNull())
    return exact_quantiles(vals, "location", "price_per_m2", {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                    with_mean: bool = False) -> DataFrame:
    """Exact discrete quantiles of ``value`` per ``group``: (group, listings, <name> per quantile[, mean]).

    Computed by a distributed rank, so no group is handled by a single task
    however many rows it has: values are range-partitioned by (group, value)
    and sorted inside each partition; a small table of per-(partition, group)
    counts gives every block its offset, and a row's rank is that offset plus
    its position in the block. Only the rows at the target ranks survive to
    the final aggregate. Rows with a null value are ignored.
    """
    work_dir(df.sparkSession)
    # Read twice below, so the partitions and row numbers are written down once.
    vals = df.filter(F.col(value).isNotNull()).select(group, F.col(value).alias("v"))
    parted = (vals.repartitionByRange(group, "v").sortWithinPartitions(group, "v")
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()).checkpoint())
    blocks = parted.groupBy("__part", group).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"), F.sum("v").alias("__s"))
    # One row per (partition, group) block: small next to the values.
    by_group = Window.partitionBy(group)
    blocks = blocks.select(
        "__part", group, "__first",
        F.coalesce(F.sum("__n").over(by_group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
        F.sum("__n").over(by_group).alias("listings"),
        (F.sum("__s").over(by_group) / F.sum("__n").over(by_group)).alias("__mean"))
    for name, p in quantiles.items():
        blocks = blocks.withColumn(f"__t_{name}", F.greatest(F.ceil(F.lit(p) * F.col("listings")), F.lit(1)))
    rank = F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1
    ranked = parted.join(blocks, ["__part", group]).withColumn("__rank", rank)
    hits = ranked.filter(F.col("__rank").isin(*[F.col(f"__t_{name}") for name in quantiles]))
    return hits.groupBy(group).agg(
        F.first("listings").alias("listings"),
        *[F.min(F.when(F.col("__rank") == F.col(f"__t_{name}"), F.col("v"))).alias(name) for name in quantiles],
        *([F.first("__mean").alias("mean")] if with_mean else []))


# Expected-result SQL (DuckDB, over the stored tables as views) of the analyses with
# an exact result, used to test them.
REPORTS_BY_RUN_DATE_SQL = """
SELECT run_date, location, round(avg(price_per_m2), 2) AS avg_price_per_m2,
       round(avg(price), 2) AS avg_price, count(*) AS offer_count
FROM listing_records GROUP BY run_date, location
"""

UNIT_PRICE_TREND_WEEKLY_SQL = """
WITH w AS (
  SELECT location, CAST(date_trunc('week', run_date) AS DATE) AS week_start,
         avg(price_per_m2) AS mean_price_per_m2, count(*) AS listings
  FROM listing_records WHERE location IS NOT NULL AND price_per_m2 IS NOT NULL
  GROUP BY 1, 2)
SELECT location, week_start, mean_price_per_m2, listings,
       mean_price_per_m2 / lag(mean_price_per_m2) OVER (PARTITION BY location ORDER BY week_start) - 1 AS change
FROM w
"""

CHEAPEST_LOCATIONS_DAILY_SQL = """
WITH d AS (
  SELECT run_date, location, round(avg(price_per_m2), 2) AS avg_price_per_m2
  FROM listing_records WHERE location IS NOT NULL AND price_per_m2 IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT run_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY avg_price_per_m2, location) AS INTEGER) AS rank,
         location, avg_price_per_m2 FROM d)
SELECT * FROM r WHERE rank <= 3
"""

SOURCE_LOCATION_COMPARISON_SQL = """
WITH s AS (
  SELECT location,
         count(*) FILTER (WHERE source = 'olx') AS olx_offers,
         count(*) FILTER (WHERE source = 'ot') AS ot_offers,
         round(avg(price_per_m2) FILTER (WHERE source = 'olx'), 2) AS olx_avg,
         round(avg(price_per_m2) FILTER (WHERE source = 'ot'), 2) AS ot_avg
  FROM listing_records WHERE location IS NOT NULL AND source IN ('olx', 'ot')
  GROUP BY location)
SELECT *, ot_avg - olx_avg AS gap FROM s
"""

UNIT_PRICE_HISTOGRAM_SQL = """
SELECT source, CAST(floor(price_per_m2 / 1000) * 1000 AS DOUBLE) AS bucket_start, count(*) AS listings
FROM listing_records WHERE price_per_m2 IS NOT NULL GROUP BY 1, 2
"""

LOCATION_PRICE_QUARTILES_SQL = """
WITH v AS (
  SELECT location, price_per_m2 AS v,
         row_number() OVER (PARTITION BY location ORDER BY price_per_m2) AS r,
         count(*) OVER (PARTITION BY location) AS n
  FROM listing_records WHERE location IS NOT NULL AND price_per_m2 IS NOT NULL)
SELECT location, max(n) AS listings,
       min(v) FILTER (WHERE r = greatest(ceil(0.25 * n), 1)) AS q25,
       min(v) FILTER (WHERE r = greatest(ceil(0.5 * n), 1)) AS q50,
       min(v) FILTER (WHERE r = greatest(ceil(0.75 * n), 1)) AS q75
FROM v GROUP BY location
"""
