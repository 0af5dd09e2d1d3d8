"""The market reports over a table of typed listings.

Grouped reports are a partial aggregate, one shuffle on ``location`` and a
final aggregate; a skewed location is absorbed by the map-side partial step.
Top-k reports plan as TakeOrderedAndProject (per-partition top-k, merged in
one task), never as a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.sources.tables import LISTING_FIELDS

# Accuracy of the quantile sketch: relative rank error 1 / ACCURACY. The
# reports promise 5 %; the sketch is kept far tighter at negligible cost.
QUANTILE_ACCURACY = 10000

# CSV headers of the reports, as the daily report consumers read them.
LISTING_CSV_HEADER = ["Location", "Price", "m2", "p/m2", "Date", "Text", "hl"]


def _tie_keys() -> list[Column]:
    return [F.col("url").asc_nulls_first(), F.col("location").asc_nulls_first(),
            F.col("price").asc_nulls_first(), F.col("date_text").asc_nulls_first(),
            F.col("title").asc_nulls_first()]


def avg_price_per_m2(listings: DataFrame) -> DataFrame:
    """Mean of the unit prices (a mean of ratios) per location, half-up to 2 decimals, cheapest first."""
    return (listings.groupBy("location")
            .agg(F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"))
            .orderBy(F.col("avg_price_per_m2").asc(), F.col("location").asc()))


def avg_price(listings: DataFrame) -> DataFrame:
    """Mean asking price per location, half-up to 2 decimals, cheapest first."""
    return (listings.groupBy("location")
            .agg(F.round(F.avg("price"), 2).alias("avg_price"))
            .orderBy(F.col("avg_price").asc(), F.col("location").asc()))


def offer_count(listings: DataFrame) -> DataFrame:
    """Number of rows per location, most first."""
    return (listings.groupBy("location")
            .agg(F.count(F.lit(1)).alias("offer_count"))
            .orderBy(F.col("offer_count").desc(), F.col("location").asc()))


def top_largest(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k largest flats (null area last), ties by url, location, price, date and title."""
    return (listings.select(*LISTING_FIELDS)
            .orderBy(F.col("m2").desc_nulls_last(), *_tie_keys()).limit(k))


def top_smallest(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest flats (null area first, Spark's default), same ties as top_largest."""
    return (listings.select(*LISTING_FIELDS)
            .orderBy(F.col("m2").asc_nulls_first(), *_tie_keys()).limit(k))


def mean_unit_price(listings: DataFrame) -> DataFrame:
    """Overall mean price per square metre, unrounded; null without values."""
    return listings.agg(F.avg("price_per_m2").alias("mean_price_per_m2"))


def approx_median_unit_price(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Overall median price per square metre from a quantile sketch.

    The value is always one of the data (a lower discrete median within the
    sketch's rank error); one row, null without values.
    """
    return listings.agg(
        F.percentile_approx("price_per_m2", 0.5, accuracy).alias("median_price_per_m2"))


def listing_stats(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY, exact: bool = False) -> DataFrame:
    """Mean and median unit price in one row, both half-up to 2 decimals.

    The median comes from the quantile sketch (one aggregate pass, nothing
    travels to the driver), or with ``exact`` is the lower discrete median
    from a distributed rank. Empty input gives one row of nulls.
    """
    if exact:
        from flatscope.operators.analytics import exact_quantiles

        one_group = listings.select(F.lit(1).alias("__all"), "price_per_m2")
        stats = exact_quantiles(one_group, "__all", "price_per_m2", {"median": 0.5}, with_mean=True)
        # At most one row; the aggregate turns no rows into one row of nulls.
        return stats.agg(F.round(F.max("mean"), 2).alias("mean_price_per_m2"),
                         F.round(F.max("median"), 2).alias("median_price_per_m2"))
    return listings.agg(
        F.round(F.avg("price_per_m2"), 2).alias("mean_price_per_m2"),
        F.round(F.percentile_approx("price_per_m2", 0.5, accuracy), 2).alias("median_price_per_m2"),
    )


def profile_listings(listings: DataFrame) -> DataFrame:
    """Columns of the table with their type, the row count and each column's non-null count.

    One aggregate pass; the one-row result is turned into a row per column.
    """
    counts = listings.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(listings.columns)],
    )
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                 F.lit(dtype).alias("data_type"), F.col("__rows").alias("row_count"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, (name, dtype) in enumerate(listings.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def preview_listings(records: DataFrame, n: int = 5) -> DataFrame:
    """The first n records in url order (then the other fields and record_id); the first is flagged."""
    order = [F.col("url").asc_nulls_first(), F.col("location").asc_nulls_first(),
             F.col("price").asc_nulls_first(), F.col("m2").asc_nulls_first(),
             F.col("date_text").asc_nulls_first(), F.col("title").asc_nulls_first(),
             F.col("record_id").asc_nulls_first()]
    head = records.select("record_id", *LISTING_FIELDS).orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    rank = F.row_number().over(Window.orderBy(*order))
    return head.withColumn("is_first", rank == 1)


def market_reports(listings: DataFrame, exact: bool = False) -> dict[str, DataFrame]:
    """The six daily reports of one listing table; ``exact`` gives the exact median, the same on every run."""
    return {
        "avg_price_per_m2": avg_price_per_m2(listings),
        "avg_price": avg_price(listings),
        "offer_count": offer_count(listings),
        "top_largest": top_largest(listings),
        "top_smallest": top_smallest(listings),
        "listing_stats": listing_stats(listings, exact=exact),
    }


# Expected-result SQL (DuckDB, over the stored tables as views) of the reports, used
# to test them.
_TIES_SQL = ("url ASC NULLS FIRST, location ASC NULLS FIRST, price ASC NULLS FIRST, "
             "date_text ASC NULLS FIRST, title ASC NULLS FIRST")

AVG_PRICE_PER_M2_SQL = """
SELECT location, round(avg(price_per_m2), 2) AS avg_price_per_m2
FROM listing_records GROUP BY location
ORDER BY avg_price_per_m2, location
"""

AVG_PRICE_SQL = """
SELECT location, round(avg(price), 2) AS avg_price
FROM listing_records GROUP BY location
ORDER BY avg_price, location
"""

OFFER_COUNT_SQL = """
SELECT location, count(*) AS offer_count
FROM listing_records GROUP BY location
ORDER BY offer_count DESC, location
"""

TOP_LARGEST_SQL = f"""
SELECT location, price, m2, price_per_m2, date_text, title, url
FROM listing_records ORDER BY m2 DESC NULLS LAST, {_TIES_SQL} LIMIT 5
"""

TOP_SMALLEST_SQL = f"""
SELECT location, price, m2, price_per_m2, date_text, title, url
FROM listing_records ORDER BY m2 ASC NULLS FIRST, {_TIES_SQL} LIMIT 5
"""

MEAN_UNIT_PRICE_SQL = "SELECT avg(price_per_m2) AS mean_price_per_m2 FROM listing_records"

PROFILE_LISTINGS_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(record_id) AS c1, count(run_date) AS c2, count(source) AS c3,
         count(location) AS c4, count(price) AS c5, count(m2) AS c6, count(price_per_m2) AS c7,
         count(date_text) AS c8, count(title) AS c9, count(url) AS c10
  FROM listing_records)
SELECT * FROM (
  SELECT 1 AS position, 'record_id' AS column_name, 'bigint' AS data_type, n AS row_count, c1 AS non_null FROM c
  UNION ALL SELECT 2, 'run_date', 'date', n, c2 FROM c
  UNION ALL SELECT 3, 'source', 'string', n, c3 FROM c
  UNION ALL SELECT 4, 'location', 'string', n, c4 FROM c
  UNION ALL SELECT 5, 'price', 'double', n, c5 FROM c
  UNION ALL SELECT 6, 'm2', 'double', n, c6 FROM c
  UNION ALL SELECT 7, 'price_per_m2', 'double', n, c7 FROM c
  UNION ALL SELECT 8, 'date_text', 'string', n, c8 FROM c
  UNION ALL SELECT 9, 'title', 'string', n, c9 FROM c
  UNION ALL SELECT 10, 'url', 'string', n, c10 FROM c)
ORDER BY position
"""

PREVIEW_LISTINGS_SQL = """
SELECT record_id, location, price, m2, price_per_m2, date_text, title, url,
       row_number() OVER (ORDER BY url ASC NULLS FIRST, location ASC NULLS FIRST, price ASC NULLS FIRST,
                          m2 ASC NULLS FIRST, date_text ASC NULLS FIRST, title ASC NULLS FIRST,
                          record_id ASC NULLS FIRST) = 1 AS is_first
FROM listing_records
ORDER BY url ASC NULLS FIRST, location ASC NULLS FIRST, price ASC NULLS FIRST, m2 ASC NULLS FIRST,
         date_text ASC NULLS FIRST, title ASC NULLS FIRST, record_id ASC NULLS FIRST
LIMIT 5
"""
