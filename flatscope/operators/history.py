"""The offer history: how each offer link lives across the daily runs.

Every analysis first reduces the records to one row per (source, url,
run_date), with partial aggregation before the shuffle, so a link repeated
many times a day costs one row afterwards; windows then run per link over at
most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.session import work_dir
from flatscope.sinks.files import read_back


def offer_days(records: DataFrame) -> DataFrame:
    """One row per (source, url, run_date): the day's smallest and largest price and smallest location."""
    return (records.filter(F.col("url").isNotNull())
            .groupBy("source", "url", "run_date")
            .agg(F.min("price").alias("day_price"), F.max("price").alias("day_max_price"),
                 F.min("location").alias("day_location")))


def offer_lifecycle(records: DataFrame) -> DataFrame:
    """First and last sighting, days seen and price range of each offer link."""
    days = offer_days(records)
    return days.groupBy("source", "url").agg(
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.min("day_price").alias("min_price"),
        F.max("day_max_price").alias("max_price"),
        F.min_by("day_price", "run_date").alias("first_price"),
        F.max_by("day_price", "run_date").alias("last_price"),
    )


def price_change_events(records: DataFrame) -> DataFrame:
    """Every change of an offer's day price (smallest price of the day) between consecutive priced days."""
    days = (records.filter(F.col("url").isNotNull() & F.col("price").isNotNull())
            .groupBy("source", "url", "run_date").agg(F.min("price").alias("day_price")))
    w = Window.partitionBy("source", "url").orderBy("run_date")
    return (days.select("source", "url", F.col("run_date").alias("change_date"),
                        F.lag("run_date").over(w).alias("previous_date"),
                        F.lag("day_price").over(w).alias("old_price"),
                        F.col("day_price").alias("new_price"))
            .filter(F.col("previous_date").isNotNull() & (F.col("old_price") != F.col("new_price"))))


def new_offers_daily(records: DataFrame) -> DataFrame:
    """Per portal and day: distinct links seen, and those seen for the first time on that portal."""
    days = records.filter(F.col("url").isNotNull()).select("source", "url", "run_date").distinct()
    first = F.min("run_date").over(Window.partitionBy("source", "url"))
    return (days.withColumn("first_seen", first)
            .groupBy("source", "run_date")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count(F.when(F.col("run_date") == F.col("first_seen"), 1)).alias("new_offers")))


def delisted_offers(records: DataFrame) -> DataFrame:
    """Links whose last sighting is before their portal's latest run date."""
    days = offer_days(records)
    per_url = days.groupBy("source", "url").agg(
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.max_by("day_price", "run_date").alias("last_price"))
    # One row per portal.
    latest = per_url.groupBy("source").agg(F.max("last_seen").alias("latest"))
    return (per_url.join(latest, "source")
            .filter(F.col("last_seen") < F.col("latest"))
            .select("source", "url", "last_seen", "last_price",
                    (F.datediff("last_seen", "first_seen") + 1).alias("days_listed")))


def offer_survival_curves(records: DataFrame) -> DataFrame:
    """Per portal, the share of offers that stay up longer than each number of days (Kaplan-Meier).

    Offers still up on the portal's latest run date count as long as they were seen; those
    of its first run date are left out, because their real start is unknown.
    """
    # One row per portal.
    ends = records.groupBy("source").agg(F.min("run_date").alias("earliest"), F.max("run_date").alias("latest"))
    offers = (records.filter("url IS NOT NULL").groupBy("source", "url").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
              .join(ends, "source").filter("first > earliest"))
    by_days = offers.groupBy("source", (F.datediff("last", "first") + 1).alias("days")).agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("last") < F.col("latest")).alias("gone"))
    # One row per portal and number of days.
    longer = Window.partitionBy("source").orderBy(F.desc("days"))
    at_risk = by_days.withColumn("at_risk", F.sum("offers").over(longer)).filter("gone > 0")
    shorter = Window.partitionBy("source").orderBy("days")
    return at_risk.select("source", "days", "at_risk", "gone", F.product(1 - F.col("gone") / F.col("at_risk")).over(shorter).alias("share_left"))


HISTORY_SCHEMA = ("source string, url string, run_date date, day_price double, "
                  "day_max_price double, day_location string")


def merge_days_into_history(records: DataFrame, history_path: str) -> None:
    """Merge the days present in ``records`` into the dated offer history at ``history_path``.

    The history holds one row per (source, url, run_date), partitioned by
    run_date. Merging replaces exactly the partitions of the merged days
    (dynamic partition overwrite) and leaves every other day as it is, so a
    day merged again, or days merged in any order, give the same table.
    """
    (offer_days(records)
     .select("source", "url", "day_price", "day_max_price", "day_location", "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(history_path))


def current_offers(history: DataFrame) -> DataFrame:
    """The current state of each offer from its dated history.

    first_seen, last_seen; current_price: the smallest price on the latest
    day that has one; current_location: the smallest location on last_seen;
    price_changes: the number of day-price changes between consecutive priced days.
    """
    w = Window.partitionBy("source", "url").orderBy("run_date")
    priced = history.filter(F.col("day_price").isNotNull())
    changes = (priced.select("source", "url", "run_date", "day_price",
                             F.lag("day_price").over(w).alias("prev"))
               .groupBy("source", "url")
               .agg(F.count(F.when(F.col("prev").isNotNull() & (F.col("prev") != F.col("day_price")), 1))
                    .alias("price_changes"),
                    F.max_by("day_price", "run_date").alias("current_price")))
    span = history.groupBy("source", "url").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
        F.max_by("day_location", "run_date").alias("current_location"))
    return (span.join(changes, ["source", "url"], "left")
            .select("source", "url", "first_seen", "last_seen", "current_price", "current_location",
                    F.coalesce(F.col("price_changes"), F.lit(0)).cast("bigint").alias("price_changes")))


CURRENT_SCHEMA = ("source string, url string, first_seen date, last_seen date, current_price double, "
                  "current_location string, price_changes long, bucket int")
BUCKETS = 64


def merge_day(day_records: DataFrame, state: str) -> None:
    """Merge one day's records by key into the table of current offers in the folder ``state``.

    An offer that was last seen before the day is updated from its current row and the day alone.
    Only offers that are already known from this day or a later one, as when a day is merged
    again or late, are worked out from their dated history. So days merged in any order,
    or repeatedly, give the same table.
    """
    spark = day_records.sparkSession
    work_dir(spark)
    merge_days_into_history(day_records, f"{state}/days")
    day = offer_days(day_records)
    path = f"{state}/current"
    spark.createDataFrame([], CURRENT_SCHEMA).write.mode("ignore").partitionBy("bucket").parquet(path)
    current = spark.read.schema(CURRENT_SCHEMA).parquet(path).drop("bucket")
    key = ["source", "url"]
    changed = (F.col("day_price") != F.col("current_price")).cast("long")
    joined = current.join(day, key, "full").checkpoint()
    known_later = joined.filter("last_seen >= run_date").select(*key)
    updated = joined.filter("last_seen IS NULL OR run_date IS NULL OR last_seen < run_date").select(
        *key, F.coalesce("first_seen", "run_date").alias("first_seen"), F.coalesce("run_date", "last_seen").alias("last_seen"),
        F.coalesce("day_price", "current_price").alias("current_price"),
        F.when(F.col("run_date").isNull(), F.col("current_location")).otherwise(F.col("day_location")).alias("current_location"),
        (F.coalesce("price_changes", F.lit(0)) + F.coalesce(changed, F.lit(0))).alias("price_changes"))
    if not known_later.isEmpty():
        updated = updated.unionByName(current_offers(read_back(spark, f"{state}/days", HISTORY_SCHEMA).join(known_later, key, "left_semi")))
    _replace_current(updated.checkpoint(), path)


def _replace_current(offers: DataFrame, path: str) -> None:
    """Write all current offers, each into the bucket of its key."""
    (offers.withColumn("bucket", F.pmod(F.hash("source", "url"), F.lit(BUCKETS))).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def offer_history_upsert(records: DataFrame, state: str, single_days: int = 3) -> DataFrame:
    """Merge all days of ``records`` into the offer table in the folder ``state`` and return the table.

    The days before the last ``single_days`` are merged at once, then one day after the other.
    """
    spark = records.sparkSession
    # One row for each day.
    dates = sorted(r.run_date for r in records.select("run_date").distinct().collect())
    single = dates[-single_days:] if single_days else []
    merge_days_into_history(records.filter(~F.col("run_date").isin(single)), f"{state}/days")
    _replace_current(current_offers(read_back(spark, f"{state}/days", HISTORY_SCHEMA)), f"{state}/current")
    for date in single:
        merge_day(records.filter(F.col("run_date") == F.lit(date)), state)
    return read_back(spark, f"{state}/current", CURRENT_SCHEMA).drop("bucket")


# Expected-result SQL (DuckDB, over the stored tables as views) of the history
# analyses, used to test them.
_OFFER_DAYS_SQL = """
  SELECT source, url, run_date, min(price) AS day_price, max(price) AS day_max_price,
         min(location) AS day_location
  FROM listing_records WHERE url IS NOT NULL GROUP BY 1, 2, 3"""

OFFER_LIFECYCLE_SQL = f"""
WITH d AS ({_OFFER_DAYS_SQL})
SELECT source, url, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*) AS days_seen,
       min(day_price) AS min_price, max(day_max_price) AS max_price,
       (array_agg(day_price ORDER BY run_date))[1] AS first_price,
       (array_agg(day_price ORDER BY run_date DESC))[1] AS last_price
FROM d GROUP BY source, url
"""

PRICE_CHANGE_EVENTS_SQL = """
WITH d AS (
  SELECT source, url, run_date, min(price) AS day_price
  FROM listing_records WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3),
l AS (
  SELECT source, url, run_date AS change_date,
         lag(run_date) OVER (PARTITION BY source, url ORDER BY run_date) AS previous_date,
         lag(day_price) OVER (PARTITION BY source, url ORDER BY run_date) AS old_price,
         day_price AS new_price
  FROM d)
SELECT * FROM l WHERE previous_date IS NOT NULL AND old_price <> new_price
"""

NEW_OFFERS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT source, url, run_date FROM listing_records WHERE url IS NOT NULL),
f AS (SELECT source, url, min(run_date) AS first_seen FROM d GROUP BY 1, 2)
SELECT d.source, d.run_date, count(*) AS active,
       count(*) FILTER (WHERE d.run_date = f.first_seen) AS new_offers
FROM d JOIN f USING (source, url) GROUP BY d.source, d.run_date
"""

DELISTED_OFFERS_SQL = f"""
WITH d AS ({_OFFER_DAYS_SQL}),
u AS (SELECT source, url, min(run_date) AS first_seen, max(run_date) AS last_seen,
             (array_agg(day_price ORDER BY run_date DESC))[1] AS last_price FROM d GROUP BY 1, 2),
latest AS (SELECT source, max(run_date) AS latest FROM listing_records WHERE url IS NOT NULL GROUP BY source)
SELECT u.source, u.url, u.last_seen, u.last_price,
       CAST(date_diff('day', u.first_seen, u.last_seen) + 1 AS INTEGER) AS days_listed
FROM u JOIN latest USING (source) WHERE u.last_seen < latest.latest
"""

OFFER_HISTORY_UPSERT_SQL = f"""
WITH d AS ({_OFFER_DAYS_SQL}),
p AS (
  SELECT source, url, run_date, day_price,
         lag(day_price) OVER (PARTITION BY source, url ORDER BY run_date) AS prev
  FROM d WHERE day_price IS NOT NULL),
c AS (
  SELECT source, url, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> day_price) AS price_changes,
         (array_agg(day_price ORDER BY run_date DESC))[1] AS current_price
  FROM p GROUP BY 1, 2),
s AS (
  SELECT source, url, min(run_date) AS first_seen, max(run_date) AS last_seen,
         (array_agg(day_location ORDER BY run_date DESC))[1] AS current_location
  FROM d GROUP BY 1, 2)
SELECT s.source, s.url, s.first_seen, s.last_seen, c.current_price, s.current_location,
       coalesce(c.price_changes, 0) AS price_changes
FROM s LEFT JOIN c USING (source, url)
"""

OFFER_SURVIVAL_CURVES_SQL = """
WITH e AS (SELECT source, min(run_date) AS earliest, max(run_date) AS latest FROM listing_history GROUP BY source),
o AS (SELECT h.source, url, date_diff('day', min(run_date), max(run_date)) + 1 AS days, max(run_date) < any_value(latest) AS is_gone
      FROM listing_history h JOIN e USING (source) WHERE url IS NOT NULL
      GROUP BY h.source, url HAVING min(run_date) > any_value(earliest)),
d AS (SELECT source, days, count(*) AS gone, (SELECT count(*) FROM o r WHERE r.source = o.source AND r.days >= o.days) AS at_risk
      FROM o WHERE is_gone GROUP BY source, days)
SELECT source, CAST(days AS INTEGER) AS days, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY source ORDER BY days) AS share_left
FROM d
"""
