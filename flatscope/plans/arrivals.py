"""Location reports over all listings, carried on from one day of arrivals to the next.

The state is a folder with two tables. ``listings`` holds every listing known so
far with the date on which it arrived, partitioned by run_date. ``totals`` holds the
number of listings and the sums of their prices per location, partitioned by
arrival date. New cards are compared only with the listings of their own run dates,
and only the last totals before them are read, so a day costs what its cards cost,
however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.operators import cards
from flatscope.session import work_dir
from flatscope.sources.tables import Portal

KNOWN_SCHEMA = ("source string, location string, price double, m2 double, price_per_m2 double, date_text string, "
                "title string, url string, arrival_date date, run_date date")
TOTALS_SCHEMA = "location string, offer_count long, price_sum double, unit_price_sum double, arrival_date date"
SUMS = ["offer_count", "price_sum", "unit_price_sum"]


def utc_date(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def _table(spark: SparkSession, path: str, schema: str, partition: str) -> DataFrame:
    """The stored table, created empty if it isn't there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path)


def add_arrivals(arrived: DataFrame, portals: dict[str, Portal], state: str) -> None:
    """Bring the tables in the folder ``state`` up to date with newly arrived cards.

    ``arrived``: cards of successful crawls with ``run_date`` and
    ``ingested_at``, all cards of one or several arrival dates. Dates are added in
    order; a date that is added again leaves both tables as they are, also
    after a run that stopped half-way. A card that gives a known listing changes nothing.
    """
    spark = arrived.sparkSession
    work_dir(spark)
    found = (cards.plausible_cards(arrived.select("run_date", "source", "ingested_at", *cards.RAW_CARD_FIELDS), portals)
             .groupBy(*cards.LISTING_KEY).agg(utc_date(F.min("ingested_at")).alias("arrival_date")).checkpoint())
    # One row for each day.
    run_dates = [r.run_date for r in found.select("run_date").distinct().collect()]
    arrival_dates = [r.arrival_date for r in found.select("arrival_date").distinct().collect()]
    if not run_dates:
        return
    path = f"{state}/listings"
    touched = F.col("run_date").isin(run_dates)
    known = _table(spark, path, KNOWN_SCHEMA, "run_date").filter(touched)
    same = [found[c].eqNullSafe(known[c]) for c in cards.LISTING_KEY]
    (found.join(known, same, "left_anti").repartition("run_date")
     .write.mode("append").partitionBy("run_date").parquet(path))

    changes = (spark.read.schema(KNOWN_SCHEMA).parquet(path).filter(touched & F.col("arrival_date").isin(arrival_dates))
               .groupBy("location", "arrival_date")
               .agg(F.count(F.lit(1)).alias("offer_count"), F.sum("price").alias("price_sum"), F.sum("price_per_m2").alias("unit_price_sum")))
    totals = _table(spark, f"{state}/totals", TOTALS_SCHEMA, "arrival_date").filter(F.col("arrival_date") < min(arrival_dates))
    last = totals.select(F.max("arrival_date")).first()[0]
    before = totals.filter(F.col("arrival_date") == F.lit(last).cast("date"))
    days = sorted(r.arrival_date for r in changes.select("arrival_date").distinct().collect())
    by_date = Window.partitionBy("location").orderBy("arrival_date")
    until = F.lead("arrival_date").over(by_date)
    holds = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"),
                     lambda d: (d >= F.col("arrival_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    (before.select("location", "arrival_date", *SUMS).unionByName(changes)
     .select("location", "arrival_date", until.alias("until"), *[F.sum(c).over(by_date).alias(c) for c in SUMS])
     .select("location", *SUMS, F.explode(holds).alias("arrival_date")).checkpoint().repartition("arrival_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(f"{state}/totals"))


def location_reports(spark: SparkSession, state: str) -> DataFrame:
    """The reports as they stood at the end of every arrival date that brought a listing."""
    mean = lambda total: F.round(F.col(total) / F.col("offer_count"), 2)
    return _table(spark, f"{state}/totals", TOTALS_SCHEMA, "arrival_date").select(
        "arrival_date", "location", "offer_count", mean("price_sum").alias("avg_price"), mean("unit_price_sum").alias("avg_price_per_m2"))


# Expected-result SQL (DuckDB, over the stored tables as views), used to test
# the reports: every date's are computed anew from all listings known by then.
INCREMENTAL_LOCATION_REPORTS_SQL = f"""WITH {cards.COUNTED_SQL},
known AS (
  SELECT source, run_date, location, price, m2, price_per_m2, date_text_c, title_c, url,
         CAST(min(o.ingested_at) AS DATE) AS arrival_date
  FROM (SELECT DISTINCT * FROM staged) s JOIN (SELECT DISTINCT card_id, ingested_at FROM offer_cards) o USING (card_id)
  WHERE stage = 'plausible' GROUP BY ALL),
dates AS (SELECT DISTINCT arrival_date FROM known)
SELECT d.arrival_date, k.location, count(*) AS offer_count, round(avg(k.price), 2) AS avg_price,
       round(avg(k.price_per_m2), 2) AS avg_price_per_m2
FROM dates d JOIN known k ON k.arrival_date <= d.arrival_date GROUP BY ALL
"""
