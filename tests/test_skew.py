"""A location holding a third of all rows and a listing repeated thousands of times."""

import math
import random

from pyspark.sql import functions as F

from flatscope.operators import analytics, cards


def _skewed(spark, n=30000, seed=21):
    # Listings made up for the test: a third of them in one location.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        loc = "Wyrwin, Bursztynowo" if i % 3 == 0 else f"Wyrwin, District {i % 40}"
        rows.append((loc, float(rnd.randint(5000, 20000)) + rnd.random()))
    return spark.createDataFrame(rows, "location string, price_per_m2 double"), rows


def test_hot_location_is_split_and_quartiles_stay_exact(spark):
    df, rows = _skewed(spark)
    parts = (df.repartitionByRange(8, "location", "price_per_m2")
             .withColumn("p", F.spark_partition_id())
             .filter(F.col("location") == "Wyrwin, Bursztynowo").select("p").distinct().count())
    assert parts >= 2  # the hot location spans several range partitions
    got = {r.location: r for r in analytics.location_price_quartiles(df).collect()}
    hot = sorted(v for loc, v in rows if loc == "Wyrwin, Bursztynowo")
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert getattr(got["Wyrwin, Bursztynowo"], name) == hot[math.ceil(p * len(hot)) - 1]
    assert got["Wyrwin, Bursztynowo"].listings == len(hot)


def test_thousands_of_copies_collapse_to_one(spark):
    base = ("olx", "2026-05-01", "Wyrwin, Oak", 500000.0, 50.0, 10000.0, " dziś", "Flat", "https://a/1")
    other = [("ot", "2026-05-01", "Wyrwin, Ash", 400000.0 + i, 40.0, (400000.0 + i) / 40, "dziś", "Flat", f"https://b/{i}")
             for i in range(5000)]
    df = spark.createDataFrame([base] * 10000 + other,
                               "source string, run_date string, location string, price double, m2 double, "
                               "price_per_m2 double, date_text string, title string, url string").repartition(8)
    out = cards.dedup_listings(df)
    assert out.count() == 5001
    assert out.filter(F.col("url") == "https://a/1").count() == 1
