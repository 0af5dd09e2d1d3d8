"""Listings stored in the order of a space-filling curve over price and floor area.

Each file of the table then holds flats of similar price and similar area, so
the smallest and largest values that Parquet keeps for a file rule out most
files for a search by both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Price and area are each cut into so many classes with about equally many listings; a power of two.
CLASSES = 64


def hilbert_place(x: Column, y: Column, side: int = CLASSES) -> Column:
    """Place of cell (x, y) on the Hilbert curve through a grid of ``side`` by ``side`` cells, from 0."""
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(side.bit_length() - 1))])

    def cell(x, y, place):
        return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), place.cast("int").alias("place"))

    def into_quarter(at, half):
        right, upper = at["x"].bitwiseAND(half) > 0, at["y"].bitwiseAND(half) > 0
        return (F.when(upper, cell(at["x"], at["y"], at["place"] + half * half * F.when(right, 2).otherwise(1)))
                .when(right, cell(side - 1 - at["y"], side - 1 - at["x"], at["place"] + half * half * 3))
                .otherwise(cell(at["y"], at["x"], at["place"])))

    return F.aggregate(halves, cell(x, y, F.lit(0)), into_quarter, lambda at: at["place"])


def write_clustered(records: DataFrame, path: str, files: int = 64, by: tuple[str, str] = ("price", "m2")) -> None:
    """Store all rows and columns as ``files`` Parquet files (fewer if there are fewer rows), clustered by two number columns.

    The table is shuffled once. Rows equal in both columns may be split over
    files, so a very common price and area doesn't make one file larger. Rows
    without one of the values stand together at the start.
    """
    shares = [i / CLASSES for i in range(1, CLASSES)]
    cuts = records.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in by]).first()

    def graded(column):
        limits = F.array(*[F.lit(v) for v in sorted(set(cuts[column] or []))]).cast("array<double>")
        return F.size(F.filter(limits, lambda limit: limit < F.col(column)))

    place = F.when(F.col(by[0]).isNotNull() & F.col(by[1]).isNotNull(), hilbert_place(*map(graded, by)))
    (records.select(F.struct(*records.columns).alias("row"), place.alias("place"), F.monotonically_increasing_id().alias("tie"))
     .repartitionByRange(files, "place", "tie").select("row.*").write.parquet(path))


def file_ranges(stored: DataFrame, by: tuple[str, str] = ("price", "m2")) -> DataFrame:
    """Smallest and largest value of each column in every file of a stored table: file, <column>_min, <column>_max."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{c}_{f.__name__}") for c in by for f in (F.min, F.max)])


def answer_searches(spark: SparkSession, path: str, prices: range, areas: range) -> DataFrame:
    """Listings found by each search of a grid, and the files that it needs to read.

    A search takes prices from one value of ``prices`` to below the next, and
    floor areas likewise. One row per search: price_from, m2_from, listings,
    files (of the table) and files_read (those whose ranges overlap the search).
    """
    stored = spark.read.parquet(path)
    searches = (spark.range(len(prices)).select((F.col("id") * prices.step + prices.start).cast("int").alias("price_from"))
                .withColumn("m2_from", F.explode(F.array(*map(F.lit, areas)))))
    wanted = ((F.col("price") >= prices.start) & (F.col("price") < prices[-1] + prices.step)
              & (F.col("m2") >= areas.start) & (F.col("m2") < areas[-1] + areas.step))

    def start(column, steps):
        return (F.floor((F.col(column) - steps.start) / steps.step) * steps.step + steps.start).cast("int")

    found = (stored.filter(wanted).groupBy(start("price", prices).alias("price_from"), start("m2", areas).alias("m2_from"))
             .agg(F.count(F.lit(1)).alias("listings")))
    overlap = ((F.col("price_max") >= F.col("price_from")) & (F.col("price_min") < F.col("price_from") + prices.step)
               & (F.col("m2_max") >= F.col("m2_from")) & (F.col("m2_min") < F.col("m2_from") + areas.step))
    read = (file_ranges(stored).join(F.broadcast(searches), overlap)
            .groupBy("price_from", "m2_from").agg(F.count(F.lit(1)).alias("files_read")))
    cell = ["price_from", "m2_from"]
    return (searches.join(found, cell, "left").join(read, cell, "left")
            .select(*cell, F.coalesce("listings", F.lit(0)).alias("listings"),
                    F.lit(len(stored.inputFiles())).cast("bigint").alias("files"),
                    F.coalesce("files_read", F.lit(0)).alias("files_read")))
