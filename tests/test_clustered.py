"""Listings clustered by price and area: nothing lost, exact answers, few files read."""

from collections import Counter

from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.sinks.clustered import answer_searches, hilbert_place, write_clustered
from flatscope.sources.tables import read_table


def test_curve_visits_each_cell_once_and_moves_to_neighbours(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    path = [(r.x, r.y) for r in cells.orderBy(hilbert_place(F.col("x"), F.col("y"), 8)).collect()]
    assert len(set(path)) == 64
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))


def test_table_is_whole_and_searches_are_exact(spark, data_root, scratch):
    root, table = f"{data_root}/sf0.01", f"{scratch}/listings"
    found = jobs.clustered_listing_table(spark, root, table).collect()
    records, stored = read_table(spark, root, "listing_records"), spark.read.parquet(table)
    assert stored.columns == records.columns
    assert Counter(stored.collect()) == Counter(records.collect())

    files = {}
    for r in stored.select("price", "m2", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append((r.price, r.m2))
    assert len(found) == len(files) == 64
    for r in found:
        p, m = r.price_from, r.m2_from
        assert r.files == 64
        assert r.listings == sum(x is not None and y is not None and p <= x < p + 100_000 and m <= y < m + 10
                                 for rows in files.values() for x, y in rows)
        read = 0
        for rows in files.values():
            prices, areas = [x for x, _ in rows if x is not None], [y for _, y in rows if y is not None]
            read += bool(prices and areas and max(prices) >= p and min(prices) < p + 100_000 and max(areas) >= m and min(areas) < m + 10)
        assert r.files_read == read
    assert sum(r.files_read for r in found) / 64 <= 64 / 5


def test_one_very_common_flat_and_empty_tables(spark, scratch):
    flats = spark.range(1000).select("id", F.lit(250_000.0).alias("price"), F.when(F.col("id") > 2, 25.0).alias("m2"))
    write_clustered(flats, f"{scratch}/same", 8)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/same").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 250
    write_clustered(flats.limit(0), f"{scratch}/none", 8)
    found = answer_searches(spark, f"{scratch}/none", range(0, 2, 1), range(0, 3, 1)).collect()
    assert len(found) == 6 and not any(r.listings or r.files_read for r in found)
